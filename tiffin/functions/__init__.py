"""Scalar SQL expression builders for JSON, numbers, timestamps and strings.

Each function takes a Spark SQL expression string, usually a column name, and returns an expression
string for ``selectExpr``, ``where`` or ``F.expr``. All expressions use only Spark built-ins, never
raise on malformed input, and are independent of the session time zone.
"""
