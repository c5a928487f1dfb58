"""SQL expressions for parsing exact numeric values from JSON.

Sources send numbers either quoted or unquoted. The parsers take a ``variant``, which preserves the
decimal digits of an unquoted number, so monetary amounts are never converted through a double.
"""

MAX_AMOUNT = "999999999999.99"
MAX_COUNT = 2147483647
MAX_RATING = 32767

_NUMBER_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def is_integer_text(text: str) -> str:
    """Check whether a string is an integer of any size, allowing leading and trailing spaces."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse a string as an integer of ``sql_type``; null if it is invalid or overflows."""
    return f"CASE WHEN {is_integer_text(text)} THEN try_cast({text} AS {sql_type}) END"


def is_number(value: str) -> str:
    """Check whether a JSON value is a number, or a numeric string without an exponent."""
    return f"(cast({value} AS string) RLIKE r'{_NUMBER_PATTERN}' OR schema_of_variant({value}) = 'DOUBLE')"


def to_number(value: str, precision: int = 38) -> str:
    """Parse a JSON value as a decimal with scale 6; null if it is non-numeric or overflows."""
    return f"CASE WHEN {is_number(value)} THEN try_cast({value} AS decimal({precision}, 6)) END"


def is_negative(value: str) -> str:
    """Check whether a JSON value is a negative number of any magnitude."""
    below_zero = f"coalesce(try_cast({value} AS decimal(38, 6)) < 0, try_cast({value} AS double) < -1)"
    return f"({is_number(value)} AND {below_zero})"


def to_amount(value: str) -> str:
    """Parse a monetary amount from 0 to ``MAX_AMOUNT`` with scale 6; null if invalid or out of range."""
    return _null_if_out_of_range(to_number(value, precision=18), MAX_AMOUNT)


def to_count(value: str) -> str:
    """Parse an integer from 0 to ``MAX_COUNT``; null if invalid or out of range."""
    return _null_if_out_of_range(_to_integer(value, "int"), MAX_COUNT)


def to_rating(value: str) -> str:
    """Parse an integer from 0 to ``MAX_RATING``; null if invalid or out of range."""
    return _null_if_out_of_range(_to_integer(value, "smallint"), MAX_RATING)


def round_to_cents(amount: str, precision: int = 14) -> str:
    """Round to cents, half away from zero; null on overflow."""
    return f"try_cast({amount} AS decimal({precision}, 2))"


def total(amount: str) -> str:
    """Sum amounts across rows and round once to cents; 0 if there are no amounts."""
    return f"cast(coalesce(sum({amount}), 0) AS decimal(24, 2))"


def sum_array(array: str, amount: str) -> str:
    """Like ``total``, but over an array. The ``amount`` expression refers to each item as ``element``."""
    accumulator_type = "decimal(37, 6)"
    merge_lambda = f"(so_far, element) -> cast(so_far + coalesce({amount}, 0) AS {accumulator_type})"
    return round_to_cents(
        f"coalesce(aggregate({array}, cast(0 AS {accumulator_type}), {merge_lambda}), 0)",
        24,
    )


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide two non-negative values of scale at most 2, rounding once; null on division by zero.

    Decimal division first rounds to a scale chosen by Spark, and rounding that result again
    can change the last digit. Integer division avoids this double rounding.
    """
    dividend, divisor = (
        f"cast({operand} AS decimal(26, 2))" for operand in (numerator, denominator)
    )
    unscaled_value = (
        f"({dividend} * {2 * 10**scale} + {divisor}) div nullif({divisor} * 2, 0)"
    )
    return f"try_cast(({unscaled_value}) * {10**-scale:.{scale}f} AS decimal({precision}, {scale}))"


def _to_integer(value: str, sql_type: str) -> str:
    # A variant renders 5.0 as "5", so only its type shows that the source had a decimal point.
    parsed_string = parse_integer(f"cast({value} AS string)", sql_type)
    return f"""CASE schema_of_variant({value})
        WHEN 'BIGINT' THEN try_cast({value} AS {sql_type}) WHEN 'STRING' THEN {parsed_string} END"""


def _null_if_out_of_range(number: str, max_value: int | str) -> str:
    # Bind the number to a lambda variable so it is parsed once rather than once per comparison.
    return f"get(filter(array({number}), parsed -> parsed >= 0 AND parsed <= {max_value}), 0)"
