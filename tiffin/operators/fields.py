"""Extract typed columns from schemaless JSON documents, parsing each document once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tiffin.functions.json import parse_object
from tiffin.functions.numbers import to_amount, to_count, to_rating
from tiffin.functions.text import to_address
from tiffin.functions.times import to_time
from tiffin.session import apply_required_settings


@dataclass(frozen=True)
class Field:
    """A JSON field's dot-separated path, the type it is parsed as, and its conversion to a column."""

    path: str
    json_type: str
    convert: Callable[[str], str] = str


def text(path: str) -> Field:
    """Define a string field. Non-string values are returned as JSON text."""
    return Field(path, "string")


def value(path: str) -> Field:
    """Define a field that keeps the raw JSON value as a variant."""
    return Field(path, "variant")


def time(path: str) -> Field:
    """Define a timestamp field. Invalid values become null."""
    return Field(path, "string", to_time)


def address(path: str) -> Field:
    """Define an address field. Values missing the street, house or flat become null."""
    return Field(path, "string", to_address)


def amount(path: str) -> Field:
    """Define a monetary amount field. Invalid values become null."""
    return Field(path, "variant", to_amount)


def count(path: str) -> Field:
    """Define a quantity field. Invalid values become null."""
    return Field(path, "variant", to_count)


def rating(path: str) -> Field:
    """Define a rating field. Invalid values become null."""
    return Field(path, "variant", to_rating)


def struct_array(path: str, **fields: Field) -> Field:
    """Define an array-of-structs field. Non-array values become null.

    An element that is not a JSON object keeps its position, with all fields null.
    """
    element_schema = ", ".join(
        f"`{field.path}`: {field.json_type}" for field in fields.values()
    )
    struct_args = ", ".join(
        f"'{name}', {field.convert(f'element.`{field.path}`')}"
        for name, field in fields.items()
    )

    def convert(variant: str) -> str:
        return f"transform(try_cast({variant} AS array<struct<{element_schema}>>), element -> named_struct({struct_args}))"

    return Field(path, "variant", convert)


def parse_json_fields(
    df: DataFrame, column: str, fields: Mapping[str, Field] | None = None
) -> DataFrame:
    """Parse the JSON in ``column``, adding one column per field and a ``broken`` flag.

    ``broken`` is true if the input is null or not exactly one JSON object; all fields are then null.
    """
    apply_required_settings(df.sparkSession)
    fields = fields or {}
    root_types: dict[str, str] = {}
    for field in fields.values():
        root, _, nested_path = field.path.partition(".")
        root_types[root] = (
            "variant"
            if nested_path or root_types.get(root) == "variant"
            else field.json_type
        )

    def extract_sql(field: Field) -> str:
        root, *nested_keys = field.path.split(".")
        expr = f"_document.`{root}`"
        if nested_keys or root_types[root] != field.json_type:
            json_path = "".join(f'["{key}"]' for key in nested_keys)
            expr = f"try_variant_get({expr}, '${json_path}', '{field.json_type}')"
        return field.convert(expr)

    # Use a generator to block predicate pushdown. With a plain projection, filters would be pushed
    # down and the document would be parsed again for every field they reference.
    parsed = df.selectExpr(
        "*", f"explode(array({parse_object(column, root_types)})) AS _document"
    )
    field_exprs = [
        f"{extract_sql(field)} AS `{name}`" for name, field in fields.items()
    ]
    return parsed.selectExpr("*", "_document IS NULL AS broken", *field_exprs).drop(
        "_document"
    )
