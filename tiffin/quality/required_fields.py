"""Validation of required fields: presence, type, and length or range."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tiffin.functions.numbers import MAX_AMOUNT, is_number, is_integer_text, to_number
from tiffin.functions.times import to_time
from tiffin.model.policy import MAX_KEY_LENGTH
from tiffin.operators.constraints import first_match_sql
from tiffin.operators.fields import Field, parse_json_fields
from tiffin.operators.grouping import union_all
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently


def _required_field(
    path: str, json_type: str, wrong_type: str = "false", too_large: str = "false"
) -> Field:
    """Build a field that yields an error code, or null if valid. Both predicates refer to the value as ``found``."""
    error_sql = first_match_sql(
        {
            "missing": "string(found) IS NULL",
            "wrong_type": wrong_type,
            "too_large": too_large,
        }
    )
    return Field(
        path,
        json_type,
        lambda value: f"transform(array({value}), found -> {error_sql})[0]",
    )


def text(path: str, max_length: int | None = None) -> Field:
    """Require a non-null value, optionally limited to ``max_length`` characters."""
    return _required_field(
        path,
        "string",
        too_large=f"length(found) > {max_length}" if max_length else "false",
    )


def time(path: str) -> Field:
    """Require a valid timestamp."""
    return _required_field(path, "string", f"{to_time('found')} IS NULL")


def smallint(path: str) -> Field:
    """Require a 16-bit integer."""
    return _required_field(
        path,
        "string",
        f"NOT {is_integer_text('found')}",
        "try_cast(found AS smallint) IS NULL",
    )


def money(path: str) -> Field:
    """Require a number of either sign that fits a money column."""
    too_large = (
        f"coalesce(abs({to_number('found', precision=18)}) > {MAX_AMOUNT}, true)"
    )
    return _required_field(path, "variant", f"NOT {is_number('found')}", too_large)


MAX_RESTAURANT_NAME_LENGTH = 50
REQUIRED_FIELDS: Mapping[str, Sequence[Field]] = {
    "users": [text("name"), text("login")],
    "restaurants": [text("name", MAX_RESTAURANT_NAME_LENGTH)],
    "couriers": [text("_id", MAX_KEY_LENGTH), text("name")],
    "orders": [
        text("user.id"),
        text("restaurant.id"),
        text("final_status"),
        time("date"),
    ],
    "deliveries": [
        text("delivery_id", MAX_KEY_LENGTH),
        text("order_id"),
        text("courier_id"),
        text("address"),
        time("delivery_ts"),
        smallint("rate"),
        money("sum"),
        money("tip_sum"),
    ],
}


def find_field_problems(
    envelopes_df: DataFrame, required: Sequence[Field]
) -> DataFrame:
    """Validate envelopes, listing each row's ``problems`` as structs of ``field_name`` and ``problem``."""
    checks = {f"problem_{index}": field for index, field in enumerate(required)}
    structs_sql = ", ".join(
        f"struct('{field.path}' AS field_name, {name} AS problem)"
        for name, field in checks.items()
    )
    return parse_json_fields(envelopes_df, "object_value", checks).selectExpr(
        *envelopes_df.columns,
        f"""if(broken, array(struct('object_value' AS field_name, 'broken' AS problem)),
            filter(array({structs_sql}), field -> field.problem IS NOT NULL)) AS problems""",
        "get(problems, 0).problem AS rule",
    )


def check_required_fields(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[Field]] = REQUIRED_FIELDS,
) -> DataFrame:
    """Write each feed to ``<feed>_checked``, quarantining invalid rows, and return the validation errors."""

    def validate_and_write(feed: str) -> DataFrame:
        table = warehouse.table(f"{feed}_checked")
        validated_df = warehouse.admit(
            find_field_problems(raw_dfs[feed].distinct(), required[feed]),
            f"feed {feed}",
        )
        invalid_df = table.replace(table.snapshot(), validated_df).quarantined()
        return invalid_df.selectExpr(
            f"'{feed}' AS feed", "load_id", "object_id", "inline(problems)"
        )

    errors_by_feed = run_concurrently(
        warehouse.spark, {feed: partial(validate_and_write, feed) for feed in raw_dfs}
    )
    return union_all(errors_by_feed.values()).select(
        "feed", "load_id", "field_name", "object_id", "problem"
    )
