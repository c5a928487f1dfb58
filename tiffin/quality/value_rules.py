"""Sign and range checks. Nulls and unparseable numbers or timestamps pass, as they belong to type validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tiffin.functions.numbers import is_negative
from tiffin.functions.times import to_time
from tiffin.model.policy import FIRST_YEAR, LAST_YEAR
from tiffin.operators.fields import Field, struct_array, parse_json_fields
from tiffin.operators.grouping import union_all
from tiffin.plans.warehouse import Warehouse

RULE_VIOLATIONS = "rule_violations"


def non_negative(path: str) -> Field:
    """Require a number to be non-negative. Like every rule, this is a field that yields its violation count."""
    return Field(path, "variant", lambda value: f"int({is_negative(value)})")


def all_non_negative(path: str, element_field: str) -> Field:
    """Require a field to be non-negative in every element of an array."""
    signs = struct_array(path, negative=Field(element_field, "variant", is_negative))
    return Field(
        path,
        "variant",
        lambda value: f"size(filter({signs.convert(value)}, sign -> sign.negative))",
    )


def in_accepted_years(path: str) -> Field:
    """Require a timestamp to fall within the accepted year range."""
    return Field(
        path,
        "string",
        lambda text: f"int(year({to_time(text)}) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR})",
    )


VALUE_RULES: Mapping[str, Mapping[str, Field]] = {
    "orders": {
        "product_count": all_non_negative("order_items", "quantity"),
        "item_price": all_non_negative("order_items", "price"),
        "order_year": in_accepted_years("date"),
    },
    "restaurants": {"product_price": all_non_negative("menu", "price")},
    "deliveries": {
        "rate": non_negative("rate"),
        "order_total_sum": non_negative("sum"),
        "tip_sum": non_negative("tip_sum"),
    },
    "events": {
        "bonus_payment": all_non_negative("product_payments", "bonus_payment"),
        "bonus_grant": all_non_negative("product_payments", "bonus_grant"),
    },
}


def find_violations(envelopes_df: DataFrame, rules: Mapping[str, Field]) -> DataFrame:
    """Return distinct invalid rows, with the failed rules in ``rule`` and their violation counts in ``breaches``."""
    counts_sql = ", ".join(
        f"struct('{name}' AS rule_name, {name} AS violations)" for name in rules
    )
    validated_df = parse_json_fields(envelopes_df, "object_value", rules).selectExpr(
        "load_id",
        "object_value",
        f"filter(array({counts_sql}), breach -> breach.violations > 0) AS breaches",
    )
    invalid_df = validated_df.where("size(breaches) > 0").distinct()
    return invalid_df.selectExpr("*", "array_join(breaches.rule_name, ', ') AS rule")


def check_value_rules(
    warehouse: Warehouse,
    raw_dfs: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, Field]] = VALUE_RULES,
) -> DataFrame:
    """Quarantine invalid feed records in ``RULE_VIOLATIONS`` and return one row per record and failed rule."""
    invalid_df = union_all(
        find_violations(envelopes_df, rules[feed]).selectExpr(f"'{feed}' AS feed", "*")
        for feed, envelopes_df in raw_dfs.items()
    )
    table = warehouse.table(RULE_VIOLATIONS)
    snapshot = table.replace(table.snapshot(), warehouse.admit(invalid_df, "the input"))
    return snapshot.all_rows().selectExpr(
        "feed", "load_id AS row_id", "inline(breaches)"
    )
