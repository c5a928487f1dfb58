"""Data-quality constraints for tables that do not enforce them natively.

A *rule* is a name and a SQL condition that is true for a violating row; a null result passes. Validated
rows record the first rule they fail in the ``rule`` column. Failing a rule named ``unknown_...`` marks the
row as pending, because a record it references has not arrived yet. Any other failure quarantines it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tiffin.errors import DataQualityError
from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.joins import lookup_join

LOADED = "loaded"
PENDING = "pending"
QUARANTINED = "quarantined"
OUTCOME_SQL = f"""CASE WHEN rule IS NULL THEN '{LOADED}'
    WHEN startswith(rule, 'unknown_') THEN '{PENDING}' ELSE '{QUARANTINED}' END"""

_MAX_EXAMPLES = 3
_MAX_EXAMPLE_LENGTH = 400


def first_match_sql(conditions: Mapping[str, str]) -> str:
    """Return SQL for the name of the first matching condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END"


def all_matches_sql(conditions: Mapping[str, str]) -> str:
    """Return SQL for an array of the names of all matching conditions."""
    names = ", ".join(
        first_match_sql({name: condition}) for name, condition in conditions.items()
    )
    return f"array_compact(array({names}))"


def apply_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add a ``rule`` column with the first rule each row fails, or null if the row is valid."""
    return df.selectExpr("*", f"{first_match_sql(rules)} AS rule")


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the ``rule`` column."""
    return validated.where("rule IS NULL").drop("rule")


def union_rejected(df: DataFrame, validated: DataFrame) -> DataFrame:
    """Union ``df``, derived from the valid rows of ``validated``, with the deduplicated rejected rows."""
    data_columns = [column for column in validated.columns if column != "rule"]
    # Making ``rule`` non-nullable lets Spark prune this branch from plans that select only valid rows.
    rejected = validated.where("rule IS NOT NULL").selectExpr(
        *data_columns, "coalesce(rule, '') AS rule"
    )
    return union_all([df, rejected.distinct()])


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of ``occurrences``. Keys containing a null are ignored."""
    return summarize(df.dropna(subset=list(keys)), keys, occurrences="count(*)").where(
        "occurrences > 1"
    )


def find_orphans(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no matching ``parent_key``."""
    parent_keys = parent.selectExpr(f"{parent_key} AS {foreign_key}").distinct()
    return lookup_join(
        child.where(f"{foreign_key} IS NOT NULL"),
        parent_keys,
        [foreign_key],
        "left_anti",
    )


def fail_on_overflow(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Make the query fail when a measure overflows its column type instead of silently returning null."""
    checks = {
        name: f"coalesce({name}, raise_error('{name} does not fit its column')) AS {name}"
        for name in measures
    }
    return df.selectExpr(*(checks.get(column, column) for column in df.columns))


def require_none(violations: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        details = "\n".join(str(row.asDict())[:_MAX_EXAMPLE_LENGTH] for row in examples)
        raise DataQualityError(f"{message}, for example:\n{details}")


def require_valid(validated: DataFrame, dataset_name: str) -> None:
    """Raise if any row would be quarantined (strict mode). Pending rows are allowed."""
    data_columns = [column for column in validated.columns if column != "rule"]
    violations = validated.where(f"{OUTCOME_SQL} = '{QUARANTINED}'").select(
        "rule", *data_columns
    )
    require_none(violations, f"{dataset_name} has rows that break a rule")
