"""Aggregation helpers. They use partial aggregation before the shuffle, so they tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def summarize(rows: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by ``keys`` (names or ``expression AS name``) and compute the named SQL aggregates."""
    aggregates = [expr(f"{measure} AS {name}") for name, measure in measures.items()]
    return rows.groupBy(*map(expr, keys)).agg(*aggregates)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, according to the ``order`` columns."""
    return _select_row_per_key(rows, keys, order, "max_by")


def get_earliest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest record for each key, according to the ``order`` columns."""
    return _select_row_per_key(rows, keys, order, "min_by")


def with_global_aggregate(rows: DataFrame, name: str, aggregate: str) -> DataFrame:
    """Add a global aggregate as a column, without shuffling the rows to a single partition."""
    return rows.withColumn(name, rows.selectExpr(aggregate).scalar())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def struct_sql(columns: Iterable[str]) -> str:
    """Return SQL for a struct of ``columns``. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = [f"`{column}`" for column in rows.columns if column not in keys]
    selected = summarize(
        rows,
        keys,
        _picked=f"{agg_function}({struct_sql(value_columns)}, {struct_sql(order)})",
    )
    return selected.selectExpr(*keys, "_picked.*")
