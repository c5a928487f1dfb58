"""Type 2 slowly changing dimension (SCD2) histories.

A version is valid from ``active_from`` (inclusive) to ``active_to`` (exclusive). The first version of
each key is backdated so that facts predating its first change record still join to it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.functions.times import timestamp_literal
from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import collapse_runs, time_bucket_sql

# Sentinel timestamps for the start of each first version and the end of each open version.
HISTORY_START = datetime(2022, 1, 1)
HISTORY_END = datetime(2099, 12, 31)


def build_scd2_history(
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    tracked: Sequence[str],
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Build contiguous, non-overlapping versions from change records, one record per key and timestamp.

    A row starts a version if it is the first for its key or differs from the previous row in a ``tracked``
    column. These rows are returned with ``active_from`` and ``active_to``. If ``ties`` lists tie-breaker
    columns, a key may have several records per timestamp, and the last by those columns is used.
    """
    return collapse_runs(
        changes, keys, [time], time_bucket_sql(changes, time), tracked, ties=ties
    ).selectExpr(
        *changes.columns,
        f"if(is_first_run, {timestamp_literal(start)}, {time}) AS active_from",
        f"coalesce(next_run.{time}, {timestamp_literal(end)}) AS active_to",
    )


def extend_history(
    history: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    tracked: Sequence[str],
    start: datetime = HISTORY_START,
    end: datetime = HISTORY_END,
) -> DataFrame:
    """Merge new change records into an existing history, leaving closed versions unchanged.

    Records at or before the one that started a key's open version are ignored, so applying a
    batch is idempotent.
    """
    if history is None:
        return build_scd2_history(changes, keys, time, tracked, start, end)
    is_open = f"active_to = {timestamp_literal(end)}"
    open_versions = (
        history.where(is_open)
        .drop("active_to")
        .withColumnRenamed("active_from", "_stored_from")
    )
    new_changes = (
        lookup_join(
            changes, open_versions.selectExpr(*keys, f"{time} AS _opened_at"), keys
        )
        .where(f"_opened_at IS NULL OR {time} > _opened_at")
        .drop("_opened_at")
    )
    updated = build_scd2_history(
        union_all([open_versions, new_changes]), keys, time, tracked, start, end
    )
    return history.where(f"NOT {is_open}").unionByName(
        updated.selectExpr(
            *changes.columns,
            "coalesce(_stored_from, active_from) AS active_from",
            "active_to",
        )
    )


def in_history_range_sql(
    time: str, start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> str:
    """Return SQL checking that ``time`` is strictly between ``start`` and ``end``, as required to start a version."""
    return (
        f"({time} > {timestamp_literal(start)} AND {time} < {timestamp_literal(end)})"
    )


def find_open_version_violations(
    history: DataFrame, keys: Sequence[str], end: datetime = HISTORY_END
) -> DataFrame:
    """Return the keys that do not have exactly one open version."""
    open_counts = summarize(
        history, keys, open_versions=f"count_if(active_to = {timestamp_literal(end)})"
    )
    return open_counts.where("open_versions != 1")
