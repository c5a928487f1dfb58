"""Order-dependent window operators that stay parallel under key skew.

A plain window sends all rows of a key to one task. These operators split each key's rows into
*buckets*, process each bucket separately, and then combine the results using only the boundary rows.
``bucket_expr`` must be non-decreasing in ``order``. Use ``time_bucket_sql`` when a key has one row
per timestamp, and ``RANGE_BUCKET_SQL`` when any number of its rows may share a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tiffin.functions.times import epoch_seconds
from tiffin.operators.grouping import struct_sql

# Buckets of roughly equal size, from range partitioning by key and order. Costs one extra shuffle.
# Spark computes the range bounds once per run, so a retried task gets the same bucket.
RANGE_BUCKET_SQL = "spark_partition_id()"

_SECONDS_PER_DAY = 86_400
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}


def over(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def time_bucket_sql(df: DataFrame, timestamp_expr: str) -> str:
    """Build the bucket expression for rows ordered by ``timestamp_expr``. A bucket covers at most one day.

    Within that limit, a month gets one bucket per shuffle partition. A hot key is therefore split more
    finely as the cluster and data grow, while the number of boundary rows stays small.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_seconds = min(
        max(30 * _SECONDS_PER_DAY // num_partitions, 1), _SECONDS_PER_DAY
    )
    return f"({epoch_seconds(timestamp_expr)} div {bucket_seconds})"


def with_lag(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_expr: str,
    value_expr: str,
    output_column: str,
) -> DataFrame:
    """Add the previous row's ``value_expr`` within each key as ``output_column``; null for a key's first row."""
    bucket_window = over([*keys, "_stretch"], order)
    boundary_window = over([*keys, "_lane"], order)
    return (
        _assign_buckets(df, keys, order, bucket_expr)
        .selectExpr(
            "*",
            f"lag({value_expr}) {bucket_window} AS _before",
            f"lag(false, 1, true) {bucket_window} AS _first",
            f"lead(false, 1, true) {bucket_window} AS _last",
        )
        .selectExpr("*", _window_partition_sql("_first OR _last"))
        .selectExpr(
            *df.columns,
            f"if(_first, lag({value_expr}) {boundary_window}, _before) AS {output_column}",
        )
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_expr: str,
    value_expr: str,
    output_column: str,
    aggregate: str = "sum",
    include_current: bool = True,
) -> DataFrame:
    """Add the running ``sum`` or ``max`` of ``value_expr`` within each key as ``output_column``."""
    running_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    bucket_keys = [*keys, "_stretch"]
    local_expr = f"{aggregate}({value_expr}) {over(bucket_keys, order, running_frame if include_current else preceding_frame)}"
    return (
        _assign_buckets(df, keys, order, bucket_expr)
        .selectExpr(
            "*",
            f"{aggregate}({value_expr}) {over(bucket_keys, order, full_frame)} AS _subtotal",
            _window_partition_sql(f"lag(false, 1, true) {over(bucket_keys, order)}"),
        )
        .selectExpr(
            "*",
            f"{aggregate}(_subtotal) {over([*keys, '_lane'], order, preceding_frame)} AS _earlier",
        )
        .selectExpr(
            "*",
            f"first(_earlier) {over(bucket_keys, order, running_frame)} AS _carried",
            f"{local_expr} AS _local",
        )
        .selectExpr(
            *df.columns,
            f"{_COMBINE_TEMPLATES[aggregate].format('_carried', '_local')} AS {output_column}",
        )
    )


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_expr: str,
    tracked: Sequence[str],
    foreseen: Sequence[str] = (),
    ties: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate consecutive rows with equal ``tracked`` columns, keeping the first row of each run.

    Adds ``is_first_run`` and ``next_run``, a struct of the ``order`` and ``foreseen`` columns from the
    first row of the next run (null for a key's last run). ``ties`` lists optional tiebreaker columns: among
    rows with the same key and ``order``, only the last by those columns is kept, with no extra shuffle.
    """
    bucket_window = over([*keys, "_stretch"], order)
    boundary_window = over([*keys, "_lane"], order)
    state_expr = struct_sql(tracked)
    start_expr = struct_sql([*order, *foreseen])
    bucketed_df = _assign_buckets(df, keys, order, bucket_expr)
    if ties:
        lead_expr = (
            f"lead({struct_sql(order)}) {over([*keys, '_stretch'], [*order, *ties])}"
        )
        bucketed_df = bucketed_df.selectExpr(
            "*", f"{struct_sql(order)} <=> {lead_expr} AS _tied"
        ).where("NOT _tied")
    run_starts_df = (
        bucketed_df.selectExpr(
            "*", f"{state_expr} <=> lag({state_expr}) {bucket_window} AS _repeats"
        )
        .where("NOT _repeats")
        .selectExpr(
            "*",
            f"row_number() {bucket_window} AS _place",
            f"lead({start_expr}) {bucket_window} AS _next",
        )
    )
    # A bucket's first row may just continue the previous bucket's run. Its second row then starts the
    # next run, so it is also treated as a boundary row.
    return (
        run_starts_df.selectExpr(
            "*", _window_partition_sql("_place <= 2 OR _next IS NULL")
        )
        .selectExpr("*", f"lag({state_expr}) {boundary_window} AS _before")
        .where(f"_place > 1 OR NOT {state_expr} <=> _before")
        .selectExpr(
            *df.columns,
            "_place = 1 AND _before IS NULL AS is_first_run",
            f"coalesce(_next, lead({start_expr}) {boundary_window}) AS next_run",
        )
    )


def _assign_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket_expr: str
) -> DataFrame:
    if bucket_expr == RANGE_BUCKET_SQL:
        df = df.repartitionByRange(*keys, *order)
    return df.selectExpr("*", f"{bucket_expr} AS _stretch")


def _window_partition_sql(boundary_condition: str) -> str:
    """Build the window partition column ``_lane``: null for all boundary rows, otherwise the row's bucket."""
    return f"if({boundary_condition}, NULL, _stretch) AS _lane"
