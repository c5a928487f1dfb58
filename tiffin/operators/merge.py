"""Merge operators: pure functions that combine existing rows with a batch and return the rows to write.

``target_df`` is ``None`` on the initial load. Every merge is idempotent, so a job that stops before
its cursor is saved can safely reapply the same batch.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sha2

from tiffin.operators.grouping import (
    get_earliest_records,
    get_latest_records,
    struct_sql,
    summarize,
    union_all,
)
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import over, time_bucket_sql

TEXT_DIGEST = "text_digest"

# Rows with the same key and timestamp are aggregated in groups of this many consecutive load ids.
LOADS_PER_GROUP = 4096

_LAST_WRITTEN = "coalesce(_overwrite, _opening)"


def find_new_records(
    target_df: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in the target, for insert-only loads. Key matching is null-safe."""
    if target_df is None:
        return batch
    existing_keys_df = target_df.selectExpr(f"{struct_sql(keys)} AS _known")
    return batch.join(
        existing_keys_df, expr(f"{struct_sql(keys)} = _known"), "left_anti"
    )


def replace_text_with_digest(df: DataFrame, text: str | None) -> DataFrame:
    """Replace a large text column with its hash, ``text_digest``, so rows are cheap to sort and compare."""
    return (
        df.withColumn(text, _digest(text)).withColumnRenamed(text, TEXT_DIGEST)
        if text
        else df
    )


def restore_text(
    df: DataFrame, text: str | None, source_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Reverse ``replace_text_with_digest`` by looking up the original text in ``source_dfs``.

    The text is shuffled only once, after map-side deduplication.
    """
    if not text:
        return df
    lookup_df = union_all(
        source_df.select(_digest(text).alias(TEXT_DIGEST), text)
        for source_df in source_dfs
    )
    columns = [text if column == TEXT_DIGEST else column for column in df.columns]
    return df.join(lookup_df.dropDuplicates([TEXT_DIGEST]), TEXT_DIGEST, "left").select(
        *columns
    )


def merge_latest(
    target_df: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return the latest record per key by ``order`` across the target and batch, regardless of arrival order."""
    return get_latest_records(
        batch if target_df is None else target_df.unionByName(batch), keys, order
    )


def upsert(
    target_df: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key, overwriting matched rows unconditionally. The batch must have one row per key.

    ``merge_action`` is ``inserted``, ``overwritten`` or ``kept``.
    """
    return _align_by_key(target_df, batch, keys).selectExpr(
        *keys,
        *_struct_field_exprs("coalesce(offered, held)", _columns_except(batch, keys)),
        """CASE WHEN held IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'kept'
           ELSE 'overwritten' END AS merge_action""",
    )


def upsert_changed(
    target_df: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    compare: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert by key, overwriting a row only with a newer one that differs in a ``compare`` column (SCD Type 1).

    The batch must have one row per key. ``merge_action`` is ``inserted``, ``kept``, ``stale``, ``updated``
    or ``unchanged``, and the ``previous`` struct holds the pre-merge values. An unchanged row still takes
    the newer ``order`` values, so a late-arriving intermediate change is detected as stale.
    """

    def side_struct_sql(side: str, columns: Sequence[str]) -> str:
        return struct_sql(f"{side}.{column}" for column in columns)

    action_expr = f"""CASE WHEN held IS NULL THEN 'inserted' WHEN offered IS NULL THEN 'kept'
        WHEN {side_struct_sql("offered", order)} < {side_struct_sql("held", order)} THEN 'stale'
        WHEN {side_struct_sql("offered", compare)} != {side_struct_sql("held", compare)} THEN 'updated'
        ELSE 'unchanged' END"""
    return (
        _align_by_key(target_df, batch, keys)
        .selectExpr("*", f"{action_expr} AS merge_action")
        .selectExpr(
            *keys,
            *_struct_field_exprs(
                "if(merge_action IN ('kept', 'stale'), held, offered)", order
            ),
            *_struct_field_exprs(
                "if(merge_action IN ('inserted', 'updated'), offered, held)",
                _columns_except(batch, [*keys, *order]),
            ),
            "merge_action",
            "held AS previous",
        )
    )


def apply_changes(
    target_df: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compare: Sequence[str],
    update: Sequence[str],
    remember: Sequence[str] = (),
) -> DataFrame:
    """Apply a batch as if upserting it row by row in ``order`` (a timestamp, then an optional load id).

    The first row for a key is inserted. A later row overwrites the ``update`` columns if it differs from
    the stored row in a ``compare`` column. Rows no newer than the last one seen for their key are ignored.

    ``writes`` counts the insert and the overwrites. The ``last_seen`` struct holds the ``order``
    and ``remember`` columns of the key's latest row, whether or not it was written.
    """
    value_columns = _columns_except(batch, keys)
    df = batch.selectExpr(
        "*", "1L AS writes", f"{struct_sql([*order, *remember])} AS last_seen"
    )
    if target_df is not None:
        order_expr = struct_sql(f"last_seen.{column}" for column in order)
        df = lookup_join(
            df, target_df.selectExpr(*keys, f"{order_expr} AS _seen"), keys
        )
        df = union_all(
            [
                target_df,
                df.where(f"_seen IS NULL OR {order_expr} > _seen").drop("_seen"),
            ]
        )

    # An updatable column always holds the previous row's value. An immutable column keeps the key's first
    # value, so a row that differs from that value forces a write regardless of the previous row.
    immutable_columns = [column for column in compare if column not in update]
    if immutable_columns:
        earliest_df = get_earliest_records(
            df.selectExpr(
                *keys, "last_seen", f"{struct_sql(immutable_columns)} AS _first"
            ),
            keys,
            ["last_seen"],
        )
        df = lookup_join(df, earliest_df.drop("last_seen"), keys)
    spans_df = df.selectExpr(
        *keys,
        "last_seen",
        f"{struct_sql(value_columns)} AS _opening",
        f"{_structs_differ_sql('_opening', '_first', immutable_columns)} AS _forced",
        "if(false, _opening, NULL) AS _overwrite",
        "writes - 1 AS _overwrites",
    )

    # Aggregate in stages to handle skew: loads with the same timestamp, then each time bucket, then across buckets.
    # No single task receives all rows of a hot key, even if they share one timestamp.
    change_condition = _structs_differ_sql(
        "_opening", "_before", [column for column in compare if column in update]
    )
    timestamp_expr = f"last_seen.{order[0]}"
    tie_bucket_exprs = [
        f"struct({timestamp_expr}, last_seen.{column} div {LOADS_PER_GROUP})"
        for column in order[1:2]
    ]
    for bucket_expr in (*tie_bucket_exprs, time_bucket_sql(df, timestamp_expr)):
        spans_df = _merge_spans(
            spans_df.withColumn("_stretch", expr(bucket_expr)),
            [*keys, "_stretch"],
            change_condition,
        )
    merged_df = _merge_spans(spans_df, keys, change_condition)
    value_exprs = (
        f"{_LAST_WRITTEN if column in update else '_opening'}.{column} AS {column}"
        for column in value_columns
    )
    return merged_df.selectExpr(
        *keys, *value_exprs, "_overwrites + 1 AS writes", "last_seen"
    )


def _merge_spans(
    spans_df: DataFrame, group_keys: Sequence[str], change_condition: str
) -> DataFrame:
    """Merge each group's consecutive spans of rows into a single span.

    A span records its first row (``_opening``), the number of later overwrites (``_overwrites``)
    and the latest overwriting row (``_overwrite``).
    """
    lagged_df = spans_df.selectExpr(
        "*", f"lag({_LAST_WRITTEN}) {over(group_keys, ['last_seen'])} AS _before"
    )
    return summarize(
        lagged_df.selectExpr(
            "*",
            f"_before IS NOT NULL AND (_forced OR {change_condition}) AS _opens_with_write",
        ),
        group_keys,
        last_seen="max(last_seen)",
        _opening="min_by(_opening, last_seen)",
        _forced="min_by(_forced, last_seen)",
        _overwrite=f"max_by({_LAST_WRITTEN}, last_seen) FILTER (WHERE _opens_with_write OR _overwrite IS NOT NULL)",
        _overwrites="sum(_overwrites + int(_opens_with_write))",
    )


def _structs_differ_sql(left: str, right: str, columns: Sequence[str]) -> str:
    """Build a null-safe SQL predicate that is true when two structs differ in any of ``columns``."""
    return "({})".format(
        " OR ".join(f"NOT {left}.{column} <=> {right}.{column}" for column in columns)
        or "false"
    )


def _digest(text: str) -> Column:
    return sha2(text, 256)


def _align_by_key(
    target_df: DataFrame | None, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys`` into the structs ``held`` (target) and ``offered`` (batch), null if unmatched."""
    values_expr = struct_sql(_columns_except(batch, keys))
    source_df = batch.selectExpr(*keys, f"{values_expr} AS offered")
    if target_df is None:
        return source_df.selectExpr("*", "if(false, offered, NULL) AS held")
    return target_df.selectExpr(*keys, f"{values_expr} AS held").join(
        source_df, list(keys), "full"
    )


def _columns_except(df: DataFrame, excluded: Sequence[str]) -> list[str]:
    return [column for column in df.columns if column not in excluded]


def _struct_field_exprs(struct_expr: str, columns: Sequence[str]) -> list[str]:
    return [f"{struct_expr}.{column} AS {column}" for column in columns]
