"""Dimension joins, and filters that restrict large tables to the keys affected by a batch."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tiffin.functions.times import epoch_seconds, timestamp_literal
from tiffin.operators.grouping import summarize
from tiffin.storage.scratch import cached

VERSIONS_PER_SLICE = 16
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of narrow rows to pass through a single task before a broadcast.
SMALL_TABLE_MAX_ROWS = 500_000

# Loose scopes with more keys than this are packed: each key is stored as a short hash prefix in a hash bucket.
PACK_FROM_KEYS = 20_000
KEYS_PER_BUCKET, MARK_BITS = 64, 16
# Number of packed keys that use as much broadcast memory as one unpacked hash.
_PACKING_GAIN = 16

# Collects the distinct ``period`` values, including null. Periods are months, so cardinality is low.
_COLLECT_PERIODS_SQL = "collect_set(array(period))"


def lookup_join(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join to a dimension.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A side that was just grouped by the join key would skip that shuffle, so the key's hash is added
    to the join keys to force one. Spark still broadcasts the dimension if it turns out to be small.
    """
    hash_expr = f"hash({', '.join(keys)}) AS _key_hash"
    joined = rows.selectExpr("*", hash_expr).join(
        dimension.selectExpr("*", hash_expr), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def with_row_count_stats(rows: DataFrame) -> DataFrame:
    """Expose a small DataFrame's row count to the optimizer, at the cost of one extra evaluation.

    Spark cannot predict a filter's selectivity, and shuffles the other side of a join before the size is
    known. A limit equal to the row count drops no rows, but lets Spark plan a broadcast join up front.
    """
    row_count = rows.count()
    return rows.limit(row_count) if row_count <= SMALL_TABLE_MAX_ROWS else rows


def point_in_time_join(
    rows: DataFrame, versions: DataFrame, key: str, event_time: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key with ``active_from <= event_time < active_to``.

    Joining on the key alone would compare each row with every version of its key. Long histories are
    therefore split into time slices of a few versions, and the slice is added to the join key. A short
    history is a single slice with no entry in the slice lookup table, so that table is usually small
    and ``rows`` is shuffled only once.
    """
    slice_lookup = summarize(
        versions,
        [f"xxhash64({key}) AS _grid"],
        _slices=f"count(*) div {VERSIONS_PER_SLICE}",
        _first_change=epoch_seconds("min(active_to)"),
        _last_change=epoch_seconds("max(active_from)"),
    )
    slice_lookup = with_row_count_stats(
        slice_lookup.where("_slices > 1 AND _last_change > _first_change")
    )

    def slice_sql(time: str) -> str:
        return f"coalesce(width_bucket({epoch_seconds(time)}, _first_change, _last_change, _slices), 0)"

    def with_slice_bounds(df: DataFrame) -> DataFrame:
        return lookup_join(
            df.selectExpr("*", f"xxhash64({key}) AS _grid"), slice_lookup, ["_grid"]
        )

    sliced_rows = with_slice_bounds(rows).selectExpr(
        *rows.columns, f"{slice_sql(event_time)} AS _slice"
    )
    sliced_versions = with_slice_bounds(versions).selectExpr(
        f"{key} AS _version_key",
        *(column for column in versions.columns if column != key),
        f"explode(sequence({slice_sql('active_from')}, {slice_sql('active_to')})) AS _version_slice",
    )
    join_condition = f"""{key} = _version_key AND _slice = _version_slice
        AND {event_time} >= active_from AND {event_time} < active_to"""
    joined = sliced_rows.join(sliced_versions, expr(join_condition), how)
    return joined.drop("_slice", "_version_key", "_version_slice")


@dataclass(frozen=True)
class KeyScope:
    """A set of keys, stored as 64-bit hashes, used to filter large tables.

    Hash collisions cause false positives, but the same ones in every table, so recomputing and
    overwriting a scope is still exact. ``bounds`` holds the minimum and maximum of the first key
    column. When keys increase over time, as IDs do, these bounds let scans skip old files.
    ``periods`` is a predicate on the partition column of the tables being filtered.

    If ``buckets`` is nonzero, the hashes are packed into that many rows, at about two bytes per key.
    The false positive rate is then up to one in a thousand.
    """

    hashes: DataFrame
    size: int
    bounds: tuple[Column, Column]
    periods: str = "true"
    buckets: int = 0

    def in_periods_of(self, rows: DataFrame) -> Self:
        return replace(self, periods=build_partition_filter(rows))

    def in_any_period(self) -> Self:
        return replace(self, periods="true")

    def select(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key is in scope.

        No shuffle is needed if the scope is packed or has at most ``MAX_BROADCAST_KEYS`` keys.
        """
        leading_key = expr(keys[0])
        hash_expr = f"xxhash64({', '.join(keys)})"
        rows = rows.where(leading_key.between(*self.bounds) | leading_key.isNull())
        if self.buckets:
            condition = f"pmod({hash_expr}, {self.buckets}) = _bucket AND array_contains(_marks, {_hash_prefix_sql(hash_expr)})"
            return rows.join(broadcast(self.hashes), expr(condition), "left_semi")
        hashes = (
            broadcast(self.hashes) if self.size <= MAX_BROADCAST_KEYS else self.hashes
        )
        return rows.join(hashes, expr(f"{hash_expr} = _scope_hash"), "left_semi")


@contextmanager
def key_scope(keys: DataFrame, loose: bool = False) -> Iterator[KeyScope]:
    """Build a ``KeyScope`` from ``keys`` and cache it for the duration of a ``with`` block.

    A ``period`` column is not part of the key; it selects the partitions to scan. Set ``loose`` only
    if extra keys in scope do not affect the result; it allows a large scope to be packed.
    """
    key_columns = ", ".join(
        f"`{column}`" for column in keys.columns if column != "period"
    )
    period_columns = ["period"] if "period" in keys.columns else []
    hashed = keys.selectExpr(
        f"xxhash64({key_columns}) AS _scope_hash",
        f"`{keys.columns[0]}` AS _leading",
        *period_columns,
    )
    with ExitStack() as stack:
        cached_hashes = stack.enter_context(cached(hashed))
        aggregates = [
            "count(*)",
            "min(_leading)",
            "max(_leading)",
            *(_COLLECT_PERIODS_SQL for _ in period_columns),
        ]
        size, min_key, max_key, *periods = cached_hashes.selectExpr(*aggregates).first()
        bounds = _to_literal(min_key), _to_literal(max_key)
        scope = KeyScope(
            cached_hashes.select("_scope_hash"),
            size,
            bounds,
            *map(_period_filter_sql, periods),
        )
        if loose and PACK_FROM_KEYS < size <= MAX_BROADCAST_KEYS * _PACKING_GAIN:
            num_buckets = size // KEYS_PER_BUCKET + 1
            bucket = f"pmod(_scope_hash, {num_buckets}) AS _bucket"
            prefixes = f"collect_set({_hash_prefix_sql('_scope_hash')})"
            packed = stack.enter_context(
                cached(summarize(cached_hashes, [bucket], _marks=prefixes))
            )
            scope = replace(scope, hashes=packed, buckets=num_buckets)
        yield scope


def build_partition_filter(rows: DataFrame) -> str:
    """Build a predicate matching the ``period`` values in ``rows``, using literals to enable partition pruning."""
    return _period_filter_sql(rows.selectExpr(_COLLECT_PERIODS_SQL).first()[0])


def _hash_prefix_sql(hash_expr: str) -> str:
    return f"smallint(shiftright({hash_expr}, {64 - MARK_BITS}))"


def _period_filter_sql(periods: list[list[date | None]]) -> str:
    literals = ", ".join(sorted(f"DATE '{period}'" for (period,) in periods if period))
    return (f"period IN ({literals})" if literals else "false") + (
        " OR period IS NULL" if [None] in periods else ""
    )


def _to_literal(value: object) -> Column:
    return expr(timestamp_literal(value)) if isinstance(value, datetime) else lit(value)
