"""A versioned Parquet table stored as a change log.

Each write adds one batch directory containing only the inserted and deleted rows::

    dm_orders/batch=<id>/outcome=loaded/period=2023-02-01/*.parquet
                         outcome=pending/...        rows with unresolved references
                         outcome=quarantined/...    rows that fail validation
                         outcome=removed/...        tombstones for rows from earlier batches
    dm_orders/_versions/0000000002.json             manifest of the batches in version 2

A batch is committed only once a manifest lists it. Readers therefore never see a partial write, an
interrupted job leaves the table unchanged, write volume is proportional to the changes, and downstream
layers can read those changes incrementally. Published files are never overwritten or deleted.
A table supports one writer at a time.
"""

from __future__ import annotations

import dataclasses
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.errors import DataQualityError
from tiffin.operators.constraints import (
    LOADED,
    OUTCOME_SQL,
    PENDING,
    QUARANTINED,
    filter_valid,
    union_rejected,
)
from tiffin.operators.grouping import struct_sql
from tiffin.operators.joins import KeyScope, key_scope
from tiffin.operators.merge import (
    find_new_records,
    restore_text,
    replace_text_with_digest,
)
from tiffin.storage.files import Folder, Journal
from tiffin.storage.scratch import cached

log = logging.getLogger(__name__)

# A write triggers compaction when the table reaches this many batches.
FOLD_AT_BATCHES = 32
# Rows consist mostly of string keys, which compress poorly with Spark's default codec.
COMPRESSION = "zstd"

REMOVED = "removed"
_ACTIVE_OUTCOMES = (LOADED, PENDING, QUARANTINED)
# A stored row is identified by the version that wrote it and an ID unique within that write.
_ROW_ID_COLUMNS = ["_version", "_row"]
_PARTITION_COLUMNS = ("batch", "outcome", "period")

# Batch name -> outcome -> size in bytes.
type Batches = Mapping[str, Mapping[str, int]]
type Verifier = Callable[[DataFrame], None]


@dataclasses.dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table at one version. Version 0 has no rows and no schema."""

    table: Table
    version: int
    schema: StructType | None
    batches: Batches
    filters: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    @property
    def size(self) -> int:
        """Total size of the snapshot's batches in bytes, ignoring filters."""
        return sum(
            sum(outcome_sizes.values()) for outcome_sizes in self.batches.values()
        )

    def rows(self) -> DataFrame:
        """Return the loaded rows, which passed all validation rules."""
        return self._present([LOADED]).drop("rule", *_ROW_ID_COLUMNS)

    def pending(self) -> DataFrame:
        """Return the rows with unresolved references."""
        return self._present([PENDING]).drop(*_ROW_ID_COLUMNS)

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined rows with the ``rule`` each one failed."""
        return self._present([QUARANTINED]).drop(*_ROW_ID_COLUMNS).distinct()

    def all_rows(self) -> DataFrame:
        """Return all loaded, pending and quarantined rows."""
        return self._present(_ACTIVE_OUTCOMES).drop(*_ROW_ID_COLUMNS)

    def where(self, condition: str) -> Snapshot:
        """Filter the snapshot by a SQL condition on its columns or on ``period``."""
        return dataclasses.replace(
            self, filters=(*self.filters, lambda df: df.where(condition))
        )

    def within(self, scope: KeyScope, *keys: str) -> Snapshot:
        """Filter the snapshot to the keys and periods in ``scope``."""
        filters = self.where(scope.periods).filters
        return dataclasses.replace(
            self, filters=(*filters, lambda df: scope.select(df, *keys))
        )

    def locate(self, scope: KeyScope, *keys: str) -> KeyScope:
        """Restrict ``scope`` to the period partitions containing any of its keys. Reads only the key columns."""
        return scope.in_periods_of(
            self.within(scope, *keys)._scan(self.batches, [LOADED])
        )

    def written_after(self, version: int) -> Snapshot:
        """Restrict the snapshot to batches written after ``version``."""
        newer_batches = {
            name: sizes
            for name, sizes in self.batches.items()
            if _parse_batch_version(name) > version
        }
        return dataclasses.replace(self, batches=newer_batches)

    def written_up_to(self, version: int) -> Snapshot:
        """Filter the snapshot to rows written at or before ``version``, the complement of ``written_after``."""
        return self.where(f"_version <= {version}")

    def added_since(
        self, version: int, outcomes: Sequence[str] = (LOADED,)
    ) -> DataFrame:
        """Return the rows inserted after ``version``, including any that were later deleted."""
        return self._scan(self._batches_since(version), outcomes).drop(
            "rule", *_ROW_ID_COLUMNS, *_PARTITION_COLUMNS
        )

    def changes_since(self, version: int) -> DataFrame:
        """Return loaded rows inserted (``change`` 1) or deleted (-1) after ``version``, with their ``batch``."""
        df = self._scan(self._batches_since(version), [LOADED, REMOVED]).where(
            "rule IS NULL"
        )
        changes = df.selectExpr("*", f"if(outcome = '{REMOVED}', -1, 1) AS change")
        return changes.drop("rule", *_ROW_ID_COLUMNS, "outcome", "period")

    def _batches_since(self, version: int) -> Batches:
        entries = map(self.table.journal.read, range(version + 1, self.version + 1))
        return {
            name: outcome_sizes
            for entry in entries
            for name, outcome_sizes in entry["changes"].items()
        }

    def _present(self, outcomes: Sequence[str]) -> DataFrame:
        df = self._scan(self.batches, outcomes).drop(*_PARTITION_COLUMNS)
        if any(REMOVED in outcome_sizes for outcome_sizes in self.batches.values()):
            df = df.join(
                self._scan(self.batches, [REMOVED]).selectExpr(*_ROW_ID_COLUMNS),
                _ROW_ID_COLUMNS,
                "left_anti",
            )
        return df

    def _scan(self, batches: Batches, outcomes: Sequence[str]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"{self.table.path} has not been written yet")
        paths = [
            f"{self.table.path}/batch={name}/outcome={outcome}"
            for name, outcome_sizes in batches.items()
            for outcome in outcome_sizes
            if outcome in outcomes
        ]
        read_schema = (
            StructType(list(self.schema)).add("_version", "long").add("_row", "long")
        )
        read_schema.add("batch", "string").add("outcome", "string").add(
            "period", "date"
        )
        if not paths:
            return self.table.spark.createDataFrame([], read_schema).limit(0)
        df = (
            self.table.spark.read.schema(read_schema)
            .option("basePath", self.table.path)
            .parquet(*paths)
        )
        for apply_filter in self.filters:
            df = apply_filter(df)
        return df


class Table:
    """A versioned table in its own directory, optionally partitioned by the date expression ``period``.

    An optional ``rule`` column classifies rows as loaded, pending or quarantined. All three outcomes are
    written in one pass and committed together. With ``regroup``, rows are rebalanced by period before
    writing to reduce the file count. Otherwise, each task writes one file per period in its data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str | None = None,
        regroup: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.period = period
        self.regroup = regroup
        self.journal = Journal(spark, f"{path}/_versions")
        self._own_batches: list[str] = []

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self.journal.last_number() if version is None else version
        entry = self.journal.read(version)
        schema = StructType.fromJson(entry["schema"]) if entry else None
        return Snapshot(self, version, schema, entry.get("batches", {}))

    def read(self) -> DataFrame:
        """Return the loaded rows of the latest version."""
        return self.snapshot().rows()

    def append(self, df: DataFrame, verify: Verifier | None = None) -> Snapshot:
        """Append rows. Empty input leaves an existing table's version unchanged. See ``replace`` for ``verify``."""
        df = _ensure_rule_column(df)
        snapshot = self.snapshot()
        if snapshot.schema is not None:
            _require_same_columns(snapshot, df.schema)
        return self._commit(snapshot, df.schema, _with_null_row_ids(df), verify)

    def insert_unseen(self, df: DataFrame, keys: Sequence[str]) -> Snapshot:
        """Insert rows whose key does not yet exist in their period under any outcome. Existing rows are unchanged."""
        snapshot = self.snapshot()
        if snapshot.schema is None:
            return self.append(df)
        period_exprs = [f"{self.period} AS period"] if self.period else []
        with (
            cached(df),
            key_scope(df.selectExpr(keys[0], *period_exprs), loose=True) as scope,
        ):
            return (
                self.append(
                    find_new_records(
                        snapshot.within(scope, keys[0]).all_rows(), df, keys
                    )
                )
                if scope.size
                else snapshot
            )

    def replace(
        self,
        target: Snapshot,
        df: DataFrame,
        verify: Verifier | None = None,
        derived_columns: Mapping[str, str] | None = None,
    ) -> Snapshot:
        """Replace the rows in ``target``, a full or filtered snapshot of this table, with ``df``.

        Only the diff is written; if it is empty, the version is unchanged. ``verify`` receives the target's
        loaded rows as they would be after the write; if it raises, nothing is committed. ``derived_columns``
        maps column names to SQL expressions, which are evaluated after the diff to keep them out of the shuffle.
        """
        df, derived_columns = _ensure_rule_column(df), derived_columns or {}
        if target.schema is None:
            return self._commit(target, df.schema, _with_null_row_ids(df), verify)
        _require_same_columns(target, df.schema)
        changes = _diff_rows(
            target._present(_ACTIVE_OUTCOMES).drop(*derived_columns), df
        )
        column_exprs = (
            f"{derived_columns.get(name, name)} AS {name}"
            for name in target.schema.names
        )
        return self._commit(
            target,
            target.schema,
            changes.selectExpr(*column_exprs, *_ROW_ID_COLUMNS),
            verify,
        )

    def merge(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        text: str | None = None,
    ) -> Snapshot:
        """Upsert a batch, replacing the existing rows for its keys with ``combine(existing, batch)``.

        Existing rows are read once. Invalid batch rows bypass ``combine`` and are added to the rejected
        rows without duplicates. If ``text`` names a large column, ``combine`` and the diff use only its
        ``text_digest``.
        """
        batch = _ensure_rule_column(batch)
        snapshot = self.snapshot()
        incoming_df = replace_text_with_digest(batch, text)
        if snapshot.schema is None:
            merged_df = union_rejected(
                combine(None, filter_valid(incoming_df)), incoming_df
            )
            return self.replace(snapshot, restore_text(merged_df, text, [batch]))
        with key_scope(batch.select(*keys)) as scope:
            if not scope.size:
                return snapshot
            with cached(
                snapshot.within(scope, *keys)._present(_ACTIVE_OUTCOMES)
            ) as matched_df:
                existing_df = replace_text_with_digest(matched_df, text)
                candidates_df = incoming_df.unionByName(
                    existing_df.select(*incoming_df.columns)
                )
                merged_df = union_rejected(
                    combine(
                        filter_valid(existing_df).drop(*_ROW_ID_COLUMNS),
                        filter_valid(incoming_df),
                    ),
                    candidates_df,
                )
                changes = restore_text(
                    _diff_rows(existing_df, merged_df), text, [batch, matched_df]
                )
                _require_same_columns(snapshot, changes.drop(*_ROW_ID_COLUMNS).schema)
                return self._commit(snapshot, snapshot.schema, changes)

    def compact(self) -> Snapshot:
        """Compact recent batches into one so that reads scan fewer small batches.

        Old batches are skipped as long as each is larger than all later batches combined. An old row is
        therefore rewritten only when its batch doubles, keeping the cost proportional to the data written.
        """
        snapshot = self.snapshot()
        if len(snapshot.batches) < 2:
            return snapshot
        names = list(snapshot.batches)
        sizes = [
            sum(outcome_sizes.values()) for outcome_sizes in snapshot.batches.values()
        ]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(sizes),
        )
        start = min(start, max(len(sizes) - 2, 1))
        cutoff_version = _parse_batch_version(names[start]) - 1
        recent = snapshot.written_after(cutoff_version)
        tombstones = (
            recent._scan(recent.batches, [REMOVED])
            .where(f"_version <= {cutoff_version}")
            .drop(*_PARTITION_COLUMNS)
        )
        compacted_batch = self._write(
            _with_null_row_ids(recent.all_rows()).unionByName(tombstones),
            snapshot.version + 1,
        )
        retained_batches = {name: snapshot.batches[name] for name in names[:start]}
        return self._publish(
            snapshot.version + 1,
            snapshot.schema,
            retained_batches | compacted_batch,
            changes={},
        )

    def discard_own_batches(self) -> None:
        """Delete the batches written by this instance. Only safe if the run's versions will never be published."""
        while self._own_batches:
            self._discard_last_batch()

    def _discard_last_batch(self) -> None:
        Folder(self.spark, self.path).delete(f"batch={self._own_batches.pop()}")

    def _commit(
        self,
        base: Snapshot,
        schema: StructType,
        changes: DataFrame,
        verify: Verifier | None = None,
    ) -> Snapshot:
        batch = self._write(changes, base.version + 1)
        if base.schema is not None and not batch:
            return dataclasses.replace(base, filters=())
        batches = {**base.batches, **batch}
        try:
            if verify and batch:
                verify(dataclasses.replace(base, schema=schema, batches=batches).rows())
        except DataQualityError:
            self._discard_last_batch()
            raise
        published = self._publish(base.version + 1, schema, batches, changes=batch)
        return self.compact() if len(batches) >= FOLD_AT_BATCHES else published

    def _write(self, changes: DataFrame, version: int) -> Batches:
        """Write an uncommitted batch, discarding it if empty. Rows that already have a row ID are tombstones."""
        batch_name = f"{version}-{uuid.uuid4().hex}"
        df = changes.selectExpr(
            "*", f"if(_row IS NULL, {OUTCOME_SQL}, '{REMOVED}') AS outcome"
        )
        partition_columns = ["outcome"]
        if self.period:
            partition_columns.append("period")
            df = df.selectExpr("*", f"{self.period} AS period")
            df = df.hint("rebalance", "period") if self.regroup else df
        self._own_batches.append(batch_name)
        df.selectExpr(
            "* EXCEPT (_version, _row)",
            f"coalesce(_version, {version}) AS _version",
            "coalesce(_row, monotonically_increasing_id()) AS _row",
        ).write.partitionBy(*partition_columns).parquet(
            f"{self.path}/batch={batch_name}", compression=COMPRESSION
        )
        batch_dir = Folder(self.spark, f"{self.path}/batch={batch_name}")
        outcomes = [
            outcome
            for outcome in (*_ACTIVE_OUTCOMES, REMOVED)
            if batch_dir.has(f"outcome={outcome}")
        ]
        if not outcomes:
            self._discard_last_batch()
            return {}
        return {
            batch_name: {
                outcome: batch_dir.size_of(f"outcome={outcome}") for outcome in outcomes
            }
        }

    def _publish(
        self, version: int, schema: StructType, batches: Batches, changes: Batches
    ) -> Snapshot:
        self.journal.write(
            version,
            {"schema": schema.jsonValue(), "batches": batches, "changes": changes},
        )
        log.info(
            "wrote version %d of %s; bytes by outcome: %s",
            version,
            self.path,
            list(changes.values()),
        )
        return Snapshot(self, version, schema, batches)


def _parse_batch_version(batch_name: str) -> int:
    return int(batch_name.partition("-")[0])


def _diff_rows(existing_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return inserts (rows only in ``desired_df``) and deletes (rows only in ``existing_df``, with their row IDs)."""
    content_expr = (
        f"{struct_sql(existing_df.drop(*_ROW_ID_COLUMNS).columns)} AS _content"
    )
    return (
        existing_df.selectExpr(content_expr, *_ROW_ID_COLUMNS)
        .join(
            desired_df.selectExpr(content_expr, "true AS _wanted"), "_content", "full"
        )
        .where("_wanted IS NULL OR _row IS NULL")
        .selectExpr("_content.*", *_ROW_ID_COLUMNS)
    )


def _ensure_rule_column(df: DataFrame) -> DataFrame:
    return (
        df
        if "rule" in df.columns
        else df.selectExpr("*", "cast(NULL AS string) AS rule")
    )


def _with_null_row_ids(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"cast(NULL AS bigint) AS {column}" for column in _ROW_ID_COLUMNS)
    )


def _require_same_columns(snapshot: Snapshot, schema: StructType) -> None:
    mismatched = {field.simpleString() for field in snapshot.schema} ^ {
        field.simpleString() for field in schema
    }
    if mismatched:
        raise ValueError(
            f"rows do not fit {snapshot.table.path}: columns {sorted(mismatched)} differ"
        )
