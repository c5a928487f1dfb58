"""Cursor-based incremental reads of landed rows, landed files and upstream table changes."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tiffin.functions.times import timestamp_literal
from tiffin.operators.grouping import summarize
from tiffin.operators.merge import find_new_records
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.landed_files import LandedFiles, list_files
from tiffin.storage.table import Snapshot


def read_since_cursor(
    df: DataFrame, cursor: Mapping[str, str]
) -> tuple[DataFrame, dict[str, object]]:
    """Return the rows that landed after ``cursor`` and the next cursor, which is empty if there are no new rows.

    The cursor tracks ingestion time, not event time, so late-arriving changes are still read. Spark cannot
    push TIMESTAMP_NTZ filters down to Parquet, so the two cursor columns are scanned first. Filtering on the
    minimum new ``load_id`` then lets the document scan skip old files using their statistics.
    """
    if "last_load_id" not in cursor:
        return df, compute_next_cursor(df, cursor)
    last_loaded_at = timestamp_literal(datetime.fromisoformat(cursor["last_loaded_at"]))
    new_df = df.where(
        f"load_id > {int(cursor['last_load_id'])} OR loaded_at > {last_loaded_at}"
    )
    min_load_id, *max_values = new_df.selectExpr(
        "min(load_id)", "max(load_id)", "max(loaded_at)"
    ).first()
    return new_df.where(
        "false" if min_load_id is None else f"load_id >= {min_load_id}"
    ), _advance_cursor(cursor, *max_values)


def compute_next_cursor(df: DataFrame, cursor: Mapping[str, str]) -> dict[str, object]:
    """Return the cursor after reading ``df``, or an empty dict if it has no rows."""
    return _advance_cursor(
        cursor, *df.selectExpr("max(load_id)", "max(loaded_at)").first()
    )


def _advance_cursor(
    cursor: Mapping[str, str], load_id: int | None, loaded_at: datetime | None
) -> dict[str, object]:
    if load_id is None:
        return {}
    if "last_load_id" in cursor:
        load_id = max(load_id, int(cursor["last_load_id"]))
        loaded_at = max(loaded_at, datetime.fromisoformat(cursor["last_loaded_at"]))
    return {"last_load_id": load_id, "last_loaded_at": loaded_at}


class PendingBatch(NamedTuple):
    """Unprocessed rows and a callback that commits the job's progress once they are stored."""

    rows: DataFrame
    mark_as_read: Callable[[], None]


def get_pending_batch(
    warehouse: Warehouse,
    workflow: str,
    source: DataFrame | str,
    read_files: Callable[[LandedFiles], DataFrame],
    full_refresh: bool = False,
) -> PendingBatch | None:
    """Return a workflow's next batch from a landing table or directory, or ``None`` if there is nothing to do.

    Modification time alone does not show whether a file was read, so its path, size and time are logged.
    """
    cursor = warehouse.cursors.read(workflow)
    if isinstance(source, DataFrame):
        df, next_cursor = (
            (source, compute_next_cursor(source, cursor))
            if full_refresh
            else read_since_cursor(source, cursor)
        )
        return (
            PendingBatch(df, partial(warehouse.cursors.store, workflow, next_cursor))
            if next_cursor or not cursor
            else None
        )

    file_log = warehouse.table(f"{workflow}_files")
    all_files = list_files(warehouse.spark, source)
    new_files = find_new_records(
        file_log.read() if file_log.snapshot().version else None,
        all_files,
        all_files.columns,
    )
    # Safe to collect: Spark's own file listing already holds every path on the driver.
    paths = [
        row.path for row in (all_files if full_refresh else new_files).toLocalIterator()
    ]
    if not paths:
        return None
    df = read_files(
        LandedFiles(warehouse.spark, source, paths, int(cursor.get("last_load_id", 0)))
    )

    def mark_as_read() -> None:
        warehouse.cursors.store(workflow, compute_next_cursor(df, cursor))
        file_log.append(new_files)

    return PendingBatch(df, mark_as_read)


class InputSnapshots:
    """Pinned snapshots of a job's input tables. The job's cursor holds the last processed versions."""

    def __init__(
        self, warehouse: Warehouse, workflow: str, snapshots: Mapping[str, Snapshot]
    ):
        cursor = warehouse.cursors.read(workflow)
        self.policy = warehouse.policy
        self._snapshots = snapshots
        self._seen = {name: int(cursor.get(name, 0)) for name in snapshots}

    def __getitem__(self, name: str) -> Snapshot:
        return self._snapshots[name]

    @property
    def is_first_run(self) -> bool:
        return not any(self._seen.values())

    def changed(self, *names: str) -> bool:
        """Return whether any of the named tables (all inputs by default) has an unprocessed version."""
        return any(
            self[name].version > self._seen[name] for name in names or self._snapshots
        )

    def added(self, name: str) -> DataFrame:
        """Return the rows written to a table since the cursor."""
        return self[name].added_since(self._seen[name])

    def changes(self, name: str) -> DataFrame:
        """Return the rows written to or deleted from a table since the cursor."""
        return self[name].changes_since(self._seen[name])

    def vanished(self, name: str, key: str) -> DataFrame:
        """Return the keys that were deleted, rather than updated, by a write since the cursor."""
        return (
            summarize(self.changes(name), [key, "batch"], net="sum(change)")
            .where("net < 0")
            .selectExpr(key)
        )

    def versions(self) -> dict[str, int]:
        """Return the input versions to store as the cursor once the job's output is published."""
        return {name: snapshot.version for name, snapshot in self._snapshots.items()}
