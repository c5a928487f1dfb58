"""Backfill a large backlog of documents in runs that each cover a bounded time window."""

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from tiffin.functions.times import timestamp_literal
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import summarize
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.documents import keep_current
from tiffin.sources.workflow_state import START_TIME
from tiffin.storage.scratch import cached, materialize
from tiffin.storage.table import Snapshot


class BackfillRun(NamedTuple):
    """The cursor range, row count and resulting table snapshot of one backfill run."""

    number: int
    cursor_before: datetime
    cursor_after: datetime
    rows_read: int
    staged: Snapshot


def backfill(
    warehouse: Warehouse,
    table_name: str,
    envelopes_df: DataFrame,
    window_size: timedelta = timedelta(days=30),
) -> Iterator[BackfillRun]:
    """Merge well-formed envelopes into ``table_name`` one run at a time, until none remain after the cursor.

    Each run reads from the cursor (inclusive) to ``window_size`` past the first document after it, so gaps
    in the data add no runs. A run is yielded once its rows and cursor are saved, so a backfill stopped
    between runs resumes from that point on the next call.
    """
    saved_state = warehouse.cursors.read(table_name)
    run_number = int(saved_state.get("runs", 0))
    cursor = (
        datetime.fromisoformat(saved_state["last_update_ts"])
        if saved_state
        else START_TIME
    )
    backlog_df = parse_json_fields(envelopes_df, "object_value").where(
        f"NOT broken AND update_ts > {timestamp_literal(START_TIME)} AND update_ts >= {timestamp_literal(cursor)}"
    )
    timeline_df = materialize(
        summarize(backlog_df, ["update_ts"], arrivals="count(DISTINCT load_id)"),
        "timeline",
    )
    (next_ts,) = (
        timeline_df.where(f"update_ts > {timestamp_literal(cursor)}")
        .selectExpr("min(update_ts)")
        .first()
    )
    while next_ts is not None:
        window_end = f"{timestamp_literal(next_ts)} + INTERVAL {window_size.total_seconds()} SECONDS"
        run_filter = (
            f"update_ts >= {timestamp_literal(cursor)} AND update_ts < {window_end}"
        )
        run_stats_df = timeline_df.selectExpr(
            f"sum(arrivals) FILTER (WHERE {run_filter})",
            f"max(update_ts) FILTER (WHERE {run_filter})",
            f"min(update_ts) FILTER (WHERE update_ts >= {window_end})",
        )
        with cached(
            backlog_df.where(run_filter).selectExpr(
                "object_id", "load_id", "update_ts", "object_value"
            )
        ) as batch:
            merge = partial(
                warehouse.table(table_name).merge,
                batch,
                ["object_id"],
                keep_current,
                text="object_value",
            )
            results = run_concurrently(
                warehouse.spark, {"merge": merge, "extent": run_stats_df.first}
            )
        rows_read, new_cursor, next_ts = results["extent"]
        run_number += 1
        warehouse.cursors.store(
            table_name, {"last_update_ts": new_cursor, "runs": run_number}
        )
        yield BackfillRun(run_number, cursor, new_cursor, rows_read, results["merge"])
        cursor = new_cursor
