"""Ingestion: parse each new document once and append it to its feed's typed versions table.

These tables, ``stg/<feed>_versions``, are the model layer's only inputs. They retain superseded
versions, which history tables and insert-only dimensions need. Ingestion avoids shuffles: a row that
landed twice is stored twice and deduplicated on read. The raw JSON is kept only when a field could
not be parsed, so quarantined rows can be diagnosed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from tiffin.plans.progress import InputSnapshots, read_since_cursor
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.documents import (
    FIELDS,
    LANDED,
    PULLED,
    to_bonus_envelopes,
    parse_feed,
)
from tiffin.storage.table import Snapshot

FEEDS = tuple(FIELDS)
STAGING_TABLES = {
    "users": "ordersystem_users",
    "restaurants": "ordersystem_restaurants",
    "orders": "ordersystem_orders",
    "couriers": "deliverysystem_couriers",
    "deliveries": "deliverysystem_deliveries",
    "events": "bonussystem_events",
}

type LandedSource = Callable[[str], DataFrame]


def versions_table(feed: str) -> str:
    """Return the name of a feed's typed versions table."""
    return f"{feed}_versions"


def ingest_landed(warehouse: Warehouse, feed: str, envelopes_df: DataFrame) -> None:
    """Ingest the rows of a landed feed that come after its cursor."""
    workflow = f"landed_{feed}"
    cursor = warehouse.cursors.read(workflow)
    new_df, new_cursor = read_since_cursor(envelopes_df, cursor)
    if new_cursor or not cursor:
        _append_batch(warehouse, workflow, feed, new_df, LANDED, new_cursor)


def ingest_staged(warehouse: Warehouse, feed: str) -> None:
    """Ingest any documents staged since the last ingestion."""
    workflow = f"pulled_{feed}"
    table_name = STAGING_TABLES[feed]
    inputs = InputSnapshots(
        warehouse, workflow, {table_name: warehouse.table(table_name).snapshot()}
    )
    if not inputs.changed():
        return
    if feed == "events":
        # An event has the same id on both ingestion paths, so use LANDED to deduplicate it against a landed copy.
        _append_batch(
            warehouse,
            workflow,
            feed,
            to_bonus_envelopes(inputs.added(table_name)),
            LANDED,
            inputs.versions(),
        )
    else:
        _append_batch(
            warehouse,
            workflow,
            feed,
            inputs.added(table_name),
            PULLED,
            inputs.versions(),
        )


def ingest_micro_batch(
    warehouse: Warehouse, stream: str, batch_id: int, feed: str, envelopes_df: DataFrame
) -> None:
    """Ingest a streaming micro-batch of landed rows, skipping it if it was already ingested before a restart."""
    workflow = f"{stream}_{feed}"
    if batch_id > int(warehouse.cursors.read(workflow).get("last_batch", -1)):
        _append_batch(
            warehouse, workflow, feed, envelopes_df, LANDED, {"last_batch": batch_id}
        )


def ensure_versions_table(warehouse: Warehouse, feed: str) -> Snapshot:
    """Return a snapshot of a feed's versions table, creating it empty if missing so other feeds can be modelled."""
    table = warehouse.table(versions_table(feed))
    if (snapshot := table.snapshot()).version:
        return snapshot
    schema = (
        "object_id string, object_value string, update_ts timestamp_ntz, load_id bigint"
    )
    return table.append(
        parse_versions(
            warehouse.spark.createDataFrame([], schema).limit(0), feed, LANDED
        )
    )


def parse_versions(envelopes_df: DataFrame, feed: str, origin: int) -> DataFrame:
    """Parse a feed's envelopes into versions table rows. Malformed ones are flagged with the rule ``broken``."""
    parsed_df = parse_feed(envelopes_df, feed, *FIELDS[feed])
    null_checks = []
    for field in FIELDS[feed]:
        null_checks.append(f"{field} IS NULL")
        if isinstance(data_type := parsed_df.schema[field].dataType, ArrayType):
            element_null_check = " OR ".join(
                f"element.{subfield} IS NULL"
                for subfield in data_type.elementType.names
            )
            null_checks.append(f"exists({field}, element -> {element_null_check})")
    return parsed_df.selectExpr(
        "object_id",
        "update_ts",
        f"{origin} AS origin",
        "load_id",
        *FIELDS[feed],
        f"if({' OR '.join(null_checks)}, object_value, NULL) AS source_text",
        "if(broken, 'broken', NULL) AS rule",
    )


def _append_batch(
    warehouse: Warehouse,
    workflow: str,
    feed: str,
    envelopes_df: DataFrame,
    origin: int,
    new_cursor: Mapping[str, object],
) -> None:
    """Append a batch to its feed's table, then save ``new_cursor`` for the workflow.

    The cursor also records the table version. If the table has changed since, a run that stopped before
    saving its cursor may have already written this batch, so only missing rows are inserted.
    """
    table = warehouse.table(versions_table(feed))
    versions_df = warehouse.admit(
        parse_versions(envelopes_df, feed, origin), f"feed {feed}"
    )
    if table.snapshot().version == int(
        warehouse.cursors.read(workflow).get("confirmed_version", 0)
    ):
        snapshot = table.append(versions_df)
    else:
        snapshot = table.insert_unseen(versions_df, ["load_id", "origin", "object_id"])
    warehouse.cursors.store(
        workflow, {**new_cursor, "confirmed_version": snapshot.version}
    )
