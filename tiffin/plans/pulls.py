"""Incremental extraction from the live sources into staging, resuming from stored cursors.

Responses are materialized to shared storage before any processing, so each page is fetched once,
executor loss cannot change the batch, and a failed request does not advance the cursor.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import cut_to_second, epoch_seconds, timestamp_literal
from tiffin.operators.constraints import apply_rules
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import union_all
from tiffin.plans import staging
from tiffin.plans.intake import STAGING_TABLES
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.delivery_api import DeliveryApi
from tiffin.sources.document_store import DocumentStore
from tiffin.sources.exports import ORDER_FEEDS
from tiffin.sources.paged_service import (
    FetchByOffset,
    FetchByTime,
    read_by_offset,
    read_by_time,
)
from tiffin.sources.relational import BonusDatabase
from tiffin.sources.workflow_state import START_ID, START_OFFSET, START_TIME
from tiffin.storage.scratch import materialize

OUTBOX_EXTRACT = "outbox_extract"


@dataclass(frozen=True)
class LiveSources:
    """Clients for the three source systems.

    Attributes:
        bonus_system: Reads a feed's rows after a given id, e.g. ``BonusDatabase``.
        order_system: Reads a feed's export lines since a given timestamp, e.g. ``DocumentStore``.
        deliveries: Fetches a page of deliveries, e.g. ``DeliveryApi.deliveries``.
        couriers: Fetches a page of couriers, e.g. ``DeliveryApi.couriers``.
    """

    bonus_system: staging.BonusSource
    order_system: Callable[[str, datetime], DataFrame]
    deliveries: FetchByTime
    couriers: FetchByOffset


def connect(
    spark: SparkSession, settings: Mapping[str, Mapping], now: datetime
) -> LiveSources:
    """Create the source clients from ``settings``. No connection is opened yet.

    ``bonus_system`` and ``delivery_service`` hold the arguments of ``BonusDatabase`` and ``DeliveryApi``.
    ``order_system`` holds a connector's ``format`` and ``options``; ``collection`` is set to the feed name.
    """
    store_config = settings["order_system"]
    delivery_api = DeliveryApi(**settings["delivery_service"])

    def read_collection(feed: str) -> DataFrame:
        return (
            spark.read.format(store_config["format"])
            .options(**store_config.get("options", {}), collection=feed)
            .load()
        )

    database = BonusDatabase(spark, loaded_at=now, **settings["bonus_system"])
    return LiveSources(
        database,
        DocumentStore(read_collection, now),
        delivery_api.deliveries,
        delivery_api.couriers,
    )


def pull_all(
    warehouse: Warehouse,
    sources: LiveSources,
    now: datetime,
    full_refresh: bool = False,
) -> None:
    """Pull all eight feeds concurrently. Failures do not stop other sources and are raised at the end."""

    def pull_order_system() -> None:
        start_times = {
            feed: START_TIME if full_refresh else staging.time_cursor(warehouse, feed)
            for feed in ORDER_FEEDS
        }
        lines = union_all(
            sources.order_system(feed, start) for feed, start in start_times.items()
        )
        staging.stage_order_system(
            warehouse, materialize(lines, "exports"), full_refresh
        )

    run_concurrently(
        warehouse.spark,
        {
            "bonus system": lambda: staging.stage_bonus_system(
                warehouse, sources.bonus_system, full_refresh
            ),
            "order system": pull_order_system,
            "deliveries": lambda: pull_deliveries(
                warehouse, sources.deliveries, now, full_refresh
            ),
            "couriers": lambda: pull_couriers(
                warehouse, sources.couriers, now, full_refresh
            ),
        },
    )


def pull_deliveries(
    warehouse: Warehouse, fetch: FetchByTime, now: datetime, full_refresh: bool = False
) -> DataFrame:
    """Fetch, stage and return deliveries, starting at the timestamp cursor."""
    since = (
        START_TIME
        if full_refresh
        else staging.time_cursor(warehouse, "deliveries").replace(microsecond=0)
    )
    deliveries = materialize(read_by_time(warehouse.spark, fetch, since), "deliveries")
    _stage_pulled(warehouse, "deliveries", deliveries, now)
    (max_update_ts,) = deliveries.selectExpr(cut_to_second("max(update_ts)")).first()
    warehouse.cursors.store(
        STAGING_TABLES["deliveries"], {"last_delivery_ts": max_update_ts}
    )
    return deliveries


def pull_couriers(
    warehouse: Warehouse,
    fetch: FetchByOffset,
    now: datetime,
    full_refresh: bool = False,
) -> DataFrame:
    """Fetch and stage couriers, starting at the offset cursor, and return them with a ``next_offset`` column.

    An offset cursor misses updates to couriers already read; use ``full_refresh`` to reread the whole list.
    """
    offset = START_OFFSET if full_refresh else staging.offset_cursor(warehouse)
    couriers = materialize(read_by_offset(warehouse.spark, fetch, offset), "couriers")
    _stage_pulled(warehouse, "couriers", couriers, now)
    next_offset = offset + couriers.count()
    warehouse.cursors.store(
        STAGING_TABLES["couriers"],
        {"last_offset": next_offset if next_offset > offset else None},
    )
    return couriers.selectExpr("*", f"{next_offset}L AS next_offset")


def extract_outbox(
    warehouse: Warehouse, source: staging.BonusSource, start_after: int = START_ID
) -> DataFrame:
    """Copy new outbox events as is, including malformed ones, and return them with a ``next_cursor`` column.

    The first extract reads ids greater than ``start_after``; later ones resume from the stored cursor.
    """
    cursor = int(warehouse.cursors.read(OUTBOX_EXTRACT).get("last_id", start_after))
    is_new = f"id > {cursor}"
    events = (
        source("events", cursor)
        .where(is_new)
        .select("id", "event_ts", "event_type", "event_value")
        .distinct()
    )
    extracted_df = (
        warehouse.table(OUTBOX_EXTRACT)
        .insert_unseen(events, ["id"])
        .where(is_new)
        .rows()
    )
    (max_id,) = extracted_df.selectExpr("max(id)").first()
    warehouse.cursors.store(OUTBOX_EXTRACT, {"last_id": max_id})
    return extracted_df.selectExpr(
        "*", f"{cursor if max_id is None else max_id}L AS next_cursor"
    )


def _stage_pulled(
    warehouse: Warehouse, feed: str, raw_df: DataFrame, now: datetime
) -> None:
    envelopes = raw_df.selectExpr(
        "object_id",
        "object_value",
        f"coalesce(update_ts, {timestamp_literal(now)}) AS update_ts",
        f"{epoch_seconds(timestamp_literal(now))} * 1000000 AS load_id",
        "xxhash64(object_value) AS position",
    )
    validated_df = apply_rules(
        parse_json_fields(envelopes, "object_value"),
        {"broken": "broken", "no_key": "object_id IS NULL"},
    )
    staging.merge_documents(
        warehouse, feed, warehouse.admit(validated_df, f"feed {feed}")
    )
