"""Streaming jobs that update the staging and monitoring tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.functions.numbers import round_to_cents
from tiffin.functions.times import quarter_hour_of
from tiffin.operators.constraints import apply_rules
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import key_scope
from tiffin.plans.warehouse import Warehouse
from tiffin.reports.feed_health import LATE_AFTER_SECONDS
from tiffin.sources.documents import (
    BONUS_EVENT_TYPE,
    to_event_envelopes,
    keep_current,
    parse_feed,
)
from tiffin.storage.scratch import cached
from tiffin.streaming.runner import start

CURRENT_ORDERS = "current_orders"
BONUS_ENTRIES = "bonus_entries"
ORDER_ARRIVALS = "order_arrivals"
ORDER_TRAFFIC = "order_traffic"


def upsert_orders(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid document into ``CURRENT_ORDERS`` and quarantine malformed ones."""
    documents = apply_rules(
        parse_feed(orders, "orders", "order_status"), {"broken": "broken"}
    ).select(
        "object_id", "load_id", "update_ts", "object_value", "order_status", "rule"
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            warehouse.admit(batch, "feed orders")
            warehouse.table(CURRENT_ORDERS).merge(
                batch, ["object_id"], keep_current, text="object_value"
            )

    return start(warehouse, CURRENT_ORDERS, documents, process_batch, every)


def append_bonus_entries(
    warehouse: Warehouse, outbox: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each bonus transaction's entries to ``BONUS_ENTRIES``, deduplicating redelivered events.

    Malformed events of any type are quarantined.
    """
    events = parse_feed(to_event_envelopes(outbox), "events", "order_key", "payments")
    entries = (
        events.where(
            f"broken OR event_type = '{BONUS_EVENT_TYPE}' AND size(payments) > 0"
        )
        .selectExpr("*", "posexplode_outer(payments) AS (place, entry)")
        .selectExpr(
            "load_id AS event_id",
            "place + 1 AS entry_position",
            "update_ts AS event_ts",
            "order_key",
            "entry.product_key",
            f"{round_to_cents('entry.bonus_payment')} AS bonus_payment",
            f"{round_to_cents('entry.bonus_grant')} AS bonus_grant",
            "if(broken, object_value, NULL) AS source_text",
            "if(broken, 'broken', NULL) AS rule",
        )
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        deduplicated_df = warehouse.admit(batch.distinct(), "feed events")
        warehouse.table(BONUS_ENTRIES).insert_unseen(
            deduplicated_df, ["event_id", "entry_position"]
        )

    return start(warehouse, BONUS_ENTRIES, entries, process_batch, every)


def monitor_order_traffic(
    warehouse: Warehouse, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain order change counts per restaurant and 15-minute window in ``ORDER_TRAFFIC``.

    Distinct order counts are not additive across batches, so each load is logged once in ``ORDER_ARRIVALS``
    and the windows affected by a batch are recomputed from that log.
    """
    window_keys = ["window_start", "restaurant_id"]
    arrivals = parse_feed(
        orders.where("restaurant_id IS NOT NULL"), "orders"
    ).selectExpr(
        "load_id",
        "object_id",
        "restaurant_id",
        f"{quarter_hour_of('update_ts')} AS window_start",
        "broken",
        f"loaded_at > update_ts + INTERVAL {LATE_AFTER_SECONDS} SECONDS AS late",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch), key_scope(
            batch.selectExpr(*window_keys)
        ) as affected_windows:
            arrivals_snapshot = warehouse.table(ORDER_ARRIVALS).insert_unseen(
                batch.distinct(), ["load_id"]
            )
            totals = summarize(
                arrivals_snapshot.within(affected_windows, *window_keys).rows(),
                ["restaurant_id", "window_start"],
                changes="count(*)",
                orders_count="count(DISTINCT object_id)",
                broken_rows="count_if(broken)",
                late_rows="count_if(late)",
            )
            traffic_table = warehouse.table(ORDER_TRAFFIC)
            traffic_table.replace(
                traffic_table.snapshot().within(affected_windows, *window_keys), totals
            )

    return start(warehouse, ORDER_TRAFFIC, arrivals, process_batch, every)
