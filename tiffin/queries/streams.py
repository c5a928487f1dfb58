"""Queries that run the streaming jobs on replayed input until all of it is processed."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries.common import create_scratch_warehouse
from tiffin.queries.tables import PRODUCT_COLUMNS, SALES_COLUMNS
from tiffin.session import run_concurrently
from tiffin.sources.feeds import Feeds
from tiffin.streaming import staging
from tiffin.streaming.model import (
    DeliveryMatches,
    start_model_refresh,
    match_deliveries,
)
from tiffin.streaming.runner import envelope_stream, replay


def stream_merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the order stream and return the latest document for each order."""
    warehouse = create_scratch_warehouse(spark)
    staging.upsert_orders(
        warehouse, replay(Feeds(spark, folder), "order_docs")
    ).awaitTermination()
    return warehouse.read(staging.CURRENT_ORDERS)


def stream_bonus_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Build the typed log of bonus entries from the bonus event stream."""
    warehouse = create_scratch_warehouse(spark)
    staging.append_bonus_entries(
        warehouse, replay(Feeds(spark, folder), "bonus_events")
    ).awaitTermination()
    return warehouse.read(staging.BONUS_ENTRIES).drop("source_text")


def stream_order_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Count order changes per restaurant and 15-minute window."""
    warehouse = create_scratch_warehouse(spark)
    staging.monitor_order_traffic(
        warehouse, replay(Feeds(spark, folder), "order_docs")
    ).awaitTermination()
    return warehouse.read(staging.ORDER_TRAFFIC)


def stream_pending_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Match streamed deliveries to orders and return each delivery as matched or pending."""
    warehouse = create_scratch_warehouse(spark)
    feeds = Feeds(spark, folder)
    match_deliveries(
        warehouse, **_build_replay_streams(feeds, ["deliveries", "orders"])
    ).awaitTermination()
    matches = warehouse.table(DeliveryMatches.name).snapshot().all_rows()
    return matches.selectExpr(
        "delivery_key",
        "order_key",
        "if(rule IS NULL, 'matched', 'pending') AS match_state",
        "order_status",
        "restaurant_key",
        "order_ts",
    )


def stream_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history from a stream of menus."""
    return _stream_into(spark, folder, ["restaurants"], "dm_products").select(
        *PRODUCT_COLUMNS
    )


def stream_late_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product sales facts from the order and bonus event streams."""
    return _stream_into(
        spark, folder, ["orders", "events"], "fct_product_sales"
    ).select(*SALES_COLUMNS)


def stream_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settlement report from the order stream."""
    return _stream_into(spark, folder, ["orders"], "dm_settlement_report")


def stream_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Build the courier ledger from the delivery stream."""
    return _stream_into(spark, folder, ["deliveries"], "dm_courier_ledger")


def _stream_into(
    spark: SparkSession, folder: str, streaming_feeds: Sequence[str], table: str
) -> DataFrame:
    """Refresh ``table`` from ``streaming_feeds``, using the other feeds in full as static inputs."""
    warehouse = create_scratch_warehouse(spark)
    feeds = Feeds(spark, folder)
    start_model_refresh(
        warehouse,
        "replay",
        _build_replay_streams(feeds, streaming_feeds),
        [table],
        feeds.envelopes,
    ).awaitTermination()
    return warehouse.read(table)


def _build_replay_streams(
    feeds: Feeds, streaming_feeds: Sequence[str]
) -> dict[str, DataFrame]:
    replay_table = partial(replay, feeds)
    return run_concurrently(
        feeds.spark,
        {
            feed: partial(envelope_stream, feed, replay_table)
            for feed in streaming_feeds
        },
    )
