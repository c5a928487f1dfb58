"""Data quality checks and reconciliations for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.grouping import union_all
from tiffin.plans.views import DerivedModel
from tiffin.quality import keys
from tiffin.quality.required_fields import check_required_fields
from tiffin.quality.unloaded import record_unloaded_documents
from tiffin.quality.value_rules import VALUE_RULES, check_value_rules
from tiffin.queries.common import create_scratch_warehouse
from tiffin.reports import feed_health, reconciliation
from tiffin.sources.documents import to_event_envelopes
from tiffin.sources.feeds import DOCUMENT_TABLES, Feeds


def check_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report required fields in the landed documents that are missing, of the wrong type or too long."""
    feeds = Feeds(spark, folder)
    return check_required_fields(
        create_scratch_warehouse(spark),
        {feed: feeds.table(name) for feed, name in DOCUMENT_TABLES.items()},
    )


def check_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that violate a sign or range rule."""
    feeds = Feeds(spark, folder)
    return check_value_rules(
        create_scratch_warehouse(spark),
        {feed: feeds.envelopes(feed) for feed in VALUE_RULES},
    )


def check_unique(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Report duplicate keys in the feeds."""
    return keys.check_unique_keys(
        keys.get_feed_unique_keys(Feeds(spark, folder)), strict
    )


def check_foreign_keys(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Report dangling foreign keys between the feeds."""
    return keys.find_dangling(keys.get_feed_foreign_keys(Feeds(spark, folder)), strict)


def unloaded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report orders and deliveries that are not loaded into the model, with the reason for each."""
    feeds = Feeds(spark, folder)
    return record_unloaded_documents(
        create_scratch_warehouse(spark), feeds, DerivedModel(feeds)
    )


def order_delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report undelivered orders, unmatched deliveries and mismatched totals."""
    feeds = Feeds(spark, folder)
    return reconciliation.reconcile_orders_with_deliveries(
        feeds.current("orders", "order_status", "order_ts", "items"),
        feeds.current("deliveries", "order_key", "order_sum"),
    )


def bonus_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report bonus entries that match no sold product or whose payment exceeds its cost."""
    feeds = Feeds(spark, folder)
    orders = feeds.current("orders", "order_status", "order_ts", "items")
    return reconciliation.reconcile_bonuses_with_orders(feeds.bonus_events(), orders)


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily volume, duplicates and ingestion latency for each feed."""
    feeds = Feeds(spark, folder)
    feed_dfs = {feed: feeds.table(name) for feed, name in DOCUMENT_TABLES.items()}
    feed_dfs["events"] = to_event_envelopes(feeds.table("bonus_events"))
    return feed_health.compute_freshness(
        union_all(
            df.selectExpr(f"'{feed}' AS feed", "*") for feed, df in feed_dfs.items()
        )
    )


def rows_missed_by_time_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Return late-arriving rows that a cursor on the source timestamp would never read."""
    return feed_health.find_missed_by_time_cursor(Feeds(spark, folder).all_documents())


def document_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile document fields and their JSON types by feed and month."""
    return feed_health.profile_fields(Feeds(spark, folder).all_documents())


def json_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order document as canonical JSON, with the first load that contained an equivalent document."""
    return feed_health.find_equivalent_documents(
        Feeds(spark, folder).table("order_docs")
    )
