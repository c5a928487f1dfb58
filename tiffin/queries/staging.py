"""Queries that load raw source data into staging."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.numbers import round_to_cents
from tiffin.functions.times import timestamp_literal
from tiffin.operators import fields
from tiffin.operators.constraints import filter_valid
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import union_all
from tiffin.plans import pulls, staging
from tiffin.plans.backfill import backfill
from tiffin.plans.gate import load_until_bad_batch
from tiffin.plans.intake import STAGING_TABLES
from tiffin.plans.warehouse import Warehouse
from tiffin.queries.common import create_scratch_warehouse
from tiffin.sources.exports import ORDER_FEEDS, export_envelopes, normalize
from tiffin.sources.feeds import DOCUMENT_TABLES, Feeds
from tiffin.sources.pages import DELIVERY_FEEDS, audit_requests, page_envelopes
from tiffin.sources.workflow_state import START_ID, START_TIME, read_settings

_STAGED_DOCUMENT_COLUMNS = ("object_id", "load_id", "update_ts", "object_value")


def stage_bonus_system(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the bonus system's events, accounts and ranks, and return one row per feed and id."""
    warehouse = create_scratch_warehouse(spark)
    staging.stage_bonus_system(warehouse, Feeds(spark, folder).bonus_table)
    return union_all(
        warehouse.read(table).selectExpr(f"'{feed}' AS feed", "* EXCEPT (loaded_at)")
        for feed, table in staging.BONUS_TABLES.items()
    )


def stage_order_system(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order system's exports as plain JSON and return one document per feed and key."""
    warehouse = create_scratch_warehouse(spark)
    staging.stage_order_system(warehouse, Feeds(spark, folder).table("order_exports"))
    return _read_staged(warehouse, *ORDER_FEEDS).select(
        "feed", *_STAGED_DOCUMENT_COLUMNS
    )


def stage_delivery_system(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the delivery service's response pages and return one document per feed and key."""
    warehouse = create_scratch_warehouse(spark)
    staging.stage_delivery_system(
        warehouse, Feeds(spark, folder).table("delivery_pages")
    )
    return _read_staged(warehouse, *DELIVERY_FEEDS).select(
        "feed", *_STAGED_DOCUMENT_COLUMNS
    )


def merge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the five landed feeds and return one document per feed and key, with its write count."""
    warehouse = create_scratch_warehouse(spark)
    feeds = Feeds(spark, folder)
    staging.stage_landed_documents(
        warehouse, {feed: feeds.table(table) for feed, table in DOCUMENT_TABLES.items()}
    )
    return _read_staged(warehouse, *DOCUMENT_TABLES).select(
        "feed", *_STAGED_DOCUMENT_COLUMNS, "writes"
    )


def source_outbox_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the outbox events after the cursor stored in the state table."""
    feeds = Feeds(spark, folder)
    workflow = staging.BONUS_TABLES["events"]
    cursor = read_settings(feeds.table("workflow_state"), [workflow])[workflow].get(
        "last_id", START_ID
    )
    return pulls.extract_outbox(
        create_scratch_warehouse(spark), feeds.bonus_table, start_after=cursor
    )


def source_documents_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return envelopes for the exported documents at or after their feed's time cursor in the state table."""
    feeds = Feeds(spark, folder)
    settings = read_settings(
        feeds.table("workflow_state"), (STAGING_TABLES[feed] for feed in ORDER_FEEDS)
    )
    cursor_filter = " OR ".join(
        f"feed = '{feed}' AND update_ts >= {timestamp_literal(feed_settings.get('last_update_ts', START_TIME))}"
        for feed, feed_settings in zip(ORDER_FEEDS, settings.values())
    )
    lines = feeds.table("order_exports").distinct()
    return (
        filter_valid(export_envelopes(lines))
        .where(cursor_filter)
        .select("feed", *_STAGED_DOCUMENT_COLUMNS)
    )


def wrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery service document with its key and timestamp, flagging fallbacks to the load time."""
    pages = Feeds(spark, folder).table("delivery_pages")
    return union_all(
        filter_valid(page_envelopes(pages.distinct(), feed)).selectExpr(
            f"'{feed}' AS feed",
            *_STAGED_DOCUMENT_COLUMNS,
            "position",
            "source_ts IS NULL AS timed_by_load",
        )
        for feed in DELIVERY_FEEDS
    )


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each export line to plain JSON and extract a few fields as a preview."""
    lines = (
        Feeds(spark, folder)
        .table("order_exports")
        .select("load_id", "feed", "export_line")
        .distinct()
    )
    preview_fields = {
        "object_id": "_id",
        "update_text": "update_ts",
        "date_text": "date",
        "user_key": "user.id",
    }
    documents = parse_json_fields(
        normalize(lines),
        "document",
        {name: fields.text(path) for name, path in preview_fields.items()},
    )
    return documents.select("load_id", "feed", "document", *preview_fields)


def delivery_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivery service request and whether any of its attempts succeeded."""
    return audit_requests(Feeds(spark, folder).table("delivery_pages"))


def flatten_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write one typed row per item of each current order, without rejecting invalid rows."""
    items = fields.struct_array(
        "order_items",
        product_key=fields.text("id"),
        product_name=fields.text("name"),
        quantity=fields.count("quantity"),
        price=fields.amount("price"),
    )
    header_columns = ("user_key", "restaurant_key", "order_status", "order_ts")
    orders = Feeds(spark, folder).current("orders", *header_columns, items=items)
    order_items = orders.selectExpr(
        "*", "posexplode(items) AS (place, item)"
    ).selectExpr(
        "object_id AS order_key",
        "place + 1 AS item_position",
        *header_columns,
        "item.product_key",
        "item.product_name",
        "item.quantity",
        f"{round_to_cents('item.price')} AS price",
        f"{round_to_cents('item.quantity * item.price', 24)} AS line_total",
    )
    return (
        create_scratch_warehouse(spark).table("order_items").append(order_items).rows()
    )


def strict_load_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivery batches until one fails validation, and return one row per batch with its outcome."""
    return load_until_bad_batch(
        create_scratch_warehouse(spark), Feeds(spark, folder).table("delivery_docs")
    )


def backfill_until_caught_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill all orders into staging in 30-day windows and return one row per run."""
    runs, version, staged_count = [], 0, 0
    for run in backfill(
        create_scratch_warehouse(spark),
        "current_orders",
        Feeds(spark, folder).table("order_docs"),
    ):
        staged_count += (
            run.staged.changes_since(version)
            .selectExpr("coalesce(sum(change), 0)")
            .first()[0]
        )
        version = run.staged.version
        runs.append(
            (
                run.number,
                run.cursor_before,
                run.cursor_after,
                run.rows_read,
                staged_count,
            )
        )
    schema = """run_number int, cursor_before timestamp_ntz, cursor_after timestamp_ntz,
        rows_read bigint, staged_orders bigint"""
    return spark.createDataFrame(runs, schema)


def _read_staged(warehouse: Warehouse, *feeds: str) -> DataFrame:
    return union_all(
        warehouse.read(STAGING_TABLES[feed]).selectExpr(f"'{feed}' AS feed", "*")
        for feed in feeds
    )
