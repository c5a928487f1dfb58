"""Incremental reads, cursor advancement and pagination."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import cut_to_second, format_timestamp, timestamp_literal
from tiffin.operators.grouping import union_all, with_global_aggregate
from tiffin.operators.merge import upsert
from tiffin.operators.paging import get_page
from tiffin.queries.common import create_scratch_warehouse
from tiffin.sources.delivery_api import PAGE_SIZE
from tiffin.sources.documents import current
from tiffin.sources.feeds import Feeds
from tiffin.sources.workflow_state import START_TIME, read_settings, time_cursor
from tiffin.storage.scratch import materialize

TIME_CURSOR_FEEDS = {
    "dm_users": "users",
    "dm_restaurants": "restaurants",
    "dm_orders": "orders",
    "dm_couriers": "couriers",
    "dm_deliveries": "deliveries",
}


def scan_since_cursor(
    spark: SparkSession, folder: str, workflow: str = "dm_orders"
) -> DataFrame:
    """Return current orders updated at or after a workflow's time cursor, each with the batch's max timestamp.

    If any version of a key passes the filter, its latest version does too, so the filter is pushed down to the scan.
    """
    feeds = Feeds(spark, folder)
    cursor = timestamp_literal(time_cursor(feeds.table("workflow_state"), workflow))
    versions_df = feeds.versions("orders", "object_value").where(
        f"update_ts >= {cursor}"
    )
    batch_df = current(
        with_global_aggregate(versions_df, "batch_max_ts", "max(update_ts)")
    )
    return batch_df.select(
        "object_id", "load_id", "update_ts", "object_value", "batch_max_ts"
    )


def cursor_advance(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the pending batch for each time cursor and store the advanced cursors in a copy of the state."""
    feeds = Feeds(spark, folder)
    state_df = feeds.table("workflow_state")

    def summarize_batch(workflow: str, settings: dict) -> DataFrame:
        cursor_before = timestamp_literal(settings.get("last_update_ts", START_TIME))
        pending_df = feeds.versions(TIME_CURSOR_FEEDS[workflow]).where(
            f"update_ts >= {cursor_before}"
        )
        return pending_df.selectExpr(
            f"'{workflow}' AS workflow_key",
            f"{cursor_before} AS cursor_before",
            f"{'last_update_ts' not in settings} AS used_default",
            "count(DISTINCT load_id) AS rows_read",
            f"coalesce({cut_to_second('max(update_ts)')}, {cursor_before}) AS cursor_after",
        )

    cursors_df = union_all(
        summarize_batch(*entry)
        for entry in read_settings(state_df, TIME_CURSOR_FEEDS).items()
    )
    settings_sql = f"to_json(map('last_update_ts', {format_timestamp('cursor_after')})) AS workflow_settings"
    cursors_df = materialize(cursors_df.selectExpr("*", settings_sql), "cursors")
    updates_df = cursors_df.where("rows_read > 0").select(*state_df.columns)
    create_scratch_warehouse(spark).table("workflow_state").append(
        upsert(state_df, updates_df, ["workflow_key"]).drop("merge_action")
    )
    return cursors_df


def page_by_keyset(
    spark: SparkSession, folder: str, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next page of current orders strictly after the order system's time cursor, oldest first."""
    feeds = Feeds(spark, folder)
    cursor = timestamp_literal(
        time_cursor(feeds.table("workflow_state"), "ordersystem_orders")
    )
    orders_df = current(
        feeds.versions("orders", "object_value").where(f"update_ts > {cursor}")
    )
    return get_page(
        orders_df, [("update_ts", True), ("object_id", True)], size
    ).selectExpr(
        "int(list_position + 1) AS page_position",
        "object_id",
        "update_ts",
        "object_value",
    )


def page_by_offset(
    spark: SparkSession,
    folder: str,
    sort_field: str = "update_ts",
    ascending: bool = False,
    offset: int = 100,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page of current deliveries by offset. Ties are broken by key, so pages never overlap or skip rows."""
    deliveries_df = Feeds(spark, folder).current("deliveries", "object_value")
    page_df = get_page(
        deliveries_df, [(sort_field, ascending), ("object_id", True)], size, offset
    )
    return page_df.select("list_position", "object_id", "update_ts", "object_value")
