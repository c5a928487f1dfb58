"""Recovery drills: simulate a crash or an outage on real input and summarize the resulting warehouse state."""

from collections.abc import Mapping
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.errors import JobsFailedError
from tiffin.functions.numbers import total
from tiffin.functions.times import month_start, timestamp_literal
from tiffin.model.marts import LEDGER_MONTH
from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.history import HISTORY_END
from tiffin.plans.refresh import refresh_warehouse, ingest_feeds
from tiffin.plans.warehouse import Warehouse
from tiffin.queries.common import CUTOFF, create_scratch_warehouse
from tiffin.sources.exports import ORDER_FEEDS
from tiffin.sources.feeds import Feeds
from tiffin.storage.cursors import CursorStore

OUTAGE_START = datetime(2023, 2, 15)


class InjectedFailure(Exception):
    """A failure raised deliberately by a recovery drill."""


class _FailingCursorStore(CursorStore):
    def __init__(self, cursors: CursorStore, workflow: str):
        super().__init__(cursors.spark, cursors.path)
        self._workflow = workflow

    def store(self, workflow: str, settings: Mapping[str, object]) -> None:
        if workflow == self._workflow:
            raise InjectedFailure(f"stopped before the cursor of {workflow}")
        super().store(workflow, settings)


def inject_failure_before_cursor(warehouse: Warehouse, workflow: str) -> Warehouse:
    """Return a view of the warehouse that fails after writing a workflow's rows but before storing its cursor."""
    failing_warehouse = Warehouse(
        warehouse.spark, warehouse.root, warehouse.strict, warehouse.policy
    )
    failing_warehouse.cursors = _FailingCursorStore(warehouse.cursors, workflow)
    return failing_warehouse


def warehouse_restart_after_stop(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Fail a second load just before it stores the product history cursor, rerun it, and summarize by restaurant."""
    warehouse = create_scratch_warehouse(spark)
    feeds = Feeds(spark, folder)
    tables = ["fct_product_sales"]
    refresh_warehouse(warehouse, feeds.before(cutoff).envelopes, tables)
    with suppress(InjectedFailure):
        refresh_warehouse(
            inject_failure_before_cursor(warehouse, "dm_products"),
            feeds.envelopes,
            tables,
        )
    refresh_warehouse(Warehouse(spark, warehouse.root), feeds.envelopes, tables)

    metric_exprs = {
        "dm_restaurants": ["1 AS restaurant_versions"],
        "dm_products": [
            "1 AS product_versions",
            f"int(active_to = {timestamp_literal(HISTORY_END)}) AS open_products",
        ],
        "dm_orders": ["1 AS orders_count"],
        "fct_product_sales": ["1 AS sales_lines", "total_sum", "bonus_payment"],
    }
    count_columns = (
        "restaurant_versions",
        "product_versions",
        "open_products",
        "orders_count",
        "sales_lines",
    )
    return summarize(
        union_all(
            warehouse.read(table).selectExpr("restaurant_key", *exprs)
            for table, exprs in metric_exprs.items()
        ),
        ["restaurant_key"],
        **{name: f"coalesce(sum({name}), 0)" for name in count_columns},
        total_sum=total("total_sum"),
        bonus_payment=total("bonus_payment"),
    )


def warehouse_source_outage(
    spark: SparkSession, folder: str, outage_start: datetime = OUTAGE_START
) -> DataFrame:
    """Load deliveries during an order system outage and again after recovery, and summarize by run and month."""
    warehouse = create_scratch_warehouse(spark)
    feeds = Feeds(spark, folder)
    tables = ["dm_courier_ledger"]

    def read_during_outage(feed: str) -> DataFrame:
        if feed in ORDER_FEEDS:
            raise InjectedFailure("the order system is unreachable")
        return feeds.envelopes(feed)

    ingest_feeds(warehouse, feeds.before(outage_start).envelopes, ORDER_FEEDS)
    try:
        refresh_warehouse(warehouse, read_during_outage, tables)
    except JobsFailedError as error:
        if not all(
            isinstance(failure, InjectedFailure) for failure in error.failures.values()
        ):
            raise
    outage_summary_df = _summarize_delivery_progress(warehouse, run=1)
    refresh_warehouse(warehouse, feeds.envelopes, tables)
    return outage_summary_df.unionByName(_summarize_delivery_progress(warehouse, run=2))


def _summarize_delivery_progress(warehouse: Warehouse, run: int) -> DataFrame:
    month_sql = f"{month_start('delivery_date')} AS month"
    facts_snapshot = warehouse.table("fct_order_deliveries").snapshot()
    metrics_df = union_all(
        [
            warehouse.read("dm_deliveries").selectExpr(month_sql, "1 AS delivery"),
            facts_snapshot.rows().selectExpr(month_sql, "1 AS fact"),
            facts_snapshot.pending().selectExpr(month_sql, "1 AS pending"),
            warehouse.read("dm_courier_ledger").selectExpr(
                f"{LEDGER_MONTH} AS month", "courier_reward_sum"
            ),
        ]
    )
    return summarize(
        metrics_df,
        ["month"],
        deliveries="count(delivery)",
        loaded="count(fact)",
        waiting="count(pending)",
        courier_reward_sum=total("courier_reward_sum"),
    ).selectExpr(f"{run} AS run", "*")
