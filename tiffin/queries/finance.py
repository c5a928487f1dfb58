"""Payout reports computed directly from the feeds."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.model import marts
from tiffin.plans.views import DerivedModel, Model, courier_months, settlements
from tiffin.queries.common import CUTOFF
from tiffin.reports import finance
from tiffin.session import run_concurrently
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import materialize


def courier_pay_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's monthly pay, itemized by delivery."""
    statement_df = finance.build_pay_statement(
        materialize(DerivedModel(Feeds(spark, folder)).delivery_facts, "facts")
    )
    return finance.with_running_pay(statement_df).select(
        "delivery_key",
        "courier_key",
        "month",
        "order_total_sum",
        "pay_percent",
        "minimum_pay",
        "delivery_pay",
        "minimum_applied",
        "tip_pay",
        "running_pay",
    )


def agg_tiered_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate courier pay by month and tier, including the cost of the per-delivery minimum."""
    facts_df = materialize(DerivedModel(Feeds(spark, folder)).delivery_facts, "facts")
    return finance.aggregate_pay_by_tier(finance.build_pay_statement(facts_df))


def courier_tier_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month courier transitions between pay tiers."""
    return finance.compute_tier_transitions(
        courier_months(DerivedModel(Feeds(spark, folder)))
    )


def restaurant_monthly_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each restaurant's monthly fees with the courier pay for its orders."""
    model = DerivedModel(Feeds(spark, folder))
    statement_df = finance.build_pay_statement(
        materialize(model.delivery_facts_of(model.orders), "facts")
    )
    return finance.compute_monthly_margin(
        settlements(model), statement_df, model.orders
    )


def settlement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the settlement report by restaurant and month, with subtotals and a grand total."""
    return finance.roll_up_settlements(settlements(DerivedModel(Feeds(spark, folder))))


def settlement_restatements(
    spark: SparkSession, folder: str, closed_at: datetime = CUTOFF
) -> DataFrame:
    """Find daily restaurant settlements that changed after the accounting close."""
    return finance.find_settlement_restatements(
        *_build_closing_and_current_marts(
            Feeds(spark, folder), closed_at, settlements, "settlement_date"
        )
    )


def ledger_restatements(
    spark: SparkSession, folder: str, closed_at: datetime = CUTOFF
) -> DataFrame:
    """Find monthly courier payouts that changed after the accounting close."""
    return finance.find_ledger_restatements(
        *_build_closing_and_current_marts(
            Feeds(spark, folder), closed_at, courier_months, "month"
        )
    )


def settlement_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build the settlement report using the legacy rule that swaps the bonuses, and report payout discrepancies."""
    model = DerivedModel(Feeds(spark, folder))
    return finance.compare_legacy_settlements(
        marts.aggregate_daily_sales(model.orders, model.sales), model.restaurants
    )


def courier_ledger_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build the courier ledger using the legacy tier condition, and report payout discrepancies."""
    model = DerivedModel(Feeds(spark, folder))
    return finance.compare_legacy_ledger(
        materialize(model.delivery_facts, "facts"), model.couriers
    )


def _build_closing_and_current_marts(
    feeds: Feeds,
    closed_at: datetime,
    build_mart: Callable[[Model], DataFrame],
    period_column: str,
) -> list[DataFrame]:
    """Build a mart's closed periods twice: as of the accounting close, and from all input."""
    mart_dfs = run_concurrently(
        feeds.spark,
        {
            "then": lambda: build_mart(DerivedModel(feeds.before(closed_at))),
            "now": lambda: build_mart(DerivedModel(feeds)),
        },
    )
    return [
        df.where(f"{period_column} < DATE '{closed_at.date()}'")
        for df in mart_dfs.values()
    ]
