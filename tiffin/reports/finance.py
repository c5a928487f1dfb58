"""Finance reports: payouts, pay breakdowns and restatements after period close."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.functions.numbers import round_to_cents, total
from tiffin.functions.times import month_start, format_month
from tiffin.model import marts
from tiffin.model.policy import STANDARD, Policy
from tiffin.operators.constraints import fail_on_overflow
from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import RANGE_BUCKET_SQL, over, with_running_aggregate

_PAY_SHARE_SQL = "order_total_sum * pay_percent * 0.01"


def build_pay_statement(facts: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return each payable delivery fact with the courier's monthly tier, unrounded pay and tip share."""
    payable = marts.filter_payable_deliveries(facts)
    group_keys = ["courier_key", "month"]
    tiers = summarize(
        payable, group_keys, rate_sum="sum(rate)", deliveries="count(*)"
    ).selectExpr(
        *group_keys,
        f"{marts.tier_value_sql(policy, lambda tier: tier.percent)} AS pay_percent",
        f"{marts.tier_value_sql(policy, lambda tier: tier.minimum)} AS minimum_pay",
    )
    return lookup_join(payable, tiers, group_keys, "inner").selectExpr(
        "*",
        f"cast(greatest({_PAY_SHARE_SQL}, minimum_pay) AS decimal(24, 4)) AS delivery_pay",
        f"minimum_pay > {_PAY_SHARE_SQL} AS minimum_applied",
        f"cast(tip_sum * {policy.tip_share:f} AS decimal(24, 4)) AS tip_pay",
    )


def with_running_pay(statement: DataFrame) -> DataFrame:
    """Add the courier's month-to-date earnings as of each delivery."""
    order_by = ["delivery_date", "delivery_key"]
    running_totals = with_running_aggregate(
        statement,
        ["courier_key", "month"],
        order_by,
        RANGE_BUCKET_SQL,
        "delivery_pay + tip_pay",
        "earned",
    )
    return running_totals.selectExpr(
        "* EXCEPT (earned)", "cast(earned AS decimal(24, 4)) AS running_pay"
    )


def aggregate_pay_by_tier(statement: DataFrame) -> DataFrame:
    """Aggregate delivery pay, and the portion due to minimum pay top-ups, by month and tier."""
    return summarize(
        statement,
        ["month", "pay_percent"],
        couriers="count(DISTINCT courier_key)",
        deliveries="count(*)",
        at_minimum="count_if(minimum_applied)",
        pay_sum=total("delivery_pay"),
        top_up_sum=total(f"delivery_pay - {_PAY_SHARE_SQL}"),
    )


def compute_tier_transitions(courier_months: DataFrame) -> DataFrame:
    """Aggregate couriers and pay by month-over-month tier transition, using tier 0 for an inactive previous month."""
    previous_row_sql = f"lag(struct(month, pay_percent, courier_reward_sum)) {over(['courier_key'], ['month'])}"
    with_previous = courier_months.selectExpr(
        "*", f"{previous_row_sql} AS earlier"
    ).selectExpr(
        "*", "if(add_months(earlier.month, 1) = month, earlier, NULL) AS before"
    )
    return summarize(
        with_previous,
        [
            "month",
            "coalesce(before.pay_percent, 0) AS from_percent",
            "pay_percent AS to_percent",
        ],
        couriers="count(*)",
        reward_sum=total("courier_reward_sum"),
        reward_change_sum=total(
            "courier_reward_sum - coalesce(before.courier_reward_sum, 0)"
        ),
    )


def compute_monthly_margin(
    settlements: DataFrame, statement: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute margin as processing fees minus courier pay, by restaurant and order month."""
    fees = settlements.selectExpr(
        "restaurant_key",
        f"{marts.SETTLEMENT_MONTH} AS month",
        "orders_total_sum",
        "order_processing_fee",
    )
    order_lookup = orders.selectExpr(
        "order_key", "restaurant_key", f"{month_start('order_ts')} AS month"
    )
    costs = lookup_join(
        statement.selectExpr("order_key", "delivery_pay"),
        order_lookup,
        ["order_key"],
        "inner",
    )
    return summarize(
        union_all([fees, costs]),
        ["restaurant_key", "month"],
        sales_sum=total("orders_total_sum"),
        fee_sum=total("order_processing_fee"),
        deliveries="count(delivery_pay)",
        courier_cost=total("delivery_pay"),
    ).selectExpr("*", f"{round_to_cents('fee_sum - courier_cost', 24)} AS margin")


def cube_by_restaurant_and_month(rows: DataFrame, **measures: str) -> DataFrame:
    """Aggregate by ``restaurant_key`` and ``month_text``, with subtotals and a grand total, in one pass.

    ``total_level`` identifies the grouping set. Columns outside that set are filled with an empty string.
    """
    level_sql = "decode(grouping_id(), 0, 'restaurant_month', 1, 'restaurant', 2, 'month', 'all') AS total_level"
    aggregates = [expr(f"{measure} AS {name}") for name, measure in measures.items()]
    return (
        rows.cube("restaurant_key", "month_text")
        .agg(expr(level_sql), *aggregates)
        .selectExpr(
            "total_level",
            "coalesce(restaurant_key, '') AS restaurant_key",
            "coalesce(month_text, '') AS month_text",
            *measures,
        )
    )


def roll_up_settlements(settlements: DataFrame) -> DataFrame:
    """Sum the settlement report's rounded values at all four levels of the restaurant and month cube."""
    amount_columns = (
        "orders_total_sum",
        "orders_bonus_payment_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    )
    return cube_by_restaurant_and_month(
        settlements.selectExpr(
            "*",
            f"{format_month('settlement_date')} AS month_text",
            "restaurant_key AS payee",
        ),
        restaurants="count(DISTINCT payee)",
        active_days="count(DISTINCT settlement_date)",
        orders_count="sum(orders_count)",
        **{column: total(column) for column in amount_columns},
    )


def find_settlement_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find differences between two snapshots of the settlement report, by restaurant and day."""
    measures = {
        "orders": "coalesce(sum(if({side}, orders_count, 0)), 0)",
        "total": total("if({side}, orders_total_sum, 0)"),
        "reward": total("if({side}, restaurant_reward_sum, 0)"),
    }
    return _find_restatements(
        before, after, ["restaurant_key", "settlement_date"], measures
    )


def find_ledger_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Find differences in order count, tier or reward between two ledger snapshots, by courier and month."""
    measures = {
        "orders": "coalesce(sum(if({side}, orders_count, 0)), 0)",
        "percent": "max(if({side}, pay_percent, NULL))",
        "reward": total("if({side}, courier_reward_sum, 0)"),
    }
    return _find_restatements(before, after, ["courier_key", "month"], measures)


def compare_legacy_settlements(
    daily_totals: DataFrame, restaurants: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Build the settlement report with its bonus columns swapped, and add the resulting daily overpayment."""
    legacy = marts.compute_settlements(
        daily_totals,
        replace(policy, swap_bonuses=True),
        f"{marts.restaurant_reward_sql(policy)} AS intended_reward_sum",
    )
    legacy = fail_on_overflow(
        legacy, [*marts.SETTLEMENT_MEASURES, "intended_reward_sum"]
    )
    return _with_overpayment(
        marts.with_restaurant_names(legacy, restaurants), "restaurant_reward_sum"
    )


def compare_legacy_ledger(
    facts: DataFrame, couriers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Build the ledger with tiers capped by each delivery's rating, and add the resulting monthly overpayment."""
    legacy = marts.build_courier_ledger(
        facts, couriers, replace(policy, cap_tier_by_delivery=True)
    )
    intended = marts.aggregate_monthly_courier_pay(facts, policy).selectExpr(
        *marts.LEDGER_KEY, "courier_reward_sum AS intended_reward_sum"
    )
    joined = legacy.join(intended, list(marts.LEDGER_KEY))
    joined = fail_on_overflow(joined, [*marts.LEDGER_MEASURES, "intended_reward_sum"])
    return _with_overpayment(joined, "courier_reward_sum")


def compare_payouts(legacy: DataFrame, standard: DataFrame) -> DataFrame:
    """Find payout differences between the legacy and standard policies, by payee and month."""
    measures = {"reward": total("if({side}, reward_sum, 0)")}
    differences = _find_restatements(
        legacy, standard, ["payee_type", "payee_key", "month"], measures
    )
    return differences.withColumnsRenamed(
        {"reward_before": "legacy_reward_sum", "reward_after": "reward_sum"}
    )


def _with_overpayment(rows: DataFrame, reward_column: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"{round_to_cents(f'{reward_column} - intended_reward_sum')} AS overpaid_sum",
    )


def _find_restatements(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
) -> DataFrame:
    combined = before.selectExpr("*", "false AS restated").unionByName(
        after.selectExpr("*", "true AS restated")
    )
    aggregates = {
        f"{name}_{suffix}": measure.format(side=side_filter)
        for name, measure in measures.items()
        for suffix, side_filter in (("before", "NOT restated"), ("after", "restated"))
    }
    return (
        summarize(combined, keys, **aggregates)
        .where(" OR ".join(f"NOT {name}_before <=> {name}_after" for name in measures))
        .selectExpr(
            "*", f"{round_to_cents('reward_after - reward_before', 24)} AS adjustment"
        )
    )
