"""Restaurant settlement and courier ledger marts. Amounts stay exact and are rounded once, in the output column."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents, ratio, total
from tiffin.functions.times import to_date, month_start
from tiffin.model.policy import FIRST_YEAR, LAST_YEAR, STANDARD, Policy, Tier
from tiffin.operators.grouping import summarize, union_all
from tiffin.sources.documents import CLOSED

SETTLEMENT_KEY = ("restaurant_key", "restaurant_active_from", "settlement_date")
SETTLEMENT_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
    "restaurant_reward_sum",
)
LEDGER_KEY = ("courier_key", "settlement_year", "settlement_month")
LEDGER_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "rate_avg",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)
SETTLEMENT_MONTH = month_start("settlement_date")
LEDGER_MONTH = "make_date(settlement_year, settlement_month, 1)"


def aggregate_daily_sales(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Aggregate unrounded sales per restaurant version and day.

    Days with closed orders but no sales lines get zero totals.
    """
    key_exprs = (
        "restaurant_key",
        "restaurant_active_from",
        f"{to_date('order_ts')} AS settlement_date",
    )
    closed_orders = orders.where(f"order_status = '{CLOSED}'").selectExpr(*key_exprs)
    lines = sales.selectExpr(
        *key_exprs, "order_key", "total_sum", "bonus_payment", "bonus_grant"
    )
    return summarize(
        union_all([lines, closed_orders]),
        SETTLEMENT_KEY,
        orders="count(DISTINCT order_key)",
        sold=total("total_sum"),
        spent=total("bonus_payment"),
        earned=total("bonus_grant"),
    )


def restaurant_reward_sql(policy: Policy) -> str:
    """Return SQL over ``aggregate_daily_sales`` output for sales net of fee and bonuses, floored at 0."""
    bonus_column = "earned" if policy.swap_bonuses else "spent"
    return round_to_cents(
        f"greatest(sold * {1 - policy.fee_share:f} - {bonus_column}, 0)"
    )


def compute_settlements(
    daily_sales: DataFrame, policy: Policy = STANDARD, *extra_exprs: str
) -> DataFrame:
    """Compute settlement measures, plus any ``extra_exprs``, from ``aggregate_daily_sales`` output."""
    payment_column, grant_column = (
        ("earned", "spent") if policy.swap_bonuses else ("spent", "earned")
    )
    return daily_sales.selectExpr(
        *SETTLEMENT_KEY,
        "try_cast(orders AS int) AS orders_count",
        f"{round_to_cents('sold')} AS orders_total_sum",
        f"{round_to_cents(payment_column)} AS orders_bonus_payment_sum",
        f"{round_to_cents(grant_column)} AS orders_bonus_granted_sum",
        f"{round_to_cents(f'sold * {policy.fee_share:f}')} AS order_processing_fee",
        f"{restaurant_reward_sql(policy)} AS restaurant_reward_sum",
        *extra_exprs,
    )


def with_restaurant_names(settlements: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add the name of the matching restaurant version after the key columns."""
    names = restaurants.selectExpr(
        "restaurant_key", "active_from AS restaurant_active_from", "restaurant_name"
    )
    joined = settlements.join(names, ["restaurant_key", "restaurant_active_from"])
    return _move_columns_first(joined, *SETTLEMENT_KEY, "restaurant_name")


def filter_payable_deliveries(facts: DataFrame) -> DataFrame:
    """Filter delivery facts to the supported year range and add the payout ``month``."""
    in_range = facts.where(f"year(delivery_date) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}")
    return in_range.selectExpr("*", f"{month_start('delivery_date')} AS month")


def tier_value_sql(policy: Policy, get_value: Callable[[Tier], object]) -> str:
    """Return SQL that selects ``get_value(tier)`` for the tier matching the average rating.

    The comparison avoids dividing ``rate_sum`` by ``deliveries``, so rounding cannot cross a tier threshold.
    """
    lowest_tier, *higher_tiers = policy.tiers
    expr = str(get_value(lowest_tier))
    for tier in higher_tiers:
        expr = f"if(rate_sum >= {tier.from_rating:f} * deliveries, {get_value(tier)}, {expr})"
    return expr


def aggregate_monthly_courier_pay(
    facts: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Compute the ledger measures and ``pay_percent`` per courier and month.

    The tier depends on all of the month's ratings. Earnings are therefore summed for every tier and
    the applicable total is selected afterwards, which takes one aggregation and no second pass.
    """
    earnings_columns = {
        tier: f"earnings_{index}" for index, tier in enumerate(policy.tiers)
    }
    monthly_totals = summarize(
        filter_payable_deliveries(facts),
        ["courier_key", "month"],
        deliveries="count(*)",
        rate_sum="sum(rate)",
        carried="sum(order_total_sum)",
        tips="sum(tip_sum)",
        **{
            column: f"sum({_delivery_pay_sql(tier, policy)})"
            for tier, column in earnings_columns.items()
        },
    )
    earnings = tier_value_sql(policy, earnings_columns.get)
    return monthly_totals.selectExpr(
        "courier_key",
        "smallint(year(month)) AS settlement_year",
        "smallint(month(month)) AS settlement_month",
        "try_cast(deliveries AS int) AS orders_count",
        f"{round_to_cents('carried')} AS orders_total_sum",
        f"{ratio('rate_sum', 'deliveries', 4, 2)} AS rate_avg",
        f"{round_to_cents(f'carried * {policy.fee_share:f}')} AS order_processing_fee",
        f"{round_to_cents(earnings)} AS courier_order_sum",
        f"{round_to_cents('tips')} AS courier_tips_sum",
        f"{round_to_cents(f'{earnings} + tips * {policy.tip_share:f}')} AS courier_reward_sum",
        f"{tier_value_sql(policy, lambda tier: tier.percent)} AS pay_percent",
    )


def with_courier_names(monthly_pay: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add the courier's full name (surname first) after the key columns."""
    names = couriers.selectExpr(
        "courier_key", "concat(courier_surname, ' ', courier_name) AS courier_name"
    )
    return _move_columns_first(
        monthly_pay.join(names, "courier_key"), *LEDGER_KEY, "courier_name"
    )


def build_courier_ledger(
    facts: DataFrame, couriers: DataFrame, policy: Policy = STANDARD
) -> DataFrame:
    """Build the ledger of amounts owed per courier and month."""
    return with_courier_names(
        aggregate_monthly_courier_pay(facts, policy).drop("pay_percent"), couriers
    )


def union_payouts(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Union restaurant settlements and the courier ledger into a common schema."""
    shared_columns = ("orders_count", "orders_total_sum", "order_processing_fee")
    return settlements.selectExpr(
        "'restaurant' AS payee_type",
        "restaurant_key AS payee_key",
        f"{SETTLEMENT_MONTH} AS month",
        *shared_columns,
        "restaurant_reward_sum AS reward",
    ).union(
        ledger.selectExpr(
            "'courier'",
            "courier_key",
            LEDGER_MONTH,
            *shared_columns,
            "courier_reward_sum",
        )
    )


PAYOUT_TOTALS = {
    "orders_count": "sum(orders_count)",
    "orders_total_sum": total("orders_total_sum"),
    "fee_sum": total("order_processing_fee"),
    "reward_sum": total("reward"),
}


def aggregate_monthly_payouts(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Sum the marts' rounded values per payee (restaurant or courier) and month."""
    return summarize(
        union_payouts(settlements, ledger),
        ["payee_type", "payee_key", "month"],
        **PAYOUT_TOTALS,
    )


def _delivery_pay_sql(monthly_tier: Tier, policy: Policy) -> str:
    """Return SQL for one delivery's pay when the month's average rating falls in ``monthly_tier``."""

    def pay_sql(tier: Tier) -> str:
        return f"greatest(order_total_sum * {tier.percent} * 0.01, {tier.minimum})"

    if not policy.cap_tier_by_delivery or monthly_tier == policy.tiers[0]:
        return pay_sql(monthly_tier)
    # Use the first tier, from the second up to the monthly tier, whose upper bound exceeds the delivery's rating.
    branches = " ".join(
        f"WHEN rate < {next_tier.from_rating:f} THEN {pay_sql(tier)}"
        for tier, next_tier in zip(policy.tiers[1:], policy.tiers[2:])
        if tier.from_rating <= monthly_tier.from_rating
    )
    return (
        f"CASE {branches} ELSE {pay_sql(policy.tiers[-1])} END"
        if branches
        else pay_sql(monthly_tier)
    )


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.selectExpr(*columns, f"* EXCEPT ({', '.join(columns)})")
