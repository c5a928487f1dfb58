"""Customer reports: bonus balances, loyalty ranks, retention and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tiffin.functions.numbers import round_to_cents, ratio, total, sum_array
from tiffin.functions.times import month_start, format_month
from tiffin.operators.graph import connected_components
from tiffin.operators.grouping import get_latest_records, summarize
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import (
    RANGE_BUCKET_SQL,
    collapse_runs,
    with_running_aggregate,
)
from tiffin.reports.finance import cube_by_restaurant_and_month
from tiffin.storage.scratch import materialize

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14
# All monetary amounts are below 2 ** 80.
_MAX_LOG2_BUCKET = 80


def compute_bonus_balance(
    closed_orders: DataFrame, bonus_events: DataFrame
) -> DataFrame:
    """Compute each customer's running bonus balance per order and flag orders that overdraw it."""
    transactions = bonus_events.selectExpr(
        "order_key",
        f"{sum_array('payments', 'element.bonus_grant')} AS earned",
        f"{sum_array('payments', 'element.bonus_payment')} AS spent",
    )
    orders = closed_orders.where("user_key IS NOT NULL").select(
        "order_key", "user_key", "order_ts"
    )
    balances = with_running_aggregate(
        orders.join(transactions, "order_key"),
        ["user_key"],
        ["order_ts", "order_key"],
        RANGE_BUCKET_SQL,
        "earned - spent",
        "net",
    )
    return balances.selectExpr(
        "* EXCEPT (net)",
        f"{round_to_cents('net', 24)} AS balance",
        "spent > greatest(net - earned + spent, 0) AS overdrawn",
    )


def assign_loyalty_ranks(
    accounts: DataFrame, ranks: DataFrame, sales: DataFrame
) -> DataFrame:
    """Return each bonus account with its customer's total spend, loyalty rank and amount left to the next rank."""
    spending = lookup_join(
        accounts.selectExpr("id AS account_id", "order_user_id AS user_key"),
        summarize(sales, ["user_key"], spent=total("total_sum")),
        ["user_key"],
    ).selectExpr("account_id", "user_key", "coalesce(spent, 0) AS spent_sum")
    join_condition = f"""magnitude = {_log2_bucket_sql("spent_sum")}
        AND spent_sum >= band_start AND (spent_sum < band_end OR band_end IS NULL)"""
    return spending.join(
        _build_spending_bands(ranks), expr(join_condition), "left"
    ).selectExpr(
        *spending.columns,
        "rank.id AS rank_id",
        "rank.rank_name",
        "rank.bonus_percent",
        "cast(band_end - spent_sum AS decimal(19, 5)) AS to_next_rank",
    )


def _build_spending_bands(ranks: DataFrame) -> DataFrame:
    """Build the spending band for each ``rank``, plus an unranked band below the lowest threshold.

    Each band is exploded into every log2 bucket it overlaps, so looking up an account's band is
    an equi-join regardless of the number of ranks.
    """
    thresholds = get_latest_records(
        ranks.withColumnRenamed("min_payment_threshold", "threshold"),
        ["threshold"],
        ["id"],
    )
    bands = collapse_runs(
        thresholds, [], ["threshold"], _log2_bucket_sql("threshold"), tracked=["id"]
    ).selectExpr(
        """stack(2,
            threshold, next_run.threshold, struct(id, rank_name, bonus_percent),
            if(is_first_run, least(threshold, 0), NULL), threshold, NULL) AS (band_start, band_end, rank)"""
    )
    buckets_sql = f"sequence({_log2_bucket_sql('band_start')}, coalesce({_log2_bucket_sql('band_end')}, {_MAX_LOG2_BUCKET}))"
    return bands.where("band_start IS NOT NULL").selectExpr(
        "*", f"explode({buckets_sql}) AS magnitude"
    )


def _log2_bucket_sql(amount: str) -> str:
    return f"int(log2({amount} + 1))"


def compute_cohort_retention(closed_orders: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order."""
    user_months = summarize(
        closed_orders.where("user_key IS NOT NULL"),
        ["user_key", f"{month_start('order_ts')} AS month"],
        orders="count(*)",
    ).selectExpr("*", "min(month) OVER (PARTITION BY user_key) AS cohort_month")
    month_offset_sql = (
        "(year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)"
    )
    cohorts = summarize(
        user_months,
        ["cohort_month", f"{month_offset_sql} AS months_later"],
        active_users="count(*)",
        orders_count="sum(orders)",
    )
    cohorts_with_size = cohorts.selectExpr(
        "*", "max(active_users) OVER (PARTITION BY cohort_month) AS cohort_users"
    )
    return cohorts_with_size.selectExpr(
        "*", f"{ratio('active_users', 'cohort_users', 5, 4)} AS retention"
    )


def estimate_distinct_customers(closed_orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by restaurant and month. Rollups merge HLL sketches instead of rescanning orders."""
    sketches = summarize(
        closed_orders.where("restaurant_key IS NOT NULL AND user_key IS NOT NULL"),
        ["restaurant_key", f"{format_month('order_ts')} AS month_text"],
        orders="count(*)",
        customers=f"hll_sketch_agg(xxhash64(user_key), {SKETCH_PRECISION})",
    )
    return cube_by_restaurant_and_month(
        sketches,
        orders_count="sum(orders)",
        customers_estimate="hll_sketch_estimate(hll_union_agg(customers))",
    )


def get_user_address_pairs(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the distinct ``user_key`` and ``address`` pairs in current order and delivery documents."""
    order_users = orders.where("user_key IS NOT NULL").selectExpr(
        "object_id AS order_key", "user_key"
    )
    order_addresses = deliveries.where("address IS NOT NULL").selectExpr(
        "order_key", "address"
    )
    return (
        lookup_join(order_addresses, order_users, ["order_key"], "inner")
        .select("user_key", "address")
        .distinct()
    )


def find_linked_accounts(user_addresses: DataFrame) -> DataFrame:
    """Group users into connected components based on shared addresses.

    Each user is linked only to the minimum user key at an address, so an address with many users
    produces a star graph instead of an edge for every pair.
    """
    address_hubs = summarize(user_addresses, ["address"], host="min(user_key)")
    edges = lookup_join(user_addresses, address_hubs, ["address"], "inner")
    components = connected_components(
        edges.selectExpr("user_key AS source", "host AS target")
    )
    members = (
        summarize(edges, ["user_key"], hosted="count_if(user_key = host)")
        .join(components.withColumnRenamed("node", "user_key"), "user_key", "left")
        .selectExpr("user_key", "hosted", "coalesce(component, user_key) AS component")
    )
    members = materialize(members, "members")
    groups = summarize(
        members,
        ["component"],
        group_key="min(user_key)",
        group_users="count(*)",
        group_addresses="sum(hosted)",
    )
    return lookup_join(members, groups, ["component"], "inner").drop(
        "component", "hosted"
    )
