"""Operational reports on order status transitions, delivery times and courier shifts."""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import ratio, total
from tiffin.functions.times import (
    cut_to_second,
    epoch_seconds,
    month_start,
    seconds_between,
)
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.operators.quantiles import exact_quantiles
from tiffin.operators.sequences import RANGE_BUCKET_SQL, collapse_runs, over
from tiffin.sources.documents import VERSION_ORDER
from tiffin.storage.scratch import materialize

SHIFT_GAP_SECONDS = 7200
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_trips(deliveries: DataFrame, closed_orders: DataFrame) -> DataFrame:
    """Join current deliveries to closed orders and add ``seconds`` from order to delivery (may be negative).

    Both sides grow with order volume, so a sort-merge join is forced. Without the hint Spark would
    broadcast one side, because it greatly underestimates the size of fields parsed from JSON.
    """
    timestamped = deliveries.where("delivery_ts IS NOT NULL").drop(*VERSION_ORDER)
    orders = closed_orders.hint("merge")
    joined = lookup_join(
        timestamped.withColumnRenamed("object_id", "delivery_key"),
        orders,
        ["order_key"],
        "inner",
    )
    return joined.selectExpr(
        "*", f"{seconds_between('order_ts', 'delivery_ts')} AS seconds"
    )


def compute_delivery_times_by_hour(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 trip duration and the mean rating by order weekday and hour."""
    group_keys = ["order_weekday", "order_hour"]
    duration_counts = summarize(
        trips.where("seconds >= 0"),
        [
            "weekday(date(order_ts)) + 1 AS order_weekday",
            "hour(order_ts) AS order_hour",
            "seconds",
        ],
        trips="count(*)",
        rated="count_if(rate > 0)",
        rate_sum="sum(rate)",
    )
    duration_counts = materialize(duration_counts, "lengths")
    totals = summarize(
        duration_counts,
        group_keys,
        trips="sum(trips)",
        over_an_hour="sum(if(seconds > 3600, trips, 0))",
        rate_avg=ratio("sum(rate_sum)", "sum(rated)", 7, 2),
    )
    quantiles = exact_quantiles(
        duration_counts,
        group_keys,
        "seconds",
        "trips",
        {"median_seconds": "0.5", "p90_seconds": "0.9"},
    )
    return totals.join(quantiles, group_keys).select(
        *group_keys,
        "trips",
        "median_seconds",
        "p90_seconds",
        "over_an_hour",
        "rate_avg",
    )


def estimate_delivery_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trip duration per restaurant using bounded-size quantile sketches."""
    summaries = summarize(
        trips.where("seconds >= 0 AND restaurant_key IS NOT NULL"),
        ["restaurant_key"],
        trips="count(*)",
        max_seconds="max(seconds)",
        found=f"approx_percentile(seconds, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    )
    return summaries.selectExpr(
        "* EXCEPT (found)",
        "found[0] AS p50_seconds",
        "found[1] AS p90_seconds",
        "found[2] AS p99_seconds",
    )


def sessionize_courier_shifts(
    deliveries: DataFrame, gap_seconds: int = SHIFT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts, splitting on gaps longer than ``gap_seconds``.

    A time bucket of that width cannot contain such a gap, so deliveries are pre-aggregated per bucket.
    The window then processes only a few rows per courier and day, regardless of delivery volume.
    """
    timestamped = deliveries.where(
        "courier_key IS NOT NULL AND delivery_ts IS NOT NULL"
    ).selectExpr("courier_key", "tip_sum", f"{cut_to_second('delivery_ts')} AS moment")
    buckets = summarize(
        timestamped,
        ["courier_key", f"floor({epoch_seconds('moment')} / {gap_seconds}) AS slot"],
        opened="min(moment)",
        closed="max(moment)",
        deliveries="count(*)",
        tips="sum(tip_sum)",
    )
    window = over(["courier_key"], ["slot"])
    sessionized = buckets.selectExpr(
        "*",
        f"coalesce(opened - lag(closed) {window} > INTERVAL {gap_seconds} SECONDS, true) AS starts_shift",
    ).selectExpr("*", f"int(count_if(starts_shift) {window}) AS shift_number")
    return summarize(
        sessionized,
        ["courier_key", "shift_number"],
        shift_start="min(opened)",
        shift_end="max(closed)",
        deliveries="sum(deliveries)",
        tips_sum=total("tips"),
    ).select(
        "courier_key",
        "shift_start",
        "shift_end",
        "shift_number",
        "deliveries",
        "tips_sum",
    )


def compute_status_transitions(versions: DataFrame) -> DataFrame:
    """Aggregate order status transitions by month, with the time spent in the previous status."""
    statuses = versions.where("order_status IS NOT NULL").distinct()
    status_cols = ["order_status"]
    runs = collapse_runs(
        statuses,
        ["object_id"],
        VERSION_ORDER,
        RANGE_BUCKET_SQL,
        status_cols,
        foreseen=status_cols,
    )
    transitions = runs.where("next_run IS NOT NULL").selectExpr(
        "object_id",
        f"{month_start('next_run.update_ts')} AS month",
        "order_status AS from_status",
        "next_run.order_status AS to_status",
        f"{seconds_between('update_ts', 'next_run.update_ts')} AS seconds",
    )
    return summarize(
        transitions,
        ["month", "from_status", "to_status"],
        transitions="count(*)",
        orders_count="count(DISTINCT object_id)",
        mean_seconds=ratio("sum(seconds)", "count(*)", 24, 2),
        max_seconds="max(seconds)",
    )
