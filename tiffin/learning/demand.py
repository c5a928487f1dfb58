"""Daily order forecasts per restaurant."""

from datetime import date

from pyspark.sql import DataFrame

from tiffin.operators.grouping import summarize
from tiffin.storage.scratch import materialize


def forecast_orders(
    closed_orders: DataFrame,
    start_date: date,
    horizon_days: int = 14,
    half_life_weeks: float = 6,
) -> DataFrame:
    """Forecast each restaurant's closed orders for ``horizon_days`` days from ``start_date``, using only earlier orders.

    Per-restaurant data is too sparse to show a pattern, so weekly seasonality and level are estimated across
    all restaurants and then allocated by each restaurant's share of orders. Weekly weights decay with a
    half-life of ``half_life_weeks``. The output also includes the actual count and a seasonal naive
    baseline: the count on the same weekday in the week before ``start_date``.
    """
    daily_orders = summarize(
        closed_orders.where("restaurant_key IS NOT NULL"),
        ["restaurant_key", f"datediff(date(order_ts), DATE '{start_date}') AS day"],
        orders="count(*)",
    )
    daily_orders = materialize(daily_orders, "daily-orders")
    weight_sql = f"pow(0.5, ((-day - 1) div 7) / {half_life_weeks})"
    history = daily_orders.where("day < 0").selectExpr(
        "*", f"orders * {weight_sql} AS weighted"
    )

    daily_totals = summarize(
        history, ["day"], orders="sum(orders)", weighted="sum(weighted)"
    )
    recent_orders, observed_days, *weighted_by_weekday = daily_totals.selectExpr(
        "coalesce(sum(orders) FILTER (WHERE day >= -14), 0)",
        "least(-min(day), 14)",
        *(
            f"coalesce(sum(weighted) FILTER (WHERE pmod(day, 7) = {weekday}), 0)"
            for weekday in range(7)
        ),
    ).first()
    weekly_orders = recent_orders * 7 / observed_days
    weighted_total = sum(weighted_by_weekday) or 1
    weekday_forecasts = ", ".join(
        f"{weekly_orders * weighted / weighted_total!r}D"
        for weighted in weighted_by_weekday
    )

    restaurant_stats = summarize(
        daily_orders,
        ["restaurant_key"],
        share=f"sum(orders * {weight_sql}) FILTER (WHERE day < 0) / {weighted_total!r}D",
        counts=f"map_from_entries(collect_list(struct(day, orders)) FILTER (WHERE day BETWEEN -7 AND {horizon_days - 1}))",
    )
    horizon = restaurant_stats.where("share IS NOT NULL").selectExpr(
        "*", f"explode(sequence(0, {horizon_days - 1})) AS day"
    )
    return horizon.selectExpr(
        "restaurant_key",
        f"date_add(DATE '{start_date}', day) AS forecast_date",
        f"share * array({weekday_forecasts})[day % 7] AS forecast_orders",
        "coalesce(counts[day], 0) AS actual_orders",
        "coalesce(counts[day % 7 - 7], 0) AS baseline_orders",
    )
