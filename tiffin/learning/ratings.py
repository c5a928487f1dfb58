"""Courier ratings adjusted for restaurant effects."""

from pyspark.sql import DataFrame

from tiffin.learning.effects import fit_effects
from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize


def compute_adjusted_ratings(
    deliveries: DataFrame,
    orders: DataFrame,
    penalty: float = 5,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute each courier's raw mean rating and adjusted rating (global mean plus courier effect).

    ``penalty`` shrinks each effect towards 0 as if that many average ratings were added, so couriers
    with few deliveries stay close to the global mean.
    """
    rated_deliveries = deliveries.where(
        "courier_key IS NOT NULL AND rate BETWEEN 1 AND 5"
    )
    order_restaurants = orders.where("restaurant_key IS NOT NULL").selectExpr(
        "object_id AS order_key", "restaurant_key"
    )
    factors = ["courier_key", "restaurant_key"]
    cells = summarize(
        lookup_join(rated_deliveries, order_restaurants, ["order_key"], "inner"),
        factors,
        weight="count(*)",
        rate_sum="sum(rate)",
    )
    cells = materialize(cells, "ratings")
    (global_mean,) = cells.selectExpr(
        "coalesce(sum(rate_sum) / sum(weight), 0)"
    ).first()

    effects = fit_effects(
        cells.selectExpr("*", f"rate_sum - {global_mean!r}D * weight AS target"),
        factors,
        penalty,
        tolerance,
    )
    adjusted_ratings = effects.where("factor = 'courier_key'").selectExpr(
        "level AS courier_key", f"{global_mean!r}D + effect AS adjusted_rate"
    )
    raw_ratings = summarize(
        cells,
        ["courier_key"],
        deliveries="sum(weight)",
        raw_rate="sum(rate_sum) / sum(weight)",
    )
    return raw_ratings.join(adjusted_ratings, "courier_key")
