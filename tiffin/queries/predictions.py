"""Queries that train models on orders before a cutoff and predict for the period after it."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import timestamp_literal
from tiffin.learning import demand, ratings, suggestions, trips
from tiffin.queries.common import CUTOFF
from tiffin.reports import operations
from tiffin.sources.documents import ITEM_KEYS
from tiffin.sources.feeds import Feeds


def adjusted_courier_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's rating, adjusted for restaurant effects."""
    feeds = Feeds(spark, folder)
    deliveries = feeds.current("deliveries", "order_key", "courier_key", "rate")
    return ratings.compute_adjusted_ratings(
        deliveries, feeds.current("orders", "restaurant_key")
    )


def predict_delivery_minutes(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each trip after the cutoff."""
    feeds = Feeds(spark, folder)
    deliveries = feeds.current(
        "deliveries", "order_key", "delivery_ts", "courier_key", "address"
    )
    orders = feeds.closed_orders("restaurant_key", items=ITEM_KEYS)
    return trips.predict_minutes(operations.build_trips(deliveries, orders), cutoff)


def predict_low_rating(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the predicted probability of a low rating and the actual outcome for each trip after the cutoff."""
    feeds = Feeds(spark, folder)
    deliveries = feeds.current(
        "deliveries", "order_key", "delivery_ts", "courier_key", "rate"
    )
    return trips.predict_low_rating(
        operations.build_trips(deliveries, feeds.closed_orders("restaurant_key")),
        cutoff,
    )


def forecast_restaurant_orders(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return forecast and actual closed order counts per restaurant for the two weeks starting at the cutoff."""
    return demand.forecast_orders(
        Feeds(spark, folder).closed_orders("restaurant_key"), cutoff.date()
    )


def recommend_products(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend five products for each customer."""
    orders = Feeds(spark, folder).closed_orders(
        "user_key", "restaurant_key", items=ITEM_KEYS
    )
    return suggestions.suggest_products(
        orders.where(f"order_ts < {timestamp_literal(cutoff)}")
    )
