"""Load a dimension, fact or mart and its dependencies into an empty warehouse, and return it with natural keys."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans.refresh import refresh_warehouse
from tiffin.queries.common import create_scratch_warehouse
from tiffin.sources.feeds import Feeds

PRODUCT_COLUMNS = (
    "product_key",
    "active_from",
    "active_to",
    "restaurant_key",
    "restaurant_active_from",
    "product_name",
    "product_price",
)
SALES_COLUMNS = (
    "order_key",
    "product_key",
    "product_active_from",
    "product_count",
    "product_price",
    "total_sum",
    "bonus_payment",
    "bonus_grant",
)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with their originally stored name and login."""
    return _load_table(spark, folder, "dm_users").select(
        "user_key", "user_name", "user_login"
    )


def dim_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Return couriers with their current name and surname."""
    return _load_table(spark, folder, "dm_couriers").select(
        "courier_key", "courier_name", "courier_surname"
    )


def dim_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivery address ever recorded."""
    return _load_table(spark, folder, "dm_addresses").select(
        "street_name", "house_num", "flat_num"
    )


def dim_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order timestamp ever recorded, with its calendar fields."""
    return _load_table(spark, folder, "dm_timestamps").select(
        "ts", "year", "month", "day", "time", "date"
    )


def dim_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 restaurant history, tracking name changes."""
    return _load_table(spark, folder, "dm_restaurants").select(
        "restaurant_key", "active_from", "active_to", "restaurant_name"
    )


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 product history, tracking changes to restaurant version, name and price."""
    return _load_table(spark, folder, "dm_products").select(*PRODUCT_COLUMNS)


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders with their user and the restaurant version active at order time."""
    return _load_table(spark, folder, "dm_orders").select(
        "order_key",
        "user_key",
        "restaurant_key",
        "restaurant_active_from",
        "order_ts",
        "order_status",
    )


def dim_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return deliveries with their courier and address."""
    return _load_table(spark, folder, "dm_deliveries").select(
        "delivery_key",
        "courier_key",
        "street_name",
        "house_num",
        "flat_num",
        "delivery_date",
    )


def fact_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating, order total and tip for each delivery with a matching order."""
    return _load_table(spark, folder, "fct_order_deliveries").select(
        "delivery_key",
        "order_key",
        "delivery_date",
        "rate",
        "order_total_sum",
        "tip_sum",
    )


def fact_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per closed order and product, with the bonuses spent and earned."""
    return _load_table(spark, folder, "fct_product_sales").select(*SALES_COLUMNS)


def mart_settlement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily amount owed to each restaurant."""
    return _load_table(spark, folder, "dm_settlement_report")


def mart_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly amount owed to each courier."""
    return _load_table(spark, folder, "dm_courier_ledger")


def _load_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    refresh_warehouse(warehouse, Feeds(spark, folder).envelopes, [table])
    return warehouse.read(table)
