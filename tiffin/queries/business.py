"""Sales, menu, customer and operations reports computed directly from the feeds."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.constraints import filter_valid
from tiffin.plans.staging import latest_reads, screen_bonus_rows
from tiffin.plans.views import DerivedModel, settlements
from tiffin.reports import customers, menus, operations, sales
from tiffin.sources.documents import ITEM_KEYS
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import materialize, new_scratch_path
from tiffin.storage.table import Table


def sales_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export denormalized sales lines, partitioned so that each month can be read or overwritten independently."""
    model = DerivedModel(Feeds(spark, folder))
    detail_df = sales.build_sales_detail(
        model.sales, model.users, model.restaurants, model.products
    )
    return sales.export_by_month(
        Table(spark, new_scratch_path(spark, "sales-detail"), period="month"), detail_df
    )


def top_products_by_restaurant(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling products per restaurant and month."""
    return sales.get_top_products(DerivedModel(Feeds(spark, folder)).sales)


def restaurant_rolling_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each restaurant's daily sales with rolling seven-day and month-to-date totals."""
    return sales.compute_rolling_sales(settlements(DerivedModel(Feeds(spark, folder))))


def menu_price_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare charged prices with the menu prices in effect at the time."""
    model = DerivedModel(Feeds(spark, folder))
    return sales.audit_prices(model.sales, model.products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find the product pairs frequently ordered together at each restaurant."""
    orders_df = Feeds(spark, folder).closed_orders("restaurant_key", items=ITEM_KEYS)
    baskets_df = orders_df.selectExpr(
        "restaurant_key", f"{sales.BASKET_SQL} AS products"
    )
    return sales.find_frequent_product_pairs(
        materialize(
            baskets_df.where("restaurant_key IS NOT NULL AND size(products) > 0"),
            "baskets",
        )
    )


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently ordered products across all restaurants."""
    return sales.find_frequent_products(
        Feeds(spark, folder).closed_orders(items=ITEM_KEYS)
    )


def menu_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List every menu item addition, removal, price change and rename."""
    return menus.build_change_log(Feeds(spark, folder).versions("restaurants", "menu"))


def dim_products_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product history using the legacy rule that ignores prices, and report the changes it misses."""
    return menus.build_history_ignoring_prices(
        DerivedModel(Feeds(spark, folder)).products
    )


def customer_bonus_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's running bonus balance and flag overdrafts."""
    feeds = Feeds(spark, folder)
    return customers.compute_bonus_balance(
        feeds.closed_orders("user_key"), feeds.bonus_events()
    )


def customer_bonus_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loyalty rank that each bonus account has reached."""
    feeds = Feeds(spark, folder)
    accounts_df, ranks_df = (
        latest_reads(
            None, filter_valid(screen_bonus_rows(feeds.table(f"bonus_{feed}"), feed))
        )
        for feed in ("users", "ranks")
    )
    return customers.assign_loyalty_ranks(
        accounts_df, ranks_df, DerivedModel(feeds).sales
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        Feeds(spark, folder).closed_orders("user_key")
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers per restaurant and month, with subtotals and a grand total."""
    return customers.estimate_distinct_customers(
        Feeds(spark, folder).closed_orders("user_key", "restaurant_key")
    )


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of customers connected by shared delivery addresses."""
    feeds = Feeds(spark, folder)
    user_addresses_df = customers.get_user_address_pairs(
        feeds.current("orders", "user_key"),
        feeds.current("deliveries", "order_key", "address"),
    )
    return customers.find_linked_accounts(materialize(user_addresses_df, "sightings"))


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return order status transitions and their durations."""
    return operations.compute_status_transitions(
        Feeds(spark, folder).versions("orders", "order_status")
    )


def delivery_times_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery times and ratings by the order's weekday and hour."""
    feeds = Feeds(spark, folder)
    deliveries_df = feeds.current("deliveries", "order_key", "delivery_ts", "rate")
    return operations.compute_delivery_times_by_hour(
        operations.build_trips(deliveries_df, feeds.closed_orders())
    )


def approx_delivery_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper quantiles of delivery time for each restaurant."""
    feeds = Feeds(spark, folder)
    deliveries_df = feeds.current("deliveries", "order_key", "delivery_ts")
    return operations.estimate_delivery_quantiles(
        operations.build_trips(deliveries_df, feeds.closed_orders("restaurant_key"))
    )


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each courier's deliveries into shifts based on the gaps between them."""
    return operations.sessionize_courier_shifts(
        Feeds(spark, folder).current(
            "deliveries", "courier_key", "delivery_ts", "tip_sum"
        )
    )
