"""Delivery and product sales fact tables. Like the dimensions, rows are tagged with the first rule they fail."""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents
from tiffin.model.policy import STANDARD, Policy
from tiffin.operators.constraints import first_match_sql, apply_rules
from tiffin.operators.grouping import struct_sql, summarize
from tiffin.operators.joins import lookup_join, point_in_time_join
from tiffin.sources.documents import CLOSED, VERSION_ORDER, current

DELIVERY_FACT_RULES = {
    "bad_measure": "rate IS NULL OR order_sum IS NULL OR tip_sum IS NULL",
    "no_reference": "courier_key IS NULL OR order_key IS NULL",
    "unknown_order": "order_known IS NULL",
}
ORDER_ITEM_RULES = {
    "no_product": "product_key IS NULL",
    "bad_quantity": "quantity IS NULL",
    "bad_price": "price IS NULL",
}
SALES_LINE_RULES = {
    "unknown_product": "product_active_from IS NULL",
    "conflicting_prices": "prices_differ",
    "overflow": "total_sum IS NULL OR bonus_payment IS NULL OR bonus_grant IS NULL",
}

# Denormalized onto each sales line so that marts and reports do not need to join back to orders.
_ORDER_COLUMNS = (
    "order_key",
    "order_ts",
    "user_key",
    "restaurant_key",
    "restaurant_active_from",
)


def get_delivery_measures(versions: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the current version of each delivery.

    With ``policy.ignore_sum_corrections``, ``order_sum`` is the first non-null value for the delivery and order.
    """
    if not policy.ignore_sum_corrections:
        return current(versions)
    group_keys = ["object_id", "order_key"]
    sort_key = struct_sql(VERSION_ORDER)
    latest_per_order = summarize(
        versions,
        group_keys,
        _last=f"max_by({struct_sql(versions.drop(*group_keys, 'order_sum').columns)}, {sort_key})",
        order_sum=f"min_by(order_sum, {sort_key}) FILTER (WHERE order_sum IS NOT NULL AND order_key IS NOT NULL)",
    )
    return current(latest_per_order.selectExpr(*group_keys, "_last.*", "order_sum"))


def build_order_deliveries(deliveries: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one row per delivery with its rating, order total and tip, regardless of order status."""
    rounded = deliveries.selectExpr(
        "* EXCEPT (tip_sum)",
        f"{round_to_cents('order_sum')} AS order_total_sum",
        f"{round_to_cents('tip_sum')} AS tip_sum",
    )
    known_orders = orders.selectExpr("order_key", "true AS order_known")
    return apply_rules(
        lookup_join(rounded, known_orders, ["order_key"]), DELIVERY_FACT_RULES
    )


def build_product_sales(
    orders: DataFrame, bonus_events: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one sales line per closed order and product, with the ordered price and bonus amounts.

    ``orders`` contains dimension rows with their ``items``. Items for the same product are merged into
    one line and must have the same price. The product may be on any restaurant's menu.
    """
    closed_orders = orders.where(f"order_status = '{CLOSED}'").join(
        bonus_events, "order_key", "left"
    )
    lines = summarize(
        explode_items_and_payments(closed_orders, *_ORDER_COLUMNS),
        [
            *_ORDER_COLUMNS,
            "product_key",
            f"if(is_item, {first_match_sql(ORDER_ITEM_RULES)}, NULL) AS item_rule",
        ],
        is_ordered="bool_or(is_item)",
        product_count="try_cast(sum(quantity) AS int)",
        lowest_price="min(price)",
        highest_price="max(price)",
        spent="sum(bonus_payment)",
        earned="sum(bonus_grant)",
    ).where("is_ordered")
    # Round amounts before the join to avoid shuffling high-precision decimals.
    priced_lines = lines.selectExpr(
        "* EXCEPT (lowest_price, highest_price, spent, earned)",
        "lowest_price != highest_price AS prices_differ",
        f"{round_to_cents('lowest_price')} AS product_price",
        f"{round_to_cents('product_count * lowest_price')} AS total_sum",
        f"{round_to_cents('coalesce(spent, 0)')} AS bonus_payment",
        f"{round_to_cents('coalesce(earned, 0)')} AS bonus_grant",
    )
    product_versions = products.selectExpr("product_key", "active_from", "active_to")
    joined = point_in_time_join(
        priced_lines, product_versions, "product_key", "order_ts"
    )
    return joined.withColumnRenamed("active_from", "product_active_from").selectExpr(
        "* EXCEPT (item_rule, prices_differ, active_to)",
        f"coalesce(item_rule, {first_match_sql(SALES_LINE_RULES)}) AS rule",
    )


def explode_items_and_payments(
    orders: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode each order's ``items`` (flagged by ``is_item``) and bonus ``payments`` into rows.

    Grouping the result by product matches bonuses to items within each order, without a join.
    """
    return orders.selectExpr(
        *passthrough_columns,
        """inline(flatten(array_compact(array(
            transform(items, item -> struct(true AS is_item, item.product_key,
                item.quantity, item.price, NULL AS bonus_payment, NULL AS bonus_grant)),
            transform(payments, entry -> struct(false AS is_item, entry.product_key,
                NULL AS quantity, NULL AS price, entry.bonus_payment, entry.bonus_grant))))))""",
    )
