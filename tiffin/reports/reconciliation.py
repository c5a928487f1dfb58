"""Reconciliation reports across the order, delivery and bonus systems."""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents, total, sum_array
from tiffin.model.facts import explode_items_and_payments
from tiffin.operators.constraints import first_match_sql
from tiffin.operators.grouping import summarize
from tiffin.sources.documents import CLOSED

_IS_CLOSED = f"coalesce(order_status = '{CLOSED}' AND order_ts IS NOT NULL, false)"
_ORDER_FINDINGS = {"unknown_order": "closed IS NULL", "not_closed": "NOT closed"}
DELIVERY_FINDINGS = {
    **_ORDER_FINDINGS,
    "undelivered": "deliveries IS NULL",
    "several_deliveries": "deliveries > 1",
    "sum_differs": "NOT delivered_sum <=> items_total",
    "ok": "true",
}
BONUS_FINDINGS = {
    **_ORDER_FINDINGS,
    "not_in_order": "line_total IS NULL",
    "overpaid": "bonus_payment > line_total",
}


def reconcile_orders_with_deliveries(
    orders: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return one finding per order that is closed or referenced by a delivery, using current versions of both."""
    order_totals = orders.selectExpr(
        "object_id AS order_key",
        f"{_IS_CLOSED} AS closed",
        f"if(closed, {sum_array('items', 'element.quantity * element.price')}, NULL) AS items_total",
    )
    delivery_totals = summarize(
        deliveries.where("order_key IS NOT NULL"),
        ["order_key"],
        deliveries="count(*)",
        delivered_sum=round_to_cents("sum(order_sum)", 24),
    )
    return (
        order_totals.join(delivery_totals, "order_key", "full")
        .where("closed OR deliveries IS NOT NULL")
        .selectExpr(
            "order_key",
            "items_total",
            "coalesce(deliveries, 0) AS deliveries",
            "delivered_sum",
            f"{first_match_sql(DELIVERY_FINDINGS)} AS finding",
        )
    )


def reconcile_bonuses_with_orders(
    bonus_events: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return bonus entries that match no product in a closed order, or whose payment exceeds the line total."""
    states = orders.selectExpr(
        "object_id AS order_key",
        f"{_IS_CLOSED} AS closed",
        "if(closed, items, NULL) AS items",
    )
    product_totals = summarize(
        explode_items_and_payments(
            bonus_events.join(states, "order_key", "left"), "order_key", "closed"
        ),
        ["order_key", "product_key", "closed"],
        has_entry="NOT bool_and(is_item)",
        bonus_payment=total("bonus_payment"),
        bonus_grant=total("bonus_grant"),
        line_total=round_to_cents("sum(quantity * price)", 24),
    )
    return (
        product_totals.where("has_entry AND product_key IS NOT NULL")
        .selectExpr(
            "* EXCEPT (closed, has_entry)",
            f"{first_match_sql(BONUS_FINDINGS)} AS finding",
        )
        .where("finding IS NOT NULL")
    )
