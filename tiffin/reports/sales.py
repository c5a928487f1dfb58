"""Sales reports on revenue, pricing and market baskets by restaurant and product."""

from datetime import date

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents, ratio, total
from tiffin.functions.times import month_start, timestamp_literal
from tiffin.operators.cooccurrence import find_frequent_pairs
from tiffin.operators.grouping import summarize, with_global_aggregate
from tiffin.operators.history import HISTORY_END
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import over
from tiffin.storage.scratch import materialize
from tiffin.storage.table import Table

BASKET_SQL = "array_distinct(array_compact(items.product_key))"


def build_sales_detail(
    sales: DataFrame, users: DataFrame, restaurants: DataFrame, products: DataFrame
) -> DataFrame:
    """Build one denormalized row per sales line, with both current names and names as of the order time."""
    detail = lookup_join(
        sales, users.selectExpr("user_key", "user_login"), ["user_key"]
    )
    for entity, history in (("restaurant", restaurants), ("product", products)):
        key = f"{entity}_key"
        name = f"{entity}_name"
        version = f"{entity}_active_from"
        current_names = history.where(
            f"active_to = {timestamp_literal(HISTORY_END)}"
        ).selectExpr(key, f"{name} AS current_{name}")
        detail = lookup_join(
            detail,
            history.selectExpr(key, f"active_from AS {version}", name).join(
                current_names, key
            ),
            [key, version],
        )
    return detail.selectExpr(
        "order_key",
        "product_key",
        f"{month_start('order_ts')} AS month",
        "order_ts",
        "user_key",
        "user_login",
        "restaurant_key",
        "restaurant_name",
        "current_restaurant_name",
        "product_name",
        "current_product_name",
        "product_count",
        "total_sum",
        "bonus_payment",
        "bonus_grant",
    )


def export_by_month(
    target: Table, detail: DataFrame, month: date | None = None
) -> DataFrame:
    """Write ``build_sales_detail`` rows to a table partitioned by month, overwriting only ``month`` if given."""
    existing = target.snapshot()
    if month:
        existing = existing.where(f"period = DATE '{month}'")
        detail = detail.where(f"month = DATE '{month}'")
    return target.replace(existing, detail).rows()


def get_top_products(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue for each restaurant and month, with their revenue share."""
    group_keys = ["restaurant_key", "month"]
    product_sales = summarize(
        sales,
        ["restaurant_key", f"{month_start('order_ts')} AS month", "product_key"],
        revenue=total("total_sum"),
        units="sum(product_count)",
        orders_count="count(*)",
    )
    product_sales = materialize(product_sales, "revenue")
    # Spark applies the rank limit in each task before the shuffle, so large menus stay cheap to rank.
    ranked = product_sales.selectExpr(
        "*",
        f"row_number() {over(group_keys, ['revenue DESC', 'product_key'])} AS sales_rank",
    )
    top_products = ranked.where(f"sales_rank <= {top_n}").join(
        summarize(product_sales, group_keys, all_revenue=total("revenue")), group_keys
    )
    return top_products.selectExpr(
        *group_keys,
        "sales_rank",
        "product_key",
        "revenue",
        "units",
        "orders_count",
        f"{ratio('revenue', 'all_revenue', 5, 4)} AS revenue_share",
    )


def compute_rolling_sales(settlements: DataFrame) -> DataFrame:
    """Compute rolling totals over a gap-filled daily series per restaurant.

    Each window partition holds at most one row per calendar day.
    """
    daily_totals = summarize(
        settlements,
        ["restaurant_key", "settlement_date"],
        sales=total("orders_total_sum"),
        reward=total("restaurant_reward_sum"),
    )
    daily_series = (
        daily_totals.selectExpr(
            "*",
            f"lead(settlement_date) {over(['restaurant_key'], ['settlement_date'])} AS next_date",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, coalesce(datediff(next_date, settlement_date) - 1, 0))) AS days_on",
        )
        .selectExpr(
            "restaurant_key",
            "date_add(settlement_date, days_on) AS sales_date",
            "if(days_on = 0, sales, 0) AS day_sales",
            "if(days_on = 0, reward, 0) AS day_reward",
        )
    )

    def rolling_sales_sql(max_lag: int, min_lag: int) -> str:
        window = over(
            ["restaurant_key"],
            ["sales_date"],
            f"ROWS BETWEEN {max_lag} PRECEDING AND {min_lag} PRECEDING",
        )
        return round_to_cents(f"coalesce(sum(day_sales) {window}, 0)", 24)

    month_window = over(["restaurant_key", month_start("sales_date")], ["sales_date"])
    return daily_series.selectExpr(
        "*",
        f"{rolling_sales_sql(6, 0)} AS sales_7d",
        f"{rolling_sales_sql(13, 7)} AS sales_prior_7d",
        f"{round_to_cents(f'sum(day_reward) {month_window}', 24)} AS reward_month_to_date",
    )


def audit_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compare the prices charged with the menu price for each product version."""
    version_keys = ["product_key", "active_from"]
    sales_by_price = summarize(
        sales,
        ["product_key", "product_active_from AS active_from", "product_price"],
        lines="count(*)",
        units="sum(product_count)",
    )
    return summarize(
        sales_by_price.join(
            products.selectExpr(*version_keys, "product_price AS menu_price"),
            version_keys,
        ),
        [*version_keys, "menu_price"],
        sales_lines="sum(lines)",
        units="sum(units)",
        lines_below_menu="sum(if(product_price < menu_price, lines, 0))",
        lines_above_menu="sum(if(product_price > menu_price, lines, 0))",
        price_gap_sum=total("units * (product_price - menu_price)"),
    )


def find_frequent_product_pairs(baskets: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_baskets`` of a restaurant's ``products`` baskets, with their lift."""
    basket_counts = summarize(baskets, ["restaurant_key"], baskets_all="count(*)")
    pairs = find_frequent_pairs(
        baskets.selectExpr("restaurant_key AS market", "products AS items"), min_baskets
    ).selectExpr(
        "market AS restaurant_key",
        "item_a AS product_a",
        "item_b AS product_b",
        "support AS baskets_both",
        "support_a AS baskets_a",
        "support_b AS baskets_b",
    )
    return lookup_join(pairs, basket_counts, ["restaurant_key"], "inner").selectExpr(
        "*",
        "double(baskets_both) * baskets_all / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_products(
    closed_orders: DataFrame, min_share: str = "0.002"
) -> DataFrame:
    """Find products that account for at least ``min_share`` of all (order, product) pairs.

    The counts are exact. Partial aggregation reduces the shuffle to one row per product and task, so a
    sketch would save little.
    """
    occurrences = closed_orders.selectExpr(f"explode({BASKET_SQL}) AS product_key")
    product_counts = summarize(
        occurrences, ["product_key"], occurrences_estimate="count(*)"
    )
    with_total = with_global_aggregate(
        product_counts, "total_occurrences", "sum(occurrences_estimate)"
    )
    return with_total.where(f"occurrences_estimate >= {min_share} * total_occurrences")
