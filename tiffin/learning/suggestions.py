"""Product recommendations based on order history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, inline

from tiffin.operators.grouping import summarize, union_all
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import over
from tiffin.reports.sales import BASKET_SQL
from tiffin.storage.scratch import materialize


def suggest_products(
    closed_orders: DataFrame, top_n: int = 5, repurchase_weight: float = 0.2
) -> DataFrame:
    """Return the ``top_n`` products that each customer is most likely to order next.

    Customers tend to reorder from the same restaurants, so a product's score is the customer's purchase count
    at a restaurant times the product's share of that restaurant's sales, plus ``repurchase_weight`` per
    purchase of the product itself. A product the customer has never bought can only qualify if it is in its
    restaurant's ``top_n``, so the rest are not scored. Short lists are padded with the overall best sellers,
    which score 0.
    """
    purchases = closed_orders.where("user_key IS NOT NULL").selectExpr(
        "user_key",
        "coalesce(restaurant_key, '') AS restaurant_key",
        f"explode({BASKET_SQL}) AS product_key",
    )
    purchase_counts = materialize(
        summarize(purchases, purchases.columns, own="count(*)"), "purchases"
    )
    product_sales = summarize(
        purchase_counts, ["restaurant_key", "product_key"], sold="sum(own)"
    )
    shares = lookup_join(
        product_sales,
        summarize(product_sales, ["restaurant_key"], all_sold="sum(sold)"),
        ["restaurant_key"],
    )
    shares = materialize(shares.selectExpr("*", "sold / all_sold AS share"), "shares")
    user_restaurants = summarize(
        purchase_counts, ["user_key", "restaurant_key"], visits="sum(own)"
    )

    repurchase_candidates = lookup_join(
        lookup_join(purchase_counts, user_restaurants, ["user_key", "restaurant_key"]),
        shares,
        ["restaurant_key", "product_key"],
    )
    top_products = summarize(
        _top_n_per_key(shares, "restaurant_key", ["share DESC"], top_n),
        ["restaurant_key"],
        best="collect_list(struct(product_key, share))",
    )
    restaurant_candidates = lookup_join(
        user_restaurants, top_products, ["restaurant_key"]
    ).selectExpr("user_key", "visits", "inline(best)")
    best_sellers = (
        summarize(shares, ["product_key"], popularity="sum(sold)")
        .orderBy(desc("popularity"), "product_key")
        .limit(top_n)
        .selectExpr("collect_list(struct(product_key, popularity))")
    )
    fallback_candidates = (
        user_restaurants.select("user_key")
        .distinct()
        .select("user_key", inline(best_sellers.scalar()))
    )

    scored = summarize(
        union_all([repurchase_candidates, restaurant_candidates, fallback_candidates]),
        ["user_key", "product_key"],
        score=f"max(coalesce(visits * share, 0) + {repurchase_weight} * coalesce(own, 0))",
        popularity="max(popularity)",
    )
    suggestions = _top_n_per_key(
        scored, "user_key", ["score DESC", "popularity DESC"], top_n
    )
    return suggestions.selectExpr(
        "user_key", "place AS suggestion_rank", "product_key", "score"
    )


def _top_n_per_key(df: DataFrame, key: str, order: list[str], top_n: int) -> DataFrame:
    ranked = df.selectExpr(
        "*", f"row_number() {over([key], [*order, 'product_key'])} AS place"
    )
    return ranked.where(f"place <= {top_n}")
