"""Exact co-occurrence counts for frequent item pairs in baskets."""

from pyspark.sql import DataFrame

from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.operators.sequences import over
from tiffin.storage.scratch import materialize

LARGE_BASKET_THRESHOLD = 64


def find_frequent_pairs(
    baskets: DataFrame, min_support: int, size_threshold: int = LARGE_BASKET_THRESHOLD
) -> DataFrame:
    """Find pairs ``item_a < item_b`` that co-occur in at least ``min_support`` baskets of a ``market``.

    ``baskets`` has the columns ``market`` and ``items``, an array without duplicates. The result counts
    the baskets containing both items (``support``) and each item (``support_a``, ``support_b``).

    Generating all pairs is quadratic in basket size, so three lossless optimizations are applied first:

    1. Identical baskets are deduplicated and weighted by their count.
    2. Items with support below ``min_support`` are pruned.
    3. Among large baskets, each item is held out of its ``min_support - 1`` largest. A frequent pair
       also co-occurs in another basket, so it is still found, and lookups complete its count.

    The remaining items of a large basket are paired in blocks distributed across the cluster.
    """
    basket_items = materialize(_explode_baskets(baskets), "members")
    large_basket_items = basket_items.where(f"basket.size > {size_threshold}")
    frequent_items = materialize(
        _find_frequent_items(basket_items, large_basket_items, min_support), "items"
    )

    eligible = lookup_join(
        basket_items, frequent_items, ["market", "item"], "inner"
    ).where("NOT array_contains(held, basket)")
    pairs = summarize(
        _generate_pairs_in_blocks(eligible, size_threshold),
        ["market", "item_a", "item_b"],
        seen="sum(weight)",
    )
    for side in "ab":
        renamed = frequent_items.selectExpr(
            "market",
            *(f"{name} AS {name}_{side}" for name in ("item", "support", "held")),
        )
        pairs = lookup_join(pairs, renamed, ["market", f"item_{side}"], "inner")
    candidates = pairs.where(
        f"seen >= {min_support} OR size(held_a) + size(held_b) > 0"
    )
    return _with_full_support(candidates, large_basket_items).where(
        f"support >= {min_support}"
    )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct basket and item. ``basket`` is a unique ID that sorts by basket size."""
    distinct_baskets = summarize(
        baskets, ["market", "array_sort(items) AS items"], weight="count(*)"
    )
    id_expr = (
        "struct(size(items) AS size, monotonically_increasing_id() AS number) AS basket"
    )
    return distinct_baskets.selectExpr("*", id_expr).selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (place, item)"
    )


def _find_frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Return the items that meet ``min_support``. ``held`` lists the large baskets each is held out of."""
    size_window = over(["market", "item"], ["basket DESC"])
    largest_baskets = (
        large_basket_items.where(f"weight < {min_support}")
        .selectExpr("*", f"row_number() {size_window} AS size_rank")
        .where(f"size_rank < {min_support}")
        .selectExpr("*", f"sum(weight) {size_window} AS held_weight")
        .where(f"held_weight < {min_support}")
    )
    held_out = summarize(
        largest_baskets, ["market", "item"], held="collect_list(basket)"
    )
    item_support = summarize(
        basket_items, ["market", "item"], support="sum(weight)"
    ).where(f"support >= {min_support}")
    return item_support.join(held_out, ["market", "item"], "left").selectExpr(
        "market", "item", "support", "coalesce(held, array()) AS held"
    )


def _with_full_support(pairs: DataFrame, large_basket_items: DataFrame) -> DataFrame:
    """Complete each pair's support by adding the held-out baskets that contain both items."""
    probes = pairs.selectExpr(
        "* EXCEPT (held_a, held_b)",
        """inline_outer(concat(
            transform(held_a, held -> struct(held AS basket, item_b AS item)),
            transform(array_except(held_b, held_a), held -> struct(held AS basket, item_a AS item))))""",
    )
    return summarize(
        lookup_join(
            probes,
            large_basket_items.select("basket", "item", "weight"),
            ["basket", "item"],
        ),
        ["market", "item_a", "item_b", "support_a", "support_b"],
        support="max(seen) + coalesce(sum(weight), 0)",
    )


def _generate_pairs_in_blocks(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate the item pairs of each basket, exploding any one row into at most ``block_size`` squared pairs."""
    blocks = summarize(
        basket_items,
        ["market", "basket", "weight", f"place div {block_size} AS block"],
        items="collect_list(item)",
    )
    block_pairs = summarize(
        blocks.selectExpr(
            "*", f"explode(sequence(0, (basket.size - 1) div {block_size})) AS other"
        ),
        [
            "market",
            "basket",
            "weight",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
        ],
        lower="first(items) FILTER (WHERE block <= other)",
        upper="first(items) FILTER (WHERE block >= other)",
    )
    return (
        block_pairs.selectExpr("market", "weight", "upper", "explode(lower) AS item_a")
        .selectExpr("market", "weight", "item_a", "explode(upper) AS item_b")
        .where("item_a < item_b")
    )
