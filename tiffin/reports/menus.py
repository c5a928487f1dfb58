"""Reports on menu changes over time."""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents
from tiffin.model.dimensions import get_tracked_product_columns
from tiffin.model.policy import LEGACY
from tiffin.operators.constraints import first_match_sql
from tiffin.operators.grouping import get_latest_records, summarize
from tiffin.operators.history import build_scd2_history
from tiffin.operators.joins import point_in_time_join
from tiffin.operators.sequences import time_bucket_sql, with_lag
from tiffin.sources.documents import ARRIVAL_ORDER

CHANGE_TYPES = {
    "added": "old IS NULL",
    "removed": "new IS NULL",
    "both": "NOT old.name <=> new.name AND NOT old.price <=> new.price",
    "repriced": "NOT old.price <=> new.price",
    "renamed": "NOT old.name <=> new.name",
}


def build_change_log(versions: DataFrame) -> DataFrame:
    """List the products added, removed, repriced or renamed between each restaurant's consecutive menus."""
    snapshots = get_latest_records(
        versions.where("menu IS NOT NULL"), ["object_id", "update_ts"], ARRIVAL_ORDER
    )
    with_previous = with_lag(
        snapshots,
        ["object_id"],
        ["update_ts"],
        time_bucket_sql(snapshots, "update_ts"),
        "menu",
        "menu_before",
    )

    def listings_sql(menu: str, is_new: bool) -> str:
        return f"""transform({menu}, (item, place) -> struct(item.product_key, {is_new} AS is_new,
            struct(place, item.product_name AS name, {round_to_cents("item.price")} AS price) AS listing))"""

    listings = with_previous.where("NOT menu <=> menu_before").selectExpr(
        "object_id AS restaurant_key",
        "update_ts AS changed_at",
        f"inline(concat({listings_sql('coalesce(menu_before, array())', False)}, {listings_sql('menu', True)}))",
    )
    listing_pairs = summarize(
        listings.where("product_key IS NOT NULL"),
        ["restaurant_key", "changed_at", "product_key"],
        old="max(listing) FILTER (WHERE NOT is_new)",
        new="max(listing) FILTER (WHERE is_new)",
    )
    return listing_pairs.selectExpr(
        "* EXCEPT (old, new)",
        f"{first_match_sql(CHANGE_TYPES)} AS change_type",
        "old.name AS old_name",
        "new.name AS new_name",
        "old.price AS old_price",
        "new.price AS new_price",
    ).where("change_type IS NOT NULL")


def build_history_ignoring_prices(products: DataFrame) -> DataFrame:
    """Rebuild the SCD2 product history without tracking price, and count the price changes hidden in each version."""
    legacy_history = build_scd2_history(
        products.drop("active_to").withColumnRenamed("active_from", "changed_at"),
        ["product_key"],
        "changed_at",
        get_tracked_product_columns(LEGACY),
    ).drop("changed_at")
    version_starts = products.selectExpr("product_key", "active_from AS changed_at")
    joined = point_in_time_join(
        version_starts, legacy_history, "product_key", "changed_at", "inner"
    )
    return summarize(joined, products.columns, hidden_price_changes="count(*) - 1")
