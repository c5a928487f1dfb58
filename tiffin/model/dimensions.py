"""Transformations that build the eight dimension tables.

Each function takes well-formed, parsed document versions and returns both valid dimension rows
(``rule`` is null) and rejected rows. Dimensions passed as inputs must contain only valid rows.
Duplicate rows and arrival order do not affect the result, except that each user's first record is retained.
"""

from pyspark.sql import DataFrame

from tiffin.functions.numbers import round_to_cents
from tiffin.functions.text import MAX_NAME_LENGTH, split_part
from tiffin.functions.times import clock_text, cut_to_second, to_date, timestamp_literal
from tiffin.model.policy import FIRST_YEAR, LAST_YEAR, MAX_KEY_LENGTH, STANDARD, Policy
from tiffin.operators.constraints import filter_valid, apply_rules, union_rejected
from tiffin.operators.grouping import (
    get_earliest_records,
    get_latest_records,
    summarize,
)
from tiffin.operators.history import (
    HISTORY_END,
    HISTORY_START,
    build_scd2_history,
    in_history_range_sql,
)
from tiffin.operators.joins import with_row_count_stats, lookup_join, point_in_time_join
from tiffin.operators.sequences import RANGE_BUCKET_SQL, collapse_runs
from tiffin.sources.documents import ARRIVAL_ORDER, VERSION_ORDER, current

USER_RULES = {"no_name": "user_name IS NULL", "no_login": "user_login IS NULL"}
COURIER_RULES = {
    "long_key": f"length(courier_key) > {MAX_KEY_LENGTH}",
    "no_name": "full_name IS NULL",
    "no_surname": "courier_surname IS NULL",
    "long_name": f"greatest(length(courier_name), length(courier_surname)) > {MAX_NAME_LENGTH}",
}
ADDRESS_RULES = {"bad_address": "address IS NULL"}
TIMESTAMP_RULES = {
    "bad_date": "ts IS NULL",
    "year_out_of_range": f"year(ts) NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
}
RESTAURANT_RULES = {
    "no_name": "restaurant_name IS NULL",
    "time_out_of_range": f"NOT {in_history_range_sql('update_ts')}",
}
MENU_ITEM_RULES = {
    "no_product": "product_key IS NULL",
    "no_name": "product_name IS NULL",
    "bad_price": "product_price IS NULL",
}
ORDER_RULES = {
    "no_status": "order_status IS NULL",
    "bad_date": f"""order_ts IS NULL
        OR order_ts < {timestamp_literal(HISTORY_START)} OR order_ts >= {timestamp_literal(HISTORY_END)}""",
    "no_reference": "user_key IS NULL OR restaurant_key IS NULL",
    "unknown_user": "user_known IS NULL",
    "unknown_restaurant": "restaurant_active_from IS NULL",
}
DELIVERY_RULES = {
    "long_key": f"length(delivery_key) > {MAX_KEY_LENGTH}",
    "bad_time": "delivery_ts IS NULL",
    **ADDRESS_RULES,
    "no_reference": "courier_key IS NULL",
    "unknown_courier": "courier_known IS NULL",
}


def users(versions: DataFrame) -> DataFrame:
    """Return one row per user, with the name and login from the first valid record to arrive."""
    validated_df = apply_rules(
        versions.selectExpr("*", "object_id AS user_key"), USER_RULES
    )
    return union_rejected(
        get_earliest_records(filter_valid(validated_df), ["user_key"], ARRIVAL_ORDER),
        validated_df,
    )


def couriers(versions: DataFrame) -> DataFrame:
    """Return one row per courier, using the first two words of the current full name as name and surname."""
    couriers_df = current(versions).selectExpr(
        "*",
        "object_id AS courier_key",
        f"{split_part('full_name', ' ', 1)} AS courier_name",
        f"{split_part('full_name', ' ', 2)} AS courier_surname",
    )
    return apply_rules(couriers_df, COURIER_RULES)


def build_address_dimension(versions: DataFrame) -> DataFrame:
    """Return one row per distinct street, house and flat across all delivery versions."""
    validated_df = apply_rules(versions, ADDRESS_RULES)
    return union_rejected(
        filter_valid(validated_df).selectExpr("address.*").distinct(), validated_df
    )


def build_timestamp_dimension(versions: DataFrame) -> DataFrame:
    """Return one row per distinct timestamp across all order versions, with its calendar fields."""
    validated_df = apply_rules(
        versions.withColumnRenamed("order_ts", "ts"), TIMESTAMP_RULES
    )
    timestamps_df = filter_valid(validated_df).selectExpr("ts").distinct()
    calendar_df = timestamps_df.selectExpr(
        "ts",
        "smallint(year(ts)) AS year",
        "smallint(month(ts)) AS month",
        "smallint(day(ts)) AS day",
        f"{clock_text('ts')} AS time",
        f"{to_date('ts')} AS date",
    )
    return union_rejected(calendar_df, validated_df)


def restaurants(versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 restaurant history, with a new version for each name change."""
    validated_df = _validate_restaurants(versions.drop("menu"))
    history_df = build_scd2_history(
        _deduplicate_restaurant_updates(validated_df),
        ["restaurant_key"],
        "update_ts",
        ["restaurant_name"],
    )
    return union_rejected(history_df, validated_df)


def build_menu_items(versions: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Explode menus into one row per product listing, with the restaurant version effective at the time."""
    updates_df = _deduplicate_restaurant_updates(
        _validate_restaurants(versions.drop("source_text"))
    )
    menus_df = _join_restaurant_version(updates_df, restaurants, "update_ts")
    items_df = menus_df.selectExpr(
        "*", "posexplode(menu) AS (position, item)"
    ).selectExpr(
        "item.product_key",
        *VERSION_ORDER,
        "position",
        "restaurant_key",
        "restaurant_active_from",
        "item.product_name",
        f"{round_to_cents('item.price')} AS product_price",
    )
    return apply_rules(items_df, MENU_ITEM_RULES)


def products(menu_items: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Build the SCD Type 2 product history from the output of ``build_menu_items``.

    Removing a product from a menu does not close its version. ``listed_at`` is the timestamp of the
    source menu, even for a backdated first version.
    """
    tiebreak_cols = [*ARRIVAL_ORDER, "position"]
    history_df = build_scd2_history(
        filter_valid(menu_items),
        ["product_key"],
        "update_ts",
        get_tracked_product_columns(policy),
        ties=tiebreak_cols,
    )
    return union_rejected(history_df, menu_items).selectExpr(
        "*", "update_ts AS listed_at"
    )


def get_tracked_product_columns(policy: Policy) -> list[str]:
    """Return the columns that trigger a new product version when they change."""
    tracked_cols = ["restaurant_key", "restaurant_active_from", "product_name"]
    return (
        tracked_cols
        if policy.ignore_price_changes
        else [*tracked_cols, "product_price"]
    )


def select_order_headers(versions: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Select the version that supplies each order's user, restaurant, date and status, normally the current one.

    If the policy ignores status-only changes, select the version that last changed the user, restaurant or date.
    For most orders this is the first version, so only the remaining orders need their versions sorted.
    """
    if not policy.ignore_status_changes:
        return current(versions)
    tracked_cols = ["user_key", "restaurant_key", "order_ts"]
    hash_sql = "xxhash64({})".format(
        ", ".join(f"{column}, {column} IS NULL" for column in tracked_cols)
    )
    keyed_df = versions.selectExpr("*", "xxhash64(object_id) AS _order")
    change_flags_df = summarize(
        keyed_df, ["_order"], differ=f"min({hash_sql}) != max({hash_sql})"
    )
    changed_keys_df = with_row_count_stats(
        change_flags_df.where("differ").select("_order")
    )
    unchanged_df, changed_df = (
        lookup_join(keyed_df, changed_keys_df, ["_order"], how).drop("_order")
        for how in ("left_anti", "left_semi")
    )
    runs_df = collapse_runs(
        changed_df.distinct(),
        ["object_id"],
        VERSION_ORDER,
        RANGE_BUCKET_SQL,
        tracked_cols,
    )
    latest_changes_df = runs_df.where("next_run IS NULL").select(*versions.columns)
    return latest_changes_df.unionByName(
        get_earliest_records(unchanged_df, ["object_id"], VERSION_ORDER)
    )


def orders(documents: DataFrame, users: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return one row per order header, with the restaurant version effective when the order was placed."""
    orders_df = documents.selectExpr("*", "object_id AS order_key")
    orders_df = lookup_join(
        orders_df, users.selectExpr("user_key", "true AS user_known"), ["user_key"]
    )
    return apply_rules(
        _join_restaurant_version(orders_df, restaurants, "order_ts"), ORDER_RULES
    )


def deliveries(documents: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return one row per current delivery document, with its parsed address and time truncated to the second."""
    deliveries_df = documents.selectExpr(
        "*",
        "object_id AS delivery_key",
        "address.*",
        f"{cut_to_second('delivery_ts')} AS delivery_date",
    )
    courier_lookup_df = couriers.selectExpr("courier_key", "true AS courier_known")
    return apply_rules(
        lookup_join(deliveries_df, courier_lookup_df, ["courier_key"]), DELIVERY_RULES
    )


def _validate_restaurants(versions: DataFrame) -> DataFrame:
    return apply_rules(
        versions.selectExpr("*", "object_id AS restaurant_key"), RESTAURANT_RULES
    )


def _deduplicate_restaurant_updates(validated_df: DataFrame) -> DataFrame:
    """Keep the last valid document to arrive for each restaurant and update timestamp."""
    return get_latest_records(
        filter_valid(validated_df), ["restaurant_key", "update_ts"], ARRIVAL_ORDER
    )


def _join_restaurant_version(
    df: DataFrame, restaurants: DataFrame, timestamp_col: str
) -> DataFrame:
    intervals_df = restaurants.selectExpr("restaurant_key", "active_from", "active_to")
    joined_df = point_in_time_join(df, intervals_df, "restaurant_key", timestamp_col)
    return joined_df.selectExpr(
        "* EXCEPT (active_from, active_to)", "active_from AS restaurant_active_from"
    )
