"""Uniqueness checks within feeds and referential integrity checks between them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tiffin.functions.times import microsecond_text
from tiffin.operators import fields
from tiffin.operators.constraints import find_orphans, find_duplicate_keys, require_none
from tiffin.operators.grouping import get_latest_records, union_all
from tiffin.session import run_concurrently
from tiffin.sources.documents import ITEM_KEYS
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import materialize

_MENU_KEYS = fields.struct_array("menu", product_key=fields.text("_id"))


@dataclass(frozen=True)
class UniqueKey:
    """A uniqueness constraint on one or two columns of ``rows``."""

    rows: DataFrame
    columns: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every value of a ``child`` column exists in a ``parent`` column."""

    child: DataFrame
    column: str
    parent: DataFrame
    parent_column: str = "object_id"
    child_key: str = "object_id"


def check_unique_keys(keys: Mapping[str, UniqueKey], strict: bool = False) -> DataFrame:
    """Return the duplicate values of each named key as strings. With ``strict``, raise if any exist."""
    duplicates_df = union_all(
        find_duplicate_keys(key.rows, key.columns).selectExpr(
            f"'{name}' AS rule_name",
            *(
                f"string({key_expr}) AS key_{position}"
                for position, key_expr in zip((1, 2), (*key.columns, "''"))
            ),
            "occurrences",
        )
        for name, key in keys.items()
    )
    if strict:
        require_none(duplicates_df, "keys are repeated")
    return duplicates_df


def find_dangling(
    foreign_keys: Mapping[str, ForeignKey], strict: bool = False
) -> DataFrame:
    """Return the orphaned references of each named foreign key. With ``strict``, raise if any exist."""
    orphans_df = union_all(
        find_orphans(fk.child, fk.column, fk.parent, fk.parent_column).selectExpr(
            f"'{name}' AS relation_name",
            f"string({fk.child_key}) AS child_key",
            f"{fk.column} AS missing_key",
        )
        for name, fk in foreign_keys.items()
    ).distinct()
    if strict:
        require_none(orphans_df, "references point to nothing")
    return orphans_df


def get_feed_unique_keys(feeds: Feeds) -> dict[str, UniqueKey]:
    """Return the keys whose duplicates must be resolved before the feeds are loaded into the model."""
    items_df = feeds.current("orders", items=ITEM_KEYS).selectExpr(
        "object_id", "inline(items)"
    )
    menu_items_df = feeds.current("restaurants", menu=_MENU_KEYS).selectExpr(
        "inline(menu)"
    )
    versions_df = feeds.versions("restaurants").distinct()
    version_keys_df = versions_df.selectExpr(
        "object_id", f"{microsecond_text('update_ts')} AS saved"
    )
    return {
        "order_product": UniqueKey(items_df, ["object_id", "product_key"]),
        "menu_product": UniqueKey(menu_items_df, ["product_key"]),
        "restaurant_version": UniqueKey(version_keys_df, ["object_id", "saved"]),
        "bonus_order": UniqueKey(
            feeds.versions("events", "order_key").distinct(), ["order_key"]
        ),
        "event_id": UniqueKey(feeds.table("bonus_events"), ["id"]),
    }


def get_feed_foreign_keys(feeds: Feeds) -> dict[str, ForeignKey]:
    """Return the foreign keys between feeds. Feeds used by several keys are parsed only once."""
    shared_dfs = {
        "orders": feeds.current(
            "orders", "user_key", "restaurant_key", items=ITEM_KEYS
        ),
        "deliveries": feeds.current("deliveries", "order_key", "courier_key"),
        "restaurants": feeds.versions("restaurants", menu=_MENU_KEYS),
    }
    parsed_dfs = run_concurrently(
        feeds.spark,
        {feed: partial(materialize, df, feed) for feed, df in shared_dfs.items()},
    )
    orders_df, deliveries_df, restaurants_df = parsed_dfs.values()
    users_df = feeds.versions("users")
    products_df = restaurants_df.selectExpr("inline(menu)")
    items_df = orders_df.selectExpr("object_id", "inline(items)")
    accounts_df = get_latest_records(feeds.table("bonus_users"), ["id"], ["loaded_at"])
    return {
        "order_user": ForeignKey(orders_df, "user_key", users_df),
        "order_restaurant": ForeignKey(orders_df, "restaurant_key", restaurants_df),
        "order_product": ForeignKey(
            items_df, "product_key", products_df, "product_key"
        ),
        "delivery_order": ForeignKey(deliveries_df, "order_key", orders_df),
        "delivery_courier": ForeignKey(
            deliveries_df, "courier_key", feeds.versions("couriers")
        ),
        "bonus_order": ForeignKey(
            feeds.versions("events", "order_key"), "order_key", orders_df
        ),
        "account_user": ForeignKey(
            accounts_df, "order_user_id", users_df, child_key="id"
        ),
    }
