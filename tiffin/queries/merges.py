"""Queries that apply each merge strategy to a stored table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.numbers import round_to_cents
from tiffin.functions.text import surrogate_key
from tiffin.functions.times import cut_to_second
from tiffin.operators import fields
from tiffin.operators.constraints import find_duplicate_keys, require_none
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import get_earliest_records, get_latest_records
from tiffin.operators.history import extend_history, in_history_range_sql
from tiffin.operators.merge import (
    apply_changes,
    upsert_changed,
    find_new_records,
    upsert,
)
from tiffin.operators.surrogates import generate_surrogate_keys
from tiffin.queries.common import CUTOFF, create_scratch_warehouse
from tiffin.sources.feeds import Feeds
from tiffin.storage.scratch import cached, materialize

_ORDER_BY = ["update_ts", "load_id"]


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the five raw document feeds, keeping the latest well-formed document per feed and key."""
    documents_df = parse_json_fields(
        Feeds(spark, folder).all_documents(), "object_value"
    ).where("NOT broken")
    return get_latest_records(
        documents_df.drop("broken", "loaded_at"), ["feed", "object_id"], _ORDER_BY
    )


def merge_insert_only(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build a product catalogue in two insert-only loads, keeping each product's original name and restaurant."""
    feeds = Feeds(spark, folder)
    table = create_scratch_warehouse(spark).table("product_catalogue")
    catalogue_df = None
    for batch_number, batch_feeds in enumerate(
        (feeds.before(cutoff), feeds.since(cutoff)), 1
    ):
        menu_items_df = batch_feeds.versions("restaurants", "menu").selectExpr(
            "*", "posexplode(menu) AS (place, item)"
        )
        menu_items_df = menu_items_df.where("item.product_key IS NOT NULL").selectExpr(
            "item.product_key",
            "item.product_name",
            "object_id AS restaurant_key",
            "load_id",
            "place",
        )
        batch_df = get_earliest_records(
            menu_items_df, ["product_key"], ["load_id", "place"]
        ).selectExpr("* EXCEPT (load_id, place)", f"{batch_number} AS first_load")
        catalogue_df = table.append(
            find_new_records(catalogue_df, batch_df, ["product_key"])
        ).rows()
    return catalogue_df


def merge_upsert(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Upsert later bonus account records into those stored before the cutoff, reporting each merge action."""
    feeds = Feeds(spark, folder)
    table = create_scratch_warehouse(spark).table("accounts")

    def get_latest_accounts(batch_feeds: Feeds) -> DataFrame:
        return get_latest_records(
            batch_feeds.table("bonus_users"), ["id"], ["loaded_at"]
        )

    snapshot = table.append(get_latest_accounts(feeds.before(cutoff)))
    merged_df = materialize(
        upsert(snapshot.rows(), get_latest_accounts(feeds.since(cutoff)), ["id"]),
        "merged",
    )
    table.replace(snapshot, merged_df.drop("merge_action"))
    return merged_df


def merge_scd1(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Merge later changes into the orders stored before the cutoff (SCD Type 1), reporting each merge action."""
    feeds = Feeds(spark, folder)
    table = create_scratch_warehouse(spark).table("orders")
    compare_columns = ["user_key", "restaurant_key", "date_text", "order_status"]

    def get_current_orders(batch_feeds: Feeds) -> DataFrame:
        df = batch_feeds.current(
            "orders",
            "user_key",
            "restaurant_key",
            "order_status",
            date_text=fields.text("date"),
        )
        return df.selectExpr(
            "object_id AS order_key",
            f"{surrogate_key('object_id')} AS id",
            *_ORDER_BY,
            *compare_columns,
        )

    snapshot = table.append(get_current_orders(feeds.before(cutoff)))
    merged_df = upsert_changed(
        snapshot.rows(),
        get_current_orders(feeds.since(cutoff)),
        ["order_key"],
        compare_columns,
        _ORDER_BY,
    )
    merged_df = materialize(
        merged_df.selectExpr(
            "* EXCEPT (previous)", "previous.order_status AS previous_status"
        ),
        "merged",
    )
    table.replace(snapshot, merged_df.drop("previous_status", "merge_action"))
    return merged_df.select(
        "order_key", *compare_columns, "previous_status", "merge_action"
    )


def merge_scd2(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store the SCD Type 2 history of order statuses up to the cutoff, then extend it with the later changes."""
    feeds = Feeds(spark, folder)
    table = create_scratch_warehouse(spark).table("order_status_history")
    merge_fn = partial(
        extend_history, keys=["order_key"], time="update_ts", tracked=["order_status"]
    )
    for batch_number, batch_feeds in enumerate(
        (feeds.before(cutoff), feeds.since(cutoff)), 1
    ):
        changes_df = batch_feeds.versions("orders", "order_status").where(
            in_history_range_sql("update_ts")
        )
        batch_df = get_latest_records(
            changes_df, ["object_id", "update_ts"], ["load_id"]
        ).selectExpr(
            "object_id AS order_key",
            "update_ts",
            "order_status",
            f"{batch_number} AS opened_in_batch",
        )
        with cached(batch_df):
            table.merge(batch_df, ["order_key"], merge_fn)
    return table.read().select(
        "order_key", "active_from", "active_to", "order_status", "opened_in_batch"
    )


def merge_partial_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert delivery facts without updating the order total, and report the latest source total alongside it."""
    required_columns = ["order_key", "delivery_ts", "rate", "order_sum", "tip_sum"]
    valid_df = (
        Feeds(spark, folder)
        .versions("deliveries", *required_columns)
        .dropna(subset=required_columns)
    )
    batch_df = valid_df.selectExpr(
        "object_id AS delivery_key",
        "order_key",
        *_ORDER_BY,
        f"{cut_to_second('delivery_ts')} AS delivery_date",
        "rate",
        f"{round_to_cents('order_sum')} AS order_total_sum",
        f"{round_to_cents('tip_sum')} AS tip_sum",
    )
    keys = ["delivery_key", "order_key"]
    update_columns = ["delivery_date", "rate", "tip_sum"]
    merge_fn = partial(
        apply_changes,
        keys=keys,
        order=_ORDER_BY,
        compare=update_columns,
        update=update_columns,
        remember=["order_total_sum"],
    )
    snapshot = (
        create_scratch_warehouse(spark)
        .table("delivery_facts")
        .merge(batch_df.distinct(), keys, merge_fn)
    )
    return snapshot.rows().selectExpr(
        *keys,
        "delivery_date",
        "rate",
        "order_total_sum",
        "tip_sum",
        "writes - 1 AS updates",
        "last_seen.order_total_sum AS latest_sum",
    )


def merge_guarded_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert orders using change detection that ignores the status, and flag rows left with a stale status."""
    compare_columns = ["user_key", "restaurant_key", "order_ts"]
    update_columns = [*compare_columns, "order_status"]
    valid_df = (
        Feeds(spark, folder)
        .versions("orders", *update_columns)
        .dropna(subset=update_columns)
    )
    batch_df = valid_df.selectExpr(
        "object_id AS order_key", *_ORDER_BY, *update_columns
    )
    keys = ["order_key"]
    merge_fn = partial(
        apply_changes,
        keys=keys,
        order=_ORDER_BY,
        compare=compare_columns,
        update=update_columns,
        remember=["order_status"],
    )
    snapshot = (
        create_scratch_warehouse(spark)
        .table("orders")
        .merge(batch_df.distinct(), keys, merge_fn)
    )
    return snapshot.rows().selectExpr(
        "order_key",
        *update_columns,
        "last_seen.order_status AS latest_status",
        "order_status != last_seen.order_status AS status_outdated",
    )


def surrogate_keys(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Assign a 64-bit surrogate key to each order version in two loads, showing that existing keys stay stable."""
    feeds = Feeds(spark, folder)
    table = create_scratch_warehouse(spark).table("order_state_ids")
    keys = ["object_id", "update_ts"]

    def load_batch(
        batch_number: int, batch_feeds: Feeds, registry_df: DataFrame | None
    ) -> DataFrame:
        new_keys_df = generate_surrogate_keys(
            registry_df, batch_feeds.table("order_docs"), keys
        ).selectExpr("*", f"{batch_number} AS first_load")
        return table.append(
            new_keys_df,
            lambda df: require_none(
                find_duplicate_keys(df, ["surrogate_id"]), "ids collide"
            ),
        ).rows()

    after_first_df = load_batch(1, feeds.before(cutoff), None)
    after_second_df = load_batch(2, feeds.since(cutoff), after_first_df)
    comparison_df = after_second_df.join(
        after_first_df.selectExpr(*keys, "surrogate_id AS id_after_load_1"),
        keys,
        "left",
    )
    return comparison_df.select(*keys, "first_load", "id_after_load_1", "surrogate_id")
