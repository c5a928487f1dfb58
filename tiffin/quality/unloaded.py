"""Reconciliation of orders and deliveries that landed but were not loaded into the model."""

from pyspark.sql import DataFrame

from tiffin.model import dimensions, facts
from tiffin.operators.constraints import OUTCOME_SQL, filter_valid, first_match_sql
from tiffin.operators.grouping import get_latest_records, union_all
from tiffin.operators.joins import key_scope
from tiffin.plans.views import Model
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.documents import FIELDS, ORDER_HEADER
from tiffin.sources.feeds import DOCUMENT_TABLES, Feeds
from tiffin.storage.scratch import materialize

UNLOADED_DOCUMENTS = "unloaded_documents"

# Delivery dimension and fact rules in priority order: errors in the record itself before unresolved references.
_DELIVERY_REASONS = (
    "long_key",
    "bad_time",
    "bad_address",
    "bad_measure",
    "no_reference",
    "unknown_courier",
    "unknown_order",
)


def record_unloaded_documents(
    warehouse: Warehouse, feeds: Feeds, model: Model
) -> DataFrame:
    """Store unloaded documents and their payloads as pending or quarantined, and return each reason and outcome."""
    orders_df = materialize(_validate_orders(feeds, model), "orders")
    deliveries_df = _validate_deliveries(
        feeds, model, filter_valid(orders_df).selectExpr("object_id AS order_key")
    )
    unloaded_df = materialize(
        union_all([orders_df, deliveries_df]).where("rule IS NOT NULL"), "unloaded"
    )

    # Join the payloads last. As long as the key scope is broadcast, payloads of loaded documents are not shuffled.
    payloads_df = union_all(
        feeds.table(DOCUMENT_TABLES[feed]).selectExpr(
            f"'{feed}' AS feed", "load_id", "object_value"
        )
        for feed in ("orders", "deliveries")
    )
    table = warehouse.table(UNLOADED_DOCUMENTS)
    with key_scope(unloaded_df.select("load_id", "feed")) as scope:
        with_payloads_df = scope.select(payloads_df, "load_id", "feed").join(
            unloaded_df, ["feed", "load_id"]
        )
        snapshot = table.replace(table.snapshot(), with_payloads_df.distinct())
    return snapshot.all_rows().selectExpr(
        "feed", "object_id", "rule AS reason", f"{OUTCOME_SQL} AS outcome"
    )


def _validate_orders(feeds: Feeds, model: Model) -> DataFrame:
    validated_df = dimensions.orders(
        _get_current_or_broken_rows(feeds, "orders", *ORDER_HEADER),
        model.users,
        model.restaurants,
    )
    return _select_rejection_reasons("orders", validated_df, "rule")


def _validate_deliveries(
    feeds: Feeds, model: Model, loaded_orders_df: DataFrame
) -> DataFrame:
    deliveries_df = dimensions.deliveries(
        _get_current_or_broken_rows(feeds, "deliveries", *FIELDS["deliveries"]),
        model.couriers,
    )
    rules = dimensions.DELIVERY_RULES | facts.DELIVERY_FACT_RULES
    reason_sql = first_match_sql({name: rules[name] for name in _DELIVERY_REASONS})
    return _select_rejection_reasons(
        "deliveries",
        facts.build_order_deliveries(deliveries_df.drop("rule"), loaded_orders_df),
        reason_sql,
    )


def _get_current_or_broken_rows(feeds: Feeds, feed: str, *columns: str) -> DataFrame:
    """Return the latest well-formed document per key, falling back to its latest malformed row."""
    df = feeds.parsed(feed, *columns).selectExpr(
        "object_id", "NOT broken AS unbroken", "update_ts", "load_id", *columns
    )
    return get_latest_records(df, ["object_id"], ["unbroken", "update_ts", "load_id"])


def _select_rejection_reasons(feed: str, df: DataFrame, reason_sql: str) -> DataFrame:
    return df.selectExpr(
        f"'{feed}' AS feed",
        "object_id",
        "load_id",
        f"if(unbroken, {reason_sql}, 'broken') AS rule",
    )
