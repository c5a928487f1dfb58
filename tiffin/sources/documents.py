"""Field definitions and parsing helpers for each feed's documents."""

from pyspark.sql import DataFrame

from tiffin.operators import fields
from tiffin.operators.constraints import apply_rules
from tiffin.operators.fields import parse_json_fields
from tiffin.operators.grouping import get_latest_records
from tiffin.operators.merge import merge_latest

FIELDS = {
    "users": {
        "user_name": fields.text("name"),
        "user_login": fields.text("login"),
    },
    "restaurants": {
        "restaurant_name": fields.text("name"),
        "menu": fields.struct_array(
            "menu",
            product_key=fields.text("_id"),
            product_name=fields.text("name"),
            price=fields.amount("price"),
        ),
    },
    "orders": {
        "user_key": fields.text("user.id"),
        "restaurant_key": fields.text("restaurant.id"),
        "order_status": fields.text("final_status"),
        "order_ts": fields.time("date"),
        "items": fields.struct_array(
            "order_items",
            product_key=fields.text("id"),
            quantity=fields.count("quantity"),
            price=fields.amount("price"),
        ),
    },
    "couriers": {
        "full_name": fields.text("name"),
    },
    "deliveries": {
        "order_key": fields.text("order_id"),
        "courier_key": fields.text("courier_id"),
        "address": fields.address("address"),
        "delivery_ts": fields.time("delivery_ts"),
        "rate": fields.rating("rate"),
        "order_sum": fields.amount("sum"),
        "tip_sum": fields.amount("tip_sum"),
    },
    "events": {
        "order_key": fields.text("order_id"),
        "payments": fields.struct_array(
            "product_payments",
            product_key=fields.text("product_id"),
            bonus_payment=fields.amount("bonus_payment"),
            bonus_grant=fields.amount("bonus_grant"),
        ),
    },
}

ORDER_HEADER = ("user_key", "restaurant_key", "order_ts", "order_status")
# Key-only projection of order items, for readers that do not need quantities or prices.
ITEM_KEYS = fields.struct_array("order_items", product_key=fields.text("id"))

CLOSED = "CLOSED"
BONUS_EVENT_TYPE = "bonus_transaction"

# Values of ``origin``: landed by an external loader, or pulled by the warehouse's own staging jobs.
# Their load IDs are independent sequences, and pulled rows sort after landed rows.
LANDED, PULLED = 0, 1
ARRIVAL_ORDER = ("origin", "load_id")
VERSION_ORDER = ("update_ts", *ARRIVAL_ORDER)


def parse_feed(
    envelopes: DataFrame, feed: str, *names: str, **extra_fields: fields.Field
) -> DataFrame:
    """Parse a feed's envelopes, adding the named fields, any ``extra_fields`` and the ``broken`` flag."""
    return parse_json_fields(
        envelopes,
        "object_value",
        {name: FIELDS[feed][name] for name in names} | extra_fields,
    )


def current(versions: DataFrame) -> DataFrame:
    """Return the latest version of each document."""
    return get_latest_records(versions, ["object_id"], VERSION_ORDER)


def keep_current(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert landed documents, keeping the latest version of each key."""
    return merge_latest(existing, incoming, ["object_id"], ["update_ts", "load_id"])


def get_latest_bonus_events(events: DataFrame) -> DataFrame:
    """Return each order's ``payments`` from its bonus event with the highest ID."""
    order_events = events.where("order_key IS NOT NULL").select(
        "order_key", "load_id", "payments"
    )
    return get_latest_records(order_events, ["order_key"], ["load_id"]).drop("load_id")


def wrap_envelopes(
    documents: DataFrame, key_field: str, time_field: str | None = None
) -> DataFrame:
    """Add ``object_id`` and ``update_ts`` to each document in ``object_value`` and validate it.

    ``source_ts`` is the document's own timestamp. If it is missing, ``update_ts`` falls back to the
    row's ``loaded_at`` rather than the current time, so that replays are deterministic.
    """
    field_specs = {"object_id": fields.text(key_field)} | (
        {"source_ts": fields.time(time_field)} if time_field else {}
    )
    parsed = parse_json_fields(documents, "object_value", field_specs)
    if not time_field:
        parsed = parsed.selectExpr("*", "cast(NULL AS timestamp_ntz) AS source_ts")
    timestamped = parsed.selectExpr("*", "coalesce(source_ts, loaded_at) AS update_ts")
    return apply_rules(
        timestamped, {"broken": "broken", "no_key": "object_id IS NULL"}
    ).drop("broken")


def to_event_envelopes(outbox: DataFrame) -> DataFrame:
    """Map outbox rows to the envelope schema of landed documents, keeping ``event_type``."""
    return outbox.selectExpr(
        "id AS load_id",
        "cast(id AS string) AS object_id",
        "event_value AS object_value",
        "event_ts AS update_ts",
        "loaded_at",
        "event_type",
    )


def to_bonus_envelopes(outbox: DataFrame) -> DataFrame:
    """Return the outbox's bonus transactions as envelopes for the ``events`` feed."""
    return (
        to_event_envelopes(outbox)
        .where(f"event_type = '{BONUS_EVENT_TYPE}'")
        .drop("event_type")
    )
