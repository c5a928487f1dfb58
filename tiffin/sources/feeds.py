"""Read the input directory: one Parquet table per feed, each with an explicit schema."""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiffin.functions.times import timestamp_literal
from tiffin.operators.fields import Field
from tiffin.operators.grouping import union_all
from tiffin.session import apply_required_settings
from tiffin.sources import documents

_ENVELOPE_SCHEMA = """load_id bigint, object_id string, object_value string,
    update_ts timestamp_ntz, loaded_at timestamp_ntz"""

SCHEMAS = {
    "order_docs": f"{_ENVELOPE_SCHEMA}, restaurant_id string",
    "user_docs": _ENVELOPE_SCHEMA,
    "restaurant_docs": _ENVELOPE_SCHEMA,
    "delivery_docs": _ENVELOPE_SCHEMA,
    "courier_docs": _ENVELOPE_SCHEMA,
    "order_exports": "load_id bigint, feed string, export_line string, loaded_at timestamp_ntz",
    "delivery_pages": """load_id bigint, feed string, from_ts timestamp_ntz, page_offset bigint,
        http_status int, page_body string, loaded_at timestamp_ntz""",
    "bonus_events": """id bigint, event_ts timestamp_ntz, event_type string, event_value string,
        loaded_at timestamp_ntz""",
    "bonus_users": "id bigint, order_user_id string, loaded_at timestamp_ntz",
    "bonus_ranks": """id bigint, rank_name string, bonus_percent decimal(19,5),
        min_payment_threshold decimal(19,5), loaded_at timestamp_ntz""",
    "workflow_state": "workflow_key string, workflow_settings string",
}

DOCUMENT_TABLES = {
    "orders": "order_docs",
    "users": "user_docs",
    "restaurants": "restaurant_docs",
    "deliveries": "delivery_docs",
    "couriers": "courier_docs",
}
ENVELOPE_COLUMNS = ("load_id", "object_id", "object_value", "update_ts", "loaded_at")


@dataclasses.dataclass(frozen=True)
class Feeds:
    """Reader for the ``<folder>/<name>.parquet`` tables, optionally filtered by load time."""

    spark: SparkSession
    folder: str
    load_filter: str = "true"

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    def before(self, cutoff: datetime) -> Feeds:
        """Return a reader limited to rows loaded before ``cutoff``."""
        return dataclasses.replace(
            self,
            load_filter=f"{self.load_filter} AND loaded_at < {timestamp_literal(cutoff)}",
        )

    def since(self, cutoff: datetime) -> Feeds:
        """Return a reader limited to rows loaded at or after ``cutoff``."""
        return dataclasses.replace(
            self,
            load_filter=f"{self.load_filter} AND loaded_at >= {timestamp_literal(cutoff)}",
        )

    def table(self, name: str) -> DataFrame:
        """Read a raw input table, including duplicate rows."""
        df = self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
        return df.where(self.load_filter) if "loaded_at" in SCHEMAS[name] else df

    def bonus_table(self, feed: str, after_id: int) -> DataFrame:
        """Read rows with ``id > after_id`` from the bonus system's ``events``, ``users`` or ``ranks``."""
        return self.table(f"bonus_{feed}").where(f"id > {after_id}")

    def envelopes(self, feed: str) -> DataFrame:
        """Read a feed's landed rows: key, JSON payload, source timestamp and load metadata."""
        if feed == "events":
            return documents.to_bonus_envelopes(self.table("bonus_events"))
        return self.table(DOCUMENT_TABLES[feed]).selectExpr(*ENVELOPE_COLUMNS)

    def all_documents(self) -> DataFrame:
        """Union the envelopes of all five document feeds, adding a ``feed`` column."""
        return union_all(
            self.envelopes(feed).selectExpr(f"'{feed}' AS feed", "*")
            for feed in DOCUMENT_TABLES
        )

    def parsed(self, feed: str, *names: str, **extra_fields: Field) -> DataFrame:
        """Return a feed's envelopes with the requested fields and the ``broken`` flag."""
        return documents.parse_feed(self.envelopes(feed), feed, *names, **extra_fields)

    def versions(self, feed: str, *names: str, **extra_fields: Field) -> DataFrame:
        """Return the key, version columns and requested fields of all well-formed rows, including duplicates.

        ``names`` may also include the envelope columns ``object_value`` and ``loaded_at``.
        """
        parsed = self.parsed(
            feed,
            *(name for name in names if name not in ENVELOPE_COLUMNS),
            **extra_fields,
        )
        return parsed.where("NOT broken").selectExpr(
            "object_id",
            "update_ts",
            f"{documents.LANDED} AS origin",
            "load_id",
            *names,
            *extra_fields,
        )

    def current(self, feed: str, *names: str, **extra_fields: Field) -> DataFrame:
        """Like ``versions``, but return only the latest version of each document."""
        return documents.current(self.versions(feed, *names, **extra_fields))

    def closed_orders(self, *names: str, **extra_fields: Field) -> DataFrame:
        """Return ``order_key``, ``order_ts`` and requested fields of currently closed orders with a valid date."""
        orders = self.current(
            "orders", "order_status", "order_ts", *names, **extra_fields
        )
        closed = orders.where(
            f"order_status = '{documents.CLOSED}' AND order_ts IS NOT NULL"
        )
        return closed.selectExpr(
            "object_id AS order_key", "order_ts", *names, *extra_fields
        )

    def bonus_events(self) -> DataFrame:
        """Return ``order_key`` and ``payments`` from each order's latest bonus event."""
        return documents.get_latest_bonus_events(
            self.versions("events", "order_key", "payments")
        )
