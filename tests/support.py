"""Helpers for building input tables and comparing results. All test data is synthetic."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tiffin.sources.feeds import DOCUMENT_TABLES, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(19, 5),
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


class LandingBuilder:
    """Builder for input tables. Each row gets an incrementing load ID and the current ``loaded_at``."""

    def __init__(self, loaded_at: str = "2022-06-01"):
        self.tables = defaultdict(list)
        self.loaded_at = parse_ts(loaded_at)
        self._load_ids = count(1)

    def row(self, table: str, **values) -> None:
        load_id = next(self._load_ids)
        self.tables[table].append(
            {"load_id": load_id, "id": load_id, "loaded_at": self.loaded_at} | values
        )

    def document(
        self, feed: str, key: str, payload, update_ts: str | datetime, **extra_columns
    ) -> None:
        text = json.dumps(payload) if isinstance(payload, dict) else payload
        parsed_ts = parse_ts(update_ts) if isinstance(update_ts, str) else update_ts
        self.row(
            DOCUMENT_TABLES[feed],
            object_id=key,
            object_value=text,
            update_ts=parsed_ts,
            **extra_columns,
        )

    def user(self, key, name="Anna", saved="2022-05-01 08:00"):
        self.document("users", key, {"_id": key, "name": name, "login": key}, saved)

    def courier(self, key, name, saved="2022-05-01 08:00"):
        self.document("couriers", key, {"_id": key, "name": name}, saved)

    def restaurant(self, key, name, prices, saved="2022-05-01 08:00"):
        menu = [
            {"_id": product, "name": product.upper(), "price": price}
            for product, price in prices.items()
        ]
        self.document(
            "restaurants", key, {"_id": key, "name": name, "menu": menu}, saved
        )

    def order(
        self, key, user, restaurant, order_ts, items, status="CLOSED", saved=None
    ):
        payload = {
            "user": {"id": user},
            "restaurant": {"id": restaurant},
            "date": order_ts,
            "final_status": status,
            "order_items": [
                dict(zip(("quantity", "id", "price"), item)) for item in items
            ],
        }
        self.document(
            "orders", key, payload, saved or order_ts, restaurant_id=restaurant
        )

    def delivery(
        self,
        key,
        order,
        courier,
        delivery_ts,
        rating,
        total,
        tip=0,
        address="Лесная, 5, кв. 12",
    ):
        payload = {
            "order_id": order,
            "courier_id": courier,
            "address": address,
            "delivery_ts": delivery_ts,
        }
        self.document(
            "deliveries",
            key,
            payload | {"rate": rating, "sum": total, "tip_sum": tip},
            delivery_ts,
        )

    def bonus(self, order, entries):
        payments = [
            dict(zip(("product_id", "bonus_payment", "bonus_grant"), entry))
            for entry in entries
        ]
        payload = json.dumps({"order_id": order, "product_payments": payments})
        self.row(
            "bonus_events",
            event_ts=self.loaded_at,
            event_type="bonus_transaction",
            event_value=payload,
        )

    def arrow(self, table: str) -> pa.Table:
        columns = re.findall(r"(\w+) ([a-z_]+)", SCHEMAS[table])
        return pa.Table.from_pylist(
            self.tables[table],
            pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns),
        )

    def write(self, folder: Path, on_top_of: Path | None = None) -> str:
        folder.mkdir(exist_ok=True)
        for name in SCHEMAS:
            table = self.arrow(name)
            if on_top_of:
                table = pa.concat_tables(
                    [
                        pq.read_table(on_top_of / f"{name}.parquet").cast(table.schema),
                        table,
                    ]
                )
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)


def connect_duckdb(
    folder: str, loaded_before: str | None = None, cutoff_tables=tuple(SCHEMAS)
) -> duckdb.DuckDBPyConnection:
    """Return a connection with a view per input table, applying ``loaded_before`` only to ``cutoff_tables``."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        apply_cutoff = loaded_before and name in cutoff_tables and "loaded_at" in schema
        condition = f"loaded_at < '{loaded_before}'" if apply_cutoff else "true"
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet' WHERE {condition}"
        )
    return connection


def read_distinct_rows(folder: str, name: str) -> list[dict]:
    """Read an input table and drop duplicate rows."""
    return list(
        {
            tuple(row.values()): row
            for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        }.values()
    )


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, DuckDB relation or iterable of rows to a multiset of tuples."""
    if isinstance(rows, duckdb.DuckDBPyRelation):
        return Counter(rows.fetchall())
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def explain_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def json_value(text: str | None):
    """Parse strict JSON so that ``==`` compares by value. Return ``None`` for invalid JSON."""

    def parse_number(literal):
        return ("number", Decimal(literal))

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=parse_number,
            parse_float=parse_number,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return None


def parse_json_timestamp(value) -> datetime | None:
    """Parse a JSON value as a timestamp, returning ``None`` if it is invalid."""
    try:
        return (
            parse_ts(value)
            if re.fullmatch(
                r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value, re.ASCII
            )
            else None
        )
    except (TypeError, ValueError):
        return None


def unwrap_extended_json(value, nested: bool = False):
    """Replace the ``$oid`` and ``$date`` wrappers in a parsed export with plain strings."""
    if isinstance(value, list):
        return [unwrap_extended_json(element, True) for element in value]
    if not isinstance(value, dict):
        return value
    match list(value.items()):
        case [("$oid", str(text))] if nested:
            return text
        case [("$date", str(text))] if (
            nested and text.endswith("Z") and parse_json_timestamp(text[:-1])
        ):
            return parse_json_timestamp(text[:-1]).isoformat(" ", "seconds")
    return {key: unwrap_extended_json(member, True) for key, member in value.items()}
