"""Pure-Python, row-by-row reference implementation of staging, used to verify the Spark jobs."""

import json
from datetime import datetime
from typing import NamedTuple

from tests.support import (
    parse_ts,
    json_value,
    parse_json_timestamp,
    read_distinct_rows,
    unwrap_extended_json,
)


class Envelope(NamedTuple):
    update_ts: datetime
    load_id: int
    position: int
    feed: str
    key: str
    text: str


def read_export_envelopes(folder: str) -> list[Envelope]:
    envelopes = []
    for row in read_distinct_rows(folder, "order_exports"):
        if isinstance(json_value(row["export_line"]), dict):
            document = unwrap_extended_json(json.loads(row["export_line"]))
            if document.get("_id") is not None:
                update_ts = (
                    parse_json_timestamp(document.get("update_ts")) or row["loaded_at"]
                )
                envelopes.append(
                    Envelope(
                        update_ts,
                        row["load_id"],
                        0,
                        row["feed"],
                        document["_id"],
                        json.dumps(document),
                    )
                )
    return envelopes


def read_page_envelopes(folder: str) -> list[Envelope]:
    envelopes = []
    for row in read_distinct_rows(folder, "delivery_pages"):
        if row["http_status"] == 200 and isinstance(json_value(row["page_body"]), list):
            key_field = "_id" if row["feed"] == "couriers" else "delivery_id"
            for position, document in enumerate(json.loads(row["page_body"])):
                if isinstance(document, dict) and document.get(key_field) is not None:
                    update_ts = (
                        parse_json_timestamp(document.get("delivery_ts"))
                        or row["loaded_at"]
                    )
                    text = json.dumps(document)
                    envelopes.append(
                        Envelope(
                            update_ts,
                            row["load_id"],
                            position,
                            row["feed"],
                            document[key_field],
                            text,
                        )
                    )
    return envelopes


def upsert_envelopes(envelopes: list[Envelope]) -> dict[tuple[str, str], Envelope]:
    staged = {}
    for envelope in sorted(envelopes):
        existing = staged.get((envelope.feed, envelope.key))
        if existing is None or json_value(existing.text) != json_value(envelope.text):
            staged[envelope.feed, envelope.key] = envelope
    return staged


def expected_staged_exports(folder: str) -> dict[tuple[str, str], Envelope]:
    return upsert_envelopes(
        [
            envelope
            for envelope in read_export_envelopes(folder)
            if envelope.update_ts >= parse_ts("2022-01-01")
        ]
    )


def expected_staged_pages(folder: str) -> dict[tuple[str, str], Envelope]:
    return upsert_envelopes(read_page_envelopes(folder))
