"""Tests for the staging jobs. Malformed lines and error pages are synthetic test data."""

import json
import os
from itertools import islice

import pytest

from tests import staging_by_hand as by_hand
from tests.support import (
    LandingBuilder,
    parse_ts,
    to_multiset,
    json_value,
    read_distinct_rows,
    unwrap_extended_json,
)
from tiffin.plans import gate, pulls
from tiffin.plans.backfill import backfill
from tiffin.queries import staging as queries
from tiffin.sources.feeds import Feeds


@pytest.fixture
def feeds_of(spark, tmp_path_factory):
    return lambda landing: Feeds(spark, landing.write(tmp_path_factory.mktemp("input")))


def export_line(key, update_ts, **extra_fields):
    return json.dumps(
        {"_id": {"$oid": key}, "update_ts": {"$date": f"{update_ts}Z"}, **extra_fields}
    )


def assert_documents_equal(df, envelopes):
    actual = sorted(
        (row.feed, row.object_id, row.load_id, row.asDict().get("position", 0), row)
        for row in df.collect()
    )
    expected = sorted(
        (env.feed, env.key, env.load_id, env.position, env) for env in envelopes
    )
    assert [
        (*key[:3], row.update_ts, json_value(row.object_value)) for *key, row in actual
    ] == [(*key[:3], env.update_ts, json_value(env.text)) for *key, env in expected]


def test_staged_exports(spark, dirty_folder):
    assert_documents_equal(
        queries.stage_order_system(spark, dirty_folder),
        by_hand.expected_staged_exports(dirty_folder).values(),
    )


def test_staged_pages(spark, dirty_folder):
    assert_documents_equal(
        queries.stage_delivery_system(spark, dirty_folder),
        by_hand.expected_staged_pages(dirty_folder).values(),
    )


def test_page_envelopes(spark, dirty_folder):
    assert_documents_equal(
        queries.wrap_envelope(spark, dirty_folder),
        by_hand.read_page_envelopes(dirty_folder),
    )


def test_incremental_exports_start_from_stored_cursors(spark, dirty_folder):
    state = {
        row["workflow_key"]: json.loads(row["workflow_settings"])
        for row in read_distinct_rows(dirty_folder, "workflow_state")
    }
    expected = [
        env
        for env in by_hand.read_export_envelopes(dirty_folder)
        if env.update_ts
        >= parse_ts(
            state.get(f"ordersystem_{env.feed}", {}).get("last_update_ts")
            or "2022-01-01"
        )
    ]
    assert_documents_equal(
        queries.source_documents_incremental(spark, dirty_folder), expected
    )


def test_normalizes_export_lines(spark, dirty_folder):
    lines = {
        row["load_id"]: json_value(row["export_line"])
        for row in read_distinct_rows(dirty_folder, "order_exports")
    }
    rows = queries.normalize_documents(spark, dirty_folder).collect()
    assert len(rows) == len(lines)
    for row in rows:
        document = (
            unwrap_extended_json(lines[row.load_id])
            if isinstance(lines[row.load_id], dict)
            else None
        )
        assert (json_value(row.document), row.object_id) == (
            document,
            document and document.get("_id"),
        )


def test_outbox_extract_resumes_and_keeps_cursor_when_empty(warehouse, feeds_of):
    landing = LandingBuilder()
    for order_key in "abc":
        landing.bonus(order_key, [])
    source = feeds_of(landing).bonus_table
    assert to_multiset(
        pulls.extract_outbox(warehouse, source, start_after=1).select(
            "id", "next_cursor"
        )
    ) == to_multiset([(2, 3), (3, 3)])
    assert pulls.extract_outbox(warehouse, source, start_after=1).isEmpty()
    assert warehouse.cursors.read(pulls.OUTBOX_EXTRACT) == {"last_id": "3"}


def test_interrupted_backfill_resumes_from_cursor(warehouse, feeds_of):
    landing = LandingBuilder()
    for key, update_ts in [
        ("a", "2022-01-01"),
        ("b", "2022-03-01"),
        ("c", "2022-03-30 23:59:59"),
        ("b", "2022-03-31"),
    ]:
        landing.document("orders", key, {}, update_ts)
    orders_df = feeds_of(landing).table("order_docs")
    runs = [
        *islice(backfill(warehouse, "orders", orders_df), 1),
        *backfill(warehouse, "orders", orders_df),
    ]
    assert [(*run[:4], run.staged.rows().count()) for run in runs] == [
        (1, parse_ts("2022-01-01"), parse_ts("2022-03-30 23:59:59"), 2, 2),
        (2, parse_ts("2022-03-30 23:59:59"), parse_ts("2022-03-31"), 2, 2),
    ]
    assert to_multiset(
        warehouse.read("orders").select("object_id", "load_id")
    ) == to_multiset([("b", 4), ("c", 3)])


def test_quality_gate_reports_all_failed_rules_and_resumes_after_fix(
    warehouse, feeds_of
):
    def load_batches(second_rate, second_sum):
        landing = LandingBuilder()
        for day, measures in enumerate([(5, 1), (second_rate, second_sum), (5, 1)], 1):
            landing.loaded_at = parse_ts(f"2023-01-0{day}")
            landing.delivery(f"d{day}", "o", "c", "2023-01-01 00:00:00", *measures)
        batches_df = gate.load_until_bad_batch(
            warehouse, feeds_of(landing).table("delivery_docs")
        )
        return [row.outcome for row in batches_df.orderBy("loaded_at").collect()]

    assert load_batches(4.5, -1) == ["loaded", "failed", "blocked"]
    assert warehouse.read(gate.FAILURES_TABLE).first().rules == ["bad_rate", "bad_sum"]
    assert warehouse.cursors.read(gate.GATED_TABLE) == {
        "last_loaded_at": "2023-01-01 00:00:00"
    }
    assert load_batches(4, 1) == ["loaded", "loaded"]
    assert (
        warehouse.read(gate.GATED_TABLE).count() == 3
        and warehouse.read(gate.FAILURES_TABLE).isEmpty()
    )
