"""Tests for streaming jobs, including restarts and micro-batch replay."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.small_business import build_first_batch
from tests.support import LandingBuilder, parse_ts, to_multiset
from tiffin.cli import main
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import Feeds
from tiffin.streaming import runner, staging
from tiffin.streaming.model import (
    DeliveryMatches,
    start_model_refresh,
    match_deliveries,
)


class LandingFolders:
    """Landing directories that are populated incrementally, one file at a time."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.landing = LandingBuilder("2022-05-10 12:30")
        self.files = 0

    def land(self) -> None:
        """Write all accumulated rows to a new file per table, so earlier rows are redelivered."""
        self.files += 1
        for table in list(self.landing.tables):
            (self.root / table).mkdir(exist_ok=True)
            pq.write_table(
                self.landing.arrow(table), self.root / table / f"{self.files}.parquet"
            )

    def stream(self, table: str):
        return runner.read_parquet_stream(self.spark, str(self.root / table), table)


@pytest.fixture
def folders(spark, tmp_path):
    return LandingFolders(spark, tmp_path)


def process_available_files(
    folders: LandingFolders,
    warehouse: Warehouse,
    start_query,
    repeat_last_batch: bool = False,
) -> None:
    folders.land()
    start_query().awaitTermination()
    if repeat_last_batch:
        # Deleting the commit file makes Spark treat the last micro-batch as incomplete and rerun it.
        last_commit = max(Path(warehouse.root).glob("checkpoints/*/commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        start_query().awaitTermination()


def test_stale_or_malformed_order_does_not_overwrite_latest(folders, warehouse):
    def start_query():
        return staging.upsert_orders(warehouse, folders.stream("order_docs"))

    folders.landing.order("o1", "u", "r", "2022-05-10 12:00:00", [], "CLOSED")
    process_available_files(folders, warehouse, start_query)
    folders.landing.order("o1", "u", "r", "2022-05-10 11:00:00", [], "OPEN")
    folders.landing.document("orders", "o1", None, "2022-05-10 13:00:00")
    process_available_files(folders, warehouse, start_query, repeat_last_batch=True)
    orders_df = warehouse.table(staging.CURRENT_ORDERS).snapshot().all_rows()
    assert to_multiset(
        orders_df.select("load_id", "order_status", "rule")
    ) == to_multiset([(1, "CLOSED", None), (3, None, "broken")])


def test_redelivered_event_adds_no_duplicate_entries(folders, warehouse):
    for order_key in ("o1", "o2"):
        folders.landing.bonus(order_key, [("p1", 1, 2), (None, -1, 0)])
        process_available_files(
            folders,
            warehouse,
            lambda: staging.append_bonus_entries(
                warehouse, folders.stream("bonus_events")
            ),
            True,
        )
    entries_df = warehouse.read(staging.BONUS_ENTRIES).select(
        "event_id", "entry_position", "bonus_payment"
    )
    assert to_multiset(entries_df) == to_multiset(
        [(1, 1, 1), (1, 2, None), (2, 1, 1), (2, 2, None)]
    )


def test_traffic_counts_late_rows_in_event_time_window(folders, warehouse):
    for key in ("o1", "o1", "o2"):
        folders.landing.order(key, "u", "r1", "2022-05-10 12:14:59", [])
        process_available_files(
            folders,
            warehouse,
            lambda: staging.monitor_order_traffic(
                warehouse, folders.stream("order_docs")
            ),
            key == "o2",
        )
        folders.landing.loaded_at = parse_ts("2022-09-01")
    assert to_multiset(warehouse.read(staging.ORDER_TRAFFIC)) == to_multiset(
        [("r1", parse_ts("2022-05-10 12:00"), 3, 2, 0, 2)]
    )


def test_delivery_is_pending_until_order_arrives(folders, warehouse):
    def run_and_collect_matches():
        source_tables = ("delivery_docs", "order_docs")
        process_available_files(
            folders,
            warehouse,
            lambda: match_deliveries(warehouse, *map(folders.stream, source_tables)),
            True,
        )
        return to_multiset(
            warehouse.table(DeliveryMatches.name)
            .snapshot()
            .all_rows()
            .select("order_status", "rule")
        )

    folders.landing.order("other", "u", "r", "2022-05-10 12:00:00", [])
    folders.landing.delivery("d1", "o1", "c", "2022-05-10 12:30:00", 5, 1)
    assert run_and_collect_matches() == to_multiset([(None, "unknown_order")])
    folders.landing.order("o1", "u", "r", "2022-05-10 12:00:00", [])
    assert run_and_collect_matches() == to_multiset([("CLOSED", None)])


def test_late_arriving_menu_corrects_product_history(folders, warehouse):
    def start_query():
        return start_model_refresh(
            warehouse,
            "menus",
            {"restaurants": folders.stream("restaurant_docs")},
            ["dm_products"],
        )

    folders.landing.restaurant("r1", "Alpha", {"p1": 1}, "2022-02-01")
    folders.landing.restaurant("r1", "Alpha", {"p1": 2}, "2022-04-01")
    process_available_files(folders, warehouse, start_query)
    folders.landing.restaurant("r1", "Alpha", {"p1": 2}, "2022-03-01")
    process_available_files(folders, warehouse, start_query)
    assert to_multiset(
        warehouse.read("dm_products").select(
            "active_from", "active_to", "product_price"
        )
    ) == to_multiset(
        [
            (parse_ts("2022-01-01"), parse_ts("2022-03-01"), 1),
            (parse_ts("2022-03-01"), parse_ts("2099-12-31"), 2),
        ]
    )


def test_stream_supports_processing_time_trigger(folders, warehouse):
    folders.landing.order("o1", "u", "r", "2022-05-10 12:00:00", [])
    folders.land()
    query = staging.upsert_orders(
        warehouse, folders.stream("order_docs"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive and warehouse.read(staging.CURRENT_ORDERS).count() == 1
    finally:
        query.stop()


def test_replay_emits_all_rows_across_micro_batches(spark, dirty_folder, warehouse):
    feeds = Feeds(spark, dirty_folder)
    batch_sizes = []
    stream = runner.replay(feeds, "order_docs")
    runner.start(
        warehouse,
        "count",
        stream,
        lambda batch, _: batch_sizes.append(batch.count()),
        None,
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3 and sum(batch_sizes) == feeds.table("order_docs").count()
    )


def test_cli_stream_loads_all_feeds_and_staged_rows_into_marts(folders, warehouse):
    landing = build_first_batch()
    for table in list(landing.tables):
        (folders.root / f"{table}.parquet").mkdir()
        pq.write_table(
            landing.arrow(table), folders.root / f"{table}.parquet" / "1.parquet"
        )
    assert (
        main(["stream", "--input", str(folders.root), "--warehouse", warehouse.root])
        == 0
    )
    assert (
        warehouse.read("dm_settlement_report").count(),
        warehouse.read("dm_courier_ledger").count(),
    ) == (2, 3)

    cancelled = {
        "_id": "o4",
        "user": {"id": "u2"},
        "restaurant": {"id": "r2"},
        "date": "2022-05-11 13:00:00",
    }
    landing.row(
        "order_exports",
        feed="orders",
        export_line=json.dumps(cancelled | {"final_status": "CANCELLED"}),
    )
    pq.write_table(
        landing.arrow("order_exports"), folders.root / "order_exports.parquet"
    )
    for command in ("stage-orders", "stream"):
        assert (
            main([command, "--input", str(folders.root), "--warehouse", warehouse.root])
            == 0
        )
    assert warehouse.read("dm_settlement_report").count() == 1
