"""Incremental loads must match a full load, limit the data they scan, and commit atomically."""

import re
from datetime import date
from pathlib import Path

import pytest

from tests.small_business import build_first_batch
from tests.support import LandingBuilder, parse_ts, to_multiset, explain_plan
from tests.test_warehouse_scenarios import copy_warehouse, get_warehouse_state
from tiffin.errors import DataQualityError, JobsFailedError
from tiffin.plans.model_tables import MODEL_TABLES
from tiffin.plans.refresh import ALL_TABLES, refresh_warehouse
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import Feeds
from tiffin.storage.table import Table


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    return lambda landing: Feeds(
        spark, landing.write(tmp_path_factory.mktemp("input"))
    ).envelopes


@pytest.fixture(scope="module")
def first(spark, landed, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")))
    refresh_warehouse(warehouse, landed(build_first_batch()))
    return warehouse


@pytest.fixture
def loaded(first, tmp_path) -> Warehouse:
    return copy_warehouse(first, tmp_path)


def build_incremental_batch() -> LandingBuilder:
    landing = build_first_batch()
    landing.loaded_at = parse_ts("2022-09-01")
    return landing


def collect_all_rows(warehouse: Warehouse, table_name: str):
    return to_multiset(
        warehouse.table(table_name)
        .snapshot()
        .all_rows()
        .selectExpr("to_json(struct(*))")
    )


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def test_cross_month_and_retroactive_corrections_match_full_load(
    loaded, landed, warehouse
):
    landing = build_incremental_batch()
    landing.order(
        "o2", "u2", "r1", "2022-07-03 18:30:00", [(2, "p1", 100)], saved="2022-08-01"
    )
    landing.order("o3", "u1", "r2", "no date", [], saved="2022-08-01")
    landing.order(
        "o1", "u1", "r1", "2022-02-01 12:00:00", [(9, "p1", 1)], saved="2022-02-01"
    )
    landing.delivery("d1", "o1", "c1", "2022-08-10 12:40:00", 5, 450.5)
    landing.restaurant("r2", "Beta", {"p4": 1})
    landing.restaurant("r1", "Old Alpha", {"p1": 90, "p2": "free"}, saved="2022-03-01")
    landing.courier("c2", "Olga", saved="2022-08-01")
    for target in (loaded, warehouse):
        refresh_warehouse(target, landed(landing), check_keys=True)
    for table_name in ALL_TABLES:
        assert collect_all_rows(loaded, table_name) == collect_all_rows(
            warehouse, table_name
        ), table_name
    assert to_multiset(
        loaded.table("fct_product_sales").snapshot().pending().select("product_key")
    ) == to_multiset([("p3",)])


def test_new_order_and_price_scan_only_affected_month_partition(
    loaded, landed, monkeypatch
):
    landing = build_incremental_batch()
    plans = {}
    original_write = Table._write
    landing.restaurant("r1", "Alpha", {"p1": 110, "p2": 250.5}, saved="2022-08-01")
    landing.order("o7", "u1", "r1", "2022-08-02 12:00:00", [(1, "p1", 110)])

    def capture_plan_and_write(table, changes, version):
        plans[Path(table.path).name] = explain_plan(changes)
        return original_write(table, changes, version)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    for existing_file in Path(loaded.table("fct_product_sales").path).rglob(
        "*.parquet"
    ):
        existing_file.write_text(
            "made-up damage, which fails any scan that opens this file"
        )
    refresh_warehouse(loaded, landed(landing), check_keys=True)
    assert loaded.read("dm_settlement_report").selectExpr(
        "max(settlement_date)"
    ).first()[0] == date(2022, 8, 2)
    for table_name in (
        "dm_products",
        "dm_orders",
        "fct_product_sales",
        "dm_settlement_report",
    ):
        assert re.search(
            r"PartitionFilters: .*period.* 2022-08-01", plans[table_name]
        ), table_name


@pytest.mark.parametrize(
    ("fault", "values"),
    [
        ("bad_address", {"house": "5a"}),
        ("bad_date", {"placed": "yesterday"}),
        ("bad_quantity", {"quantity": -1}),
        ("rate_avg does not fit", {"rate": 30_000}),
    ],
)
def test_failed_strict_run_rolls_back_and_succeeds_with_corrected_input(
    loaded, landed, fault, values
):
    def land_batch(house="5", placed="2022-08-02 12:00:00", quantity=1, rate=5):
        landing = build_incremental_batch()
        landing.order(
            "o7", "u1", "r1", placed, [(quantity, "p1", 100)], saved="2022-08-02"
        )
        landing.delivery(
            "d7",
            "o7",
            "c1",
            "2022-08-02 12:30:00",
            rate,
            100,
            address=f"Lipa, {house}, fl. 1",
        )
        return landed(landing)

    strict = Warehouse(loaded.spark, loaded.root, strict=True)
    initial_state = (
        get_warehouse_state(strict),
        strict.cursors.read("landed_orders"),
        list_data_files(strict),
    )
    with pytest.raises((DataQualityError, JobsFailedError), match=fault):
        refresh_warehouse(strict, land_batch(**values))
    assert (
        get_warehouse_state(strict),
        strict.cursors.read("landed_orders"),
        list_data_files(strict),
    ) == initial_state
    refresh_warehouse(strict, land_batch(), ["dm_addresses", "fct_product_sales"])
    assert strict.read("fct_product_sales").where("order_key = 'o7'").count() == 1


def test_row_with_dangling_foreign_key_is_not_published(loaded, landed, monkeypatch):
    landing = build_incremental_batch()
    initial_state = get_warehouse_state(loaded)
    landing.order("o7", "u1", "r1", "2022-08-02 12:00:00", [])
    monkeypatch.setitem(
        MODEL_TABLES["dm_orders"].references,
        "user_id",
        ("dm_users", ("restaurant_key",)),
    )
    with pytest.raises(DataQualityError, match="dangling user_id"):
        refresh_warehouse(loaded, landed(landing), ["dm_orders"], check_keys=True)
    assert (
        get_warehouse_state(loaded) == initial_state
        and loaded.read("dm_orders").where("order_key = 'o7'").isEmpty()
    )
