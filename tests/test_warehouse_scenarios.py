"""End-to-end tests on a small warehouse with known amounts, covering corrections and late-arriving data."""

import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.small_business import RENAMED_AT, build_both_batches, build_first_batch
from tests.support import LandingBuilder, parse_ts, to_multiset
from tiffin.cli import MODEL_REPORTS, main
from tiffin.errors import DataQualityError, JobsFailedError
from tiffin.model import marts
from tiffin.model.policy import LEGACY, STANDARD
from tiffin.operators.history import HISTORY_START
from tiffin.plans.model_layer import refresh_model
from tiffin.plans.refresh import ALL_TABLES, refresh_warehouse, ingest_feeds
from tiffin.plans.upkeep import model_census
from tiffin.plans.warehouse import MODEL_RELEASE, Warehouse
from tiffin.queries.drills import InjectedFailure, inject_failure_before_cursor
from tiffin.queries.finance import (
    courier_ledger_as_written,
    settlement_report_as_written,
    settlement_rollup,
)
from tiffin.sources.feeds import Feeds


def parse_amounts(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


def collect_settlement_report(warehouse):
    return to_multiset(
        warehouse.read("dm_settlement_report").drop(
            "restaurant_key", "restaurant_active_from"
        )
    )


def get_warehouse_state(warehouse):
    return {
        name: (warehouse.table(name).snapshot().version, warehouse.cursors.read(name))
        for name in warehouse.table_names()
    }


def copy_warehouse(warehouse, target_dir: Path) -> Warehouse:
    return Warehouse(
        warehouse.spark, str(shutil.copytree(warehouse.root, target_dir / "copy"))
    )


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return Feeds(spark, build_both_batches().write(tmp_path_factory.mktemp("input")))


@pytest.fixture(scope="module")
def first(spark, feeds, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("first")), strict=True)
    refresh_warehouse(warehouse, feeds.before(parse_ts("2022-07-01")).envelopes)
    return warehouse


@pytest.fixture(scope="module")
def second(first, feeds, tmp_path_factory):
    """Return a copy of the ``first`` warehouse with the second batch loaded through the CLI."""
    warehouse = copy_warehouse(first, tmp_path_factory.mktemp("second"))
    assert (
        main(["refresh", "--input", feeds.folder, "--warehouse", warehouse.root]) == 0
    )
    return warehouse


def test_settlement_report_after_initial_load(first):
    assert collect_settlement_report(first) == to_multiset(
        [
            (
                date(2022, 5, 10),
                "Alpha",
                2,
                *parse_amounts("550.50 50 22.53 137.63 362.88"),
            ),
            (date(2022, 5, 11), "Beta", 1, *parse_amounts("3000 2500 25 750 0")),
        ]
    )
    assert first.cursors.read("dm_settlement_report")["last_ts"] == "2022-05-11"


def test_courier_ledger_after_initial_load(first):
    assert to_multiset(first.read("dm_courier_ledger")) == to_multiset(
        [
            (
                "c1",
                2022,
                5,
                "Petrov Ivan",
                2,
                *parse_amounts("550.50 4.5 137.63 350 10.10 359.60"),
            ),
            (
                "c2",
                2022,
                5,
                "Smirnova Olga",
                1,
                *parse_amounts("3000 3 750 150 100 245"),
            ),
            ("c3", 2022, 4, "Orlov Oleg", 1, *parse_amounts("10 5 2.50 200 0 200")),
        ]
    )
    assert first.cursors.read("dm_courier_ledger")["last_ts"] == "2022-05-01"


def test_settlement_reflects_cancellations_late_bonuses_and_empty_orders(second):
    assert collect_settlement_report(second) == to_multiset(
        [
            (
                date(2022, 5, 10),
                "Alpha",
                1,
                *parse_amounts("450.50 50 22.53 112.63 287.88"),
            ),
            (date(2022, 5, 11), "Beta", 1, *parse_amounts("3000 1000 0 750 1250")),
            (date(2022, 5, 12), "Alpha Prime", 1, *parse_amounts("300 0 0 75 225")),
            (date(2022, 5, 13), "Beta", 0, *parse_amounts("0 0 0 0 0")),
        ]
    )


def test_ledger_reflects_reassignments_corrected_amounts_and_renames(second):
    assert to_multiset(second.read("dm_courier_ledger")) == to_multiset(
        [
            (
                "c1",
                2022,
                5,
                "Petrov Ivan",
                3,
                *parse_amounts("3650.50 4 912.63 510 110.10 614.60"),
            ),
            ("c1", 2022, 6, "Petrov Ivan", 1, *parse_amounts("300 5 75 200 0 200")),
            ("c3", 2022, 4, "Sokolov Oleg", 1, *parse_amounts("10 5 2.50 200 0 200")),
        ]
    )


def test_users_are_immutable_and_surrogate_keys_are_stable(first, second):
    assert to_multiset(second.read("dm_users")) == to_multiset(first.read("dm_users"))
    for name in (
        "dm_couriers",
        "dm_restaurants",
        "dm_products",
        "dm_orders",
        "dm_deliveries",
    ):
        assert (
            first.read(name)
            .select("id")
            .exceptAll(second.read(name).select("id"))
            .isEmpty()
        )


def test_restaurant_rename_or_price_change_adds_one_version_per_product(second):
    expected = [
        (product, start)
        for product in ("p1", "p2", "p3")
        for start in (HISTORY_START, parse_ts(RENAMED_AT))
    ]
    assert to_multiset(
        second.read("dm_products").select("product_key", "active_from")
    ) == to_multiset(expected)


def test_repeated_line_items_are_merged_unless_prices_conflict(second):
    line_items = second.table("fct_product_sales").snapshot().where("order_key = 'o5'")
    assert to_multiset(
        line_items.rows().select("product_key", "product_active_from", "product_count")
    ) == to_multiset([("p1", parse_ts(RENAMED_AT), 3)])
    assert to_multiset(
        line_items.quarantined().select("product_key", "rule")
    ) == to_multiset([("p2", "conflicting_prices")])


def test_early_delivery_is_pending_until_order_arrives(first, second):
    before, after = (
        wh.table("fct_order_deliveries").snapshot().pending() for wh in (first, second)
    )
    assert (
        to_multiset(before.select("delivery_key", "rule"))
        == to_multiset([("d5", "unknown_order")])
        and after.isEmpty()
    )


def test_only_changed_rows_are_written(second):
    changes_df = second.table("dm_orders").snapshot().changes_since(1)
    assert to_multiset(changes_df.select("order_key", "change")) == to_multiset(
        [("o2", -1), ("o2", 1), ("o5", 1), ("o6", 1)]
    )


def test_rerun_or_empty_batch_is_noop(second, feeds):
    before = get_warehouse_state(second)
    refresh_warehouse(second, feeds.envelopes)
    refresh_warehouse(second, feeds.since(parse_ts("2030-01-01")).envelopes)
    assert get_warehouse_state(second) == before


def test_rerun_recovers_from_failures_before_cursor_commit(
    first, second, feeds, tmp_path
):
    warehouse = copy_warehouse(first, tmp_path)
    with pytest.raises(JobsFailedError, match="landed_orders"):
        ingest_feeds(
            inject_failure_before_cursor(warehouse, "landed_orders"),
            feeds.envelopes,
            ["orders"],
        )
    for workflow in ("dm_timestamps", "fct_product_sales", "dm_courier_ledger"):
        release = warehouse.cursors.read(MODEL_RELEASE)
        cursor = warehouse.cursors.read(workflow)
        with pytest.raises((InjectedFailure, JobsFailedError), match=workflow):
            refresh_warehouse(
                inject_failure_before_cursor(warehouse, workflow), feeds.envelopes
            )
        assert warehouse.cursors.read(workflow) == cursor
        assert (
            workflow not in release or warehouse.cursors.read(MODEL_RELEASE) == release
        )
    refresh_warehouse(warehouse, feeds.envelopes)
    for name in ("orders_versions", *ALL_TABLES):
        dfs = [
            wh.table(name).snapshot().all_rows().selectExpr("to_json(struct(*))")
            for wh in (warehouse, second)
        ]
        assert to_multiset(dfs[0]) == to_multiset(dfs[1]), name


def test_legacy_policy_swaps_bonuses_and_ignores_corrections(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), policy=LEGACY)
    refresh_warehouse(warehouse, feeds.envelopes)
    assert (
        date(2022, 5, 10),
        "Alpha",
        2,
        *parse_amounts("550.50 22.53 50 137.63 390.35"),
    ) in collect_settlement_report(warehouse)
    assert warehouse.read("dm_products").where("product_key = 'p3'").count() == 1
    assert (
        warehouse.read("fct_order_deliveries")
        .where("delivery_key = 'd2'")
        .first()
        .order_total_sum
        == 100
    )


def test_warehouse_rejects_policy_change(spark, first, feeds):
    with pytest.raises(ValueError, match="another policy"):
        refresh_warehouse(Warehouse(spark, first.root, policy=LEGACY), feeds.envelopes)


def test_dangling_foreign_key_is_counted_and_blocks_model_release(first, tmp_path):
    warehouse = copy_warehouse(first, tmp_path)
    orders = warehouse.table("dm_orders")
    release = warehouse.cursors.read(MODEL_RELEASE)
    orphan_df = (
        orders.read()
        .where("order_key = 'o1'")
        .selectExpr("X'01' AS id", "X'02' AS user_id", "* EXCEPT (id, user_id)")
    )
    orders.append(orphan_df)
    with pytest.raises(DataQualityError, match="dangling user_id"):
        refresh_model(warehouse, ["dm_orders"], check_keys=True)
    assert warehouse.cursors.read(MODEL_RELEASE) == release
    refresh_model(warehouse, ["dm_orders"])
    assert to_multiset(
        model_census(warehouse).where("dangling_references > 0")
    ) == to_multiset([("dm_orders", 5, 5, 1, None)])


@pytest.mark.parametrize(
    ("policy", "column"), [(STANDARD, 1), (LEGACY, 2)], ids=["standard", "legacy"]
)
def test_courier_pay_tier_boundaries(spark, policy, column):
    cases = {
        "3.5": ([(3, 1000), (4, 3000)], 250, 250),
        "4.0": ([(4, 1000), (3, 3000), (5, 3000)], 570, 660),
        "4.5": ([(4, 1000), (5, 3000)], 415, 450),
        "4.899": ([(4, 0)] * 101 + [(5, 0)] * 899, 175_000, 194_950),
        "4.9": ([(4, 3000)] + [(5, 3000)] * 9, 3000, 2910),
        "5.0": ([(5, 1000), (5, 3000)], 500, 500),
    }
    facts_df = spark.createDataFrame(
        [
            (avg_rating, parse_ts("2022-05-10"), rating, Decimal(total), Decimal(0))
            for avg_rating in cases
            for rating, total in cases[avg_rating][0]
        ],
        """courier_key string, delivery_date timestamp_ntz, rate short,
        order_total_sum decimal(14,2), tip_sum decimal(14,2)""",
    )
    pay_df = marts.aggregate_monthly_courier_pay(facts_df, policy).select(
        "courier_key", "courier_order_sum"
    )
    assert to_multiset(pay_df) == to_multiset(
        (avg_rating, case[column]) for avg_rating, case in cases.items()
    )


def test_invalid_row_fails_strict_run_and_is_otherwise_quarantined_with_source_text(
    spark, warehouse, tmp_path
):
    landing = LandingBuilder()
    landing.delivery("d1", "o1", "c1", "2022-05-10 12:00:00", 5, 1)
    landing.delivery(
        "d2", "o1", "c1", "2022-05-10 12:00:00", 5, 1, address="Lipa, 5a, fl. 1"
    )
    envelopes = Feeds(spark, landing.write(tmp_path / "input")).envelopes
    with pytest.raises(DataQualityError, match="bad_address"):
        refresh_warehouse(
            Warehouse(spark, warehouse.root, strict=True), envelopes, ["dm_addresses"]
        )
    assert not Path(
        warehouse.table("dm_addresses").path
    ).exists() and not warehouse.cursors.read("dm_addresses")
    refresh_warehouse(warehouse, envelopes, ["dm_addresses"])
    (row,) = warehouse.table("dm_addresses").snapshot().quarantined().collect()
    assert (row.rule, row.source.object_id) == (
        "bad_address",
        "d2",
    ) and "5a" in row.source.text


def test_overflowing_mart_is_not_written_and_does_not_block_other_mart(
    spark, warehouse, tmp_path
):
    landing = build_first_batch()
    landing.delivery("d9", "o1", "c2", "2022-05-11 14:00:00", 30000, 1)
    with pytest.raises(JobsFailedError, match="rate_avg does not fit"):
        refresh_warehouse(
            warehouse, Feeds(spark, landing.write(tmp_path / "input")).envelopes
        )
    assert (
        "dm_courier_ledger" not in warehouse.table_names()
        and len(collect_settlement_report(warehouse)) == 2
    )


@pytest.mark.parametrize(
    "report",
    [settlement_rollup, settlement_report_as_written, courier_ledger_as_written],
)
def test_report_raises_on_overflow_instead_of_dropping_amount(spark, tmp_path, report):
    landing = build_first_batch()
    landing.delivery("d9", "o1", "c2", "2022-05-11 14:00:00", 30000, 1)
    for key in ("o8", "o9"):
        landing.order(key, "u1", "r1", "2022-05-20 12:00:00", [(1, "p1", 9 * 10**11)])
    with pytest.raises(Exception, match="does not fit"):
        report(spark, landing.write(tmp_path)).collect()


def test_cli_reports_and_compaction(spark, second, tmp_path, capsys):
    warehouse = copy_warehouse(second, tmp_path)
    warehouse_args = ["--warehouse", warehouse.root]
    assert (
        main(["compact", "--min-batches", "2", *warehouse_args])
        == main(["marts", *warehouse_args])
        == 0
    )
    assert len(
        warehouse.table("dm_orders").snapshot().batches
    ) == 1 and collect_settlement_report(warehouse) == collect_settlement_report(second)
    assert (
        main(["report", "payouts", *warehouse_args]) == 0
        and "614.60" in capsys.readouterr().out
    )
    for name in MODEL_REPORTS:
        assert (
            main(["report", name, "--output", str(tmp_path / name), *warehouse_args])
            == 0
        )
        assert not spark.read.parquet(str(tmp_path / name)).isEmpty()
    assert main(["model", "--input", str(tmp_path / "missing"), *warehouse_args]) == 1
