"""Tests for the shuffle, broadcast and write behavior of the jobs. All test data is synthetic."""

import re
from pathlib import Path

import pytest

from tests.dirty_feeds import generate_dirty_feeds
from tests.small_business import build_both_batches, build_first_batch
from tests.support import parse_ts, to_multiset, explain_plan
from tests.test_increments import collect_all_rows
from tiffin.model import dimensions, facts
from tiffin.model.policy import LEGACY
from tiffin.operators import joins
from tiffin.operators.history import HISTORY_END, HISTORY_START
from tiffin.plans import model_layer
from tiffin.plans.increment import Increment
from tiffin.plans.refresh import ALL_TABLES, refresh_warehouse
from tiffin.plans.upkeep import model_census
from tiffin.plans.warehouse import MODEL_RELEASE, Warehouse
from tiffin.reports import operations
from tiffin.sources.documents import ITEM_KEYS
from tiffin.sources.feeds import Feeds
from tiffin.storage.table import Table


def test_build_trips_does_not_broadcast_orders_or_deliveries(spark, tmp_path):
    feeds = Feeds(spark, build_first_batch().write(tmp_path))
    deliveries_df = feeds.current("deliveries", "order_key", "delivery_ts")
    trips_df = operations.build_trips(
        deliveries_df, feeds.closed_orders(items=ITEM_KEYS)
    )
    assert not re.search("Broadcast", explain_plan(trips_df))
    assert to_multiset(trips_df.select("delivery_key", "seconds")) == to_multiset(
        [("d1", 2400), ("d2", 2400), ("d3", 2700)]
    )


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session whose auto-broadcast threshold only fits a few rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    return session


def count_shuffles(column: str, plan: str) -> int:
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", plan))


def create_versions(spark, rows, columns_ddl: str):
    versioned_rows = [
        (parse_ts("2023-01-01"), 0, load_id, *row) for load_id, row in enumerate(rows)
    ]
    schema = f"update_ts timestamp_ntz, origin int, load_id long, object_id string, {columns_ddl}"
    return spark.createDataFrame(versioned_rows * 2, schema)


def test_legacy_headers_sort_versions_only_for_edited_orders(spark):
    input_rows = [("steady", "u", "r", status) for status in ("OPEN", "CLOSED")]
    input_rows += [
        ("back", user, "r", status)
        for user, status in zip("uvuu", ("OPEN", "COOKING", "CLOSED", "CANCELLED"))
    ]
    input_rows += [("swapped", None, "x", "OPEN"), ("swapped", "x", None, "CLOSED")]

    def select_headers(rows):
        versions_df = create_versions(
            spark, rows, "user_key string, restaurant_key string, order_status string"
        )
        return dimensions.select_order_headers(
            versions_df.selectExpr("*", "update_ts AS order_ts"), LEGACY
        )

    statuses_df = select_headers(input_rows).select("object_id", "order_status")
    assert to_multiset(statuses_df) == to_multiset(
        [("steady", "OPEN"), ("back", "CLOSED"), ("swapped", "CLOSED")]
    )
    assert (
        count_shuffles("object_id", explain_plan(select_headers(input_rows[:2]))) == 1
    )


def test_first_sum_per_delivery_and_order_requires_no_join(spark):
    input_rows = [
        ("d1", "a", 1, 1),
        ("d1", "b", None, 2),
        ("d1", "b", 3, 3),
        ("d1", "b", 4, 4),
        ("d2", None, 5, 5),
    ]
    measures_df = facts.get_delivery_measures(
        create_versions(spark, input_rows, "order_key string, order_sum int, rate int"),
        LEGACY,
    )
    assert "Join" not in explain_plan(measures_df)
    actual_df = measures_df.select("object_id", "order_key", "order_sum", "rate")
    assert to_multiset(actual_df) == to_multiset(
        [("d1", "b", 3, 4), ("d2", None, None, 5)]
    )


@pytest.fixture(scope="module")
def two_runs(cluster, tmp_path_factory):
    """Load sales in two runs and return the warehouse and the query plan of each table's last write."""
    warehouse = Warehouse(cluster, str(tmp_path_factory.mktemp("warehouse")))
    plans = {}
    original_write = Table._write

    def write_spy(table, changes, version):
        plans[Path(table.path).name] = explain_plan(changes)
        return original_write(table, changes, version)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_spy)
        for landing in (build_first_batch(), build_both_batches()):
            feeds = Feeds(cluster, landing.write(tmp_path_factory.mktemp("input")))
            refresh_warehouse(warehouse, feeds.envelopes, ["fct_product_sales"])
    return warehouse, plans


def test_change_detection_excludes_surrogate_keys(two_runs):
    warehouse, plans = two_runs
    assert not re.search("ReadSchema: .*product_id", plans["fct_product_sales"])
    orders_df = warehouse.read("dm_orders").selectExpr(
        "id AS order_id", "order_key AS parent"
    )
    joined_df = warehouse.read("fct_product_sales").join(orders_df, "order_id", "left")
    assert to_multiset(joined_df.select("parent", "bonus_payment")) == to_multiset(
        [("o1", 50), ("o1", 0), ("o4", 1000), ("o5", 0)]
    )


def test_point_in_time_join_shuffles_rows_once_with_skewed_history(cluster):
    events_df = cluster.range(2_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS k",
        "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 5 MINUTES AS ts",
        "id AS v",
    )
    versions_df = events_df.selectExpr(
        "k", "ts AS active_from", "ts + INTERVAL 1 MINUTE AS active_to", "v AS found"
    )
    joined_df = joins.point_in_time_join(events_df, versions_df, "k", "ts")
    assert count_shuffles("v", explain_plan(joined_df)) == 1
    assert to_multiset(joined_df.select("v", "found")) == to_multiset(
        (v, v) for v in range(2_000)
    )


def test_large_increment_is_packed_for_broadcast_without_false_negatives(spark):
    stored_df = spark.range(200_000)
    changed_df = stored_df.where("id % 2 = 0")
    with Increment() as increment:
        scope = increment.scope([changed_df], "id")
        true_positives, false_positives = (
            scope.select(stored_df, "id")
            .selectExpr("count_if(id % 2 = 0)", "count_if(id % 2 = 1)")
            .first()
        )
        assert (
            scope.hashes.count() < 2_000
            and true_positives == 100_000
            and false_positives < 200
        )
    with joins.key_scope(changed_df) as strict_scope:
        assert strict_scope.select(stored_df, "id").count() == 100_000


def test_packed_scope_hash_collisions_do_not_affect_results(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "PACK_FROM_KEYS": 0,
        "KEYS_PER_BUCKET": 4,
        "MARK_BITS": 1,
    }.items():
        monkeypatch.setattr(joins, name, value)
    feeds = Feeds(spark, generate_dirty_feeds(seed=1).write(tmp_path / "input"))
    incremental, full_load = (
        Warehouse(spark, str(tmp_path / name)) for name in ("stepwise", "at_once")
    )
    refresh_warehouse(incremental, feeds.before(parse_ts("2023-03-01")).envelopes)
    for warehouse in (incremental, full_load):
        refresh_warehouse(warehouse, feeds.envelopes, check_keys=True)
    assert incremental.table("fct_product_sales").snapshot().version == 2
    for name in ALL_TABLES:
        assert collect_all_rows(incremental, name) == collect_all_rows(
            full_load, name
        ), name


@pytest.mark.parametrize("older_users", [3, 5_000])
def test_key_integrity_check_finds_violations_across_runs_without_sorting_ids(
    spark, warehouse, monkeypatch, older_users
):
    def create_ids_df(*ids):
        return spark.createDataFrame([(row_id,) for row_id in ids], "id long")

    digest_expr = "unhex(md5(string({}))) AS {}".format
    captured_violations = []
    monkeypatch.setattr(
        model_layer,
        "require_none",
        lambda violations_df, _: captured_violations.append(violations_df),
    )
    monkeypatch.setattr(
        model_layer.MODEL_TABLES["dm_orders"],
        "references",
        {"user_id": ("dm_users", ("user_key",))},
    )
    users_table = warehouse.table("dm_users")
    id_exprs = ["id AS number", digest_expr("id", "id")]
    first_snapshot = users_table.append(spark.range(older_users).selectExpr(*id_exprs))
    users_table.replace(
        first_snapshot.where("number = 2"), create_ids_df(1, -1).selectExpr(*id_exprs)
    )
    orders_df = (
        create_ids_df(0, 2, -1, -2)
        .coalesce(1)
        .selectExpr(
            *id_exprs, digest_expr("id", "user_id"), "DATE '2023-01-01' AS order_ts"
        )
    )
    snapshots = {
        "dm_users": users_table.snapshot(),
        "dm_orders": warehouse.table("dm_orders").append(orders_df),
    }
    model_layer._check_key_integrity(snapshots, {"dm_users": "1"})
    assert "SortAggregate" not in explain_plan(captured_violations[0])
    assert to_multiset(captured_violations[0].select("fault")) == {
        ("dangling user_id in dm_orders",): 2,
        ("repeated id in dm_users",): 1,
    }


def test_insert_unseen_deduplicates_large_batch_using_packed_scope(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path))
    broadcast_row_counts = []
    original_select = joins.KeyScope.select

    def select_spy(scope, df, *keys):
        broadcast_row_counts.append(scope.hashes.count())
        return original_select(scope, df, *keys)

    monkeypatch.setattr(joins.KeyScope, "select", select_spy)
    table.append(spark.range(0, 120_000, 3))
    stored_df = table.insert_unseen(spark.range(0, 120_000, 2), ["id"]).rows()
    assert stored_df.selectExpr("count(*)", "count(DISTINCT id)").first() == (
        80_000,
        80_000,
    )
    assert max(broadcast_row_counts) < 1_000


def test_model_census_shuffles_ids_once_and_reports_violations_per_table(
    spark, warehouse
):
    tables = {
        "dm_users": ("id binary", []),
        "dm_restaurants": ("id binary", [(b"r",), (b"r",), (None,)]),
        "dm_products": (
            "id binary, restaurant_id binary",
            [(b"p", b"r"), (b"q", b"gone"), (b"r", b"gone")],
        ),
        "dm_timestamps": ("id binary, ts date", [(b"t", None)]),
        "dm_orders": (
            "id binary, user_id binary, restaurant_id binary, timestamp_id binary, order_ts date",
            [(b"o", None, b"gone", b"t", None), (b"n", b"r", b"r", b"t", None)],
        ),
    }
    for name, (schema, rows) in tables.items():
        warehouse.table(name).append(spark.createDataFrame(rows, schema))
    warehouse.cursors.store(MODEL_RELEASE, dict.fromkeys(tables, 1))
    stats_df = model_census(warehouse)
    assert count_shuffles("id", explain_plan(stats_df)) == 1
    assert {row[0]: row[1:] for row in stats_df.collect()} == {
        "dm_users": (0, 0, 0, None),
        "dm_restaurants": (3, 1, 0, None),
        "dm_products": (3, 3, 2, None),
        "dm_timestamps": (1, 1, 0, None),
        "dm_orders": (2, 2, 3, None),
    }


def test_string_keys_are_compressed_on_disk(spark, tmp_path):
    keys_df = spark.range(20_000, numPartitions=1).selectExpr("md5(string(id)) AS key")
    Table(spark, str(tmp_path)).append(keys_df)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 0.7 * 32 * 20_000
    )


def test_product_history_breaks_timestamp_ties_without_extra_shuffle(spark):
    days = [parse_ts(f"2023-01-0{day}") for day in (1, 2, 3)]
    listings = [
        (days[0], 1, 0, 9),
        (days[0], 1, 1, 5),
        (days[1], 2, 7, 8),
        (days[1], 3, 0, 5),
        (days[2], 4, 0, 6),
    ]
    items_df = spark.createDataFrame(
        listings * 2,
        "update_ts timestamp_ntz, load_id long, position int, product_price int",
    )
    constant_columns = (
        "product_key",
        "product_name",
        "restaurant_key",
        "restaurant_active_from",
        "origin",
    )
    items_df = items_df.selectExpr(
        "*",
        *(f"string(load_id div 100) AS {name}" for name in constant_columns),
        "string(NULL) AS rule",
    )
    history_df = dimensions.products(items_df).where("rule IS NULL")
    assert count_shuffles("product_key", explain_plan(history_df)) == 2
    intervals_df = history_df.select("product_price", "active_from", "active_to")
    assert to_multiset(intervals_df) == to_multiset(
        [(5, HISTORY_START, days[2]), (6, days[2], HISTORY_END)]
    )


def test_sales_lines_are_rounded_before_shuffle(two_runs):
    plan = two_runs[1]["fct_product_sales"]
    assert count_shuffles("total_sum", plan) and not count_shuffles(
        "(?:highest_price|spent|earned)", plan
    )
