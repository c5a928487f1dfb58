"""Test the query plan properties that the jobs rely on at scale."""

import re
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import LandingBuilder, to_multiset, explain_plan
from tiffin.operators import joins
from tiffin.operators.history import build_scd2_history
from tiffin.operators.merge import apply_changes
from tiffin.operators.sequences import (
    RANGE_BUCKET_SQL,
    collapse_runs,
    time_bucket_sql,
    with_running_aggregate,
)
from tiffin.plans.intake import parse_versions
from tiffin.plans.progress import read_since_cursor
from tiffin.queries import business, cursors, finance, predictions, quality
from tiffin.reports.sales import export_by_month
from tiffin.sources.documents import LANDED
from tiffin.sources.feeds import Feeds
from tiffin.storage.table import Table


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale: disable auto-broadcast and coalescing, and lower the AQE skew thresholds."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame spanning about 200 days, in which a third of the rows share one key."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS k",
        "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 5 MINUTES AS ts",
        "id AS v",
    )


def max_partition_share(df) -> float:
    partition_sizes = to_multiset(
        row[:1] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_ingestion_parses_once_without_shuffle_and_pushes_down_cursor(
    spark, dirty_folder
):
    cursor = {"last_load_id": "5", "last_loaded_at": "2023-01-01 00:00:00"}
    new_df, _ = read_since_cursor(
        Feeds(spark, dirty_folder).envelopes("orders"), cursor
    )
    plan = explain_plan(
        parse_versions(new_df, "orders", LANDED).where(
            "order_status = 'CLOSED' AND order_ts IS NOT NULL"
        )
    )
    assert plan.count("from_json(") == 1 and "Exchange" not in plan
    assert re.search(r"PushedFilters: .*GreaterThan\(load_id,5\)", plan)


def test_incremental_read_skips_previously_loaded_documents(spark, tmp_path):
    landing = LandingBuilder()
    folder = tmp_path / "user_docs.parquet"
    folder.mkdir()
    for name in ("old", "new"):
        landing.user(name)
        pq.write_table(landing.arrow("user_docs")[-1:], folder / name)
    json_column_chunk = pq.read_metadata(folder / "old").row_group(0).column(2)
    with open(folder / "old", "r+b") as file:
        file.seek(json_column_chunk.dictionary_page_offset)
        file.write(b"made-up damage to the JSON column")
    cursor = {"last_load_id": "1", "last_loaded_at": str(landing.loaded_at)}
    new_df, next_cursor = read_since_cursor(
        Feeds(spark, str(tmp_path)).envelopes("users"), cursor
    )
    assert [row.object_id for row in new_df.collect()] == ["new"] and next_cursor[
        "last_load_id"
    ] == 2


def test_timestamp_cursor_is_pushed_down_to_scan(spark, dirty_folder):
    plan = explain_plan(cursors.scan_since_cursor(spark, dirty_folder))
    assert all(
        "GreaterThanOrEqual(update_ts" in line
        for line in re.findall("PushedFilters: .*", plan)
    )


@pytest.mark.parametrize(
    "query",
    [
        finance.restaurant_monthly_margin,
        business.customer_bonus_ranks,
        business.products_bought_together,
        business.approx_frequent_products,
        predictions.recommend_products,
        quality.check_unique,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, dirty_folder, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow",
        explain_plan(query(spark, dirty_folder)),
    )


def test_lookup_on_aggregated_dimension_uses_skew_join(hot_rows, as_on_a_cluster):
    joined_df = joins.lookup_join(hot_rows, hot_rows.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 60_000 and "skew=true" in explain_plan(joined_df)


def test_scd2_history_and_running_totals_spread_hot_key_across_partitions(
    hot_rows, as_on_a_cluster
):
    assert max_partition_share(build_scd2_history(hot_rows, ["k"], "ts", ["v"])) < 0.2
    assert (
        max_partition_share(
            with_running_aggregate(hot_rows, ["k"], ["ts"], "date(ts)", "v", "total")
        )
        < 0.2
    )


def test_apply_changes_buckets_hot_key_by_load_when_timestamps_tie(hot_rows):
    same_ts_df = hot_rows.selectExpr(
        "k", "TIMESTAMP_NTZ '2023-01-01' AS ts", "v AS load", "v div 9000 AS value"
    )
    merged_df = apply_changes(
        None, same_ts_df, ["k"], ["ts", "load"], ["value"], ["load", "value"]
    )
    assert merged_df.where("k = 0").select("load", "value", "writes").first() == (
        54_000,
        6,
        7,
    )
    assert "div 4096" in explain_plan(merged_df)


def test_range_partitioning_spreads_hot_key_when_timestamps_tie(
    hot_rows, as_on_a_cluster
):
    same_ts_df = hot_rows.selectExpr(
        "0 AS k", "TIMESTAMP_NTZ '2023-01-01' AS ts", "v", "v div 9000 AS state"
    )
    totals_df = with_running_aggregate(
        same_ts_df, ["k"], ["ts", "v"], RANGE_BUCKET_SQL, "v", "total"
    )
    assert to_multiset(totals_df.select("v", "total")) == to_multiset(
        (v, v * (v + 1) // 2) for v in range(60_000)
    )
    assert max_partition_share(totals_df) < 0.6
    runs_df = collapse_runs(
        same_ts_df, ["k"], ["ts", "v"], RANGE_BUCKET_SQL, ["state"]
    ).select("v", "next_run.v")
    run_starts = range(0, 60_000, 9_000)
    assert to_multiset(runs_df) == to_multiset(zip(run_starts, [*run_starts[1:], None]))


def test_point_in_time_join_slices_long_histories_without_broadcast_or_top_n(
    hot_rows, as_on_a_cluster
):
    versions_df = hot_rows.selectExpr(
        "k", "ts AS active_from", "ts + INTERVAL 1 MINUTE AS active_to"
    )
    assert not re.search(
        "Broadcast|TakeOrdered",
        explain_plan(joins.point_in_time_join(hot_rows, versions_df, "k", "ts")),
    )


def test_time_bucket_count_scales_with_shuffle_partitions(spark):
    large_session = spark.newSession()
    large_session.conf.set("spark.sql.shuffle.partitions", 30_000)
    one_day_dfs = (
        session.range(86_400).selectExpr(
            "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 SECOND AS ts"
        )
        for session in (spark, large_session)
    )
    default_bucket_count, large_bucket_count = (
        df.selectExpr(time_bucket_sql(df, "ts")).distinct().count()
        for df in one_day_dfs
    )
    assert default_bucket_count == 1 and large_bucket_count >= 1000


@pytest.mark.parametrize(
    ("bound", "is_shuffled"), [(joins.MAX_BROADCAST_KEYS, False), (1, True)]
)
def test_affected_keys_are_broadcast_only_within_threshold(
    spark, hot_rows, as_on_a_cluster, tmp_path, monkeypatch, bound, is_shuffled
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", bound)
    snapshot = Table(spark, str(tmp_path)).append(hot_rows)
    with joins.key_scope(spark.range(100, 103)) as scope:
        scoped_df = snapshot.within(scope, "v").rows()
        assert (
            "SortMergeJoin" in explain_plan(scoped_df)
        ) == is_shuffled and scoped_df.count() == 3
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(v,100\)", explain_plan(scoped_df)
        )


def test_monthly_export_reads_and_overwrites_only_target_partition(spark, tmp_path):
    export_table = Table(spark, str(tmp_path), period="month")
    months = (date(2023, 1, 1), date(2023, 2, 1))
    old_df, new_df = (
        spark.createDataFrame(
            [(month, sold) for month in months], "month date, sold int"
        )
        for sold in (1, 2)
    )
    export_by_month(export_table, old_df)
    assert to_multiset(export_by_month(export_table, new_df, months[1])) == to_multiset(
        [(months[0], 1), (months[1], 2)]
    )
    assert re.search(
        r"PartitionFilters: .*period",
        explain_plan(export_table.snapshot().where("period = '2023-02-01'").rows()),
    )
