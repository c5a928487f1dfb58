"""Test ingestion from APIs and databases using fakes. URLs and credentials are placeholders."""

import io
import json
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal
from types import SimpleNamespace
from urllib.parse import parse_qsl, urlsplit

import pytest

from tests.support import LandingBuilder, parse_ts, to_multiset, explain_plan
from tiffin.cli import main
from tiffin.plans import pulls
from tiffin.sources.delivery_api import DeliveryApi
from tiffin.sources.document_store import DocumentStore
from tiffin.sources.feeds import SCHEMAS, Feeds
from tiffin.sources.paged_service import read_by_offset, read_by_time
from tiffin.sources.relational import BonusDatabase

NOW = datetime(2023, 5, 1)
TIMESTAMPS = sorted(
    [parse_ts("2021-12-31 23:59:59.9"), parse_ts("2022-01-01"), parse_ts("2031-01-01")]
    + [
        parse_ts("2022-03-01") + timedelta(microseconds=step // 2)
        for step in range(130)
    ]
    + [parse_ts("2022-02-27") + timedelta(hours=step) for step in range(100)]
)
DOCUMENTS = [
    (f"d{index:03}", ts, json.dumps({"n": index}))
    for index, ts in enumerate(TIMESTAMPS)
]


def make_timestamp_fetcher(documents, page_size):
    return lambda start, skip: [
        document
        for document in documents
        if document[1] >= start.replace(microsecond=0)
    ][skip : skip + page_size]


def make_offset_fetcher(documents, page_size, fail_at_offset=None):
    def fetch(offset):
        if offset == fail_at_offset:
            raise ConnectionError("the service is down")
        return documents[offset : offset + page_size]

    return fetch


@pytest.mark.parametrize(("page_size", "run_length"), [(50, 1000), (7, 20)])
def test_read_by_time_returns_each_document_once_for_any_page_size(
    spark, page_size, run_length
):
    result_df = read_by_time(
        spark,
        make_timestamp_fetcher(DOCUMENTS, page_size),
        parse_ts("2022-01-01"),
        run_length=run_length,
    )
    assert to_multiset(result_df) == to_multiset(DOCUMENTS[1:])


@pytest.mark.parametrize("size", [0, 5, 45, 233])
def test_read_by_offset_adds_document_and_page_offsets(spark, size):
    result_df = read_by_offset(
        spark, make_offset_fetcher(DOCUMENTS[:size], 10), offset=5, run_length=20
    )
    assert to_multiset(result_df) == to_multiset(
        (*DOCUMENTS[index], index, (index - 5) // 10 * 10 + 5)
        for index in range(5, size)
    )


def test_read_by_time_is_empty_without_new_documents(spark):
    assert read_by_time(
        spark, make_timestamp_fetcher(DOCUMENTS, 50), parse_ts("2040-01-01")
    ).isEmpty()


def test_read_by_time_fails_when_document_falls_between_time_slices(spark):
    timestamps = {
        "a": ("01 00:00", "01 00:00"),
        "b": ("01 23:50", "02 00:10"),
        "c": ("02 09:00", "02 09:30"),
    }
    api_records = [
        (
            parse_ts(f"2022-03-{filter_ts}"),
            (key, parse_ts(f"2022-03-{document_ts}"), "{}"),
        )
        for key, (filter_ts, document_ts) in timestamps.items()
    ]

    def fetch(start, skip):
        return [document for ts, document in api_records if ts >= start][skip:]

    with pytest.raises(Exception, match="b is not first"):
        read_by_time(spark, fetch, parse_ts("2022-03-01")).collect()


@pytest.mark.parametrize("time", ["TIMESTAMP '{}Z'", "TIMESTAMP_NTZ '{}'"])
def test_document_store_pushes_down_inclusive_cursor_filter(spark, tmp_path, time):
    update_ts_expr = f"{time.format('2023-03-12 02:29:59.5')} + id * INTERVAL 0.5 SECONDS AS update_ts"
    spark.range(2).selectExpr("string(id) AS _id", update_ts_expr).write.parquet(
        str(tmp_path / "users")
    )
    export_df = DocumentStore(
        lambda feed: spark.read.parquet(str(tmp_path / feed)), NOW
    )("users", parse_ts("2023-03-12 02:30"))
    assert to_multiset(export_df.select("export_line")) == to_multiset(
        [('{"_id":"1","update_ts":"2023-03-12 02:30:00"}',)]
    )
    assert "GreaterThanOrEqual(update_ts" in explain_plan(export_df)


def test_cli_imports_cursors_and_resumes_pull_from_them(spark, warehouse, tmp_path):
    landing = LandingBuilder()
    landing.bonus("o1", [])
    cursors = {
        "deliverysystem_couriers": {"last_offset": "230"},
        "ordersystem_users": {"last_update_ts": str(NOW)},
    }
    for workflow, settings in cursors.items():
        landing.row(
            "workflow_state",
            workflow_key=workflow,
            workflow_settings=json.dumps(settings),
        )
    feeds = Feeds(spark, landing.write(tmp_path / "input"))
    collection_df = spark.createDataFrame(
        [("old", parse_ts("2022-02-01")), ("new", NOW)],
        "_id string, update_ts timestamp_ntz",
    )
    (tmp_path / "sources.toml").write_text(
        """bonus_system = {url = "jdbc:postgresql://bonus.example/bonus"}
        order_system = {format = "mongodb"}
        delivery_service = {base_url = "https://delivery.example"}"""
    )

    def fake_connect(session, settings, now):
        return replace(
            pulls.connect(session, settings, now),
            bonus_system=feeds.bonus_table,
            order_system=DocumentStore(lambda feed: collection_df, now),
            deliveries=make_timestamp_fetcher(DOCUMENTS[:100], 50),
            couriers=make_offset_fetcher(DOCUMENTS, 50),
        )

    assert (
        main(["adopt-cursors", "--input", feeds.folder, "--warehouse", warehouse.root])
        == 0
    )
    assert (
        main(
            [
                "pull",
                "--sources",
                str(tmp_path / "sources.toml"),
                "--warehouse",
                warehouse.root,
            ],
            fake_connect,
        )
        == 0
    )
    expected_counts = {
        "bonussystem_events": 1,
        "ordersystem_users": 1,
        "ordersystem_orders": 2,
        "deliverysystem_couriers": 3,
        "deliverysystem_deliveries": 99,
    }
    assert {
        table_name: warehouse.read(table_name).count() for table_name in expected_counts
    } == expected_counts


def test_http_client_requests_page_and_preserves_raw_json():
    requests = []
    raw_document = (
        '{"delivery_id": "d1", "delivery_ts": "2023-01-01 10:00:00.5", "sum": 0.10}'
    )

    def fake_open_url(request, timeout):
        requests.append(request)
        return io.BytesIO(
            f' [ {raw_document} ,\nnull,{{"delivery_ts": "2023-02-30 00:00:00"}}]'.encode()
        )

    page = DeliveryApi(
        "https://delivery.example", {"Token": "made-up"}, open_url=fake_open_url
    ).deliveries(NOW, 100)
    assert page[:2] == [
        ("d1", parse_ts("2023-01-01 10:00:00.5"), raw_document),
        (None, None, "null"),
    ] and page[2][:2] == (None, None)
    url = urlsplit(requests[0].full_url)
    assert (url.path, requests[0].headers) == ("/deliveries", {"Token": "made-up"})
    assert {
        "from": "2023-05-01 00:00:00",
        "offset": "100",
        "limit": "50",
    }.items() <= dict(parse_qsl(url.query)).items()


def test_http_client_rejects_non_list_response():
    with pytest.raises(ValueError, match="no list"):
        DeliveryApi(
            "https://delivery.example",
            open_url=lambda *_, **__: io.BytesIO(b'{"error": 1}'),
        ).couriers(0)


def test_jdbc_reader_partitions_new_ids_and_applies_schema(spark):
    jdbc_calls = []

    def fake_jdbc(url, table, *partitioning, properties):
        jdbc_calls.append((table, *partitioning))
        if not partitioning:
            return spark.createDataFrame([(2, 3)], "lowest long, highest long")
        ranks = [(rank, "Gold", Decimal("1.5"), Decimal(0)) for rank in (1, 2, 3, 4)]
        return spark.createDataFrame(
            ranks,
            "id int, name string, bonus_percent decimal(5,2), min_payment_threshold decimal",
        )

    session = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    ranks_df = BonusDatabase(
        session, "jdbc:postgresql://bonus.example/bonus", NOW, connections=4
    )("ranks", 1)
    assert "WHERE id > 1" in jdbc_calls[0][0] and jdbc_calls[1] == (
        "public.ranks",
        "id",
        2,
        3,
        4,
    )
    assert ranks_df.dtypes == spark.createDataFrame([], SCHEMAS["bonus_ranks"]).dtypes
    assert to_multiset(ranks_df) == to_multiset(
        (rank, "Gold", Decimal("1.5"), 0, NOW) for rank in (2, 3)
    )
