"""After each incremental load, the warehouse must match the reference SQL run on the cumulative input."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.staging_by_hand import expected_staged_exports, expected_staged_pages
from tests.support import LandingBuilder, to_multiset, connect_duckdb
from tiffin.queries import drills, finance, merges
from tiffin.queries.sql import expected_sql, with_dependencies
from tiffin.sources.feeds import SCHEMAS

CUTOFF = "2023-03-01"


def collect_with_run_numbers(*runs) -> Counter:
    return Counter(
        (run_number, *row)
        for run_number, relation in enumerate(runs, 1)
        for row in relation.fetchall()
    )


@pytest.fixture(scope="module")
def folder_with_pulls(dirty_folder, tmp_path_factory) -> str:
    """Copy the input, appending one landing row for each document staged from an export or API page."""
    landing = LandingBuilder()
    for table_name in SCHEMAS:
        landing.tables[table_name] = pq.read_table(
            f"{dirty_folder}/{table_name}.parquet"
        ).to_pylist()
    for (feed, key), staged in (
        expected_staged_exports(dirty_folder) | expected_staged_pages(dirty_folder)
    ).items():
        landing.document(
            feed, key, staged.text, staged.update_ts, load_id=10**15 + staged.load_id
        )
    return landing.write(tmp_path_factory.mktemp("pulled"))


@pytest.mark.parametrize("query", [drills.warehouse_source_outage])
def test_source_outage(result, dirty_folder):
    order_system_tables = ("order_docs", "user_docs", "restaurant_docs")
    expected_runs = (
        connect_duckdb(dirty_folder, cutoff, order_system_tables).sql(
            expected_sql("delivery_progress")
        )
        for cutoff in ("2023-02-15", None)
    )
    assert to_multiset(result.rows) == collect_with_run_numbers(*expected_runs)


@pytest.mark.parametrize(
    ("query", "statement", "absent"),
    [
        (
            finance.settlement_restatements,
            """SELECT restaurant_key, settlement_date, sum(orders_count), sum(orders_total_sum),
               sum(restaurant_reward_sum) FROM mart_settlement_report GROUP BY ALL""",
            (0, Decimal(0), Decimal(0)),
        ),
        (
            finance.ledger_restatements,
            "SELECT courier_key, month, orders_count, pay_percent, courier_reward_sum FROM tiered_ledger",
            (0, None, Decimal(0)),
        ),
    ],
    ids=["settlement", "ledger"],
)
def test_restatements(result, dirty_folder, query, statement, absent):
    original, restated = (
        {
            row[:2]: row[2:]
            for row in to_multiset(
                connect_duckdb(dirty_folder, cutoff).sql(with_dependencies(statement))
            )
        }
        for cutoff in (CUTOFF, None)
    )
    comparisons = {
        key: (original.get(key, absent), restated.get(key, absent))
        for key in original | restated
        if key[1] < date(2023, 3, 1)
    }
    expected = [
        (
            *key,
            *(value for pair in zip(before, after) for value in pair),
            after[2] - before[2],
        )
        for key, (before, after) in comparisons.items()
        if before != after
    ]
    assert to_multiset(result.rows) == to_multiset(expected) != to_multiset([])


@pytest.mark.parametrize("query", [merges.surrogate_keys])
def test_surrogate_ids_are_unique_and_stable_across_loads(result, dirty_folder):
    rows = result.rows
    keys_sql = f"SELECT object_id, update_ts, if(min(loaded_at) < '{CUTOFF}', 1, 2) FROM order_docs GROUP BY ALL"
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        connect_duckdb(dirty_folder).sql(keys_sql)
    )
    assert len({row.surrogate_id for row in rows} - {None}) == len(rows)
    assert all(
        row.id_after_load_1 == (row.surrogate_id if row.first_load == 1 else None)
        for row in rows
    )
