"""The generic operators against one-row-at-a-time versions, on random rows with a hot key."""

import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, combinations, groupby
from math import ceil

import pytest

from tests.support import to_multiset
from tiffin.errors import DataQualityError
from tiffin.operators import constraints, joins, merge
from tiffin.operators.cooccurrence import find_frequent_pairs
from tiffin.operators.graph import connected_components
from tiffin.operators.history import (
    HISTORY_END,
    HISTORY_START,
    build_scd2_history,
    extend_history,
)
from tiffin.operators.paging import get_page
from tiffin.operators.quantiles import exact_quantiles
from tiffin.operators.sequences import with_lag, with_running_aggregate

SCHEMA = "k string, ts timestamp_ntz, a int, b int"


@pytest.fixture(scope="module")
def changes() -> list[tuple]:
    """Rows in key and time order, from one to many a day, with nulls and long runs of one value."""
    draw, rows = random.Random(7), []
    for key, size in [
        ("hot", 400),
        *((f"k{number}", number % 7 + 1) for number in range(10, 50)),
    ]:
        moment, a = datetime(2023, 1, 1), None
        for _ in range(size):
            moment += timedelta(hours=draw.choice([1, 1, 5, 30]))
            a = draw.choice([a, a, None, 1, 2])
            rows.append((key, moment, a, draw.randint(0, 2)))
    return rows


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def expected_history(rows):
    versions = []
    for group in group_by_key(rows):
        openings = [next(run) for _, run in groupby(group, lambda row: row[2])]
        bounds = [HISTORY_START, *(row[1] for row in openings[1:]), HISTORY_END]
        versions += [
            (*row, start, end) for row, start, end in zip(openings, bounds, bounds[1:])
        ]
    return versions


def test_with_previous(spark, changes):
    result = with_lag(
        spark.createDataFrame(changes, SCHEMA), ["k"], ["ts"], "date(ts)", "a", "before"
    )
    expected = [
        (*row, group[place - 1][2] if place else None)
        for group in group_by_key(changes)
        for place, row in enumerate(group)
    ]
    assert to_multiset(result) == to_multiset(expected)


@pytest.mark.parametrize(("aggregate", "include_current"), [(sum, True), (max, False)])
def test_with_running(spark, changes, aggregate, include_current):
    def step(so_far, row):
        known = [value for value in (so_far, row[2]) if value is not None]
        return aggregate(known) if known else None

    rows = spark.createDataFrame(changes, SCHEMA)
    result = with_running_aggregate(
        rows,
        ["k"],
        ["ts"],
        "date(ts)",
        "a",
        "running",
        aggregate.__name__,
        include_current,
    )
    expected = [
        (*row, value)
        for group in group_by_key(changes)
        for row, value in zip(
            group, list(accumulate([None, *group], step))[include_current:]
        )
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_history_has_no_gap_or_overlap_however_it_is_batched(spark, changes):
    rows = spark.createDataFrame(changes, SCHEMA)
    arguments = (["k"], "ts", ["a"])
    whole = build_scd2_history(rows, *arguments)
    assert to_multiset(whole) == to_multiset(expected_history(changes))
    early = extend_history(None, rows.where("ts < '2023-01-02 12:00:00'"), *arguments)
    assert to_multiset(extend_history(early, rows, *arguments)) == to_multiset(
        expected_history(changes)
    )
    assert to_multiset(extend_history(whole, rows, *arguments)) == to_multiset(
        expected_history(changes)
    )


@pytest.mark.parametrize("versions_per_slice", [1_000_000, joins.VERSIONS_PER_SLICE])
def test_point_in_time_finds_exactly_the_version_in_force(
    spark, changes, monkeypatch, versions_per_slice
):
    monkeypatch.setattr(joins, "VERSIONS_PER_SLICE", versions_per_slice)
    versions = [(row[0], *row[4:]) for row in expected_history(changes)]
    probes = [
        (key, moment + timedelta(microseconds=shift))
        for key, moment, *_ in changes
        for shift in (-1, 0)
    ]
    probes += [
        ("hot", HISTORY_START),
        ("hot", HISTORY_END),
        ("hot", None),
        ("other", HISTORY_START),
        (None, HISTORY_START),
    ]
    joined = joins.point_in_time_join(
        spark.createDataFrame(probes, "k string, ts timestamp_ntz"),
        spark.createDataFrame(
            versions, "k string, active_from timestamp_ntz, active_to timestamp_ntz"
        ),
        "k",
        "ts",
    )

    def in_force(key, moment):
        return next(
            (
                span
                for other, *span in versions
                if other == key and moment and span[0] <= moment < span[1]
            ),
            [None] * 2,
        )

    assert to_multiset(joined) == to_multiset(
        (*probe, *in_force(*probe)) for probe in probes
    )


@pytest.mark.parametrize(
    ("compare", "update"),
    [(["a"], ["a", "b", "ts"]), (["a"], ["a"]), (["a", "b"], ["a", "ts"])],
)
def test_apply_changes_equals_upserting_row_by_row(spark, changes, compare, update):
    expected = []
    for group in group_by_key(changes):
        first, *later = (dict(zip(("k", "ts", "a", "b"), row)) for row in group)
        stored = first | {"writes": 1}
        for row in later:
            if any(row[column] != stored[column] for column in compare):
                stored |= {column: row[column] for column in update} | {
                    "writes": stored["writes"] + 1
                }
        expected.append((*stored.values(), (group[-1][1], group[-1][3])))

    def apply(stored, batch):
        return merge.apply_changes(
            stored, batch, ["k"], ["ts"], compare, update, remember=["b"]
        )

    rows = spark.createDataFrame(changes, SCHEMA)
    assert to_multiset(apply(None, rows)) == to_multiset(expected)
    assert to_multiset(
        apply(apply(None, rows.where("ts < '2023-01-02 12:00:00'")), rows)
    ) == to_multiset(expected)


def test_keyed_merges_say_what_happened(spark):
    columns = "k int, version int, v string"
    stored = spark.createDataFrame(
        [(1, 5, "a"), (2, 5, "a"), (3, 5, None), (4, 5, "a")], columns
    )
    batch = spark.createDataFrame(
        [(2, 4, "b"), (3, 6, None), (4, 6, None), (5, 1, "b")], columns
    )
    assert to_multiset(merge.find_new_records(stored, batch, ["k"])) == to_multiset(
        [(5, 1, "b")]
    )
    assert to_multiset(
        merge.upsert(stored, batch.where("k > 3"), ["k"]).where("k > 2")
    ) == to_multiset(
        [(3, 5, None, "kept"), (4, 6, None, "overwritten"), (5, 1, "b", "inserted")]
    )
    assert to_multiset(
        merge.upsert_changed(stored, batch, ["k"], ["v"], ["version"]).drop("previous")
    ) == to_multiset(
        [
            (1, 5, "a", "kept"),
            (2, 5, "a", "stale"),
            (3, 6, None, "unchanged"),
            (4, 6, None, "updated"),
            (5, 1, "b", "inserted"),
        ]
    )


def test_exact_quantiles(spark):
    draw = random.Random(3)
    values = {
        key: sorted(draw.randint(-9000, 9000) // 50 * 50 for _ in range(key))
        for key in (1, 2, 10, 501)
    }
    counts = Counter((key, value) for key in values for value in values[key])
    histogram = spark.createDataFrame(
        [(*pair, n) for pair, n in counts.items()], "k int, v long, n long"
    )
    result = exact_quantiles(
        histogram, ["k"], "v", "n", {"median": "0.5", "p90": "0.9"}
    )
    shares = (Fraction(1, 2), Fraction(9, 10))
    assert to_multiset(result) == to_multiset(
        (key, *(values[key][ceil(share * key) - 1] for share in shares))
        for key in values
    )


def test_components_of_a_chain_a_star_and_pairs(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(2000, 2001), (2001, 2000), (5000, 5000)]
    )
    found = connected_components(
        spark.createDataFrame(edges, "source int, target int")
    ).collect()
    groups = {
        frozenset(row.node for row in found if row.component == name)
        for name in {row.component for row in found}
    }
    assert groups == {
        frozenset(range(301)),
        frozenset(range(1000, 1200)),
        frozenset({2000, 2001}),
    }
    assert len(found) == 503


@pytest.mark.parametrize("large_basket", [2, 64])
def test_frequent_pairs_are_exact_whatever_is_held_back(spark, large_basket):
    draw = random.Random(5)
    baskets = [
        (draw.choice("xy"), draw.sample(range(14), draw.choice([1, 2, 3, 5, 9])))
        for _ in range(40)
    ]
    baskets += (
        [("x", list(range(150)))] * 2
        + [("y", list(range(20, 90)))] * 3
        + [("x", [140, 141])]
    )
    items = Counter((market, item) for market, basket in baskets for item in basket)
    pairs = Counter(
        (market, *pair)
        for market, basket in baskets
        for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (market, a, b, items[market, a], items[market, b], n)
        for (market, a, b), n in pairs.items()
        if n >= 3
    ]
    assert to_multiset(
        find_frequent_pairs(
            spark.createDataFrame(baskets, "market string, items array<int>"),
            3,
            large_basket,
        )
    ) == to_multiset(expected)


def test_consecutive_pages_cover_the_table_once(spark):
    rows = spark.range(25).selectExpr("id % 3 AS tie", "id")
    pages = [
        row
        for offset in (0, 10, 20, 30)
        for row in get_page(rows, [("tie", False), ("id", True)], 10, offset).collect()
    ]
    in_order = sorted(range(25), key=lambda number: (-(number % 3), number))
    assert sorted((row.list_position, row.id) for row in pages) == list(
        enumerate(in_order)
    )


def test_strict_mode_fails_on_quarantined_rows_but_not_on_pending_ones(spark):
    rows = spark.createDataFrame([(1,), (None,), (0,), (-1,)], "n int")
    screened = constraints.apply_rules(
        rows, {"negative": "n < 0", "unknown_thing": "n <= 0"}
    )
    assert to_multiset(constraints.filter_valid(screened)) == to_multiset(
        [(1,), (None,)]
    )
    constraints.require_valid(screened.where("n >= 0"), "numbers")
    with pytest.raises(DataQualityError, match="negative"):
        constraints.require_valid(screened, "numbers")
