"""Results that SQL cannot state: against brute force, against error bounds, or on held-out data."""

from collections import Counter, defaultdict
from datetime import datetime
from math import ceil, floor

import numpy as np
import pytest

from tests.support import to_multiset, connect_duckdb
from tiffin.errors import ConvergenceError
from tiffin.learning import demand, suggestions, trips
from tiffin.queries import business, predictions
from tiffin.queries.common import CUTOFF
from tiffin.queries.sql import with_dependencies
from tiffin.reports import operations
from tiffin.sources.documents import FIELDS, ITEM_KEYS
from tiffin.sources.feeds import Feeds

DELIVERED_ORDERS = """FROM delivery_versions d JOIN order_versions o USING (order_key)
    WHERE d.is_current AND o.is_current"""


@pytest.fixture(params=["dirty", "sample"])
def folder(request, dirty_folder, sample) -> str:
    return dirty_folder if request.param == "dirty" else sample


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def run_sql(folder: str, statement: str) -> list[tuple]:
    return connect_duckdb(folder).sql(with_dependencies(statement)).fetchall()


def test_linked_accounts_equal_merging_groups_by_hand(spark, folder):
    groups: list[tuple[set, set]] = []
    statement = f"""SELECT user_key, street_name, house_num, flat_num
        {DELIVERED_ORDERS} AND has_address AND user_key NOTNULL"""
    for user, *address in run_sql(folder, statement):
        met = [
            group for group in groups if user in group[0] or tuple(address) in group[1]
        ]
        groups = [group for group in groups if group not in met]
        groups.append(
            (
                {user}.union(*(group[0] for group in met)),
                {tuple(address)}.union(*(group[1] for group in met)),
            )
        )
    expected = [
        (user, min(users), len(users), len(addresses))
        for users, addresses in groups
        for user in users
    ]
    assert to_multiset(business.linked_accounts(spark, folder)) == to_multiset(expected)


def test_adjusted_ratings_solve_the_ridge_problem(spark, folder):
    rows = run_sql(
        folder,
        f"SELECT courier_key, restaurant_key, rate {DELIVERED_ORDERS} AND rate BETWEEN 1 AND 5",
    )
    rows = [row for row in rows if None not in row]
    levels = sorted({(side, row[side]) for row in rows for side in (0, 1)})
    design = np.array(
        [[row[side] == level for side, level in levels] for row in rows], float
    )
    rates = np.array([row[2] for row in rows], float)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(levels)), design.T @ (rates - rates.mean())
    )
    expected = {
        level: pytest.approx(
            (column.sum(), rates[column > 0].mean(), rates.mean() + effect), rel=1e-3
        )
        for (side, level), column, effect in zip(levels, design.T, effects)
        if side == 0
    }
    assert {
        row[0]: row[1:]
        for row in predictions.adjusted_courier_ratings(spark, folder).collect()
    } == expected


def test_distinct_customers_are_within_five_per_cent(spark, folder):
    exact = run_sql(
        folder,
        """SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant_key, month) + 1],
                  coalesce(restaurant_key, ''), coalesce(month, ''), count(*), count(DISTINCT user_key)
           FROM (SELECT *, strftime(order_ts, '%Y-%m') AS month FROM order_versions)
           WHERE is_closed AND restaurant_key NOTNULL AND user_key NOTNULL GROUP BY CUBE (restaurant_key, month)""",
    )
    found = {
        row[:4]: row[4]
        for row in business.approx_distinct_customers(spark, folder).collect()
    }
    assert found == {row[:4]: pytest.approx(row[4], rel=0.05) for row in exact}


def test_delivery_quantiles_are_within_half_a_per_cent_of_rank(spark, folder):
    statement = "SELECT restaurant_key, list(seconds ORDER BY seconds) FROM timed_trips WHERE seconds >= 0 GROUP BY ALL"
    lengths = {
        key: seconds for key, seconds in run_sql(folder, statement) if key is not None
    }
    rows = business.approx_delivery_quantiles(spark, folder).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (key, len(seconds), seconds[-1]) for key, seconds in lengths.items()
    )
    for key, n, _, *estimates in rows:
        for share, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                estimate
                in lengths[key][
                    max(floor((share - 0.005) * n) - 1, 0) : ceil((share + 0.005) * n)
                ]
            )


def test_predicted_minutes_beat_the_mean(spark, sample):
    found = predictions.predict_delivery_minutes(spark, sample).toPandas()
    later = f"""SELECT delivery_key, seconds / 60 FROM timed_trips
        WHERE seconds BETWEEN 0 AND 21600 AND order_ts >= '{CUTOFF}'"""
    assert dict(zip(found.delivery_key, found.actual_minutes)) == dict(
        run_sql(sample, later)
    )
    error, baseline = (
        (found[name] - found.actual_minutes).abs().mean()
        for name in ("predicted_minutes", "baseline_minutes")
    )
    assert error <= 0.75 * baseline and found.predicted_minutes.between(0, 360).all()


def test_low_rated_trips_score_higher(spark, sample):
    found = predictions.predict_low_rating(spark, sample).toPandas()
    gaps = np.subtract.outer(
        *(
            found.low_probability[found.low_rating == low].to_numpy()
            for low in (True, False)
        )
    )
    assert (np.sign(gaps).mean() + 1) / 2 >= 0.75 and found.low_probability.between(
        0, 1
    ).all()


def test_trips_get_the_defaults_when_there_is_nothing_to_learn_from(
    spark, dirty_folder
):
    never = datetime(2000, 1, 1)
    minutes = predictions.predict_delivery_minutes(spark, dirty_folder, never)
    assert set(
        to_multiset(minutes.select("predicted_minutes", "baseline_minutes"))
    ) == {(0, 0)}
    assert set(
        to_multiset(
            predictions.predict_low_rating(spark, dirty_folder, never).select(
                "low_probability"
            )
        )
    ) == {(0.5,)}


@pytest.mark.parametrize(
    ("limit", "fit"),
    [
        ("trips.MAX_ITERATIONS", predictions.predict_delivery_minutes),
        ("trips.MAX_ITERATIONS", predictions.predict_low_rating),
        ("effects.MAX_STEPS", predictions.adjusted_courier_ratings),
    ],
)
def test_a_fit_that_does_not_converge_fails(
    spark, dirty_folder, monkeypatch, limit, fit
):
    monkeypatch.setattr(f"tiffin.learning.{limit}", 1)
    with pytest.raises(ConvergenceError):
        fit(spark, dirty_folder)


def test_later_outcomes_do_not_leak_into_predictions(spark, dirty_folder):
    feeds = Feeds(spark, dirty_folder)
    orders = feeds.closed_orders("restaurant_key", items=ITEM_KEYS)
    real = operations.build_trips(
        feeds.current("deliveries", *FIELDS["deliveries"]), orders
    )
    for predict, outcome in (
        (trips.predict_minutes, "seconds"),
        (trips.predict_low_rating, "rate"),
    ):
        changed = real.selectExpr(
            f"* EXCEPT ({outcome})",
            f"if(order_ts < '{CUTOFF}', {outcome}, 1) AS {outcome}",
        )
        before, after = (
            {row[0]: row[2] for row in predict(rows, CUTOFF).collect()}
            for rows in (real, changed)
        )
        assert before and before == pytest.approx(
            {key: after[key] for key in before}, rel=1e-4
        )
    before, after = (
        {
            row[:2]: row[2]
            for row in demand.forecast_orders(rows, CUTOFF.date()).collect()
        }
        for rows in (orders, orders.where(f"order_ts < '{CUTOFF}'"))
    )
    assert before and before == pytest.approx(after)


def test_forecast_beats_last_week(spark, sample):
    found = predictions.forecast_restaurant_orders(spark, sample).toPandas()
    daily = f"""SELECT restaurant_key, date_diff('day', DATE '{CUTOFF}', order_ts::DATE)
        FROM order_versions WHERE is_closed"""
    counts = Counter(run_sql(sample, daily))
    known = {key for key, day in counts if key is not None and day < 0}
    assert to_multiset(
        zip(
            found.restaurant_key,
            (day.day - 1 for day in found.forecast_date),
            found.actual_orders,
            found.baseline_orders,
        )
    ) == to_multiset(
        (key, day, counts[key, day], counts[key, day % 7 - 7])
        for key in known
        for day in range(14)
    )
    error, baseline = (
        ((found[name] - found.actual_orders) ** 2).mean()
        for name in ("forecast_orders", "baseline_orders")
    )
    assert error <= 0.75 * baseline and (found.forecast_orders >= 0).all()


def test_suggestions_beat_the_best_sellers(spark, sample):
    purchases = run_sql(
        sample,
        f"SELECT user_key, product_key, order_ts < '{CUTOFF}' FROM closed_purchases WHERE user_key NOTNULL",
    )
    sold = Counter(product for _, product, known in purchases if known)
    best_sellers = sorted(sold, key=lambda product: (-sold[product], product))[:5]
    lists = defaultdict(list)
    for row in (
        predictions.recommend_products(spark, sample)
        .orderBy("suggestion_rank")
        .collect()
    ):
        lists[row.user_key].append(row)
    assert set(lists) == {user for user, _, known in purchases if known}
    for rows in lists.values():
        assert [row.suggestion_rank for row in rows] == [1, 2, 3, 4, 5] and len(
            {row.product_key for row in rows} & set(sold)
        ) == 5
        assert all(above.score >= below.score for above, below in zip(rows, rows[1:]))
    later = [
        (user, product)
        for user, product, known in purchases
        if not known and user in lists
    ]
    hits = {
        user
        for user, product in later
        if product in {row.product_key for row in lists[user]}
    }
    assert len(hits) >= 1.3 * len(
        {user for user, product in later if product in best_sellers}
    )


def test_with_few_products_everyone_gets_them_all(spark):
    orders = [
        ("u1", None, [("p1",), ("p1",), (None,)]),
        ("u2", "r", [("p2",)]),
        (None, "r", [("p3",)]),
        ("u3", "r", None),
    ]
    rows = spark.createDataFrame(
        orders,
        "user_key string, restaurant_key string, items array<struct<product_key string>>",
    )
    expected = [("u1", 1, "p1"), ("u1", 2, "p2"), ("u2", 1, "p2"), ("u2", 2, "p1")]
    assert to_multiset(suggestions.suggest_products(rows).drop("score")) == to_multiset(
        expected
    )
