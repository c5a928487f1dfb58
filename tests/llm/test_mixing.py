from collections import Counter
from itertools import accumulate

import pytest

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    assert_preserves_input,
    to_multiset,
    create_documents,
    generate_text,
)
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.queries import source_mix


def reference_mix(rows, targets: dict, budget: float) -> Counter:
    schedule = []
    for source, target in targets.items():
        queue = (
            sorted(
                (row for row in rows if row.source == source),
                key=lambda row: row.ticket,
            )
            * 3
        )
        cumulative_words = accumulate(row.size for row in queue)
        schedule += [
            (num_words / target, source, row.size, row.doc_id)
            for num_words, row in zip(cumulative_words, queue)
        ]
    schedule.sort()
    return Counter(
        entry[3]
        for entry, total in zip(schedule, accumulate(entry[2] for entry in schedule))
        if total <= budget
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["b", None, "a10", "a2", "Z", "😀", "￮", "b"]
    weights = assign_cyclic_weights(create_documents(spark, ["x"] * 8, source=sources))
    assert dict(weights.collect()) == {
        "Z": 1,
        "a10": 2,
        "a2": 3,
        "b": 1,
        "￮": 2,
        "😀": 3,
        None: 1,
    }


def test_mix_matches_sequential_fair_queue_and_redistributes_shortfall(spark):
    sources = ["a"] * 600 + ["b"] * 80 + ["c"] * 20 + ["d"] * 300
    docs = create_documents(
        spark, [generate_text(i, 1 + i % 20) for i in range(1_000)], source=sources
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    report = mix.report().collect()
    targets = {row.source: row.target for row in report}
    assert targets == {"a": 3_675, "b": 3 * 840, "c": 3 * 210, "d": 3_675}
    expected = reference_mix(mix.sizes.collect(), targets, 10_500)
    assert {row.doc_id: row.repeats for row in report if row.repeats} == expected
    assert (
        Counter(row.doc_id for row in mix.apply(docs.repartition(5)).collect())
        == expected
    )


def test_every_interleaved_prefix_matches_target_proportions(spark):
    docs = create_documents(
        spark,
        [generate_text(seed, 5) for seed in range(600)],
        source=["a", "a", "a", "b", None] * 120,
    )
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    rows = mix.interleave(docs).collect()
    assert [row.mix_position for row in rows] == list(range(600))
    assert to_multiset(row[:3] for row in rows) == to_multiset(mix.apply(docs))
    source_counts, doc_counts = Counter(), Counter()
    for count, row in enumerate(rows, start=1):
        assert row.epoch == doc_counts[row.doc_id]
        source_counts[row.source] += 1
        doc_counts[row.doc_id] += 1
        assert all(
            abs(source_counts[source] - count * weight / 6) <= 1
            for weight, source in enumerate(["a", "b", None], 1)
        )


def test_respects_reduced_budget_and_excludes_source_with_null_weight(spark):
    docs = create_documents(spark, ["one two"] * 300, source=["a", "b", "c"] * 100)
    weights = spark.createDataFrame(
        [("a", 1.0), ("b", 2.0), ("c", None), ("d", 9.0)],
        "source string, weight double",
    )
    mixed_df = plan_mix(docs, weights, share=0.25).apply(docs)
    assert to_multiset(mixed_df.select("source")) == {("a",): 25, ("b",): 50}


def test_query_approximates_targets_and_is_deterministic(spark, sample_folder):
    rows = source_mix(spark, sample_folder).collect()
    max_doc_size = max(row.size for row in rows)
    sampled_words = Counter()
    for row in rows:
        sampled_words[row.source, row.target] += row.taken
        assert row.taken <= 3 * row.size
    assert all(
        abs(num_words - target) <= max_doc_size
        for (_, target), num_words in sampled_words.items()
    )
    assert 0 <= sum(row.size for row in rows) - sampled_words.total() < max_doc_size
    assert to_multiset(source_mix(spark, sample_folder)) == to_multiset(rows)


def test_handles_edge_case_rows(awkward):
    mix = plan_mix(awkward, assign_cyclic_weights(awkward))
    report = mix.report().collect()
    assert sorted(row.size for row in report) == [
        0,
        0,
        0,
        80,
        80,
        80,
        80,
        80,
        LONG_TEXT_WORDS,
    ]
    targets = {row.source: row.target for row in report}
    assert targets == pytest.approx(
        {"a": 480, None: 480, "b": LONG_TEXT_WORDS + 400 - 960}
    )
    assert [row.taken for row in report if row.doc_id in (5, None)] == [240] * 3
    mixed_df = mix.apply(awkward)
    assert mixed_df.columns == awkward.columns
    assert mixed_df.count() == sum(row.repeats for row in report)
    assert_preserves_input(mix.interleave(awkward), mixed_df)


@pytest.mark.parametrize(
    "condition", ["false", "doc_id < 4"], ids=["no rows", "no words"]
)
def test_mix_is_empty_when_input_has_no_rows_or_words(awkward, condition):
    docs = awkward.where(condition)
    mix = plan_mix(docs, assign_cyclic_weights(docs))
    assert [(row.target, row.taken) for row in mix.report().collect()] == [
        (0, 0)
    ] * docs.count()
    assert mix.interleave(docs).isEmpty()
