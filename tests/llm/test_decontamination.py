import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    assert_preserves_input,
    to_multiset,
    collect_by_id,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm import words as words_module
from tiffin.llm.decontamination import (
    BenchmarkWindowIndex,
    drop_contaminated,
    mark_contamination,
    remove_benchmark_spans,
)
from tiffin.llm.queries import benchmark_contamination
from tiffin.llm.sql import BENCHMARK_CONTAMINATION_SQL
from tiffin.llm.words import ALPHANUMERIC, Words


def create_benchmark(spark, texts, ids=None):
    return create_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    text: str, items: list[str], window_size: int
) -> tuple[int, list[str]]:
    words = text.split()
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in enumerate(map(str.split, items)):
        width = min(window_size, len(item))
        windows = (
            [item[start : start + width] for start in range(len(item) - width + 1)]
            if item
            else []
        )
        for start in range(len(words)):
            if words[start : start + width] in windows:
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(str(item_id))
    return len(matched_positions), sorted(matched_item_ids)


def test_query_matches_sql(spark, sample_folder):
    expected = run_sql(BENCHMARK_CONTAMINATION_SQL, sample_folder)
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, sample_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_hits_match_brute_force_for_single_and_multiple_blocks(spark, block_bytes):
    items = [
        generate_text(100 + size, size, vocabulary=4)
        for size in (0, 2, 3, 4, 5, 5, 6, 7, 8, 9, 10, 12)
    ]
    texts = [generate_text(seed, seed, vocabulary=5) for seed in range(60)]
    marked_df = mark_contamination(
        create_documents(spark, texts),
        create_benchmark(spark, items),
        5,
        block_bytes=block_bytes,
    )
    actual = {row.doc_id: (row.n_hit, row.item_ids) for row in marked_df.collect()}
    assert actual == {
        doc_id: brute_force_contamination(text, items, 5)
        for doc_id, text in enumerate(texts)
    }


def test_hash_collisions_are_resolved_by_comparing_words(monkeypatch):
    monkeypatch.setattr(words_module, "mix", np.zeros_like)
    index = BenchmarkWindowIndex(pa.array(["7", "8"]), pa.array(["a b c", "x y z"]), 3)
    start_positions, _ = index.occurrences(
        Words(pa.array(["p q r x y z a b"]), ALPHANUMERIC), 3
    )
    assert start_positions.tolist() == [3]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    item = generate_text(1, 13)
    docs = create_documents(
        spark, [f"{item} {generate_text(2, 247)}", f"{item} {generate_text(2, 248)}"]
    )
    assert list(
        collect_by_id(drop_contaminated(docs, create_benchmark(spark, [item])))
    ) == [1]


def test_span_removal_ignores_case_and_punctuation(spark):
    docs = create_documents(
        spark, ["Before: WHAT is—two,\nplus two? Après.", "what is—two plus", None]
    )
    cleaned = collect_by_id(
        remove_benchmark_spans(docs, create_benchmark(spark, ["What is—two plus two"]))
    )
    assert [cleaned[doc_id].text for doc_id in range(3)] == [
        "Before: ? Après.",
        "what is—two plus",
        None,
    ]


def test_handles_edge_case_rows(spark, awkward):
    suffix = " ".join(generate_text(4, LONG_TEXT_WORDS).split()[-13:])
    benchmark = create_benchmark(
        spark, [suffix, suffix, generate_text(5, 80), None, ""], [10, 10, None, 11, 12]
    )
    marked_df = mark_contamination(awkward, benchmark)
    assert_preserves_input(marked_df, awkward)
    rows_by_id = collect_by_id(
        marked_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )
    assert [rows_by_id[doc_id][1:] for doc_id in (1, 2, 3)] == [(0, 0, [], False)] * 3
    assert rows_by_id[4][1:] == (LONG_TEXT_WORDS, 13, ["10"], False)
    assert rows_by_id[5][1:] == (80, 80, [], True)
    assert drop_contaminated(awkward, benchmark).columns == awkward.columns


def test_handles_empty_input(spark, awkward):
    benchmark = create_benchmark(spark, ["one item"])
    assert mark_contamination(awkward.limit(0), benchmark).isEmpty()
    assert drop_contaminated(awkward, benchmark.limit(0)).count() == awkward.count()
