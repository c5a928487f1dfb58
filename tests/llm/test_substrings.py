import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    assert_preserves_input,
    to_multiset,
    collect_by_id,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm.packed import Buckets
from tiffin.llm.queries import passages_removed
from tiffin.llm.recompression import compute_window_anchors
from tiffin.llm.sql import PASSAGES_REMOVED_SQL
from tiffin.llm.substrings import remove_repeated_passages
from tiffin.llm.words import Words

phrases = st.lists(st.sampled_from(["a", "bb", "c", "dddd", "e"]), max_size=30)


def brute_force_remove_passages(texts: list[str], window: int) -> list[list[str]]:
    seen_ngrams, retained_words = set(), []
    for words in map(str.split, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        retained_words.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen_ngrams.update(ngrams)
    return retained_words


@given(phrases, phrases.filter(len), phrases)
def test_window_anchor_is_independent_of_context(prefix, window, suffix):
    _, isolated_anchors = compute_window_anchors(
        Words(pa.array([" ".join(window)])), len(window)
    )
    _, context_anchors = compute_window_anchors(
        Words(pa.array([" ".join(prefix + window + suffix)])), len(window)
    )
    assert context_anchors[len(prefix)] == isolated_anchors[0]


def test_distinct_anchor_count_is_under_half_of_window_count():
    _, anchors = compute_window_anchors(Words(pa.array([generate_text(1, 20_000)])), 13)
    assert len(set(anchors)) < len(anchors) / 2


def test_multi_stage_shuffle_routes_packed_records_to_buckets(spark):
    buckets = Buckets(
        np.dtype([("bucket", "<u4"), ("value", "<i8")]), count=20, fan_out=3
    )
    records = np.array([(value % 20, value) for value in range(1_000)], buckets.dtype)
    packed_tables = [
        buckets.pack(chunk, sender_id)
        for sender_id, chunk in enumerate(np.split(records, 10))
    ]
    assert max(map(len, packed_tables)) <= 3
    result_df = buckets.apply(
        spark.createDataFrame(pa.concat_tables(packed_tables)),
        lambda bucket_records: pa.table({"found": [sorted(bucket_records["value"])]}),
        "found array<long>",
    )
    assert sorted(row.found for row in result_df.collect()) == [
        list(range(start, 1_000, 20)) for start in range(20)
    ]


def test_query_matches_sql(spark, sample_folder):
    expected = run_sql(PASSAGES_REMOVED_SQL, sample_folder)
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
    assert to_multiset(passages_removed(spark, sample_folder)) == to_multiset(expected)


@pytest.mark.parametrize("window", [4, 13, 50])
def test_retained_words_match_brute_force(spark, window):
    rng = random.Random(window)
    word_pool = [
        *generate_text(0, 200).split(),
        *["run"] * 300,
        *["tick", "tock"] * 60,
        *generate_text(1, 200, vocabulary=2).split(),
    ]

    def sample_passage() -> str:
        start = rng.randrange(len(word_pool))
        return " ".join(
            word_pool[start : start + rng.choice([window - 1, window, window + 1, 200])]
        )

    texts = [
        f"{sample_passage()} {generate_text(10 + seed, seed % 5)} {sample_passage()}"
        for seed in range(150)
    ]
    actual = collect_by_id(
        remove_repeated_passages(
            create_documents(spark, texts), window, bucket_bytes=2_000
        )
    )
    assert [
        actual[doc_id].text.split() for doc_id in range(len(texts))
    ] == brute_force_remove_passages(texts, window)


def test_shared_passage_is_retained_only_in_first_document(spark):
    texts = [f"own{i}\n{generate_text(1, 60)}\tend{i}" for i in range(900)]
    actual = collect_by_id(
        remove_repeated_passages(create_documents(spark, texts, range(-5, 895)))
    )
    assert actual.pop(-5).text == texts[0]
    assert actual[0].text == "own5\n\tend5"
    assert {tuple(row.removed_spans) for row in actual.values()} == {((1, 60),)}


def test_handles_edge_cases_and_empty_input(awkward):
    cleaned_df = remove_repeated_passages(awkward)
    assert_preserves_input(cleaned_df, awkward)
    assert to_multiset(
        cleaned_df.select("doc_id", "n_words", "n_removed")
    ) == to_multiset(
        [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, LONG_TEXT_WORDS, 0)]
        + [(5, 80, 0), (5, 80, 0), (6, 80, 80), (6, 80, 0), (None, 80, 0)]
    )
    assert to_multiset(cleaned_df.where("doc_id < 4").select("text")) == to_multiset(
        [(None,), ("",), (" \t\r\n ",)]
    )
    assert remove_repeated_passages(awkward.limit(0)).isEmpty()
