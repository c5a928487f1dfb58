import re
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    assert_preserves_input,
    collect_by_id,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm.queries import repetition_metrics
from tiffin.llm.repetition import evaluate_repetition
from tiffin.llm.suffix_array import build_lcp_array, build_suffix_array
from tiffin.llm.words import NON_SPACE_PATTERN

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_covered_words",
)


def count_words_in_repeats(words: list[str], ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


def by_brute_force(text: str) -> tuple[int, ...]:
    words = re.findall(NON_SPACE_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(NON_SPACE_PATTERN, line)]
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return *counts, count_words_in_repeats(words, 3), count_words_in_repeats(words, 10)


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    expected_order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected_order
    expected_lcp = [
        len(commonprefix([symbols[prev:], symbols[start:]]))
        for prev, start in zip(expected_order, expected_order[1:])
    ]
    assert build_lcp_array(np.array(symbols), np.array(expected_order)).tolist() == [
        0,
        *expected_lcp,
    ]


def test_metrics_match_brute_force(spark):
    texts = [
        generate_text(seed, 3 * seed, vocabulary=2 + seed % 4) for seed in range(40)
    ]
    texts += [
        "a a a a",
        "é😀 <b>\n\né😀 <b>\n \n \né😀 <b>\r\né😀 <b>",
        "x y\x1cz\x0bw",
        "a b c",
        "a b c",
    ]
    actual = collect_by_id(
        evaluate_repetition(create_documents(spark, texts)).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    assert [actual[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(by_brute_force, texts)
    )


def test_query_matches_brute_force(spark, sample_folder):
    actual = collect_by_id(repetition_metrics(spark, sample_folder))
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", sample_folder):
        assert tuple(
            actual[doc_id][column] for column in METRIC_COLUMNS
        ) == by_brute_force(text)


def test_thresholds_are_inclusive(spark):
    def make_text_with_repeat(repeat_length: int, total_words: int) -> str:
        passage = [f"p{i}" for i in range(repeat_length)]
        return " ".join(
            [
                *passage,
                *(f"u{i}" for i in range(total_words - 2 * repeat_length)),
                *passage,
            ]
        )

    cases = [
        (0, 50),
        (0, 49),
        (15, 100),
        (16, 100),
        (200, 2_000),
        (201, 2_000),
        (25, 100),
        (26, 100),
    ]
    actual = collect_by_id(
        evaluate_repetition(
            create_documents(spark, [make_text_with_repeat(*case) for case in cases])
        )
    )
    assert [actual[doc_id].longest_repeat for doc_id in range(8)] == [
        repeat_length for repeat_length, _ in cases
    ]
    assert [doc_id for doc_id in range(8) if actual[doc_id].kept] == [0, 2, 4]
    assert [doc_id for doc_id in range(8) if actual[doc_id].base_failed] == [1, 7]
    assert actual[2].repeat_spans == [(0, 15), (85, 15)]


def test_rejects_long_text_of_one_repeated_word(spark):
    row = evaluate_repetition(
        create_documents(spark, ["again " * LONG_TEXT_WORDS])
    ).first()
    assert (row.longest_repeat, row.n_covered_words, row.kept) == (
        LONG_TEXT_WORDS - 1,
        LONG_TEXT_WORDS,
        False,
    )


def test_handles_edge_cases_and_empty_input(awkward):
    result_df = evaluate_repetition(awkward)
    assert_preserves_input(result_df, awkward)
    actual = collect_by_id(result_df.select("doc_id", *METRIC_COLUMNS, "kept"))
    assert [actual[doc_id][1:] for doc_id in (1, 2, 3)] == [
        (0, 0, 0, 0, 0, 0, False)
    ] * 3
    assert (actual[4].n_words, actual[4].kept, actual[None].kept) == (
        LONG_TEXT_WORDS,
        True,
        True,
    )
    assert evaluate_repetition(awkward.limit(0)).isEmpty()
