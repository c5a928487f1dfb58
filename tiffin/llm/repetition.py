"""Quality rules for repetition within a document.

A suffix array over a document's words finds its maximal repeated substrings of any length, including
overlapping ones. The rules limit the fraction of words covered by repeats and the length of the longest repeat.
Documents are evaluated independently, in a single pass with no shuffle. Text is split on ASCII whitespace, and
words are compared exactly.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.llm.arrays import interval_mask, run_start_mask, reduce_segments
from tiffin.llm.frames import Fields, make_text_udf, with_struct_fields
from tiffin.llm.suffix_array import longest_repeats
from tiffin.llm.words import SPANS_TYPE, Words, factorize

SYMBOLS = b"#*$%&|<>"

# UTF-8 continuation bytes.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    f"n_covered_words long, longest_repeat long, repeat_spans {SPANS_TYPE}"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds in words and percent. Short repeats are normal in prose, so long repeats have a stricter limit."""

    min_words: int = 50
    short_repeat: int = 3
    max_short_percent: int = 50
    long_repeat: int = 10
    max_long_percent: int = 30
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and two filter flags to each document.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_covered_words``: words inside a repeat of at least ``short_repeat`` and
      ``long_repeat`` words respectively, including first occurrences; ``repeat_spans`` locates the latter;
    - ``longest_repeat``: length of the longest word sequence that occurs at least twice;
    - ``base_failed``: the text has too few words, or too many words in short repeats;
    - ``kept``: not ``base_failed``, and within both thresholds for long repeats.

    Null or empty texts have all metrics equal to 0 and fail. A metric exactly at its threshold passes.
    """
    docs_with_metrics = with_struct_fields(
        docs, make_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)("text")
    )
    n_words = col("n_words")
    fails_base_rules = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_short_percent * n_words
    )
    within_coverage_limit = (
        100 * col("n_covered_words") <= rules.max_long_percent * n_words
    )
    passes_all_rules = (
        ~fails_base_rules
        & within_coverage_limit
        & (col("longest_repeat") <= rules.max_longest_repeat)
    )
    return docs_with_metrics.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_all_rules}
    )


def count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of non-blank lines in each text, and how many of them duplicate an earlier line."""
    text_indices, lines = words.lines()
    keys = np.sort(text_indices << 32 | factorize(lines))
    n_texts = len(words.counts)
    return np.bincount(text_indices, minlength=n_texts), np.bincount(
        keys[~run_start_mask(keys)] >> 32, minlength=n_texts
    )


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> Fields:
    words = Words(texts)
    repeat_lengths = _repeat_lengths(words)

    def build_repeat_mask(min_length: int) -> np.ndarray:
        starts = np.flatnonzero(repeat_lengths >= min_length)
        return interval_mask(len(words), starts, starts + repeat_lengths[starts])

    long_repeat_mask = build_repeat_mask(rules.long_repeat)
    return {
        "n_words": words.counts,
        "word_chars": words.per_text(words.ends - words.starts)
        - words.count_bytes(CONTINUATION_BYTES),
        "n_symbols": words.count_bytes(SYMBOLS),
        "n_dup_lines": count_lines(words)[1],
        "n_repeat_words": words.per_text(build_repeat_mask(rules.short_repeat)),
        "n_covered_words": words.per_text(long_repeat_mask),
        "longest_repeat": reduce_segments(np.maximum, repeat_lengths, words.offsets),
        "repeat_spans": words.spans(long_repeat_mask),
    }


def _repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest within-text repeat starting at each word.

    One suffix array covers the whole batch, because each text has a disjoint alphabet and its own end sentinel.
    """
    symbols = np.repeat(np.arange(len(words.counts)) << 32, words.counts + 1)
    word_positions = np.arange(len(words)) + words.text_of
    symbols[word_positions] += factorize(words.spelled()) + 1
    return longest_repeats(symbols)[word_positions]
