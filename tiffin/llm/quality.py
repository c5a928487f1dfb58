"""Document quality scoring with an additive model over text statistics.

The features need no word lists, so they transfer across languages. Scoring is a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.additive_model import AdditiveModel, BoostingConfig
from tiffin.llm.arrays import reduce_segments
from tiffin.llm.frames import make_text_udf, with_struct_fields
from tiffin.llm.repetition import SYMBOLS, count_lines
from tiffin.llm.training import (
    PREDICTION_SCHEMA,
    SparseRows,
    sample_labelled_documents,
    scores_to_predictions,
)
from tiffin.llm.words import LETTERS, Words

MAX_TRAINING_ROWS = 20_000

# Each class yields one feature: the fraction of a text's bytes that belong to it.
BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "symbol_share": SYMBOLS,
    "exclamation_share": b"!?",
    "full_stop_share": b".",
    "comma_share": b",;:",
    "bracket_share": b"()[]{}/\\=_@",
    "white_space_share": string.whitespace.encode(),
}

STATISTICS = (
    "log_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "letter_ending_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "log_words_per_line",
    "repeated_line_share",
    *BYTE_CLASSES,
)

_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Other label values are ignored. If there are no labels, the model scores every text 0.5.
    """
    features = make_text_udf(
        text_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )("text")
    sample = sample_labelled_documents(
        docs, labels.where("label IN (0, 1)"), features, max_rows
    )
    feature_matrix = np.stack(
        [sample.features.field(name).to_numpy() for name in STATISTICS]
    )
    return AdditiveModel.fit(feature_matrix, sample.labels, sample.weights, boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score`` (the probability that the text is good) and ``predicted`` (1 if ``score`` >= 0.5, else 0).

    Null or empty texts are scored as usual, with all features equal to 0.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        features = text_statistics(texts)
        return scores_to_predictions(
            model.probabilities(np.stack([features[name] for name in STATISTICS]))
        )

    return with_struct_fields(
        docs, make_text_udf(score_batch, PREDICTION_SCHEMA)("text")
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the ``STATISTICS`` features over the full length of each text."""
    words = Words(texts)
    word_sizes = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    unigrams = SparseRows.of_counts(words.text_of, words.hashes >> 33, len(texts), 31)
    trigram_starts, trigram_hashes = words.windows(3)
    trigrams = SparseRows.of_counts(
        words.text_of[trigram_starts], trigram_hashes >> 33, len(texts), 31
    )
    n_lines, n_repeated_lines = count_lines(words)
    return {
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": words.per_text(word_sizes) / n_words,
        "short_word_share": words.per_text(word_sizes <= _SHORT_WORD_BYTES) / n_words,
        "long_word_share": words.per_text(word_sizes >= _LONG_WORD_BYTES) / n_words,
        "letter_ending_share": words.per_text(
            np.frombuffer(LETTERS, bool)[words.data[words.ends - 1]]
        )
        / n_words,
        "distinct_word_share": np.diff(unigrams.offsets) / n_words,
        "top_word_share": reduce_segments(np.maximum, unigrams.values, unigrams.offsets)
        / n_words,
        "repeated_trigram_share": trigrams.row_sums(trigrams.values - 1) / n_words,
        "log_words_per_line": np.log1p(words.counts / np.maximum(n_lines, 1)),
        "repeated_line_share": n_repeated_lines / np.maximum(n_lines, 1),
        **_compute_byte_shares(words),
    }


def _compute_byte_shares(words: Words) -> dict[str, np.ndarray]:
    texts = np.split(words.data, words.byte_offsets[1:-1])
    counts = np.stack([np.bincount(text[:-1], minlength=256) for text in texts])
    totals = np.maximum(counts.sum(axis=1), 1)
    return {
        name: counts[:, list(byte_values)].sum(axis=1) / totals
        for name, byte_values in BYTE_CLASSES.items()
    }
