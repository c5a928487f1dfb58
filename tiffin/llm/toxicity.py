"""Score toxicity with a factorization machine over hashed terms.

The model learns individual term weights and pairwise interactions, such as an insult co-occurring with a
mention of a group. Terms are lowercased words and their prefixes, which act as language-independent stems.
Counts are discounted by their expected frequency, so an insult has the same weight in long and short texts,
while stems common in clean texts do not accumulate with length. Scoring takes one pass and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm.arrays import GOLDEN_GAMMA, counts_to_offsets, offsets_to_segment_ids
from tiffin.llm.factorization import SGDConfig, FactorizationMachine
from tiffin.llm.frames import Fields, make_text_udf, with_struct_fields
from tiffin.llm.training import (
    COUNTS_SCHEMA,
    PREDICTION_SCHEMA,
    TrainingSample,
    SparseRows,
    sample_labelled_documents,
    scores_to_predictions,
)
from tiffin.llm.words import ALPHANUMERIC, Words

MAX_TRAINING_ROWS = 6_000

HASH_BITS = 24

# Prefix lengths in bytes. A word also emits a prefix term for each length it exceeds.
STEM_BYTES = (4, 5, 6, 7)

# Vocabulary limits for the most predictive terms and the most frequent ones, which may matter only in interactions.
TELLING_TERMS, COMMON_TERMS = 2_000, 100

# Minimum G-test statistic for a term to be considered predictive (p = 0.001).
MIN_EVIDENCE = 10.8

# A term's count is divided by 1 + CHANCE_DISCOUNT * its expected count in a clean text of the same length.
CHANCE_DISCOUNT = 3

# Pseudocount for additive smoothing, so a term unseen in a class still has a nonzero probability.
_SMOOTHING = 2


@dataclass(frozen=True)
class TermScales:
    """Scale counts into model features using each term's weight (``emphasis``) and per-word ``clean_rate``."""

    emphasis: np.ndarray
    clean_rate: np.ndarray

    @classmethod
    def fit(
        cls,
        counts: SparseRows,
        n_words: np.ndarray,
        labels: np.ndarray,
        log_ratios: np.ndarray,
    ) -> "TermScales":
        """Fit scales that upweight terms associated with toxicity and downweight filler repeated within texts."""
        mean_counts = np.bincount(counts.columns, counts.values) / np.bincount(
            counts.columns
        )
        clean_counts = counts.take(np.flatnonzero(labels == 0))
        clean_totals = (
            np.bincount(
                clean_counts.columns, clean_counts.values, minlength=len(log_ratios)
            )
            + _SMOOTHING
        )
        return cls(
            np.maximum(log_ratios, 0) / 3 + 0.5 / mean_counts,
            clean_totals / (n_words[labels == 0].sum() + 1),
        )

    def apply(self, counts: SparseRows, n_words: np.ndarray) -> SparseRows:
        expected_counts = self.clean_rate[counts.columns] * np.repeat(
            n_words, np.diff(counts.offsets)
        )
        values = (
            np.log1p(counts.values / (1 + CHANCE_DISCOUNT * expected_counts))
            * self.emphasis[counts.columns]
        )
        return counts._replace(values=values.astype(np.float32))


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``terms`` holds sorted hashes whose positions index ``scales`` and ``machine``."""

    terms: np.ndarray
    scales: TermScales
    machine: FactorizationMachine

    @classmethod
    def fit(cls, sample: TrainingSample, descent: SGDConfig) -> "ToxicityModel":
        counts = SparseRows.of_arrow(sample.features)
        n_words = sample.features.field("n_words").to_numpy()
        terms, log_ratios = _select_terms(counts, sample.labels)
        in_vocab = np.isin(counts.columns, terms)
        columns = np.searchsorted(terms, counts.columns[in_vocab])
        counts = SparseRows(
            counts_to_offsets(counts.row_sums(in_vocab)),
            columns,
            counts.values[in_vocab],
        )
        scales = TermScales.fit(counts, n_words, sample.labels, log_ratios)
        features = scales.apply(counts, n_words)
        return cls(
            terms,
            scales,
            FactorizationMachine.fit(
                features, len(terms), sample.labels, sample.weights, descent
            ),
        )

    def predict(self, texts: pa.Array) -> Fields:
        words = _words(texts)
        text_indices, columns = [], []
        for word_indices, terms in _extract_terms(words):
            matches = np.flatnonzero(self._is_term[terms])
            text_indices.append(words.text_of[word_indices[matches]])
            columns.append(np.searchsorted(self.terms, terms[matches]))
        column_bits = len(self.terms).bit_length()
        counts = SparseRows.of_counts(
            np.concatenate(text_indices),
            np.concatenate(columns),
            len(texts),
            column_bits,
        )
        return scores_to_predictions(
            self.machine.probabilities(self.scales.apply(counts, words.counts))
        )

    @cached_property
    def _is_term(self) -> np.ndarray:
        in_vocab = np.zeros(1 << HASH_BITS, bool)
        in_vocab[self.terms] = True
        return in_vocab


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    descent: SGDConfig = SGDConfig(),
) -> ToxicityModel:
    """Train on at most ``max_rows`` documents. ``labels`` has ``doc_id`` and ``label`` (1 for toxic, 0 for clean).

    Other label values are ignored. With no labels, the model scores every text 0.5.
    """
    features = make_text_udf(_count_terms, f"n_words long, {COUNTS_SCHEMA}")("text")
    return ToxicityModel.fit(
        sample_labelled_documents(
            docs, labels.where("label IN (0, 1)"), features, max_rows
        ),
        descent,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability that the text is toxic) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    A null or empty text has no terms and gets the model's base score.
    """
    return with_struct_fields(
        docs, make_text_udf(model.predict, PREDICTION_SCHEMA)("text")
    )


def _select_terms(
    counts: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's vocabulary and each term's toxic-to-clean log-count ratio.

    Most terms occur in only one or two documents and would cause overfitting. The smoothed log-count
    ratio follows Wang and Manning, "Baselines and bigrams", 2012.
    """
    terms, doc_freq = np.unique(counts.columns, return_counts=True)
    toxic_terms, toxic_counts = np.unique(
        counts.columns[(labels == 1)[offsets_to_segment_ids(counts.offsets)]],
        return_counts=True,
    )
    toxic_doc_freq = np.zeros(len(terms))
    toxic_doc_freq[np.searchsorted(terms, toxic_terms)] = toxic_counts
    toxic_prior = (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
    observed = np.stack([toxic_doc_freq, doc_freq - toxic_doc_freq])
    priors = np.array([[toxic_prior], [1 - toxic_prior]])
    log_ratios = np.subtract(*np.log(observed / priors + _SMOOTHING))
    g_scores = (
        2
        * (observed * np.log(np.maximum(observed, 1) / (priors * doc_freq))).sum(axis=0)
        * (log_ratios > 0)
    )
    top_indices = np.argsort(-g_scores, kind="stable")[:TELLING_TERMS]
    selected = np.union1d(
        top_indices[g_scores[top_indices] >= MIN_EVIDENCE],
        np.argsort(-doc_freq, kind="stable")[:COMMON_TERMS],
    )
    return terms[selected], log_ratios[selected]


def _count_terms(texts: pa.Array) -> Fields:
    words = _words(texts)
    word_indices, terms = map(np.concatenate, zip(*_extract_terms(words)))
    counts = SparseRows.of_counts(
        words.text_of[word_indices], terms, len(texts), HASH_BITS
    )
    return {"n_words": words.counts, **counts.to_arrow()}


def _words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), ALPHANUMERIC)


def _extract_terms(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and term hashes, first for whole words and then for each prefix length."""
    yield np.arange(len(words)), (words.hashes >> (64 - HASH_BITS)).view(np.int64)
    for prefix_length in STEM_BYTES:
        word_indices = np.flatnonzero(words.ends - words.starts > prefix_length)
        yield word_indices, (
            words.leading_bytes(words.starts[word_indices], prefix_length)
            * GOLDEN_GAMMA
            >> (64 - HASH_BITS)
        ).view(np.int64)
