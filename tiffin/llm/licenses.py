"""Paragraph-level detection of licence notices in documents.

A logistic regression over word n-grams classifies each paragraph as a licence family or ``unknown``.
It is trained on augmented templates, with corpus paragraphs as negative examples, and its probabilities
are calibrated on a holdout set. A prediction is *confirmed* if the paragraph also contains most of one of
that family's templates. Scanning takes a single pass with no shuffle.

A line break ends a paragraph if the line ends a sentence or a blank line follows, so line-wrapped notices
stay intact. A paragraph can mention several licences, such as one for code and a stricter one for images,
so each paragraph with a finding is reclassified at sentence level.
"""

import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    size,
)

from tiffin.llm.arrays import (
    HashSet,
    counts_to_offsets,
    run_start_mask,
    reduce_segments,
    to_lists,
)
from tiffin.llm.frames import Fields, make_text_udf, with_struct_fields
from tiffin.llm.license_notices import HARD_NEGATIVES, standard_templates
from tiffin.llm.logistic import LogisticModel
from tiffin.llm.training import SparseRows, hashed_fraction
from tiffin.llm.words import ALPHANUMERIC, Words

UNKNOWN = "unknown"

# Maximum number of documents to sample. Each contributes one paragraph as a negative example.
MAX_TRAINING_ROWS = 2_000

# Minimum fraction of a template's bigrams that a paragraph must contain to confirm a prediction.
MIN_SIMILARITY = 0.75

_AUGMENTATIONS_PER_FAMILY = 200

# Number of paragraphs compared against the templates per batch.
_COMPARISON_BATCH_SIZE = 2_000

# Field order matters: structs compare field by field, so the maximum is the most confident finding.
_FINDINGS_SCHEMA = "findings array<struct<similarity: double, probability: double, family: string, paragraph: long>>"

_NOTICE_DTYPE = np.dtype(
    [
        ("text", int),
        ("paragraph", int),
        ("family", int),
        ("probability", float),
        ("similarity", float),
    ]
)


class Templates:
    """The template n-gram vocabulary used as classifier features, plus each template's bigrams."""

    def __init__(self, templates_by_family: Mapping[str, Sequence[str]]):
        self.classes = np.array([UNKNOWN, *templates_by_family])
        self._class_of = np.repeat(
            np.arange(1, len(self.classes)),
            [len(texts) for texts in templates_by_family.values()],
        )
        words = _words(
            pa.array([text for texts in templates_by_family.values() for text in texts])
        )
        self._ngrams = HashSet(
            np.unique(np.concatenate([words.windows(n)[1] for n in (1, 2, 3)]))
        )
        self.width = len(self._ngrams.hashes)
        starts, hashes = words.windows(2)
        self._pairs = np.zeros((self.width, len(self._class_of)), np.float32)
        self._pairs[self._ngrams.find(hashes)[1], words.text_of[starts]] = 1

    def features(self, words: Words, row_ids: np.ndarray, num_rows: int) -> SparseRows:
        """Build binary features for known n-grams of one to three words. ``row_ids`` maps each word to its row."""
        rows, columns = [], []
        for n in (1, 2, 3):
            starts, hashes = words.windows(n)
            matches, feature_ids = self._ngrams.find(hashes)
            in_same_row = row_ids[starts[matches]] == row_ids[starts[matches] + n - 1]
            rows.append(row_ids[starts[matches[in_same_row]]])
            columns.append(feature_ids[in_same_row])
        counts = SparseRows.of_counts(
            np.concatenate(rows),
            np.concatenate(columns),
            num_rows,
            self.width.bit_length(),
        )
        return counts._replace(values=np.ones_like(counts.values))

    def similarities(self, features: SparseRows) -> np.ndarray:
        """Return, per row and class, the highest fraction of any one template's bigrams found in the row."""
        offsets = counts_to_offsets(
            np.bincount(self._class_of, minlength=len(self.classes))
        )
        bigram_counts = np.maximum(self._pairs.sum(axis=0, dtype=float), 1)
        batches = np.array_split(
            np.arange(features.height), features.height // _COMPARISON_BATCH_SIZE + 1
        )
        batch_scores = (
            features.take(batch).dense(self.width) @ self._pairs / bigram_counts
            for batch in batches
        )
        return np.concatenate(
            [
                reduce_segments(np.maximum, scores.T, offsets).T
                for scores in batch_scores
            ]
        )


@dataclass(frozen=True)
class LicenseModel:
    templates: Templates
    classifier: LogisticModel

    def find(self, texts: pa.Array) -> Fields:
        notices = self._classify(texts, by_sentence=False)
        if len(notices):
            notices = np.sort(
                np.concatenate([notices, self._further_notices(texts, notices)])
            )
        fields = {
            "similarity": notices["similarity"],
            "probability": notices["probability"],
            "family": pa.array(self.templates.classes[notices["family"]], pa.string()),
            "paragraph": notices["paragraph"],
        }
        findings = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return {"findings": to_lists(findings, notices["text"], len(texts))}

    def _classify(self, texts: pa.Array, by_sentence: bool) -> np.ndarray:
        """Return a notice for each paragraph (or sentence) whose predicted class is a licence family."""
        words = _words(texts)
        start_mask = _paragraph_start_mask(words)
        paragraph_starts = np.flatnonzero(start_mask)
        if by_sentence:
            start_mask |= _sentence_start_mask(words)
        features = _extract_features(words, start_mask, self.templates)
        probabilities = self.classifier.probabilities(features)
        matches = np.flatnonzero(probabilities.argmax(axis=0))
        starts = np.flatnonzero(start_mask)[matches]
        labels = probabilities[:, matches].argmax(axis=0)
        notices = np.empty(len(matches), _NOTICE_DTYPE)
        notices["text"], notices["family"] = words.text_of[starts], labels
        paragraph_offsets = np.searchsorted(
            paragraph_starts, words.offsets[notices["text"]]
        )
        notices["paragraph"] = (
            np.searchsorted(paragraph_starts, starts, "right") - 1 - paragraph_offsets
        )
        notices["probability"] = probabilities[labels, matches]
        notices["similarity"] = self.templates.similarities(features.take(matches))[
            np.arange(len(matches)), labels
        ]
        return notices

    def _further_notices(self, texts: pa.Array, notices: np.ndarray) -> np.ndarray:
        """Find additional licence families in the paragraphs of ``notices``, deduplicated per paragraph.

        Each probability is scaled by that of the paragraph's notice, so it never exceeds it. A full template
        match is required, because a fragment of a line-wrapped notice can resemble a related family.
        """
        text_ids = np.unique(notices["text"])
        sentences = self._classify(texts.take(text_ids), by_sentence=True)
        sentences["text"] = text_ids[sentences["text"]]
        parent_keys, keys = (
            records["text"] << 32 | records["paragraph"]
            for records in (notices, sentences)
        )
        parents = notices.take(np.searchsorted(parent_keys, keys), mode="clip")
        sentences["probability"] *= parents["probability"]
        is_extra = (
            np.isin(keys, parent_keys)
            & (sentences["family"] != parents["family"])
            & (sentences["similarity"] == 1)
        )
        extra_notices = np.sort(sentences[is_extra])[::-1]
        return extra_notices[
            run_start_mask(
                extra_notices["text"],
                extra_notices["paragraph"],
                extra_notices["family"],
            )
        ]


def fit_license_model(
    docs: DataFrame,
    templates_by_family: Mapping[str, Sequence[str]] | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
) -> LicenseModel:
    """Train on ``templates_by_family``, with one negative paragraph from each of at most ``max_rows`` documents.

    Paragraphs that resemble a template are excluded. If the corpus is empty, only built-in negatives are used.
    """
    templates_by_family = templates_by_family or standard_templates()
    templates = Templates(templates_by_family)
    negatives = _sample_negative_paragraphs(docs, templates, max_rows)
    texts, labels = _augment_templates(templates_by_family)
    words = _words(pa.array(texts))
    features = SparseRows.stack(
        templates.features(words, words.text_of, len(texts)), negatives
    )
    labels = np.append(labels, np.zeros(negatives.height, int))

    holdout, train = np.split(
        np.random.default_rng(0).permutation(len(labels)), [len(labels) // 5]
    )
    classifier = LogisticModel.fit(
        features.take(train), templates.width, labels[train], len(templates.classes)
    )
    return LicenseModel(
        templates, classifier.calibrated(features.take(holdout), labels[holdout])
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add licence ``findings`` and summary columns to each document.

    A finding has a zero-based paragraph index, a family, its probability and its similarity to the closest
    template. ``licenses`` lists the confirmed families in sorted order, and ``n_unconfirmed`` counts the
    remaining findings, which should be reviewed. ``license`` and ``probability`` come from the top confirmed
    finding, ranked by similarity, probability and family name, all descending. If there is none, such as
    for a null or empty text, they are ``unknown`` and null.
    """
    scanned_df = with_struct_fields(
        docs, make_text_udf(model.find, _FINDINGS_SCHEMA)("text")
    )
    confirmed = F.filter(
        "findings", lambda finding: finding.similarity >= min_similarity
    )
    best_finding = array_max(confirmed)
    return scanned_df.withColumns(
        {
            "license": coalesce(best_finding.family, lit(UNKNOWN)),
            "probability": best_finding.probability,
            "licenses": array_sort(array_distinct(confirmed.family)),
            "n_unconfirmed": size("findings") - size(confirmed),
        }
    )


def _words(texts: pa.Array) -> Words:
    return Words(texts, ALPHANUMERIC, fold=True)


def _paragraph_start_mask(words: Words) -> np.ndarray:
    newlines = np.flatnonzero(words.data == ord("\n"))
    line_ends = words.data[newlines - 1 - (words.data[newlines - 1] == ord("\r"))]
    return run_start_mask(words.text_of) | _is_first_word_after(
        words, newlines[np.isin(line_ends, list(b".!?\n"))]
    )


def _sentence_start_mask(words: Words) -> np.ndarray:
    """Mark the first word after each sentence boundary. Every line break counts as a boundary."""
    is_sentence_end = np.isin(words.data[:-1], list(b".!?;")) & (
        words.data[1:] <= ord(" ")
    )
    return _is_first_word_after(
        words, np.flatnonzero(is_sentence_end | (words.data[:-1] == ord("\n")))
    )


def _is_first_word_after(words: Words, byte_offsets: np.ndarray) -> np.ndarray:
    """Return a mask marking the first word after each byte offset."""
    mask = np.zeros(len(words) + 1, bool)
    mask[np.searchsorted(words.starts, byte_offsets)] = True
    return mask[:-1]


def _extract_features(
    words: Words, start_mask: np.ndarray, templates: Templates
) -> SparseRows:
    """Build one feature row per segment. ``start_mask`` marks the first word of each segment."""
    return templates.features(words, np.cumsum(start_mask) - 1, int(start_mask.sum()))


def _sample_negative_paragraphs(
    docs: DataFrame, templates: Templates, max_rows: int
) -> SparseRows:
    """Sample documents by hash and take the paragraph with the most features from each as a hard negative."""

    def select_top_paragraphs(texts: pa.Array) -> Fields:
        words = _words(texts)
        start_mask = _paragraph_start_mask(words)
        features = _extract_features(words, start_mask, templates)
        text_ids = words.text_of[start_mask]
        order = np.lexsort((-np.diff(features.offsets), text_ids))
        top_indices = order[run_start_mask(text_ids)]
        top_features = features.take(top_indices)
        feature_counts = np.zeros(len(texts), int)
        feature_counts[text_ids[top_indices]] = np.diff(top_features.offsets)
        return {
            "columns": pa.ListArray.from_arrays(
                counts_to_offsets(feature_counts), top_features.columns
            )
        }

    rank = hashed_fraction("doc_id", "text") * docs.count()
    features_col = make_text_udf(select_top_paragraphs, "columns array<int>")("text")[
        "columns"
    ]
    sample_df = docs.where(rank <= max_rows).select(
        rank.alias("rank"), features_col.alias("columns")
    )
    id_lists = (
        sample_df.orderBy("rank").limit(max_rows).toArrow()["columns"].combine_chunks()
    )
    ids = id_lists.flatten().to_numpy()
    features = SparseRows(
        counts_to_offsets(id_lists.value_lengths().to_numpy()),
        ids,
        np.ones(len(ids), np.float32),
    )
    return features.take(
        np.flatnonzero(templates.similarities(features).max(axis=1) < MIN_SIMILARITY)
    )


def _augment_templates(
    templates_by_family: Mapping[str, Sequence[str]],
) -> tuple[list[str], list[int]]:
    """Generate training texts and labels: templates with word dropout and random prefixes, plus negatives."""
    rng = random.Random(0)
    all_words = [
        word
        for texts in templates_by_family.values()
        for text in texts
        for word in text.split()
    ]
    texts, labels = [], []
    for label, family_templates in enumerate(templates_by_family.values(), start=1):
        for i in range(max(_AUGMENTATIONS_PER_FAMILY, len(family_templates))):
            words = family_templates[i % len(family_templates)].split()
            if len(words) > 6 and rng.random() < 0.5:
                words[rng.randrange(len(words))] = "other"
            texts.append(
                " ".join([*rng.sample(HARD_NEGATIVES, rng.randrange(3)), *words])
            )
            labels.append(label)
    for _ in range(len(texts) // 2):
        noise_words = rng.choices(all_words, k=rng.randrange(6))
        texts.append(
            " other ".join(
                [*rng.sample(HARD_NEGATIVES, rng.randrange(3)), *noise_words]
            )
        )
        labels.append(0)
    return texts, labels
