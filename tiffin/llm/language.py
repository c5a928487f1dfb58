"""Two-stage language identification: predict the language family, then the language within it.

Related languages share most of their character n-grams, so the features that separate them differ from those
that separate families. Each stage has its own one-versus-one linear SVMs over hashed byte trigrams of the
lowercased text. The second stage runs only the classifiers for the predicted family, and scoring takes a
single pass with no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tiffin.llm.arrays import from_blobs
from tiffin.llm.frames import Fields, make_text_udf, with_struct_fields
from tiffin.llm.svm import OneVersusOne
from tiffin.llm.training import COUNTS_SCHEMA, SparseRows, sample_labelled_documents
from tiffin.llm.words import LETTERS

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

MAX_TRAINING_ROWS = 4_000

# Below this score, the predicted language is more likely to be wrong than right.
MIN_SCORE = 0.5

HASH_BITS = 16

_PREDICTION_SCHEMA = "lang_pred string, score double, family string, has_letter boolean"

_ONLY_LETTERS = bytes(byte if LETTERS[byte] else ord(" ") for byte in range(256))

# Fibonacci hashing multiplier: approximately 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class FamilyClassifier:
    name: str
    languages: list[str]
    machines: OneVersusOne


@dataclass(frozen=True)
class LanguageModel:
    families: list[FamilyClassifier]
    machines: OneVersusOne

    def predict(self, texts: pa.Array) -> Fields:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        family_names = np.full(len(texts), None)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_trigram_features(texts)
            family_ids, family_scores = self.machines.predict(features)
            for family_id, family in enumerate(self.families):
                indices = np.flatnonzero(has_letter & (family_ids == family_id))
                lang_ids, lang_scores = family.machines.predict(features.take(indices))
                languages[indices], family_names[indices] = (
                    np.array(family.languages, object)[lang_ids],
                    family.name,
                )
                scores[indices] = family_scores[indices] * lang_scores
        return {
            "lang_pred": languages,
            "score": scores,
            "family": family_names,
            "has_letter": has_letter,
        }


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_rows: int = MAX_TRAINING_ROWS,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from at most ``max_rows`` documents that have an ID and a ``lang``."""
    features_col = make_text_udf(
        lambda texts: _extract_trigram_features(texts).to_arrow(), COUNTS_SCHEMA
    )("text")
    sample = sample_labelled_documents(
        docs, docs.selectExpr("doc_id", "lang AS label"), features_col, max_rows
    )
    features = SparseRows.of_arrow(sample.features)
    nonempty_rows = np.flatnonzero(np.diff(features.offsets))
    features = features.take(nonempty_rows)
    languages = sample.labels[nonempty_rows]

    family_by_lang = {
        lang: name for name, members in families.items() for lang in members
    }
    family_names, family_ids = np.unique(
        [family_by_lang.get(lang, lang) for lang in languages], return_inverse=True
    )
    classifiers = []
    for family_id, name in enumerate(family_names.tolist()):
        indices = np.flatnonzero(family_ids == family_id)
        family_langs, lang_ids = np.unique(languages[indices], return_inverse=True)
        svm = OneVersusOne.fit(
            features.take(indices), lang_ids, len(family_langs), 1 << HASH_BITS
        )
        classifiers.append(FamilyClassifier(name, family_langs.tolist(), svm))
    return LanguageModel(
        classifiers,
        OneVersusOne.fit(features, family_ids, len(family_names), 1 << HASH_BITS),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, ``family`` and ``has_letter``, based only on the text.

    Null texts and texts without letters get ``und``, score 0 and a null family, as do all texts if the
    model had no training data. Ties are broken by name in ascending order.
    """
    return with_struct_fields(
        docs, make_text_udf(model.predict, _PREDICTION_SCHEMA)("text")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, without adding columns.

    If the model had no training data, the threshold is ignored and only texts without letters are dropped.
    """
    prediction = make_text_udf(model.predict, _PREDICTION_SCHEMA)("text")
    return docs.where(
        prediction["has_letter"]
        & (prediction["score"] >= (min_score if model.families else 0))
    )


def _extract_trigram_features(texts: pa.Array) -> SparseRows:
    """Return square-rooted relative frequencies of letter-centred trigrams. Each row has an L2 norm of 1 or 0."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string()).fill_null("")), "", " "
    )
    data, offsets = from_blobs(padded, np.uint8)
    letters = np.frombuffer(data.tobytes().translate(_ONLY_LETTERS), np.uint8)
    trigrams = letters[:-2].astype(np.uint32)
    for next_bytes in (letters[1:-1], letters[2:]):
        trigrams <<= 8
        trigrams |= next_bytes
    trigrams *= _HASH_MULTIPLIER
    trigrams >>= 32 - HASH_BITS
    text_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), np.diff(offsets))[1:-1]
    is_letter_centred = letters[1:-1] != ord(" ")
    counts = SparseRows.of_counts(
        text_ids[is_letter_centred], trigrams[is_letter_centred], len(texts), HASH_BITS
    )
    totals = np.repeat(counts.row_sums(counts.values), np.diff(counts.offsets))
    return counts._replace(values=np.sqrt(counts.values / totals))
