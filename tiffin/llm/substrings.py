"""Deduplicate passages across documents in three passes over the corpus.

1. *Find candidates.* Recompression assigns each word window an anchor: a high-level symbol shared by all
   its occurrences. The anchors, several times fewer than the windows, are shuffled, and those found in at
   least two documents identify the candidate windows. There are no false negatives.
2. *Verify.* Only the full hashes of candidate windows are shuffled. A window is a duplicate if a document
   with a smaller id contains the same hash.
3. *Remove.* The duplicate windows are joined back to their documents and their words are removed.

A full hash has 63 bits and is compared within a bucket of a few million windows, chosen by a second hash.
The collision probability per window therefore stays below 1 in 10**12 regardless of corpus size.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from tiffin.llm.arrays import MIX_MULTIPLIERS, interval_mask, run_offsets
from tiffin.llm.frames import (
    Fields,
    get_shuffle_partitions,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tiffin.llm.occurrences import OCCURRENCE_DTYPE, find_shared_windows, unpack_windows
from tiffin.llm.packed import Buckets
from tiffin.llm.recompression import compute_window_anchors
from tiffin.llm.words import SPANS_TYPE, Words

WINDOW_WORDS = 13

# Bytes of corpus text per hash bucket. A task holds one bucket at a time, so this bounds its memory.
BUCKET_BYTES = 16 << 20


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``. Words are split on ASCII
    whitespace and compared without normalisation. Windows are matched against the original input, and
    the remaining text keeps its whitespace. Duplicates within a document, or between rows with the same
    ``doc_id``, are retained. Null texts and texts shorter than a window are unchanged. Rows with a null
    id are unchanged and excluded from matching.
    """
    corpus_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = Buckets(
        OCCURRENCE_DTYPE,
        max(math.ceil(corpus_bytes / bucket_bytes), get_shuffle_partitions(docs)),
    )
    temp_col = unique_column_name(docs, "windows")
    doc_cols = [
        col("doc_id").cast("long").alias("doc_id"),
        _checksum().alias("checksum"),
        "text",
    ]

    candidates = find_shared_windows(
        docs.select(*doc_cols),
        partial(_find_anchors, window),
        buckets,
        with_earliest=True,
    )
    docs_with_candidates = _join_windows(docs, candidates, temp_col).select(
        *doc_cols, f"{temp_col}.stretches"
    )
    repeats = find_shared_windows(
        docs_with_candidates,
        partial(_hash_candidate_windows, window),
        buckets,
        with_earliest=False,
    )

    remove_spans_udf = make_text_udf(
        partial(_remove_spans, window),
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )
    return with_struct_fields(
        _join_windows(docs, repeats, temp_col),
        remove_spans_udf("text", f"{temp_col}.stretches"),
    ).drop(temp_col)


def _checksum() -> Column:
    """Return a checksum that distinguishes different texts with the same id."""
    return F.hash("text")


def _join_windows(docs: DataFrame, windows: DataFrame, output_col: str) -> DataFrame:
    """Left join windows to documents. Both passes use the same join keys so Spark can reuse the document shuffle."""
    windows_struct = col(output_col)
    join_condition = (col("doc_id") == windows_struct["doc_id"]) & (
        _checksum() == windows_struct["checksum"]
    )
    return docs.join(
        windows.select(struct("*").alias(output_col)), join_condition, "left"
    )


def _find_anchors(window: int, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Emit one occurrence per run of windows with the same anchor, splitting runs so the count fits in a byte.

    Half of the anchor's bits are shuffled and the rest select the bucket. A false positive only costs an extra check.
    """
    words = Words(rows["text"])
    starts, anchors = compute_window_anchors(words, window)
    text_indices = words.text_of[starts]
    starts = starts - words.offsets[text_indices]
    runs = run_offsets(anchors, text_indices, starts >> 7)
    run_starts = runs[:-1]
    hashes = anchors[run_starts]
    return {
        "row": text_indices[run_starts],
        "first": starts[run_starts],
        "count": np.diff(runs),
        "name": hashes << 32,
        "route": hashes >> 32,
    }


def _hash_candidate_windows(window: int, rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    words = Words(rows["text"])
    text_indices, positions = unpack_windows(rows["stretches"])
    starts, hashes = words.windows(window)
    _, bucket_hashes = words.windows(window, MIX_MULTIPLIERS[0])
    is_candidate = np.zeros(len(words), bool)
    is_candidate[words.offsets[text_indices] + positions] = True
    candidates = np.flatnonzero(is_candidate[starts])
    text_indices = words.text_of[starts[candidates]]
    positions = starts[candidates] - words.offsets[text_indices]
    return {
        "row": text_indices,
        "first": positions,
        "count": np.ones_like(candidates),
        "name": hashes[candidates],
        "route": bucket_hashes[candidates],
    }


def _remove_spans(window: int, texts: pa.Array, repeats: pa.Array) -> Fields:
    words = Words(texts)
    text_indices, starts = unpack_windows(repeats)
    starts = words.offsets[text_indices] + starts
    removal_mask = interval_mask(len(words), starts, starts + window)
    return {
        "text": pc.if_else(texts.is_valid(), words.without(removal_mask), None),
        "n_words": words.counts,
        "n_removed": words.per_text(removal_mask),
        "removed_spans": words.spans(removal_mask),
    }
