"""Find fingerprints that occur in multiple documents, at a scale of about one fingerprint per word.

Occurrences are shuffled as packed records, first by fingerprint (the ``name`` field) and then, for matches,
by document. Each slice of a task's texts is combined map-side: a fingerprint is emitted only for its earliest
document, and its other occurrences are resolved locally. This limits skew, as even a fingerprint shared by a
third of all documents adds at most one document per slice to its bucket.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tiffin.llm.arrays import (
    GOLDEN_GAMMA,
    from_blobs,
    mix,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_blobs,
)
from tiffin.llm.frames import iter_text_slices
from tiffin.llm.packed import PACKED_SCHEMA, Buckets

# An occurrence covers ``count`` windows starting at word ``first`` of the text with this id and checksum.
OCCURRENCE_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("bucket", "<u4"),
        ("doc_id", "<i8"),
        ("checksum", "<i4"),
        ("count", "u1"),
        ("first", "<i4"),
    ]
)

# A span of consecutive windows.
SPAN_DTYPE = np.dtype([("first", "<i4"), ("count", "<i4")])

# Bytes of text per slice for the map-side combine.
_COMBINED_BYTES = 8 << 20

# Sentinel fingerprint for an occurrence already known to be a match. Real fingerprints are always odd.
_RESOLVED = 0

OccurrenceFinder = Callable[[pa.RecordBatch], dict[str, np.ndarray]]


def find_shared_windows(
    texts: DataFrame, finder: OccurrenceFinder, buckets: Buckets, with_earliest: bool
) -> DataFrame:
    """Return ``doc_id``, ``checksum`` and the packed spans (``stretches``) of windows shared with another document.

    ``texts`` must have ``doc_id``, ``checksum`` and ``text``. Given a batch of its rows, ``finder`` returns the
    ``row``, ``first``, ``count`` and ``name`` (fingerprint) of each occurrence, plus ``route``, the hash used
    for bucketing. Two occurrences match if both their fingerprints and their buckets are equal. If
    ``with_earliest`` is false, the windows in the matching document with the smallest id are excluded.
    """

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_documents, batches):
            for batch_slice in iter_text_slices(batch["text"], _COMBINED_BYTES):
                rows = batch[batch_slice]
                record_chunks = [
                    _find_records(rows[chunk], finder, buckets.count)
                    for chunk in iter_text_slices(rows["text"])
                ]
                records = _resolve_locally(
                    np.concatenate(record_chunks), buckets.count, with_earliest
                )
                yield from buckets.pack(
                    records, sender=rows["checksum"][0].as_py()
                ).to_batches()

    def resolve_bucket(records: np.ndarray) -> pa.Table:
        has_earlier, is_shared = _compare_documents(records["name"], records["doc_id"])
        matches = records.compress(
            (is_shared if with_earliest else has_earlier)
            | (records["name"] == _RESOLVED)
        )
        matches["name"], matches["bucket"] = (
            _RESOLVED,
            _document_hashes(matches) % buckets.count,
        )
        return buckets.pack(
            _sort_and_deduplicate(matches), sender=int(records["bucket"][0])
        )

    # Local resolution depends on the rows in each slice, so sort to keep slices deterministic across task retries.
    packed = texts.sortWithinPartitions("doc_id", "checksum").mapInArrow(
        emit_occurrences, PACKED_SCHEMA
    )
    return buckets.apply(
        buckets.apply(packed, resolve_bucket, PACKED_SCHEMA),
        _merge_spans_by_document,
        "doc_id long, checksum int, stretches binary",
    )


def unpack_windows(packed_spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans from ``find_shared_windows`` into each window's row index and first word index within its text."""
    spans, offsets = from_blobs(packed_spans.fill_null(b""), SPAN_DTYPE)
    return np.repeat(offsets_to_segment_ids(offsets), spans["count"]), concat_ranges(
        spans["first"], spans["count"]
    )


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Drop null ids and deduplicate on ``doc_id`` and ``checksum``. The batch must be sorted by those columns."""
    batch = batch.filter(batch["doc_id"].is_valid())
    return batch.filter(
        run_start_mask(batch["doc_id"].to_numpy(), batch["checksum"].to_numpy())
    )


def _find_records(
    rows: pa.RecordBatch, finder: OccurrenceFinder, n_buckets: int
) -> np.ndarray:
    occurrences = finder(rows)
    records = np.empty(len(occurrences["row"]), OCCURRENCE_DTYPE)
    records["name"], records["bucket"] = (
        occurrences["name"] | 1,
        occurrences["route"] % n_buckets,
    )
    records["first"], records["count"] = occurrences["first"], occurrences["count"]
    for column in ("doc_id", "checksum"):
        records[column] = rows[column].to_numpy()[occurrences["row"]]
    return records


def _compare_documents(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each fingerprint occurs in an earlier document, and in any other document."""
    order = np.argsort(np.ascontiguousarray(fingerprints))
    offsets = run_offsets(fingerprints[order])
    sorted_ids = doc_ids[order]
    min_ids, max_ids = (
        np.repeat(ufunc.reduceat(sorted_ids, offsets[:-1]), np.diff(offsets))
        for ufunc in (np.minimum, np.maximum)
    )
    has_earlier = np.empty(len(fingerprints), bool)
    is_shared = np.empty(len(fingerprints), bool)
    has_earlier[order], is_shared[order] = sorted_ids > min_ids, max_ids > min_ids
    return has_earlier, is_shared


def _resolve_locally(
    records: np.ndarray, n_buckets: int, with_earliest: bool
) -> np.ndarray:
    """Resolve matches within a slice and return the records to shuffle.

    Resolved records need no further comparison, so they are bucketed by document and position instead.
    """
    has_earlier, is_shared = _compare_documents(
        records["name"] ^ mix(records["bucket"].astype(np.uint64)), records["doc_id"]
    )
    resolved = records.compress(is_shared if with_earliest else has_earlier)
    position_keys = _document_hashes(resolved) + (resolved["first"] >> 4).astype(
        np.uint64
    )
    resolved["name"], resolved["bucket"] = _RESOLVED, mix(position_keys) % n_buckets
    return np.concatenate([records.compress(~has_earlier), resolved])


def _document_hashes(records: np.ndarray) -> np.ndarray:
    return mix(
        records["doc_id"].astype(np.uint64) * GOLDEN_GAMMA
        + records["checksum"].astype(np.uint64)
    )


def _sort_and_deduplicate(records: np.ndarray) -> np.ndarray:
    """Sort records by document and position, dropping duplicates caused by repeated input rows."""
    records = records.take(
        np.lexsort((records["first"], records["checksum"], records["doc_id"]))
    )
    return records.compress(
        run_start_mask(records["doc_id"], records["checksum"], records["first"])
    )


def _merge_spans_by_document(records: np.ndarray) -> pa.Table:
    """Merge consecutive occurrences into spans and return one row per document."""
    records = _sort_and_deduplicate(records)
    is_span_start = run_start_mask(records["doc_id"], records["checksum"])
    is_span_start[1:] |= (
        records["first"][1:] != (records["first"] + records["count"])[:-1]
    )
    start_records = records.compress(is_span_start)
    spans = np.empty(len(start_records), SPAN_DTYPE)
    spans["first"] = start_records["first"]
    spans["count"] = np.add.reduceat(
        records["count"], np.flatnonzero(is_span_start), dtype=np.int32
    )
    doc_offsets = run_offsets(start_records["doc_id"], start_records["checksum"])
    keys = {
        column: start_records[column][doc_offsets[:-1]]
        for column in ("doc_id", "checksum")
    }
    return pa.table({**keys, "stretches": to_blobs(spans, doc_offsets)})
