"""Detection and removal of benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed into a broadcast set. Each task looks up its documents'
windows in the set and verifies every match word by word, so the corpus is never shuffled and a
hash collision cannot cause a false positive.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter
than the window size forms a single window; an item with no words matches nothing. Items that share an
``item_id`` count as one, and an item with a null id still matches but is omitted from ``item_ids``.
"""

import math
import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tiffin.llm.arrays import (
    HashSet,
    interval_mask,
    from_lists,
    run_start_mask,
    concat_ranges,
    to_lists,
)
from tiffin.llm.frames import (
    Fields,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from tiffin.llm.words import ALPHANUMERIC, SPANS_TYPE, Words, factorize
from tiffin.storage.scratch import materialize

WINDOW_WORDS = 13

# A document is contaminated if at least this percentage of its words match the benchmark.
CONTAMINATED_PERCENT = 5

# Bytes of benchmark text per broadcast. The resulting hash set uses about eight times as much memory.
BROADCAST_BLOCK_BYTES = 32 << 20


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BROADCAST_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` (sorted strings) and ``contaminated`` columns.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if any matching window covers it.
    Null or empty text has no words and is never flagged, and an empty benchmark flags nothing.
    A benchmark larger than ``block_bytes`` is broadcast in blocks, which does not affect the result.
    """
    df, hits, temp_column = _scan(docs, benchmark, window_size, block_bytes)
    marked_df = with_struct_fields(df, hits).drop(temp_column)
    return marked_df.withColumn(
        "contaminated", _is_contaminated(struct("n_hit", "n_words"), threshold_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: float = CONTAMINATED_PERCENT,
    block_bytes: int = BROADCAST_BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving the rest unchanged."""
    df, hits, temp_column = _scan(docs, benchmark, window_size, block_bytes)
    return df.where(~_is_contaminated(hits, threshold_percent)).drop(temp_column)


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    block_bytes: int = BROADCAST_BLOCK_BYTES,
) -> DataFrame:
    """Remove every matching span from ``text``, keeping all rows. Null text stays null."""
    df, hits, temp_column = _scan(docs, benchmark, window_size, block_bytes, cut=True)
    return df.withColumn("text", hits["text"]).drop(temp_column)


class BenchmarkWindowIndex:
    """An inverted index from distinct word windows to the benchmark items that contain them."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_size: int):
        words = Words(texts, ALPHANUMERIC, fold=True)
        starts, hashes = words.shingles(window_size)
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        widths = np.minimum(words.room[starts], window_size)
        self._words = words.spelled()
        word_ids = factorize(self._words)
        is_distinct = run_start_mask(hashes, widths)
        for offset in range(window_size):
            is_distinct |= run_start_mask(
                word_ids[starts + np.minimum(offset, widths - 1)]
            )
        self._hashes = HashSet(hashes[is_distinct])
        self._first = starts[is_distinct].astype(np.int32)
        self._widths = widths[is_distinct].astype(np.int32)
        self.widths = np.unique(widths).tolist()
        self._item_offsets = np.append(np.flatnonzero(is_distinct), len(starts)).astype(
            np.int32
        )
        self._items = words.text_of[starts].astype(np.int32)
        self._item_ids = item_ids

    def occurrences(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and window id of each verified match of the given width."""
        starts, hashes = words.windows(width)
        query_indices, window_ids = self._hashes.find(hashes)
        is_match = self._widths[window_ids] == width
        starts = starts[query_indices[is_match]]
        window_ids = window_ids[is_match]
        offsets = np.arange(width)
        doc_words = words.spelled((starts[:, None] + offsets).ravel())
        benchmark_words = self._words.take(
            (self._first[window_ids][:, None] + offsets).ravel()
        )
        is_match = (
            pc.equal(doc_words, benchmark_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, width)
            .all(axis=1)
        )
        return starts[is_match], window_ids[is_match]

    def items(
        self, doc_indices: np.ndarray, window_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        """Map (document index, window id) pairs to (document index, item id) pairs for the items containing each window."""
        doc_indices, window_ids = np.divmod(
            np.unique(doc_indices << 32 | window_ids), 1 << 32
        )
        counts = self._item_offsets[window_ids + 1] - self._item_offsets[window_ids]
        item_indices = self._items[
            concat_ranges(self._item_offsets[window_ids], counts)
        ]
        doc_indices, item_indices = np.divmod(
            np.unique(np.repeat(doc_indices, counts) << 32 | item_indices), 1 << 32
        )
        return doc_indices, self._item_ids.take(item_indices)


def _is_contaminated(hits: Column, threshold_percent: float) -> Column:
    return (hits["n_hit"] > 0) & (
        100 * hits["n_hit"] >= threshold_percent * hits["n_words"]
    )


def _scan(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    block_bytes: int,
    cut: bool = False,
) -> tuple[DataFrame, Column, str]:
    """Return the documents, a column expression for their hits, and the name of a temporary column to drop afterwards.

    All blocks except the last are scanned eagerly and their hits are materialized with the documents, so
    only one block is in memory at a time.
    """
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    temp_column = unique_column_name(docs, "hits")

    def broadcast_block(block_id: int) -> Broadcast:
        table = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        index = BenchmarkWindowIndex(
            table["item_id"].combine_chunks(),
            table["text"].combine_chunks(),
            window_size,
        )
        return docs.sparkSession.sparkContext.broadcast(_PickleByValue(index))

    input_columns = ["text"]
    for block_id in range(1, num_blocks):
        broadcast_index = broadcast_block(block_id)
        docs = materialize(
            docs.withColumn(
                temp_column, _make_scan_udf(broadcast_index, cut=False)(*input_columns)
            ),
            "hits",
        )
        broadcast_index.destroy()
        input_columns = ["text", temp_column]
    return docs, _make_scan_udf(broadcast_block(0), cut)(*input_columns), temp_column


class _PickleByValue:
    """A wrapper that unpickles as the wrapped object, even on executors that cannot import its class."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _make_scan_udf(broadcast_index: Broadcast, cut: bool) -> Callable[..., Column]:
    schema = (
        f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>"
        + ", text string" * cut
    )
    return make_text_udf(
        lambda *columns: _find_hits(broadcast_index.value, cut, *columns), schema
    )


def _find_hits(
    index: BenchmarkWindowIndex,
    cut: bool,
    texts: pa.Array,
    previous_hits: pa.StructArray | None = None,
) -> Fields:
    words = Words(texts, ALPHANUMERIC, fold=True)
    hit_mask = np.zeros(len(words), bool)
    doc_item_pairs: set[tuple[int, str | None]] = set()
    for width in index.widths:
        starts, window_ids = index.occurrences(words, width)
        hit_mask |= interval_mask(len(words), starts, starts + width)
        doc_indices, item_ids = index.items(words.text_of[starts], window_ids)
        doc_item_pairs.update(zip(doc_indices.tolist(), item_ids.to_pylist()))
    if previous_hits is not None:
        spans, doc_indices = from_lists(previous_hits.field("hit_spans"))
        starts = words.offsets[doc_indices] + spans.field("first_word").to_numpy()
        hit_mask |= interval_mask(
            len(words), starts, starts + spans.field("n_words").to_numpy()
        )
        item_ids, doc_indices = from_lists(previous_hits.field("item_ids"))
        doc_item_pairs.update(zip(doc_indices.tolist(), item_ids.to_pylist()))
    non_null_pairs = sorted(pair for pair in doc_item_pairs if pair[1] is not None)
    item_ids = pa.array([item_id for _, item_id in non_null_pairs], pa.string())
    result = {
        "n_words": words.counts,
        "n_hit": words.per_text(hit_mask),
        "hit_spans": words.spans(hit_mask),
        "item_ids": to_lists(
            item_ids,
            np.array([doc_index for doc_index, _ in non_null_pairs]),
            len(texts),
        ),
    }
    if cut:
        result["text"] = pc.if_else(texts.is_valid(), words.without(hit_mask), None)
    return result
