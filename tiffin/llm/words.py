"""Tokenize batches of text directly on their UTF-8 bytes, without allocating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tiffin.llm.arrays import (
    GOLDEN_GAMMA,
    from_blobs,
    mix,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
    run_offsets,
    to_blobs,
    to_lists,
)

# Alphabets are lookup tables marking which bytes belong to a word. Non-ASCII bytes always do.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))

# Regex equivalent of NON_SPACE tokenization, for use in SQL functions.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"

SPANS_TYPE = "array<struct<first_word: long, n_words: long>>"

_LOW_BYTES = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``data`` holds the concatenated texts, each followed by a newline, with boundaries in ``byte_offsets``.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``offsets`` gives each text's range of word indices.
    ``fold`` lowercases ASCII letters.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_SPACE, fold: bool = False
    ):
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self._original, self.byte_offsets = from_blobs(terminated_texts, np.uint8)
        raw = self._original.tobytes().lower() if fold else self._original.tobytes()
        self.data = np.frombuffer(raw, np.uint8)
        self.in_word = np.frombuffer(raw.translate(alphabet), bool)
        self._eight_bytes_at = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
        self._edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return offsets_to_segment_ids(self.offsets)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches and machines."""
        sizes = self.ends - self.starts
        hashes = mix(
            self.leading_bytes(self.starts, sizes)
            + sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_words = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_words] - 1) // 8
        chunk_indices = concat_ranges(1, n_tail_chunks)
        chunk_starts = (
            np.repeat(self.starts[long_words], n_tail_chunks) + 8 * chunk_indices
        )
        chunk_hashes = (
            mix(
                self.leading_bytes(
                    chunk_starts,
                    np.repeat(self.ends[long_words], n_tail_chunks) - chunk_starts,
                )
            )
            + chunk_indices.view(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_words] = mix(
            hashes[long_words]
            + reduce_segments(
                np.add, mix(chunk_hashes), counts_to_offsets(n_tail_chunks)
            )
        )
        return hashes

    def leading_bytes(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a single integer."""
        return self._eight_bytes_at[starts] & _LOW_BYTES[np.minimum(sizes, 8)]

    def spelled(self, word_indices: np.ndarray | None = None) -> pa.Array:
        """Return the bytes of the selected words, or of all words by default."""
        words_and_gaps = self._pieces(np.append(self._edges, len(self.data)))
        return words_and_gaps.take(
            2 * (np.arange(len(self)) if word_indices is None else word_indices)
        )

    def windows(
        self, width: int, multiplier: np.uint64 = GOLDEN_GAMMA
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``width`` consecutive words within a text.

        Pass a different odd ``multiplier`` to get a different hash function.
        """
        n_windows = max(len(self) - width + 1, 0)
        rolling_hashes = self.hashes[:n_windows].copy()
        for offset in range(1, width):
            rolling_hashes *= multiplier
            rolling_hashes += self.hashes[offset : offset + n_windows]
        window_starts = np.flatnonzero(self.room >= width)
        return window_starts, mix(rolling_hashes[window_starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``windows``, but a non-empty text under ``width`` words yields one window. Order is unspecified."""
        parts = [self.windows(width)]
        for n_words in np.unique(
            self.counts[(self.counts > 0) & (self.counts < width)]
        ):
            window_starts = self.offsets[:-1][self.counts == n_words]
            rolling_hashes = self.hashes[window_starts]
            for offset in range(1, n_words):
                rolling_hashes = (
                    rolling_hashes * GOLDEN_GAMMA + self.hashes[window_starts + offset]
                )
            parts.append((window_starts, mix(rolling_hashes)))
        window_starts, hashes = zip(*parts)
        return np.concatenate(window_starts), np.concatenate(hashes)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return reduce_segments(np.add, word_values, self.offsets)

    def count_bytes(self, target_bytes: bytes) -> np.ndarray:
        """Count the bytes of each text that are in ``target_bytes``, excluding the appended newline."""
        lookup_table = bytes(byte in target_bytes for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(positions, self.byte_offsets)) - (
            b"\n" in target_bytes
        )

    def lines(self) -> tuple[np.ndarray, pa.Array]:
        """Return the text index and bytes, including the newline, of each line that contains a word."""
        bounds = np.append(0, np.flatnonzero(self.data == ord("\n")) + 1)
        first_words = np.searchsorted(self.starts, bounds)
        lines_with_words = np.flatnonzero(np.diff(first_words))
        return self.text_of[first_words[lines_with_words]], self._pieces(bounds).take(
            lines_with_words
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's spans of words selected by ``mask`` as ``SPANS_TYPE``. Word indices are zero-based."""
        span_starts, span_lengths = self._stretches(mask)
        text_indices = self.text_of[span_starts]
        spans = pa.StructArray.from_arrays(
            [span_starts - self.offsets[text_indices], span_lengths],
            ["first_word", "n_words"],
        )
        return to_lists(spans, text_indices, len(self.counts))

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return the original texts with each span selected by ``mask`` removed, from its first byte to its last."""
        span_starts, span_lengths = self._stretches(mask)
        span_bytes = (
            self.ends[span_starts + span_lengths - 1] - self.starts[span_starts]
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[concat_ranges(self.starts[span_starts], span_bytes)] = False
        keep_mask[self.byte_offsets[1:] - 1] = False
        removed_bytes = np.bincount(
            self.text_of[span_starts], span_bytes, len(self.counts)
        ).astype(np.int64)
        return to_blobs(
            self._original[keep_mask],
            counts_to_offsets(np.diff(self.byte_offsets) - 1 - removed_bytes),
        ).view(pa.string())

    def _stretches(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        word_indices = np.flatnonzero(mask)
        runs = run_offsets(
            word_indices - np.arange(len(word_indices)), self.text_of[word_indices]
        )
        return word_indices[runs[:-1]], np.diff(runs)

    def _pieces(self, bounds: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def factorize(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values as integer codes. Codes are not comparable across batches."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
