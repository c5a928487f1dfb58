"""Shingle sets, one-permutation MinHash signatures and exact Jaccard similarity checks."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tiffin.llm.arrays import (
    GOLDEN_GAMMA,
    from_blobs,
    mix,
    counts_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from tiffin.llm.words import Words

_EMPTY_BIN = np.iinfo(np.uint64).max


class ShingleSets(NamedTuple):
    """One sorted set of 64-bit shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        words = Words(texts, fold=True)
        starts, hashes = words.shingles(shingle_size)
        order = np.argsort(starts, kind="stable")
        text_ids = words.text_of[starts[order]]
        hashes = hashes[order]
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
        for start, end in zip(bounds, bounds[1:]):
            hashes[start:end].sort()
        distinct_mask = run_start_mask(text_ids, hashes)
        return cls(
            hashes[distinct_mask],
            counts_to_offsets(
                np.bincount(text_ids[distinct_mask], minlength=len(texts))
            ),
        )

    @classmethod
    def of_blobs(cls, blobs: pa.Array | pa.ChunkedArray) -> "ShingleSets":
        return cls(*from_blobs(blobs, np.uint64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> np.ndarray:
        """Return a 128-bit fingerprint of each set as two 64-bit columns."""
        halves = self.hashes, mix(self.hashes + GOLDEN_GAMMA)
        return np.column_stack(
            [reduce_segments(np.add, half, self.offsets) for half in halves]
        )

    def signatures(self, num_bins: int) -> np.ndarray:
        """Compute each set's MinHash signature: the minimum hash in each of ``num_bins`` equal-width bins.

        An empty bin copies the first non-empty bin in its own probe sequence, which is the same for
        all sets (Shrivastava, "Optimal densification for fast and accurate minwise hashing", 2017). Two
        sets then collide in any given bin with probability equal to their Jaccard similarity.
        """
        min_hashes = np.full((len(self.sizes), num_bins), _EMPTY_BIN, np.uint64)
        bin_ids = ((self.hashes >> 32) * num_bins >> 32).view(np.int64)
        np.minimum.at(
            min_hashes.ravel(),
            offsets_to_segment_ids(self.offsets) * num_bins + bin_ids,
            self.hashes,
        )
        densified = min_hashes.copy()
        set_ids, empty_bins = np.nonzero(
            (min_hashes == _EMPTY_BIN) & (self.sizes > 0)[:, None]
        )
        probes = np.argsort(
            mix(
                np.arange(1, num_bins * num_bins + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).reshape(num_bins, num_bins),
            axis=0,
        )
        for probe in probes:
            densified[set_ids, empty_bins] = fill_values = min_hashes[
                set_ids, probe[empty_bins]
            ]
            set_ids = set_ids[fill_values == _EMPTY_BIN]
            empty_bins = empty_bins[fill_values == _EMPTY_BIN]
        return densified

    def buckets(self, num_bands: int, rows_per_band: int) -> np.ndarray:
        """Hash each band's bins and index into an LSH bucket per set. All sets collide if ``rows_per_band`` is 0."""
        buckets = np.tile(
            np.arange(num_bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(self.sizes), 1)
        )
        for row in (
            np.hsplit(self.signatures(num_bands * rows_per_band), rows_per_band)
            if rows_per_band
            else ()
        ):
            buckets = mix(buckets + row)
        return buckets

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the intersection size of each set with the set at the same index in ``other``."""
        pairs = zip(
            np.split(self.hashes, self.offsets[1:-1]),
            np.split(other.hashes, other.offsets[1:-1]),
        )
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )


def is_similar(
    overlap: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Check whether the Jaccard similarity is at least ``threshold_pct`` percent, using exact integer arithmetic."""
    return 100 * overlap >= threshold_pct * (left_size + right_size - overlap)


def find_spanning_edges(
    sets: ShingleSets, components: np.ndarray, centres: np.ndarray, threshold_pct: int
) -> list[tuple[int, int]]:
    """Return enough edges between ``components`` to connect every centre to all sets similar to it.

    Each centre in turn is linked to the similar sets outside its component, forming a star. Overlaps are
    computed from an inverted index. For a shingle present in most sets, the posting list holds the sets
    that lack it, so the cost per centre depends on how much the sets differ rather than how much they share.
    """
    num_sets, sizes = len(components), sets.sizes
    _, shingles, doc_freq = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    set_ids = offsets_to_segment_ids(sets.offsets)
    is_common = 2 * doc_freq > num_sets
    common_shingles = np.flatnonzero(is_common)
    common_mask = is_common[shingles]
    is_missing = np.ones((num_sets, len(common_shingles)), bool)
    is_missing[
        set_ids[common_mask], np.searchsorted(common_shingles, shingles[common_mask])
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    set_ids = np.concatenate([set_ids[~common_mask], missing_rows])
    shingles = np.concatenate([shingles[~common_mask], common_shingles[missing_cols]])

    entry_counts = np.bincount(set_ids, minlength=num_sets)
    posting_sizes = np.bincount(shingles, minlength=len(doc_freq))
    forward_index = shingles[np.argsort(set_ids)]
    set_offsets = counts_to_offsets(entry_counts)
    inverted_index = set_ids[np.argsort(shingles)]
    shingle_offsets = counts_to_offsets(posting_sizes)

    components, edges = components.copy(), []
    for centre in centres:
        is_disconnected = components != components[centre]
        if not is_disconnected.any():
            break
        entries = forward_index[set_offsets[centre] : set_offsets[centre + 1]]
        shared_counts = np.bincount(
            inverted_index[
                concat_ranges(shingle_offsets[entries], posting_sizes[entries])
            ],
            minlength=num_sets,
        )
        symmetric_diff_sizes = entry_counts + entry_counts[centre] - 2 * shared_counts
        overlap = (sizes + sizes[centre] - symmetric_diff_sizes) // 2
        to_merge = np.unique(
            components[
                is_disconnected
                & is_similar(overlap, sizes, sizes[centre], threshold_pct)
            ]
        )
        edges += [
            (int(components[centre]), component) for component in to_merge.tolist()
        ]
        components[np.isin(components, to_merge)] = components[centre]
    return edges
