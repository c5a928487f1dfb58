"""Recompression: locally consistent parsing of word sequences, giving equal substrings equal interior symbols.

Each round replaces every run of a symbol with a new symbol, partitions the alphabet into left and right sets,
and replaces every left-right pair with a new symbol (Jeż, "Recompression: a simple and
powerful technique for word equations", 2016). A new symbol's id is the hash of the symbols it replaces and
also determines its side of the partition, so all tasks assign the same ids without a shared dictionary.

Only the two ends of a substring are parsed differently depending on context. The part between them, the
substring's *interior*, is parsed identically wherever the substring occurs.
"""

from dataclasses import dataclass

import numpy as np

from tiffin.llm.arrays import GOLDEN_GAMMA, mix, run_start_mask
from tiffin.llm.words import Words

# Text of this many bytes rarely matches by chance, so longer anchors are not ranked any higher.
MIN_ANCHOR_BYTES = 28

_HASH_BITS = 56


@dataclass
class _Parse:
    """One level of the parse: symbol ids, their lengths in bytes, and the interiors of the active windows.

    The interior of window ``windows[i]`` spans symbols ``low[i]`` to ``high[i]``, inclusive.
    """

    names: np.ndarray
    sizes: np.ndarray
    windows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def compress_runs(self) -> "_Parse":
        """Replace each run of equal symbols with one symbol.

        An interior's first and last runs may extend beyond it, so they are excluded from the new interior.
        """
        is_start = run_start_mask(self.names)
        starts = np.flatnonzero(is_start)
        parent = np.cumsum(is_start) - 1
        run_lengths = np.diff(starts, append=len(is_start)).view(np.uint64)
        symbols = mix(self.names[starts] + run_lengths * GOLDEN_GAMMA)
        return self._next(
            symbols,
            self.sizes[starts] * run_lengths,
            parent[self.low] + 1,
            parent[self.high] - 1,
        )

    def compress_pairs(self) -> "_Parse":
        """Replace each left-right pair with one symbol.

        A right symbol at the start of an interior, or a left symbol at its end, may pair with a symbol outside
        it, so it is excluded from the new interior.
        """
        is_left = (self.names & 1).astype(bool)
        pairs_with_next = is_left & ~np.append(is_left[1:], True)
        is_start = np.append(True, ~pairs_with_next[:-1])
        starts = np.flatnonzero(is_start)
        parent = np.cumsum(is_start) - 1
        symbols = self.names[starts]
        sizes = self.sizes[starts]
        pair_starts = np.flatnonzero(pairs_with_next)
        symbols[parent[pair_starts]] = _hash_pairs(
            self.names[pair_starts], self.names[pair_starts + 1]
        )
        sizes[parent[pair_starts]] += self.sizes[pair_starts + 1]
        return self._next(
            symbols,
            sizes,
            parent[self.low] + ~is_left[self.low],
            parent[self.high] - is_left[self.high],
        )

    def best_interior_pairs(self) -> np.ndarray:
        """Return each active window's highest interior pair key: capped length in the top byte, then the pair hash."""
        lengths = np.minimum(self.sizes[:-1] + self.sizes[1:], MIN_ANCHOR_BYTES)
        pair_keys = (lengths << _HASH_BITS) | (
            _hash_pairs(self.names[:-1], self.names[1:]) >> (64 - _HASH_BITS)
        )
        return _range_maxima(pair_keys, self.low, self.high)

    def _next(
        self, symbols: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> "_Parse":
        active = np.flatnonzero(low < high)
        return _Parse(symbols, sizes, self.windows[active], low[active], high[active])


def compute_window_anchors(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the anchor of every window of ``window_size`` words.

    The anchor is a fingerprint of the longest adjacent symbol pair in the window's interior at any level. It
    depends only on the window's words, so equal windows always have equal anchors, and several consecutive
    windows usually share one. A window that never has two interior symbols falls back to its own hash.
    """
    window_starts, window_hashes = words.windows(window_size)
    anchors = window_hashes >> (64 - _HASH_BITS)
    sizes = (words.ends - words.starts).view(np.uint64)
    parse = _Parse(
        words.hashes,
        sizes,
        np.arange(len(window_starts)),
        window_starts,
        window_starts + window_size - 1,
    )
    while len(parse.windows):
        parse = parse.compress_runs().compress_pairs()
        anchors[parse.windows] = np.maximum(
            anchors[parse.windows], parse.best_interior_pairs()
        )
    return window_starts, mix(anchors)


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * GOLDEN_GAMMA + right)


def _range_maxima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum of each non-empty, half-open range, using a sparse table built one level at a time."""
    maxima = np.empty(len(starts), values.dtype)
    lengths, span = ends - starts, 1
    while span <= lengths.max(initial=0):
        range_indices = np.flatnonzero((lengths >= span) & (lengths < 2 * span))
        maxima[range_indices] = np.maximum(
            values[starts[range_indices]], values[ends[range_indices] - span]
        )
        values = np.maximum(values[:-span], values[span:])
        span *= 2
    return maxima
