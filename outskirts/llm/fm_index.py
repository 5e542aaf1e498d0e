"""FM-index built per task over one shard of word sequences.

Based on Ferragina and Manzini (2005), with matching statistics computed by backward search as in Ohlebusch, Gog
and Kügel (2010). All methods are vectorized, so the passages of a shard are searched in a single batch.
"""

from __future__ import annotations

import numpy as np

from outskirts.llm.batches import counts_to_offsets

SEPARATOR = 0
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.before = counts_to_offsets(np.bitwise_count(self.words))

    def rank(self, pos: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = pos >> 6
        return self.before.take(word_idx) + np.bitwise_count(
            self.words.take(word_idx) & _LOW_BIT_MASKS.take(pos & 63)
        )

    def next_one(self, pos: np.ndarray) -> np.ndarray:
        """Return the index of the first set bit at or after each position. Such a bit must exist."""
        word_idx = pos >> 6
        bits = self.words[word_idx] & ~_LOW_BIT_MASKS[pos & 63]
        misses = np.flatnonzero(bits == 0)
        word_idx[misses] = (
            np.searchsorted(self.before, self.before[word_idx[misses] + 1], "right") - 1
        )
        bits[misses] = self.words[word_idx[misses]]
        return (word_idx << 6) + np.bitwise_count(~bits & (bits - np.uint64(1)))


class WaveletTree:
    """Wavelet tree in the pointerless wavelet matrix layout, with one bit vector per symbol bit."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self.levels.append((BitVector(bits), len(bits) - np.count_nonzero(bits)))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, pos: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compute the LF-mapping: the count of all smaller symbols plus the equal ones before ``pos``."""
        for level, (bits, n_zeros) in enumerate(self.levels):
            n_ones = bits.rank(pos)
            pos = pos - n_ones
            pos += ((symbols >> level) & 1) * (n_zeros + n_ones - pos)
        return pos * (symbols >> len(self.levels) == 0)


class FMIndex:
    """Index for matches of up to ``depth`` symbols in ``SEPARATOR``-terminated passages.

    The text and its suffix array are discarded after construction. The index stores only the
    Burrows-Wheeler transform as a wavelet tree, the longest common prefix (LCP) array, and the first
    occurrence of each repeated substring of length ``depth``.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.size = depth, len(text)
        suffix_array, self.shared = _sort_suffixes(text, depth)
        self.transform = WaveletTree(text[suffix_array - 1].astype(np.int32))
        boundaries = self.shared < np.arange(depth, dtype=self.shared.dtype)[:, None]
        boundaries[:, [0, -1]] = True
        self.edges = BitVector(boundaries.ravel())
        self.mirrored_edges = BitVector(boundaries[:, ::-1].ravel())

        is_start = self.shared[:-1] < depth
        is_repeat_start = is_start & (self.shared[1:] == depth)
        self.sampled = BitVector(is_repeat_start)
        self.samples = np.minimum.reduceat(suffix_array, np.flatnonzero(is_start))[
            is_repeat_start[is_start]
        ]

    def matching_statistics(
        self, query: np.ndarray, min_count: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first suffix array row of the longest match starting at each position.

        ``query`` has the same passage format as the indexed text, and a match must occur at least
        ``min_count`` times in the index. Each passage is searched backward. When a match cannot be
        extended to the left, it is truncated on the right until it can.
        """
        lengths, first_rows = np.zeros((2, len(query)), np.int64)
        pos = np.flatnonzero(query == SEPARATOR) - 1
        match_len = np.zeros(len(pos), np.int64)
        intervals = np.stack([match_len, match_len + self.size])
        while len(active := np.flatnonzero(query[pos] != SEPARATOR)):
            pos = pos[active]
            match_len = match_len[active]
            intervals = intervals.take(active, axis=1)
            extended = self.transform.sorted_rank(intervals, query[pos])
            is_match = extended[1] - extended[0] >= min_count
            should_advance = is_match | (match_len == 0)
            match_len = np.where(
                is_match, match_len + 1, self.shared[intervals].max(axis=0)
            )
            lengths[pos], first_rows[pos] = match_len, extended[0]
            match_len = np.minimum(match_len, self.depth - 1)
            intervals = self._widen(np.where(is_match, extended, intervals), match_len)
            pos -= should_advance
        return lengths, first_rows

    def first_occurrence(self, first_rows: np.ndarray) -> np.ndarray:
        """Return the earliest position of each match. Matches must have length ``depth`` and occur at least twice."""
        return self.samples[self.sampled.rank(first_rows)]

    def _widen(self, intervals: np.ndarray, prefix_len: np.ndarray) -> np.ndarray:
        """Expand suffix array intervals to all rows that share their first ``prefix_len`` symbols."""
        first_bit = prefix_len * (self.size + 1)
        last_bit = first_bit + self.size
        lower = last_bit - self.mirrored_edges.next_one(last_bit - intervals[0])
        return np.stack(
            [lower, self.edges.next_one(first_bit + intervals[1]) - first_bit]
        )


def _sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort rotations on their first ``depth`` symbols by prefix doubling, and return the suffix and LCP arrays."""
    ranks, width = {1: text}, 1
    order = np.argsort(text) if depth == 1 else None
    while width < depth:
        step = min(width, depth - width)
        keys = (ranks[width] << 32) | np.roll(ranks[width], -step)
        order = np.argsort(keys)
        width += step
        ranks[width] = np.empty_like(text)
        ranks[width][order] = counts_to_offsets(np.diff(keys[order]) != 0)

    lcp = np.zeros(len(text) - 1, np.int64)
    for width, rank in reversed(ranks.items()):
        lcp += width * (
            rank.take(order[:-1] + lcp, mode="wrap")
            == rank.take(order[1:] + lcp, mode="wrap")
        )
    return order, np.pad(np.minimum(lcp, depth), 1).astype(np.min_scalar_type(depth))
