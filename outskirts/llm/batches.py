"""NumPy views of the texts in an Arrow batch, for the steps that run Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from outskirts.models.tiles import splitmix64

# Intermediate arrays are many times larger than the input text. This slice size keeps them in the CPU cache.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is at most ``target_size`` plus one row."""
    boundaries = (
        np.flatnonzero(np.diff(counts_to_offsets(sizes)[:-1] // target_size)) + 1
    )
    return map(slice, [0, *boundaries], [*boundaries, len(sizes)])


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text; 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Wrap ``func(texts, *others)`` in an Arrow UDF that processes each batch one slice at a time."""

    def apply_in_slices(*columns):
        slices = slice_by_size(byte_lengths(columns[0]))
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Zip equal-length arrays into structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The halves passed to ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of each n-gram, given the token hashes."""
    return sliding_reduce(lambda left, right: splitmix64(left) + right, hashes, n)


def gram_ids(ids: np.ndarray, n: int) -> np.ndarray:
    """Assign an id to each n-gram of ``ids``. Two n-grams share an id if and only if they are equal."""
    return sliding_reduce(
        lambda left, right: pd.factorize(left * (len(ids) + 1) + right)[0],
        pd.factorize(ids)[0],
        n,
    )


class TokenizedBatch:
    """The words of a batch of texts, flattened to ``ids`` into ``vocabulary``. Text i has ``counts[i]`` words."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        is_nonempty = (byte_lengths(encoded.dictionary) > 0)[ids]
        self.vocabulary = encoded.dictionary
        self.ids = ids[is_nonempty].astype(np.int64)
        self.offsets = counts_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Unlike the ids, these are stable across batches."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[
            self.ids
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and text index of every window of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts_to_segment_ids(counts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integers or flags for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])
