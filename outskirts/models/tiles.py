"""Small matrices (tiles) that hold feature vectors within a task, with conversion to and from Arrow arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

TILE_ROWS = 1024
TIGHT_TILE_ROWS = 2048
TILE_CELLS = 1 << 20
CHUNK_BYTES = 32 << 20
# A column with at most this many distinct values is dictionary-encoded with one byte per row.
MAX_DICTIONARY_SIZE = 256
# Vectors with a feature beyond this are grouped by magnitude, so they do not inflate every tile's bounding box.
LARGE_VALUE = 1024.0

TILE_SCHEMA = "n_rows long, slots binary, sizes binary, levels binary, codes binary"


class Tile(NamedTuple):
    """A block of vectors that stores only the features indexed by ``slots``. All other features are zero.

    Row ``i`` of ``values`` represents ``weights[i]`` identical records.
    """

    slots: np.ndarray
    values: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, weights: np.ndarray | None = None) -> Tile:
        """Create a tile from full-width vectors, keeping every feature."""
        return cls(
            np.arange(vectors.shape[1]),
            vectors,
            np.ones(len(vectors)) if weights is None else weights,
        )

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Tile:
        """Deserialize a tile from a row written by :meth:`to_row`."""
        slots, sizes, levels, codes = (
            batch[name][row].as_buffer()
            for name in ("slots", "sizes", "levels", "codes")
        )
        sizes = np.frombuffer(sizes, np.int64)
        levels = np.frombuffer(levels)
        n_rows = batch["n_rows"][row].as_py()
        columns = np.empty((len(sizes), n_rows))
        code_iter = iter(np.frombuffer(codes, np.uint8).reshape(-1, n_rows or 1))
        for column, size, end in zip(
            columns, sizes.tolist(), sizes.cumsum().tolist(), strict=True
        ):
            if size in (1, n_rows):
                column[:] = levels[end - size : end]
            else:
                levels[end - size : end].take(next(code_iter), out=column, mode="clip")
        return cls(np.frombuffer(slots, np.int64), columns[:-1].T, columns[-1])

    def to_row(self) -> pa.RecordBatch:
        """Serialize the tile losslessly as one row of ``TILE_SCHEMA``.

        Flags, counts and rates have low cardinality, so most columns are dictionary-encoded.
        """
        levels, codes = [], []
        for column in (*np.ascontiguousarray(self.values.T), self.weights):
            encoded = pa.array(column.view(np.int64)).dictionary_encode()
            n_levels = len(encoded.dictionary)
            use_dictionary = n_levels <= min(MAX_DICTIONARY_SIZE, len(column) - 1)
            levels.append(
                encoded.dictionary.to_numpy().view(float) if use_dictionary else column
            )
            if use_dictionary and n_levels > 1:
                codes.append(encoded.indices.to_numpy().astype(np.uint8).tobytes())
        arrays = {
            "slots": self.slots,
            "sizes": np.array([*map(len, levels)]),
            "levels": np.concatenate(levels),
        }
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.record_batch(
            {"n_rows": [len(self.weights)], **serialized, "codes": [b"".join(codes)]}
        )

    def take(self, rows: np.ndarray | slice) -> Tile:
        """Return a tile containing the selected rows."""
        return Tile(self.slots, self.values[rows], self.weights[rows])

    def compact(self) -> Tile:
        """Drop the features that are zero in every row."""
        has_nonzero = self.values.any(axis=0)
        return Tile(self.slots[has_nonzero], self.values[:, has_nonzero], self.weights)

    def digests(self) -> np.ndarray:
        """Return a 64-bit hash of each vector, independent of the tile that contains it.

        Values are hashed as float32 because their low bits depend on the summation order of the scaling factors.
        """
        bits = (self.values.astype(np.float32) + 0).view(np.uint32)
        return splitmix64(bits * (splitmix64(self.slots.astype(np.uint64)) | 1)).sum(
            axis=1
        )

    def whole(self, width: int) -> Tile:
        """Expand the tile to full width, reversing :meth:`compact`."""
        return Tile.of(self.vectors(width), self.weights)

    def vectors(self, width: int) -> np.ndarray:
        """Return the full-width vectors, including zeros."""
        if len(self.slots) == width:
            return self.values
        vectors = np.zeros((len(self.values), width))
        vectors[:, self.slots] = self.values
        return vectors


class VectorLayout(NamedTuple):
    """The layout for decoding packed records into feature vectors.

    A packed record starts with a 1-based code for each categorical column (0 for none), relative to that column's
    one-hot offset in ``first_slots``. Numeric values follow in the record but come first in the vector.
    Each feature of the vector is divided by its entry in ``divisors``.
    """

    divisors: np.ndarray
    first_slots: Sequence[int] = ()

    @property
    def packed_bytes(self) -> int:
        """The size of one packed record in bytes: one double per categorical or numeric column."""
        n_numeric = int(min(self.first_slots, default=len(self.divisors)))
        return 8 * (len(self.first_slots) + n_numeric)

    def tiles(
        self, packed: np.ndarray, weights: np.ndarray | None = None
    ) -> Iterator[Tile]:
        """Decode packed records one tile at a time to bound memory use for wide vectors."""
        width = len(self.divisors)
        n_categorical = len(self.first_slots)
        step = max(1, min(TILE_ROWS, TILE_CELLS // max(width, 1)))
        for start in range(0, len(packed), step):
            batch = packed[start : start + step]
            vectors = np.zeros((len(batch), width))
            vectors[:, : batch.shape[1] - n_categorical] = batch[:, n_categorical:]
            for offset, codes in zip(self.first_slots, batch.T, strict=False):
                rows = np.flatnonzero(codes)
                vectors[rows, offset + codes[rows].astype(np.intp) - 1] = 1.0
            vectors /= self.divisors
            yield Tile.of(
                vectors, None if weights is None else weights[start : start + step]
            )

    def folded_tiles(self, packed: np.ndarray) -> Iterator[Tile]:
        """Deduplicate records and decode them into compact tiles weighted by occurrence count.

        The deduplication sorts by category and then by sparsity pattern, so that each
        tile uses few features.
        """
        categories = packed[:, : len(self.first_slots)].astype(">u4")
        sort_bytes = np.hstack(
            [
                part.view(np.uint8)
                for part in (categories, np.packbits(packed != 0, axis=1), packed)
            ]
        )
        _, unique_idx, counts = np.unique(
            row_keys(sort_bytes), return_index=True, return_counts=True
        )
        return map(Tile.compact, self.tiles(packed[unique_idx], counts.astype(float)))

    def tight_tiles(self, packed: np.ndarray) -> Iterator[Tile]:
        """Like :meth:`folded_tiles`, but for a multi-pass cache: tiles are larger and outliers are grouped apart."""
        step = max(1, min(TIGHT_TILE_ROWS, TILE_CELLS // max(len(self.divisors), 1)))
        group_keys = np.hstack(
            [self._magnitudes(packed), packed[:, : len(self.first_slots)]]
        ).astype(">u4")
        sort_bytes = (
            part.view(np.uint8)
            for part in (group_keys, np.packbits(packed != 0, axis=1), packed)
        )
        order = np.argsort(row_keys(np.hstack([*sort_bytes])), kind="stable")
        is_first = np.ones(len(packed), bool)
        for start in range(1, len(order), step):
            bits = packed[order[start - 1 : start + step]].view(np.int64)
            is_first[start : start + step] = (bits[1:] != bits[:-1]).any(axis=1)
        unique_idx = order[is_first]
        counts = np.diff(np.flatnonzero(is_first), append=len(order)).astype(float)
        for start in range(0, len(unique_idx), step):
            yield self._compact_tile(
                packed[unique_idx[start : start + step]], counts[start : start + step]
            )

    def _magnitudes(self, packed: np.ndarray) -> np.ndarray:
        """Return the magnitude bucket and index of each record's largest scaled value; zeros below ``LARGE_VALUE``."""
        numeric = packed[:, len(self.first_slots) :]
        magnitudes = np.zeros((len(packed), 2))
        for start in range(0, len(packed) if numeric.size else 0, TILE_ROWS):
            scaled = np.abs(numeric[start : start + TILE_ROWS]) / (
                LARGE_VALUE * self.divisors[: numeric.shape[1]]
            )
            outliers = np.flatnonzero((scaled >= 1).any(axis=1))
            magnitudes[start + outliers, 0] = (
                np.frexp(scaled[outliers].max(axis=1))[1] + 1
            ) // 2
            magnitudes[start + outliers, 1] = scaled[outliers].argmax(axis=1)
        return magnitudes

    def _compact_tile(self, packed: np.ndarray, weights: np.ndarray) -> Tile:
        """Decode packed records directly into a tile without all-zero features."""
        n_categorical = len(self.first_slots)
        columns = np.ascontiguousarray(packed.T)
        slots = [np.arange(len(columns) - n_categorical)]
        values = [columns[n_categorical:]]
        for offset, codes in zip(self.first_slots, columns, strict=False):
            unique_codes = np.unique(codes[codes > 0])
            slots.append(offset + unique_codes.astype(np.intp) - 1)
            values.append(codes == unique_codes[:, None])
        slots = np.concatenate(slots)
        return Tile(
            slots, (np.vstack(values) / self.divisors[slots, None]).T, weights
        ).compact()


class FeatureView(NamedTuple):
    """A filtered projection of existing tiles, so that a second feature space needs no tiles of its own.

    Feature ``i`` is divided by ``divisors[i]`` and mapped to index ``places[i]``, or dropped if that is -1.
    Records with a nonzero value in any feature flagged in ``excluded`` are filtered out.
    """

    width: int
    places: np.ndarray
    divisors: np.ndarray
    excluded: np.ndarray

    def tiles(self, tiles: Iterable[Tile]) -> Iterator[Tile]:
        """Project each tile into this feature space, skipping tiles with no remaining rows."""
        for tile in tiles:
            is_excluded = tile.values[:, self.excluded[tile.slots]].any(axis=1)
            if is_excluded.all():
                continue
            target_indices = self.places[tile.slots]
            selected = target_indices.argsort()[np.count_nonzero(target_indices < 0) :]
            columns = tile.values.T[selected]
            columns /= self.divisors[tile.slots[selected], None]
            projected = Tile(target_indices[selected], columns.T, tile.weights)
            yield projected.take(~is_excluded) if is_excluded.any() else projected


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Coalesce a task's batches into bounded-size tables large enough to sort or index efficiently."""
    pending, size = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        size += batch.nbytes
        if size >= target_bytes:
            yield pa.Table.from_batches(pending)
            pending, size = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer. Zero maps to zero."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def row_keys(matrix: np.ndarray) -> np.ndarray:
    """View each row as a byte string, which sorts and compares far faster than its individual values."""
    return (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys, np.split(order, starts[1:]), strict=False)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View equal-length Arrow lists as the rows of a matrix. Null lists are dropped."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    n_rows = len(lists) - lists.null_count
    return lists.flatten().to_numpy().reshape(n_rows, -1 if n_rows else 0)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to Arrow lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.ravel()))
