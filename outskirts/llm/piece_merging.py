"""Byte-pair encoding with dropout (Provilkov et al., 2020) for the texts in one Arrow batch.

Each pair of adjacent symbols that forms a piece is a merge candidate in a priority queue. The highest-scoring
piece is processed first, with ties going to the leftmost. A keyed hash decides whether it is merged or dropped;
a merge enqueues the two new adjacent candidates. Without dropout this matches SentencePiece's BPE encoder.
"""

from __future__ import annotations

import heapq
import sys
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from outskirts.llm import batches
from outskirts.models.tiles import splitmix64

SPACE_MARK = "▁"
# Runs up to this length are processed together in vectorized steps. Each longer run uses its own heap.
MAX_PARALLEL_RUN = 256
_NO_CANDIDATE = np.iinfo(np.int64).max
_POSITION_MASK = (1 << 32) - 1


class Vocabulary:
    """Lookup tables for the pieces of a SentencePiece BPE model. The id ``size`` is the sentinel for no piece."""

    def __init__(self, model: SentencePieceProcessor):
        self.size = size = model.get_piece_size()
        self.prefix = model.normalize("a").removesuffix("a").replace(SPACE_MARK, " ")
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(size)
            if not any(check(piece_id) for check in special_checks)
        }
        self.characters = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(size + 1)],
            pa.binary(),
        )

        merges = {
            self.pair(ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.pairs = pd.Index(list(merges), np.int64)
        self.merged = np.array([*merges.values(), size])
        bigrams = {
            self.pair(ids[a], ids[b])
            for piece in ids
            for a, b in pairwise(piece)
            if a in ids and b in ids
        }
        self.joinable = pd.Index(sorted(bigrams), np.int64)
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in range(size)],
            return_inverse=True,
        )[1]
        self.priorities = np.append(ranks << 32, _NO_CANDIDATE)

    def pair(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        """Pack two piece ids into a single integer key."""
        return left * (self.size + 1) + right

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids. Out-of-vocabulary characters and ``SPACE_MARK`` use byte fallback."""
        prefixed_texts = [
            self.prefix + text if text else "" for text in texts.to_pylist()
        ]
        lengths = np.array([len(text) for text in prefixed_texts], np.int64)
        offsets = batches.counts_to_offsets(lengths)
        code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
        id_by_code_point = np.full(sys.maxunicode + 1, self.size, np.int32)
        id_by_code_point[list(self.characters)] = list(self.characters.values())

        seeds = np.repeat(keys - offsets[:-1], lengths) + np.arange(offsets[-1])
        merge_state = _MergeState(
            self,
            id_by_code_point[code_points].astype(np.int64),
            offsets,
            seeds,
            dropout,
        )
        symbols = merge_state.run()

        token_positions = np.flatnonzero(symbols >= 0)
        ids = symbols[token_positions].astype(np.int32)
        token_offsets = np.searchsorted(token_positions, offsets)
        unknown = code_points[token_positions[ids == self.size]]
        widths = np.ones(len(ids), np.int64)
        widths[ids == self.size] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown, "right"
        )
        ids = np.repeat(ids, widths)
        ids[ids == self.size] = self.byte_ids[
            np.frombuffer(unknown.tobytes().decode("utf-32-le").encode(), np.uint8)
        ]
        return batches.to_list_array(
            np.diff(batches.counts_to_offsets(widths)[token_offsets]), ids
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text. Control and invalid ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        pieces = self.spellings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        joined = pc.binary_join(
            batches.to_list_array(
                id_lists.value_lengths().fill_null(0).to_numpy(), pieces
            ),
            b"",
        )
        texts = [
            raw.decode(errors="replace").removeprefix(self.prefix)
            for raw in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())


class _MergeState:
    """Doubly linked lists of symbols, one per independent run, indexed by each symbol's first character position.

    A run ends at the end of its text, or between two characters that are not adjacent in any piece. The extra
    last position is a sentinel that holds no piece; the links at both ends of every run point to it.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        symbols: np.ndarray,
        offsets: np.ndarray,
        seeds: np.ndarray,
        dropout: float,
    ):
        self.vocabulary = vocabulary
        self.draws = seeds
        self.skip_below = int(dropout * (1 << 53))
        self.nowhere = sentinel = len(symbols)
        self.symbols = np.append(symbols, vocabulary.size)
        pairs = vocabulary.pair(self.symbols, np.roll(self.symbols, -1))
        is_run_start = np.roll(vocabulary.joinable.get_indexer(pairs) < 0, 1)
        is_run_start[offsets] = True
        self.edges = np.flatnonzero(is_run_start)

        positions = np.arange(sentinel + 1)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.edges] = self.after[self.edges - 1] = sentinel
        self.candidates = vocabulary.merged[vocabulary.pairs.get_indexer(pairs)]
        self.candidates[self.edges - 1] = vocabulary.size
        self.agenda = vocabulary.priorities[self.candidates] | positions

    def run(self) -> np.ndarray:
        """Process all merge candidates. Return the symbols, with -1 for those merged into their predecessor."""
        runs = np.column_stack([self.edges[:-1], self.edges[1:]])
        is_long = np.diff(self.edges) > MAX_PARALLEL_RUN
        for start, end in runs[is_long].tolist():
            self._run_alone(start, end)
        runs = runs[~is_long]
        while len(runs):
            best_entries = np.minimum.reduceat(self.agenda, runs.ravel())[::2]
            active_runs = np.flatnonzero(best_entries != _NO_CANDIDATE)
            runs = runs.take(active_runs, axis=0)
            pos = best_entries[active_runs] & _POSITION_MASK
            self.agenda[pos] = _NO_CANDIDATE
            pos = pos[~self._skipped(pos)]
            self._merge(pos)
            for changed_pos in (self.before[pos], pos):
                self._propose(
                    changed_pos,
                    self.vocabulary.pairs.get_indexer(self._pair(changed_pos)),
                )
        return self.symbols[:-1]

    def _run_alone(self, start: int, end: int) -> None:
        pairs = self.vocabulary.pairs
        heap = sorted(self.agenda[start:end].tolist())
        while (entry := heapq.heappop(heap)) != _NO_CANDIDATE:
            pos = entry & _POSITION_MASK
            if self.agenda[pos] == entry and not self._skipped(np.array([pos]))[0]:
                self._merge(pos)
                for changed_pos in (self.before[pos], pos):
                    pair = self._pair(changed_pos)
                    self._propose(
                        changed_pos, pairs.get_loc(pair) if pair in pairs else -1
                    )
                    heapq.heappush(heap, int(self.agenda[changed_pos]))

    def _skipped(self, pos: np.ndarray) -> np.ndarray:
        """Return the dropout mask, which depends only on the text's key, the position in the text and the piece."""
        hash_keys = self.draws[pos] + (self.candidates[pos] << 32)
        return splitmix64(hash_keys.view(np.uint64)) >> 11 < self.skip_below

    def _merge(self, pos: np.ndarray | int) -> None:
        right_pos = self.after[pos]
        next_pos = self.after[right_pos]
        self.symbols[pos], self.symbols[right_pos], self.agenda[right_pos] = (
            self.candidates[pos],
            -1,
            _NO_CANDIDATE,
        )
        self.after[pos], self.before[next_pos] = next_pos, pos

    def _pair(self, pos: np.ndarray | int) -> np.ndarray | int:
        return self.vocabulary.pair(self.symbols[pos], self.symbols[self.after[pos]])

    def _propose(self, pos: np.ndarray | int, pair_index: np.ndarray | int) -> None:
        self.candidates[pos] = piece_id = self.vocabulary.merged[pair_index]
        self.agenda[pos] = self.vocabulary.priorities[piece_id] | pos
