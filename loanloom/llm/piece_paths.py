"""Vectorized Viterbi decoding over a batch of word lattices."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanloom.llm import buffers
from loanloom.llm.piece_model import PLACES, PieceModel

# An edge label packs its end and start at these bit offsets, with the piece id in the low bits.
END_BIT, START_BIT = 42, 32

_ID_MASK = (1 << START_BIT) - 1
# Extra unigram cost of an unknown character relative to the rarest piece, in nats.
_UNKNOWN_PENALTY = 10.0


class PathFinder:
    """Viterbi decoder that looks up piece `costs` by id, so edges do not need to store them."""

    def __init__(self, model: PieceModel, costs: list[tuple]):
        sp = model.processor()
        self._unknown_id = sp.unk_id()
        self._first_byte = sp.piece_to_id("<0x00>")
        self._spells_bytes = sp.is_byte(self._first_byte)
        char_to_id = {
            piece: piece_id for piece, piece_id, _ in costs if len(piece) == 1
        }
        self._characters = pa.array(list(char_to_id), pa.binary())
        self._character_ids = np.array([*char_to_id.values(), self._unknown_id])

        self._longest = max(len(piece) for piece, _, _ in costs)
        self._costs = np.zeros(sp.get_piece_size())
        self._merges = np.full((len(self._costs), self._longest - 1), np.inf)
        for _, piece_id, cost in costs:
            if model.is_bpe:
                self._merges[piece_id, : len(cost)] = cost
            else:
                self._costs[piece_id] = cost
        if not model.is_bpe:
            self._costs[self._unknown_id] = (
                max(cost for _, _, cost in costs) + _UNKNOWN_PENALTY
            )

    def ids(self, words: pa.Array, edges: pa.Array) -> pa.Array:
        """Return the ids on each word's lowest-cost path over its single characters and `edges`.

        Unknown characters use byte fallback if the model supports it.
        """
        data, offsets = buffers.flatten_bytes(words)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        lengths = np.diff(np.searchsorted(char_offsets, offsets))
        starts = buffers.concat_ranges(np.zeros_like(lengths), lengths)
        indices = pc.index_in(
            buffers.to_binary_array(data, char_offsets), self._characters
        ).fill_null(-1)
        char_labels = (
            (starts + 1) << END_BIT | starts << START_BIT | self._character_ids[indices]
        )

        labels = np.append(char_labels, edges.flatten())
        word_indices = np.append(
            np.repeat(np.arange(len(words)), lengths), edges.value_parent_indices()
        )
        path_ids = _backtrack(self._last_edges(labels, word_indices, lengths), lengths)

        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets[:-1]] = path_ids
        if self._spells_bytes:
            is_unknown = np.repeat(path_ids == self._unknown_id, np.diff(char_offsets))
            ids[is_unknown] = data[is_unknown].astype(np.int32) + self._first_byte
        return buffers.to_list_array(
            ids[ids >= 0], buffers.lengths_to_offsets(ids >= 0)[offsets]
        )

    def _last_edges(
        self, labels: np.ndarray, word_indices: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return backpointers: the last edge label of the best path ending at each character.

        Each path is a row holding its total cost, then its sorted merges and labels, so the
        lexicographically smallest row is the best path. Merges are numerically smaller than labels,
        so a single sort orders both.
        """
        order = np.argsort(labels)
        labels = labels[order]
        word_indices = word_indices[order]
        span_offsets = np.flatnonzero(
            np.diff(labels >> START_BIT, prepend=-1, append=-1)
        )
        word_offsets = buffers.lengths_to_offsets(lengths)
        # Order words longest first, so each position only needs rows for the words that reach it.
        word_to_row = np.argsort(np.argsort(-lengths))
        best_paths = {0: np.zeros((len(lengths), 1))}
        backpointers = np.zeros(word_offsets[-1], np.int64)
        for low, high in pairwise(span_offsets):
            edges = labels[low:high]
            words = word_indices[low:high]
            end, start = divmod(int(edges[0]) >> START_BIT, PLACES)
            if end not in best_paths:
                best_paths[end] = np.full(
                    (np.count_nonzero(lengths >= end), end + 1), np.inf
                )
                best_paths.pop(end - self._longest - 1, None)
            rows, ids = word_to_row[words], edges & _ID_MASK
            merges = self._merges[ids, : end - start - 1] + start
            paths = np.column_stack(
                [best_paths[start].take(rows, axis=0), merges, edges]
            )
            paths[:, 0] += self._costs[ids]
            paths[:, 1:].sort()

            current_best = best_paths[end].take(rows, axis=0)
            first_diff = np.arange(len(rows)), (paths != current_best).argmax(axis=1)
            improved = np.flatnonzero(paths[first_diff] < current_best[first_diff])
            best_paths[end][rows[improved]] = paths.take(improved, axis=0)
            backpointers[word_offsets[words[improved]] + end - 1] = edges[improved]
        return backpointers


def _backtrack(backpointers: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the id of the best-path piece ending at each character, or -1 if none ends there."""
    path_ids = np.full(len(backpointers), -1)
    word_offsets = buffers.lengths_to_offsets(lengths)[:-1]
    ends = lengths
    while ends.any():
        word_offsets = word_offsets[ends > 0]
        ends = ends[ends > 0]
        positions = word_offsets + ends - 1
        path_ids[positions] = backpointers[positions] & _ID_MASK
        ends = (backpointers[positions] >> START_BIT) % PLACES
    return path_ids
