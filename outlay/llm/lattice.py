"""Segmentation lattices and forward-backward sums for batches of words over a fixed vocabulary."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

from outlay.llm.batches import joined_bytes, offsets, places

SPACE = ord(" ")

_BYTES = 256
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceTrie:
    """A byte trie of `count` pieces of up to `longest` bytes. `edges[n - 1]` leads to node n."""

    count: int
    longest: int
    edges: np.ndarray
    piece_at: np.ndarray

    @cached_property
    def children(self) -> np.ndarray:
        """Transition table from `256 * node + byte` to the child node, or 0. Built in each task."""
        table = np.zeros(
            len(self.piece_at) * _BYTES, np.min_scalar_type(len(self.edges))
        )
        table[self.edges] = np.arange(1, len(self.edges) + 1)
        return table


def read_pieces(path: Path | str) -> PieceTrie:
    """Load a SentencePiece vocabulary, adding every single byte so any text can be segmented."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    vocab = {bytes([byte]) for byte in range(_BYTES)}
    for index in range(model.get_piece_size()):
        piece = model.id_to_piece(index).replace(_WORD_START, " ")
        is_special = (
            model.is_byte(index) or model.is_control(index) or model.is_unknown(index)
        )
        if not is_special and " " not in piece[1:]:
            vocab.add(piece.encode())

    nodes, terminals = {}, []
    for piece in sorted(vocab):
        node = 0
        for byte in piece:
            node = nodes.setdefault(node * _BYTES + byte, len(nodes) + 1)
        terminals.append(node)
    piece_at = np.full(len(nodes) + 1, -1, np.int32)
    piece_at[terminals] = np.arange(len(terminals))
    return PieceTrie(
        len(terminals), max(map(len, vocab)), np.fromiter(nodes, np.int64), piece_at
    )


class Lattice:
    """A lattice over space-prefixed words, with a node per byte boundary and an arc per piece."""

    def __init__(self, pieces: PieceTrie, words: pa.Array):
        data, lengths = joined_bytes(words)
        start, length, piece_id = find_pieces(
            pieces, np.insert(data, offsets(lengths), SPACE)
        )
        lengths = lengths + 1
        end = (
            places(lengths).astype(np.min_scalar_type(lengths.max(initial=0)))[start]
            + length
        )
        order = np.argsort(end, kind="stable")
        start, length, end = start[order], length[order], end[order]

        bounds = offsets(lengths + 1)
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        self._nodes = bounds[-1]
        self._word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)[start]
        self._piece, self._from = piece_id[order], start + self._word
        self._to = self._from + length
        # Arcs with the same length and end offset within their words share no node, so each such
        # group is processed in one vectorized step. Groups are ordered by end offset.
        splits = np.flatnonzero((end[1:] != end[:-1]) | (length[1:] != length[:-1])) + 1
        self._steps = [
            slice(*pair) for pair in pairwise([0, *splits.tolist(), len(start)])
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, for each row of `log_probs`."""
        return np.apply_along_axis(
            lambda row: self._forward(row)[self._last], -1, log_probs
        )

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior."""
        alpha = self._forward(log_probs)
        beta = self._sweep(
            log_probs, self._last, self._to, self._from, self._steps[::-1]
        )
        arc_scores = alpha[self._from] + log_probs[self._piece] + beta[self._to]
        posterior = np.exp(arc_scores - alpha[self._last][self._word])
        return np.bincount(
            self._piece, posterior * word_counts[self._word], len(log_probs)
        )

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        return self._sweep(log_probs, self._first, self._from, self._to, self._steps)

    def _sweep(self, log_probs, start_nodes, sources, targets, steps) -> np.ndarray:
        log_sums = np.full(self._nodes, -np.inf)
        log_sums[start_nodes] = 0
        for step in steps:
            incoming = log_sums.take(sources[step]) + log_probs.take(self._piece[step])
            log_sums[targets[step]] = np.logaddexp(
                log_sums.take(targets[step]), incoming
            )
        return log_sums


def find_pieces(pieces: PieceTrie, text: np.ndarray) -> list[np.ndarray]:
    """Return the start, length and id of each piece in `text`, which must end in an extra space."""
    start = np.arange(len(text) - 1, dtype=np.int32)
    node, hits = np.zeros_like(start), []
    while len(start) or not hits:
        node = pieces.children.take(
            node * _BYTES + text.take(start + len(hits))
        ).astype(np.int32)
        start, node = start[node > 0], node[node > 0]
        ids = pieces.piece_at.take(node)
        is_hit = ids >= 0
        hits.append(
            (start[is_hit], np.full(is_hit.sum(), len(hits) + 1, np.uint8), ids[is_hit])
        )
    return [np.concatenate(column) for column in zip(*hits)]
