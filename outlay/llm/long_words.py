"""Forward-backward sums over all segmentations of words that are too long for a `Lattice`.

A `Lattice` takes a step for every byte of its longest word. Here the words are concatenated and
split into short blocks instead. Transfer matrices, computed for all blocks at once, map the sums at
the bytes just before a block to those inside it. The sums are then propagated from block to block,
so pieces that cross a boundary are counted like any others. Time and memory are linear in length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from outlay.llm.batches import joined_bytes, offsets
from outlay.llm.lattice import SPACE, PieceTrie, find_pieces

# Across this many bytes, products of probabilities rescaled to around 1 still fit in a double.
_SPAN_BYTES = 80
# Number of cells (bytes times languages) processed per chunk.
_STRETCH_CELLS = 1 << 16


class LongWordLattice:
    """A lattice over space-prefixed words of any length. No piece crosses a word boundary."""

    def __init__(self, pieces: PieceTrie, words: pa.Array):
        data, lengths = joined_bytes(words)
        self._pieces = pieces
        self._text = np.insert(data, offsets(lengths)[:-1], SPACE)
        self._bounds = offsets(lengths + 1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood over all segmentations, for each row of `log_probs`."""
        boundary_sums = np.zeros((len(log_probs), len(self._bounds)))
        for chunk, sums in self._sweep(log_probs):
            in_chunk = (self._bounds > chunk.start) & (self._bounds <= chunk.stop)
            boundary_sums[:, in_chunk] = sums[
                :, self._bounds[in_chunk] - chunk.start - 1
            ]
        return np.diff(boundary_sums)

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by their posterior."""
        alpha, beta = (
            np.concatenate(
                [[0], *(sums[0] for _, sums in self._sweep(log_probs[None], backward))]
            )
            for backward in (False, True)
        )
        counts = np.zeros(len(log_probs))
        for chunk in self._stretches(1):
            end, length, piece = self._arcs(chunk)
            posterior = np.exp(
                alpha[end - length] + log_probs[piece] + beta[-1 - end] - alpha[-1]
            )
            word_index = np.searchsorted(self._bounds, end) - 1
            counts += np.bincount(
                piece, posterior * word_counts[word_index], len(log_probs)
            )
        return counts

    def _sweep(
        self, log_probs: np.ndarray, backward=False
    ) -> Iterator[tuple[range, np.ndarray]]:
        """Yield each chunk with the log sums over all segmentations up to the end of each byte."""
        prev_sums = np.full((len(log_probs), self._pieces.longest), -np.inf)
        prev_sums[:, -1] = 0
        for chunk in self._stretches(len(log_probs)):
            end, length, piece = self._arcs(chunk, backward)
            sums = _forward(prev_sums, end - chunk.start, length, log_probs[:, piece])
            prev_sums = np.hstack([prev_sums, sums])[:, -self._pieces.longest :]
            yield chunk, sums

    def _stretches(self, n_langs: int) -> list[range]:
        chunk_size = 1 + _STRETCH_CELLS // n_langs
        positions = range(len(self._text))
        return [
            positions[start : start + chunk_size] for start in positions[::chunk_size]
        ]

    def _arcs(self, chunk: range, backward=False) -> list[np.ndarray]:
        """Return the end offset, length and id of each piece that ends in `chunk`.

        If `backward` is set, offsets are measured from the end of the text.
        """
        start = max(chunk.start - self._pieces.longest, 0)
        stop = chunk.stop
        text = (
            self._text[::-1][start:stop][::-1] if backward else self._text[start:stop]
        )
        offset, length, piece = find_pieces(self._pieces, np.append(text, SPACE))
        end = stop - offset if backward else start + offset + length
        return [
            column[end > chunk.start].astype(int) for column in (end, length, piece)
        ]


def _forward(
    prev_sums, end: np.ndarray, length: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Compute the log sums at positions 1, 2, ... from the arcs and `prev_sums` (ending at 0)."""
    n_langs = len(prev_sums)
    n_bytes = end.max()
    max_len = length.max()
    block_size = max(_SPAN_BYTES - max_len, 1)
    shift = -float(log_probs.min()) / 2
    n_blocks = -(-n_bytes // block_size)
    band = np.zeros((n_langs, n_blocks * block_size, max_len))
    band[:, end - 1, max_len - length] = np.exp(log_probs + shift * length)
    band = band.reshape(n_langs, n_blocks, block_size, 1, max_len)

    transfer = np.zeros((n_langs, n_blocks, max_len + block_size, max_len))
    transfer[:, :, :max_len] = np.eye(max_len)
    for i in range(block_size):
        transfer[:, :, max_len + i, None] = (
            band[:, :, i] @ transfer[:, :, i : i + max_len]
        )

    sums = np.empty(transfer.shape[:3])
    carry = prev_sums[:, -max_len:] + shift * np.arange(1 - max_len, 1)
    with np.errstate(divide="ignore"):
        for block in range(n_blocks):
            log_scale = carry.max(axis=1, keepdims=True)
            scaled_sums = transfer[:, block] @ np.exp(carry - log_scale)[:, :, None]
            sums[:, block] = np.log(scaled_sums[:, :, 0]) + log_scale
            carry = sums[:, block, -max_len:]
    return sums[:, :, max_len:].reshape(n_langs, -1)[:, :n_bytes] - shift * np.arange(
        1, n_bytes + 1
    )
