"""Wu-Manber (1994) multi-pattern matching on bytes, vectorized across many cursors.

Each cursor hashes the last block of a window as long as the shortest pattern. A shift table gives
the distance the window can advance without missing a match. When the shift is zero, the block hash
selects a bucket of patterns, and those with a matching prefix hash are verified against the text.
"""

from collections.abc import Iterator

import numpy as np

from outlay.llm.batches import places, size_ranges

# One short pattern would limit every shift, so patterns are grouped by length at these boundaries.
_CLASS_LENGTHS = (6, 12, 24, 48)
_LOAD_BYTES = 8
_MAX_BLOCK_BYTES = 2 * _LOAD_BYTES
_LEAST_TABLE_BITS, _MOST_TABLE_BITS = 16, 25
_BYTES_PER_CURSOR = 512
_CURSORS = 4096
_COMPARISONS_PER_STEP = 1 << 18
# 2^64 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Patterns:
    """Search patterns defined by `starts` and `lengths` in `source`. Their ranges may overlap."""

    def __init__(self, source: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._source = _pad_text(source)
        self._starts = starts.astype(np.int32)
        self._lengths = lengths.astype(np.int32)
        classes = np.searchsorted(_CLASS_LENGTHS, lengths, side="right")
        ids_by_class = (
            np.flatnonzero(classes == class_id) for class_id in np.unique(classes)
        )
        self.tables = [
            Tables(
                _sliding_uint64_view(self._source),
                starts[ids],
                ids,
                int(lengths[ids].min()),
            )
            for ids in ids_by_class
        ]

    def find(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all matches in bounded batches of (start offsets, pattern IDs)."""
        words = _sliding_uint64_view(_pad_text(text))
        batch_size = _BYTES_PER_CURSOR * _CURSORS
        for tables in self.tables:
            windows = range(len(text) - tables.window + 1)
            for batch_start in windows[::batch_size]:
                candidates = tables.stops(
                    words, windows[batch_start : batch_start + batch_size]
                )
                for offsets, pattern_ids in tables.contenders(words, candidates):
                    in_bounds = offsets + self._lengths[pattern_ids] <= len(text)
                    yield self._confirmed(
                        words, offsets[in_bounds], pattern_ids[in_bounds]
                    )

    def _confirmed(self, words, offsets, pattern_ids) -> tuple[np.ndarray, np.ndarray]:
        """Verify candidates 8 bytes at a time from the end, as the tables only cover the start."""
        pattern_words = _sliding_uint64_view(self._source)
        is_match = np.zeros(len(offsets), bool)
        active = np.arange(len(offsets))
        remaining = self._lengths[pattern_ids]
        while len(active):
            excess_bits = 8 * np.maximum(_LOAD_BYTES - remaining, 0).astype(np.uint64)
            remaining = np.maximum(remaining - _LOAD_BYTES, 0)
            diff = (
                words[offsets[active] + remaining]
                ^ pattern_words[self._starts[pattern_ids[active]] + remaining]
            )
            equal = diff << excess_bits == 0
            is_match[active[equal & (remaining == 0)]] = True
            active = active[equal & (remaining > 0)]
            remaining = remaining[equal & (remaining > 0)]
        return offsets[is_match], pattern_ids[is_match]


class Tables:
    """Shift table and hash buckets built from the first `window` bytes of each pattern."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        pattern_ids: np.ndarray,
        window: int,
    ):
        self.window = window
        self._block = min((window + 1) // 2, _MAX_BLOCK_BYTES)
        self._last = window - self._block
        bits = (4 * len(starts) * (self._last + 1)).bit_length()
        self._bits = min(max(bits, _LEAST_TABLE_BITS), _MOST_TABLE_BITS)
        self._shifts = np.full(1 << self._bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._slots(words, starts + offset)] = self._last - offset
        keys = self._keys(words, starts)
        order = np.argsort(keys)
        self._bucketed = keys[order]
        self._numbers = pattern_ids[order].astype(np.int32)

    def stops(self, words: np.ndarray, windows: range) -> np.ndarray:
        """Return the candidate offsets in `windows` that the shift table cannot rule out."""
        cursors = np.arange(windows.start, windows.stop, _BYTES_PER_CURSOR)
        candidates = []
        ends = np.minimum(cursors + _BYTES_PER_CURSOR, windows.stop)
        while len(cursors):
            shifts = self._shifts.take(self._slots(words, cursors + self._last))
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            if not (active := cursors < ends).all():
                cursors, ends = cursors[active], ends[active]
        return np.concatenate(candidates)

    def contenders(
        self, words, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate (offsets, pattern IDs) that share a bucket and prefix hash."""
        keys = self._keys(words, offsets)
        bucket_starts = np.searchsorted(self._bucketed, keys)
        counts = np.searchsorted(self._bucketed, keys, side="right") - bucket_starts
        for batch in size_ranges(counts, _COMPARISONS_PER_STEP):
            entries = np.repeat(bucket_starts[batch], counts[batch]) + places(
                counts[batch]
            )
            yield np.repeat(offsets[batch], counts[batch]), self._numbers[entries]

    def _slots(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return (_hash_blocks(words, offsets, self._block) >> 64 - self._bits).view(
            np.int64
        )

    def _keys(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Pack each window's bucket (the slot of its last block) and prefix hash into one key."""
        prefix_hash = _hash_blocks(words, offsets, self._block) >> 32
        return self._slots(words, offsets + self._last) << 32 | prefix_hash.view(
            np.int64
        )


def _hash_blocks(words: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    if size <= _LOAD_BYTES:
        return (words[offsets] & (1 << 8 * size) - 1) * _MULTIPLIER
    return (
        words[offsets] * _MULTIPLIER ^ words[offsets + size - _LOAD_BYTES]
    ) * _MULTIPLIER


def _pad_text(text: np.ndarray) -> np.ndarray:
    return np.concatenate([text, np.zeros(_LOAD_BYTES, np.uint8)])


def _sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a view whose nth element is the little-endian 64-bit word at byte offset n."""
    return np.ndarray(len(padded) - _LOAD_BYTES + 1, "<u8", padded, strides=(1,))
