"""Index the word n-grams of benchmark texts and match them against batches of documents."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from outlay.llm.batches import joined_bytes, offsets, places, split_words
from outlay.llm.wu_manber import Patterns

SPAN_FIELDS = ("first_word", "end_word", "start", "end")

_SPACE = ord(" ")
# Byte translation table for matching: lowercase A-Z and map non-alphanumeric ASCII to a space.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


class WindowIndex:
    """Inverted index from each distinct n-gram of `width` words to the items that contain it.

    Shorter texts are indexed whole. `texts` must consist of words separated by single spaces, and
    `items` identifies the benchmark item each text belongs to.
    """

    def __init__(self, items: pa.Array, texts: pa.Array, width: int):
        normalized = _NormalizedTexts(texts)
        encoded_items = items.dictionary_encode()
        n_words = np.diff(normalized.first_word)
        n_windows = np.maximum(n_words - width + 1, 1)
        text_ids = np.repeat(np.arange(len(texts)), n_windows)
        first_words = normalized.first_word[text_ids] + places(n_windows)
        sizes = np.minimum(n_words, width)[text_ids]

        window_ids = _ngram_ids(
            split_words(pc.ascii_lower(texts)).uses, first_words, sizes, width
        )
        postings = _distinct_pairs(
            window_ids, encoded_items.indices.to_numpy()[text_ids]
        )
        unique_indices = np.unique(window_ids, return_index=True)[1]
        first_words = first_words[unique_indices]
        self._sizes = sizes[unique_indices].astype(np.int32)
        self._names = encoded_items.dictionary
        self._items = _build_list_array(
            postings[0], len(unique_indices), pa.array(postings[1], pa.int32())
        )
        starts = normalized.space_before[first_words]
        ends = normalized.space_after(first_words + self._sizes - 1) + 1
        self.patterns = Patterns(normalized.text, starts, ends - starts)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `n_words`, the `spans` covered by matches, and the matched `items`."""
        normalized = _NormalizedTexts(texts)
        coverage_deltas = np.zeros(len(normalized.space_before) + 1, np.int32)
        matches = np.zeros((2, 0), np.int64)
        for match_offsets, window_ids in self.patterns.find(normalized.text):
            first_words = np.searchsorted(normalized.space_before, match_offsets)
            np.add.at(coverage_deltas, first_words, 1)
            np.subtract.at(coverage_deltas, first_words + self._sizes[window_ids], 1)
            matches = _distinct_pairs(
                *np.hstack([matches, [normalized.text_of(first_words), window_ids]])
            )

        items = self._items.take(matches[1])
        text_ids = np.repeat(matches[0], items.value_lengths().to_numpy())
        text_ids, item_indices = _distinct_pairs(text_ids, items.flatten().to_numpy())
        columns = {
            "n_words": np.diff(normalized.first_word),
            "spans": normalized.spans(
                np.flatnonzero(np.cumsum(coverage_deltas, dtype=np.int32) > 0)
            ),
            "items": _build_list_array(
                text_ids, len(texts), self._names.take(item_indices)
            ),
        }
        return pa.record_batch(columns).to_struct_array()


class _NormalizedTexts:
    """Normalized texts in one byte buffer, with a space around each word and two between texts."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        self._raw, sizes = joined_bytes(padded)
        self._bounds = offsets(sizes)
        normalized = np.frombuffer(
            self._raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = normalized != _SPACE
        word_bounds = np.flatnonzero(keep_mask[1:] != keep_mask[:-1]) + 1
        self._starts = word_bounds[::2]
        self._ends = word_bounds[1::2]
        keep_mask[self._ends] = keep_mask[self._bounds[:-1]] = True

        self.text = normalized[keep_mask]
        self.first_word = np.searchsorted(word_bounds, self._bounds, side="right") // 2
        text_ids = np.repeat(np.arange(len(texts)), np.diff(self.first_word))
        self.space_before = offsets(self._ends - self._starts + 1)[:-1] + text_ids

    def space_after(self, word_indices: np.ndarray) -> np.ndarray:
        return (
            self.space_before[word_indices]
            + self._ends[word_indices]
            - self._starts[word_indices]
            + 1
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_word, word_indices, side="right") - 1

    def spans(self, word_indices: np.ndarray) -> pa.ListArray:
        """Merge consecutive word indices into per-text spans with word and code point offsets."""
        # Adding the text index creates a gap between texts, so no span crosses a text boundary.
        span_ids = (
            word_indices + self.text_of(word_indices) - np.arange(len(word_indices))
        )
        _, span_starts, lengths = np.unique(
            span_ids, return_index=True, return_counts=True
        )
        first_words = word_indices[span_starts]
        text_ids = self.text_of(word_indices[span_starts])
        continuation_bytes = np.flatnonzero(self._raw & 0xC0 == 0x80)
        byte_offsets = (
            self._bounds[text_ids] + 1,
            self._starts[first_words],
            self._ends[first_words + lengths - 1],
        )
        text_start, start, end = (
            pos - np.searchsorted(continuation_bytes, pos) for pos in byte_offsets
        )
        first_words = first_words - self.first_word[text_ids]
        fields = (
            first_words,
            first_words + lengths,
            start - text_start,
            end - text_start,
        )
        spans = pa.StructArray.from_arrays(
            [field.astype(np.int32) for field in fields], SPAN_FIELDS
        )
        return _build_list_array(text_ids, len(self._bounds) - 1, spans)


def _ngram_ids(
    word_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int
) -> np.ndarray:
    """Assign an id to each n-gram of up to `width` word ids. Equal n-grams share an id."""
    ngrams = np.empty((len(starts), width), np.int32)
    for pos in range(width):
        ngrams[:, pos] = np.where(
            pos < sizes, word_ids.take(starts + pos, mode="clip"), -1
        )
    packed = pa.Array.from_buffers(
        pa.binary(4 * width), len(ngrams), [None, pa.py_buffer(ngrams)]
    )
    return packed.dictionary_encode().indices.to_numpy()


def _distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Deduplicate and sort (left, right) integer pairs, returning them as a two-row array."""
    return np.stack(np.divmod(np.unique(left.astype(np.int64) << 32 | right), 1 << 32))


def _build_list_array(
    parent_indices: np.ndarray, n_lists: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into `n_lists` lists by `parent_indices`, which must be sorted ascending."""
    return pa.ListArray.from_arrays(
        offsets(np.bincount(parent_indices, minlength=n_lists)), values
    )
