"""Utilities for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_SMALL_BATCH_BYTES = 2 << 20
_SLICE_BYTES = 4 << 20
_RUN_BYTES = 8 << 20

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    `distinct` is the dictionary, `uses` holds the dictionary index of each word occurrence, and
    `per_text` holds the word count of each text.
    """

    distinct: pa.Array
    uses: np.ndarray
    per_text: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, one per distinct word, over the words of each text."""
        return segment_sums(values[self.uses], self.per_text)

    def spell(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `word_lists`, one per distinct word, in the word order of each text."""
        gathered = word_lists.take(self.uses)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(offsets(self.per_text)), gathered.values
        )

    def only(self, mask: np.ndarray) -> "Words":
        """Filter each text to the distinct words for which `mask` is true."""
        if mask.all():
            return self
        indices = (np.cumsum(mask) - 1)[self.uses[mask[self.uses]]]
        return Words(
            self.distinct.filter(mask), indices, self.total(mask).astype(np.int64)
        )

    def blocks(self, target_bytes: int) -> Iterator["Words"]:
        """Yield all texts once per dictionary block of about `target_bytes`, filtered to it."""
        text_offsets = offsets(self.per_text)
        for block in slices(self.distinct, target_bytes):
            positions = np.flatnonzero(
                (self.uses >= block.start) & (self.uses < block.stop)
            )
            word_counts = np.diff(np.searchsorted(positions, text_offsets))
            yield Words(
                self.distinct[block], self.uses[positions] - block.start, word_counts
            )


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. Text batches can reach 64 MiB, and several copies of each are
    held outside the executor heap. The setting is read at execution time, so it must remain set
    after the call. Every operator that runs Python applies it, for consistent behavior.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, _SMALL_BATCH_BYTES)


def release_unused_memory() -> None:
    """Release worker memory retained from earlier batches and jobs. Call inside a task.

    Spark reuses Python workers, and each allocator would otherwise retain its peak allocation, so
    this also switches Arrow to the system allocator that NumPy uses.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def reuse_freed_memory() -> None:
    """Let the allocator reuse freed memory. Call in tasks that allocate many arrays of a few MB.

    Until it has freed a larger block, glibc returns each array's memory to the OS and page-faults
    it back in on the next allocation.
    """
    np.empty(2 * _RUN_BYTES, np.uint8)


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so costly work runs per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    flat_words = word_lists.flatten()
    is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_nonempty]
    encoded = flat_words.filter(is_nonempty).dictionary_encode()
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), word_counts)


def slices(values: pa.Array, target_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `target_bytes` over a string or binary array to bound memory use."""
    return size_ranges(pc.binary_length(values).to_numpy(), target_bytes)


def rebatch(
    batches: Iterable[Batch], concat: Callable[[list[Batch]], Batch]
) -> Iterator[Batch]:
    """Regroup rows into batches of roughly equal byte size, regardless of input batch sizes.

    Per-distinct-word work is amortized better over batches larger than Spark should send at once.
    """
    buffer = []
    for batch in batches:
        rows_per_chunk = max(len(batch) * _SMALL_BATCH_BYTES // (batch.nbytes + 1), 1)
        for start in range(0, len(batch), rows_per_chunk):
            buffer.append(batch.slice(start, rows_per_chunk))
            if sum(chunk.nbytes for chunk in buffer) >= _RUN_BYTES:
                yield concat(buffer)
                buffer = []
    if buffer:
        yield concat(buffer)


def size_ranges(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield one or more contiguous slices, each with `sizes` summing to about `target_size`."""
    split_points = np.flatnonzero(np.diff(offsets(sizes)[:-1] // target_size)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(sizes)]):
        yield slice(start, end)


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length numeric lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def joined_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and each value's byte length."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum `values` over consecutive segments of the given lengths. Empty segments sum to 0."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return np.bincount(segment_ids, values, len(lengths)).astype(np.float64)
