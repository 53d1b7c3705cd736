"""Text scoring with a causal self-attention language model trained on the corpus.

The output is class-factored to avoid a softmax over the full vocabulary: a subword's probability is
that of its class, predicted from the preceding subwords, times its relative frequency in the class.
Training covers every subword of the training texts and uses parameter averaging. In each round, all
tasks start from the same weights and train on their own partition, and Spark averages the results.
"""

import base64
import math
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm.attention import Network, NetworkShape, initial_weights
from outlay.llm.batches import (
    joined_bytes,
    limit_batch_bytes,
    offsets,
    places,
    rebatch,
    reuse_freed_memory,
    segment_sums,
    slices,
    split_words,
)
from outlay.llm.columns import text_or_empty, with_fields
from outlay.llm.inputs import repartition_if_small

_ID_DTYPE = np.dtype("<u2")
_WORD = r" [^ ]+"
_CONTEXT_BUCKETS = 61
_CLUSTERING_STEPS = 12
_SMOOTHING_COUNT = 0.01
_WINDOWS_PER_BATCH = 128
_SCORING_BATCH_SIZE = 512
_LEARNING_RATE = 0.03


class Subwords(NamedTuple):
    """A public byte-level BPE vocabulary. The id after the highest rank is the EOS token."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: Path | str) -> "Subwords":
        """Load the vocabulary from a tiktoken rank file with fewer than 65,536 entries."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        subwords = cls({base64.b64decode(token): int(rank) for token, rank in lines})
        if subwords.end > np.iinfo(_ID_DTYPE).max:
            raise ValueError(f"{path} has too many subwords for 16-bit ids.")
        return subwords

    @property
    def end(self) -> int:
        return max(self.ranks.values()) + 1


class TextModel(NamedTuple):
    """The network, plus each subword's embedding index, class and within-class log probability."""

    shape: NetworkShape
    weights: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray


def with_subwords(docs: DataFrame, subwords: Subwords) -> DataFrame:
    """Add or replace `subwords`: the token ids of `text` followed by EOS, at two bytes per id.

    ASCII letters are lowercased, whitespace only separates words, and long words are not truncated.
    Null or empty text is encoded as EOS alone. Duplicate rows are preserved.
    """
    limit_batch_bytes(docs.sparkSession)
    ranks_bc = docs.sparkSession.sparkContext.broadcast(subwords.ranks)
    eos_id = subwords.end

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in rebatch(batches, pa.concat_arrays):
            encoder = encoder or _SubwordEncoder(ranks_bc.value, eos_id)
            yield encoder.spell(texts)

    return with_fields(docs, F.struct(encode(text_or_empty()).alias("subwords")))


def fit_text_model(
    train_df: DataFrame,
    subwords: Subwords,
    shape: NetworkShape = NetworkShape(inputs=4096, width=16, classes=64, window=32),
    n_rounds: int = 4,
) -> TextModel:
    """Train on the `subwords` of all rows for one epoch of gradient descent, split into `n_rounds`.

    `train_df` is scanned `n_rounds + 1` times, so pass a materialized table. With no rows, all
    subwords are about equally likely. Rows are not deduplicated, and ties in subword frequency are
    broken by the smaller id.
    """
    limit_batch_bytes(train_df.sparkSession)
    train_df = train_df.select("subwords")
    context_counts = _context_counts(train_df, subwords.end)
    counts = context_counts.sum(axis=1) + _SMOOTHING_COUNT
    class_of = _cluster_subwords(context_counts, shape.classes)
    class_counts = np.bincount(class_of, counts, shape.classes)
    # The most frequent subwords get their own embedding; the rest share one per class.
    input_of = class_of.copy()
    ids_by_frequency = np.argsort(-counts, kind="stable")
    frequent_ids = ids_by_frequency[: shape.inputs - shape.classes]
    input_of[frequent_ids] = shape.classes + np.arange(len(frequent_ids))

    weights = initial_weights(shape, class_counts / counts.sum())
    model = TextModel(
        shape, weights, input_of, class_of, np.log(counts / class_counts[class_of])
    )
    for i in range(n_rounds):
        round_df = train_df.filter(F.pmod(F.xxhash64("subwords"), F.lit(n_rounds)) == i)
        model = model._replace(
            weights=_train(round_df, model, _LEARNING_RATE / (1 + i / 2))
        )
    return model


def score_texts(df: DataFrame, model: TextModel, overlap: int = 8) -> DataFrame:
    """Add or replace `score`: the log10 probability of each row's `subwords`, including EOS.

    Each sliding window reuses the last `overlap` positions of the previous one as context only, so
    every subword is scored exactly once, regardless of text length. Rows are scored independently,
    so identical texts get identical scores. An empty table returns no rows.
    """
    limit_batch_bytes(df.sparkSession)
    if not 0 <= overlap < model.shape.window:
        raise ValueError("The overlap must be shorter than the model's window.")

    def score_slice(network: Network, texts: pa.Array) -> np.ndarray:
        windows = _Windows(texts, model, overlap)
        sums = np.zeros(windows.count)
        is_first = places(windows.per_text) == 0
        for group, context in (
            (np.flatnonzero(is_first), 0),
            (np.flatnonzero(~is_first), overlap),
        ):
            for start in range(0, len(group), _SCORING_BATCH_SIZE):
                batch = group[start : start + _SCORING_BATCH_SIZE]
                inputs, targets, mask = windows.take(batch)
                targets = targets[:, context:]
                mask = mask[:, context:]
                class_log_probs = network.log_probs(
                    inputs, model.class_of.take(targets)
                )
                sums[batch] = (
                    (class_log_probs + model.log_share.take(targets)) * mask
                ).sum(axis=1)
        return segment_sums(sums, windows.per_text) / math.log(10)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        reuse_freed_memory()
        network = Network(model.shape, model.weights)
        return pa.array(
            np.concatenate([score_slice(network, texts[s]) for s in slices(texts)])
        )

    return with_fields(
        repartition_if_small(df), F.struct(score("subwords").alias("score"))
    )


class _SubwordEncoder:
    """Encodes texts as subword ids, running BPE only once per distinct word."""

    def __init__(self, ranks: dict[bytes, int], end: int):
        self._encoding = tiktoken.Encoding(
            "subwords", pat_str=_WORD, mergeable_ranks=ranks, special_tokens={}
        )
        self._end = end
        self._starts_word = np.zeros(end, bool)
        self._starts_word[
            [rank for token, rank in ranks.items() if token[:1] == b" "]
        ] = True

    def spell(self, texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        joined_words = " ".join(["", *words.distinct.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(
            joined_words, disallowed_special=()
        ).astype(_ID_DTYPE)
        bounds = np.append(np.flatnonzero(self._starts_word[ids]), len(ids))
        encoded = words.spell(pa.ListArray.from_arrays(bounds, ids))
        bounds = encoded.offsets.to_numpy()
        ids_with_eos = np.insert(encoded.values.to_numpy(), bounds[1:], self._end)
        bounds = (offsets(np.diff(bounds) + 1) * _ID_DTYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(ids_with_eos)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


class _Windows:
    """Sliding windows over a batch of texts. Positions past the end of a text are masked out."""

    def __init__(self, texts: pa.Array, model: TextModel, overlap: int):
        ids, lengths = _ids(texts)
        window = model.shape.window
        stride = model.shape.window - overlap
        # EOS precedes each text's first subword and also serves as the padding token.
        padded = np.pad(ids, (1, window), constant_values=len(model.input_of) - 1)
        self._runs = sliding_window_view(padded, window + 1)
        self._input_of = model.input_of
        self._is_below = np.tri(window + 1, window, -1, dtype=bool)
        self.per_text = np.maximum(-((overlap - lengths) // stride), 1)
        self.count = int(self.per_text.sum())
        window_index = places(self.per_text)
        bounds = offsets(lengths)
        self._start = np.repeat(bounds[:-1], self.per_text) + window_index * stride
        self._context = overlap * (window_index > 0)
        self._length = np.minimum(
            np.repeat(bounds[1:], self.per_text) - self._start, window
        )

    def take(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs, target subword ids and loss mask for the windows at `indices`."""
        sequences = self._runs[self._start[indices]].astype(np.intp)
        in_text = self._is_below.take(self._length[indices], axis=0)
        mask = in_text & ~self._is_below.take(self._context[indices], axis=0)
        return self._input_of.take(sequences[:, :-1]), sequences[:, 1:], mask


def _ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, sizes = joined_bytes(texts)
    return data.view(_ID_DTYPE), sizes // _ID_DTYPE.itemsize


def _iter_subword_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    for batch in batches:
        yield from (batch["subwords"][part] for part in slices(batch["subwords"]))


def _context_counts(train_df: DataFrame, end: int) -> np.ndarray:
    """Count each subword's occurrences by the hash bucket of the preceding subword."""
    size = (end + 1) * _CONTEXT_BUCKETS

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for texts in _iter_subword_slices(batches):
            ids = _ids(texts)[0].astype(np.int32)
            flat_indices = ids * _CONTEXT_BUCKETS + np.roll(ids, 1) % _CONTEXT_BUCKETS
            np.add.at(counts, flat_indices, 1.0)
        yield _to_sparse_batch(counts)

    return _summed(train_df, count_bigrams, size).reshape(-1, _CONTEXT_BUCKETS)


def _cluster_subwords(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster subwords that follow similar contexts, using likelihood-based k-means.

    Each class is seeded with one of the most frequent subwords. Seeds are never reassigned, so no
    class becomes empty.
    """
    seed_ids = np.argsort(-context_counts.sum(axis=1), kind="stable")[:n_classes]
    seen_ids = np.union1d(np.flatnonzero(context_counts.any(axis=1)), seed_ids)
    class_of = np.full(len(context_counts), n_classes - 1)
    totals = context_counts[seed_ids]
    for _ in range(_CLUSTERING_STEPS):
        log_centroids = np.log((totals + 1) / (totals + 1).sum(axis=1, keepdims=True))
        class_of[seen_ids] = (context_counts[seen_ids] @ log_centroids.T).argmax(axis=1)
        class_of[seed_ids] = np.arange(n_classes)
        totals = np.zeros_like(totals)
        np.add.at(totals, class_of[seen_ids], context_counts[seen_ids])
    return class_of


def _train(df: DataFrame, model: TextModel, learning_rate: float) -> np.ndarray:
    """Train on each partition and average the resulting weights, weighted by window count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        network = Network(model.shape, model.weights)
        n_windows = 0
        for texts in _iter_subword_slices(batches):
            windows = _Windows(texts, model, overlap=0)
            pending = np.random.default_rng(0).permutation(windows.count)
            n_windows += windows.count
            while len(pending):
                # Ramp up the batch size so that a small partition still takes many steps.
                size = min(8 + network.steps // 2, _WINDOWS_PER_BATCH)
                (inputs, targets, mask), pending = (
                    windows.take(pending[:size]),
                    pending[size:],
                )
                decayed_rate = learning_rate / math.sqrt(1 + network.steps / 100)
                network.learn(inputs, model.class_of.take(targets), mask, decayed_rate)
        yield _to_sparse_batch(
            np.append(network.weights - model.weights, 1).astype(np.float64) * n_windows
        )

    sums = _summed(df, train_partition, len(model.weights) + 1)
    return (model.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)


def _to_sparse_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"cell": indices, "value": vector[indices]})


def _summed(df: DataFrame, partition_fn, size: int) -> np.ndarray:
    """Shuffle and sum the fixed-size vectors that `partition_fn` emits via `_to_sparse_batch`."""
    partials_df = df.mapInArrow(partition_fn, "cell bigint, value double")
    sums = partials_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    vector = np.zeros(size)
    vector[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return vector
