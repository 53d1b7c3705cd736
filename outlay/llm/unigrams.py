"""Word unigram scoring with add-one (Laplace) smoothing, as a baseline for language model scores.

Counts cover the full corpus vocabulary. The most frequent words would be hot keys in a join, so
they are broadcast up to a fixed size. The remaining words get their counts from a shuffle join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.llm.batches import limit_batch_bytes, offsets, rebatch, split_words
from outlay.llm.columns import document_key, text_or_empty, with_fields
from outlay.sources.scratch import materialize_as_table

# End-of-text token. It is counted like a word but cannot collide with a real one.
_END = " "
_BYTES_PER_ENTRY = 32


def unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Return `key`, `n_tokens`, `n_known`, `train_tokens` and `base_score` per `document_key`.

    Tokens are the ASCII-lowercased words of `text` plus an end-of-text token, which is the only
    token of a null text. The score is the sum of log10((c + 1) / (N + V + 1)), where c is the
    token's count, N the total token count and V the vocabulary size, all taken from the training
    rows. `n_known` is the number of tokens with c > 0.
    """
    limit_batch_bytes(docs.sparkSession)
    counts_df = _token_counts(docs, is_training)
    train_count = F.col("trained")
    is_end_token = F.col("word") == _END
    totals_df = counts_df.agg(
        F.sum(train_count),
        F.count_if(train_count > 0),
        F.sum(F.when(is_end_token, train_count)),
    )
    num_tokens, vocab_size, num_end_tokens = totals_df.fillna(0).first()

    lookup_udf = _frequent_word_lookup(counts_df, max_broadcast_bytes)
    head_scores_df = with_fields(
        docs.select(document_key().alias("key"), "text"), lookup_udf(text_or_empty())
    )
    # The generated row IDs are only stable once materialized.
    head_scores_df = head_scores_df.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    head_scores_df = materialize_as_table(head_scores_df)
    tail_scores_df = (
        head_scores_df.select("row", F.explode("tail").alias("word"))
        .join(counts_df.filter("trained > 0"), "word")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(train_count + 1)))
        .toDF("row", "tail_known", "tail_sum")
    )
    scores_df = (
        head_scores_df.drop("tail")
        .join(tail_scores_df, "row", "left")
        .fillna(0, ["tail_known", "tail_sum"])
    )
    log_numerator = (
        F.col("head_sum") + F.col("tail_sum") + float(np.log10(num_end_tokens + 1))
    )
    log_denominator = (F.col("words") + 1) * float(
        np.log10(num_tokens + vocab_size + 1)
    )
    return scores_df.groupBy("key").agg(
        F.max(F.col("words") + 1).alias("n_tokens"),
        F.max(
            F.col("head_known") + F.col("tail_known") + int(num_end_tokens > 0)
        ).alias("n_known"),
        F.lit(num_tokens).cast("long").alias("train_tokens"),
        F.max(log_numerator - log_denominator).alias("base_score"),
    )


def _token_counts(docs: DataFrame, is_training: Column) -> DataFrame:
    """Count occurrences of each `word` in all rows (`uses`) and in training rows (`trained`)."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, pa.concat_batches):
            words = split_words(pc.ascii_lower(batch["text"]))
            train_mask = batch["training"].to_numpy(zero_copy_only=False)
            train_word_ids = words.uses[np.repeat(train_mask, words.per_text)]
            vocab_size = len(words.distinct)
            columns = {
                "word": pa.concat_arrays(
                    [words.distinct.cast(pa.string()), pa.array([_END])]
                ),
                "uses": np.append(
                    np.bincount(words.uses, minlength=vocab_size), len(train_mask)
                ),
                "trained": np.append(
                    np.bincount(train_word_ids, minlength=vocab_size), train_mask.sum()
                ),
            }
            yield pa.record_batch(columns)

    input_df = docs.select(text_or_empty(), is_training.eqNullSafe(True)).toDF(
        "text", "training"
    )
    partial_counts_df = input_df.mapInArrow(
        count_tokens, "word string, uses bigint, trained bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("uses", "trained"))
    return materialize_as_table(partial_counts_df.groupBy("word").agg(*sums))


def _most_frequent_words(counts_df: DataFrame, max_broadcast_bytes: int) -> pa.Table:
    """Return the most frequent words that fit within `max_broadcast_bytes`.

    The frequency histogram is safe to collect: N tokens have fewer than sqrt(2N) distinct counts.
    """
    total_bytes = F.sum(F.octet_length("word") + _BYTES_PER_ENTRY)
    frequency_cutoff = 0
    for frequency, bucket_bytes in sorted(
        counts_df.groupBy("uses").agg(total_bytes).collect(), reverse=True
    ):
        max_broadcast_bytes -= bucket_bytes
        if max_broadcast_bytes < 0:
            frequency_cutoff = frequency
            break
    return (
        counts_df.filter(F.col("uses") > frequency_cutoff)
        .select("word", "trained")
        .toArrow()
    )


def _frequent_word_lookup(counts_df: DataFrame, max_broadcast_bytes: int):
    """Build a UDF that scores words in the broadcast vocabulary and returns the rest as `tail`."""
    broadcast_vocab = counts_df.sparkSession.sparkContext.broadcast(
        _most_frequent_words(counts_df, max_broadcast_bytes).combine_chunks()
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        matches = pc.index_in(broadcast_vocab.value["word"], words.distinct)
        train_counts = np.zeros(len(words.distinct))
        in_tail = np.ones(len(words.distinct), bool)
        indices = matches.drop_null().to_numpy()
        train_counts[indices], in_tail[indices] = (
            broadcast_vocab.value["trained"].filter(matches.is_valid()).to_numpy(),
            False,
        )
        tail_words = words.distinct.cast(pa.string()).take(
            words.uses[in_tail[words.uses]]
        )
        columns = {
            "words": words.per_text,
            "head_known": words.total(train_counts > 0).astype(np.int64),
            "head_sum": words.total(np.log10(train_counts + 1)),
            "tail": pa.ListArray.from_arrays(offsets(words.total(in_tail)), tail_words),
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf("words bigint, head_known bigint, head_sum double, tail array<string>")
    def score_frequent_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(score_batch, rebatch(batches, pa.concat_arrays))

    return score_frequent_words
