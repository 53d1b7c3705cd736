"""Quality filtering with heuristics and a hashed n-gram likelihood ratio, without UDFs.

Word unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the
buckets is fitted on trusted documents and another on the whole corpus (Xie et al., 2023). A
document's score is the mean log ratio of its n-grams, and it passes if that score is not far below
those of trusted documents.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.llm.columns import WORD, array_constant, text_or_empty, words
from outlay.operators.joins import Lookup
from outlay.sources.scratch import materialize_as_table

_MIN_WORDS = 50
_MAX_REPEATED_PERCENT = 50
_SYMBOL = "[#*$%&|<>]"
# Histogram bins per unit of score, used to compute the threshold.
_SCORE_STEPS = 1000
# One in this many trusted texts is held out to calibrate the threshold, because scores on the
# training texts are biased upwards.
_CALIBRATION_FOLDS = 4


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    num_buckets: int = 1 << 15,
    trusted_quantile: float = 0.01,
    margin: float = 0.05,
) -> DataFrame:
    """Return `doc_id`, `base_failed`, `score`, `kept` and these metrics for each row of `docs`:

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: the number of characters from `#*$%&|<>`;
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by a repeated trigram.

    `base_failed` means fewer than 50 words, or more than half of them repeated. Other documents
    are kept unless they score more than `margin` below the `trusted_quantile` of the scores of
    documents in `trusted_ids`; identical texts get identical results. With no trusted documents,
    every score is 0 and only the heuristics apply. Null text is treated as empty and scores 0, and
    long texts are never truncated. Duplicate rows are preserved, empty input returns no rows, and
    other columns are ignored.

    Trusted documents are not sampled: each is either used for training or held out to calibrate
    the threshold. The raw distribution is fitted on the whole corpus. Texts are shuffled only if
    the trusted ids are too large to broadcast, and then only once.
    """
    trusted_lookup = Lookup(
        trusted_ids.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    rows = docs.select("doc_id", text_or_empty().alias("text")).withColumn(
        "left_out", is_held_out
    )
    is_calibration = F.when(F.col("trusted"), F.col("left_out")).alias("calibrates")
    ngrams = F.concat("hashes", _ngram_hashes(2))

    def to_bucket(ngram: Column) -> Column:
        return F.pmod(ngram, F.lit(num_buckets)).cast("int")

    labelled_df = _with_words(trusted_lookup.join(rows, ["doc_id"]))
    ngrams_df = labelled_df.select(is_calibration, F.explode(ngrams).alias("gram"))
    counts = ngrams_df.groupBy(to_bucket(F.col("gram"))).agg(
        F.count_if(~F.col("calibrates")), F.count("*")
    )
    log_ratios = array_constant(_log_ratios(counts.collect(), num_buckets), "double")
    log_ratio_sum = F.aggregate(
        ngrams, F.lit(0.0), lambda acc, ngram: acc + log_ratios[to_bucket(ngram)]
    )
    score = (log_ratio_sum / F.greatest(2 * F.size("hashes") - 1, F.lit(1))).alias(
        "score"
    )

    features_df = _with_words(rows).withColumn(
        "triples", prevent_pushdown(_sorted_trigrams())
    )
    scored_df = materialize_as_table(
        features_df.select("doc_id", *_quality_metrics(), score, "left_out")
    )
    too_repetitive = 100 * F.col("n_repeat_words") > _MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    scored_df = scored_df.withColumn(
        "base_failed", (F.col("n_words") < _MIN_WORDS) | too_repetitive
    )
    calibration_df = trusted_lookup.join(
        scored_df.filter("left_out AND NOT base_failed"), ["doc_id"], "semi"
    )
    threshold = _quantile(calibration_df, trusted_quantile) - margin
    passes_filter = (~F.col("base_failed") & (F.col("score") >= threshold)).alias(
        "kept"
    )
    return scored_df.select(
        *scored_df.drop("score", "left_out").columns, passes_filter, "score"
    )


def _with_words(rows: DataFrame) -> DataFrame:
    """Add the `words` of each text and their `hashes`."""
    rows = rows.withColumn("words", prevent_pushdown(words(F.col("text"))))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return rows.withColumn("hashes", prevent_pushdown(hashes))


def _ngram_hashes(width: int) -> Column:
    """Return a 64-bit hash for each n-gram of `width` words."""
    first_hashes = F.slice(
        "hashes", 1, F.greatest(F.size("hashes") - width + 1, F.lit(0))
    )

    def hash_ngram(first_hash: Column, pos: Column) -> Column:
        return F.xxhash64(
            first_hash, *(F.col("hashes")[pos + offset] for offset in range(1, width))
        )

    return F.transform(first_hashes, hash_ngram)


def _sorted_trigrams() -> Column:
    """Return trigram hashes with their positions, sorted so that duplicates are adjacent."""
    trigrams = F.transform(
        _ngram_hashes(3), lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
    )
    return F.sort_array(trigrams)


def _quality_metrics() -> list[Column]:
    def is_repeated(trigram: Column, idx: Column) -> Column:
        prev_key, next_key = (
            F.get("triples", idx + offset)["key"] for offset in (-1, 1)
        )
        return (trigram["key"] == prev_key) | (trigram["key"] == next_key)

    repeat_starts = F.filter("triples", is_repeated)["at"]
    repeat_positions = F.flatten(
        F.transform(repeat_starts, lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(repeat_positions)),
    }
    return [metric.cast("long").alias(name) for name, metric in metrics.items()]


def _log_ratios(counts: list[tuple[int, int, int]], num_buckets: int) -> list[float]:
    """Compute each bucket's trusted-to-raw log probability ratio from (bucket, trusted, raw).

    The trusted counts are smoothed towards the raw distribution, so that a ratio is near 1 where
    there is little evidence.
    """
    trusted_total, raw_total = (sum(row[column] for row in counts) for column in (1, 2))
    log_ratios = [0.0] * num_buckets
    for bucket, trusted_count, raw_count in counts:
        raw_prob = raw_count / raw_total
        trusted_prob = (trusted_count + num_buckets * raw_prob) / (
            trusted_total + num_buckets
        )
        log_ratios[bucket] = round(math.log(trusted_prob / raw_prob), 6)
    return log_ratios


def _quantile(scored_df: DataFrame, share: float) -> float:
    """Return the `share` quantile of `score`, rounded down to its histogram bin.

    Scores are bounded by the log ratios, so the histogram stays small regardless of row count.
    """
    histogram = sorted(
        scored_df.groupBy(F.floor(F.col("score") * _SCORE_STEPS)).count().collect()
    )
    remaining = share * sum(count for _, count in histogram)
    for score_bin, count in histogram:
        remaining -= count
        if remaining <= 0:
            return score_bin / _SCORE_STEPS
    return -math.inf
