"""Classifiers that impute a missing category or budget code from a payment's text and amount.

The model is multinomial naive Bayes. Its vocabulary grows with the ledger, so it is stored as a
table of counts and applied with joins. It is never collected into one process or broadcast.
"""

import json
import logging
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.functions.columns import prevent_pushdown
from outlay.functions.names import category_key
from outlay.functions.text import blank_to_null
from outlay.operators.joins import BlockedRows
from outlay.operators.views import payments
from outlay.session import SLICE_ROWS, run_concurrently, get_setting
from outlay.sources.files import Files
from outlay.sources.scratch import materialize_as_table

log = logging.getLogger(__name__)

# Each text has one score per label, so this limits the row width.
_MAX_LABELS = 1 << 12
# A task holds all text scores for its block, so blocks shrink as the label count grows.
_SCORES_PER_BLOCK = 1 << 22
_SLOTS_PER_TERM = 2
_MIN_SLOTS = 1 << 10
_MAX_SLOTS = 2**31 - 1
_SMOOTHING = 0.1


@dataclass(frozen=True)
class ClassificationTask:
    """The label expression, input text columns and first holdout quarter for a classifier."""

    label: Callable[[], Column]
    text_columns: tuple[str, ...]
    test_from: str


CATEGORY = ClassificationTask(
    lambda: category_key("category"), ("description", "vendor_name"), "2024Q1"
)
OBJECT_CODE_TASK = ClassificationTask(
    lambda: F.col("budget_object_code"),
    ("category", "description", "vendor_name"),
    "2025Q1",
)


@dataclass(frozen=True)
class NaiveBayesModel:
    """A naive Bayes model stored as term `counts` (slot, label, count) over `slots` hash buckets.

    `texts` and `terms` hold the total number of texts and terms seen for each of the `labels`.
    """

    counts: DataFrame
    slots: int
    labels: list[str]
    texts: list[int]
    terms: list[int]

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.counts.write.parquet(f"{path}/counts")
        totals = {name: value for name, value in vars(self).items() if name != "counts"}
        Files(self.counts.sparkSession).write_state(f"{path}/totals.json", totals)


def train_and_predict(
    ledger: DataFrame, task: ClassificationTask, run_dir: str
) -> DataFrame:
    """Train a classifier and return id, split, label, predicted and confidence for each payment.

    Write the model to `<run_dir>/model` and its holdout accuracy to `<run_dir>/metrics.json`.
    Saved models are never overwritten, so each training run needs its own directory.
    """
    df = with_label_and_split(ledger, task).select(
        "id", "split", "label", *task.text_columns, "amount"
    )
    model = train(df.filter(F.col("split") == "train"), task)
    predictions = predict(df, task, model).select(
        "id", "split", "label", "predicted", "confidence"
    )
    predictions = materialize_as_table(predictions)
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    metrics_df = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )
    save_actions = [lambda: model.save(f"{run_dir}/model")] if model else []
    metrics, *_ = run_concurrently(ledger.sparkSession, metrics_df.first, *save_actions)
    log.info("Accuracy on %d held-out rows: %s", *metrics)
    Files(ledger.sparkSession).write_state(f"{run_dir}/metrics.json", metrics.asDict())
    return predictions


def load_model(run_dir: str) -> NaiveBayesModel:
    """Load a model saved by `train_and_predict`."""
    spark = SparkSession.active()
    counts = spark.read.parquet(f"{run_dir}/model/counts")
    return NaiveBayesModel(
        counts, **Files(spark).read_state(f"{run_dir}/model/totals.json")
    )


def with_label_and_split(ledger: DataFrame, task: ClassificationTask) -> DataFrame:
    """Return payments with their `label` and `split` (train, test or unlabeled)."""
    split = (
        F.when(F.col("label").isNull(), "unlabeled")
        .when(F.col("quarter") >= task.test_from, "test")
        .otherwise("train")
    )
    df = payments(ledger).withColumn("label", blank_to_null(task.label()))
    return df.withColumn("split", split)


def train(df: DataFrame, task: ClassificationTask) -> NaiveBayesModel | None:
    """Fit a model that predicts `label`, or return None if the input is empty.

    Naive Bayes only sums term counts, so each distinct text is tokenized once per label and
    weighted by its frequency. Terms are hashed, with no minimum frequency cutoff.
    """
    text_counts = materialize_as_table(
        df.select("label", _explode_feature_texts(task))
        .groupBy("label", "mark", "text")
        .count()
        .select(
            "label", "count", _tokenize(F.col("text"), F.col("mark")).alias("terms")
        )
    )
    totals = text_counts.groupBy("label").agg(
        F.sum("count"), F.sum(F.col("count") * F.size("terms"))
    )
    totals = sorted(totals.take(_MAX_LABELS + 1))
    if not totals:
        return None
    if len(totals) > _MAX_LABELS:
        raise ValueError(f"There are more than {_MAX_LABELS} labels to learn.")
    (vocab_size,) = (
        text_counts.select(F.explode("terms"))
        .agg(F.approx_count_distinct("col"))
        .first()
    )
    num_slots = min(_MIN_SLOTS + _SLOTS_PER_TERM * vocab_size, _MAX_SLOTS)
    term_count = F.sum(F.col("count") * F.col("times")).alias("count")
    counts = materialize_as_table(
        _hash_terms(text_counts, num_slots).groupBy("slot", "label").agg(term_count)
    )
    return NaiveBayesModel(counts, num_slots, *map(list, zip(*totals)))


def predict(
    df: DataFrame, task: ClassificationTask, model: NaiveBayesModel | None
) -> DataFrame:
    """Add `predicted` and `confidence` to payments. Both are null if `model` is None.

    Payments are partitioned into blocks. Each Spark task scores its block's distinct texts once and
    sums the scores per payment, so scores are never shuffled.
    """
    if model is None:
        return df.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    text_columns = {
        f"_text_{index}": text for index, text in enumerate(_feature_columns(task))
    }
    rows_per_block = min(
        get_setting(df.sparkSession, SLICE_ROWS), _SCORES_PER_BLOCK // len(model.labels)
    )
    blocks = BlockedRows(
        df.withColumns(text_columns), list(text_columns), rows_per_block
    )
    distinct_texts = materialize_as_table(
        blocks.rows.select("_block", _explode_feature_texts(task)).distinct()
    )
    slots = (
        _uses(blocks.gather(distinct_texts), model).select("_block", "slot").distinct()
    )
    weights = blocks.gather(
        slots.join(_compute_term_weights(model).hint("merge"), "slot")
    )
    scored_df = blocks.gather(blocks.rows)
    for index, key in enumerate(text_columns):
        term_counts = _uses(
            blocks.gather(distinct_texts.filter(F.col("mark") == index)), model
        )
        text_scores = _score_texts(term_counts, weights, model).toDF(
            "_block", key, f"{key}_scores"
        )
        scored_df = scored_df.join(
            text_scores.hint("shuffle_hash"), ["_block", key], "left"
        )

    smoothed_total = sum(model.texts) + _SMOOTHING * len(model.labels)
    log_priors = _array_literal(
        math.log((count + _SMOOTHING) / smoothed_total) for count in model.texts
    )
    scores = reduce(
        _add_arrays, (F.col(f"{key}_scores") for key in text_columns), log_priors
    )
    max_score = F.col("_best")
    best_position = F.array_position("_scores", max_score).cast("int")
    normalizer = F.aggregate(
        "_scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return (
        scored_df.withColumn("_scores", prevent_pushdown(scores))
        .withColumn("_best", prevent_pushdown(F.array_max("_scores")))
        .select(
            *df.columns,
            F.element_at(_array_literal(model.labels, "string"), best_position).alias(
                "predicted"
            ),
            (1 / normalizer).alias("confidence"),
        )
    )


def _hash_terms(df: DataFrame, num_slots: int) -> DataFrame:
    """Hash `terms` and explode them into one row per `slot`, with the term frequency in `times`."""
    vectors = HashingTF(
        inputCol="terms", outputCol="vector", numFeatures=num_slots
    ).transform(df)
    vector = F.unwrap_udt("vector")
    entries = F.arrays_zip(vector["indices"], vector["values"].cast("array<bigint>"))
    return vectors.select(
        *df.drop("terms").columns, F.inline(entries).alias("slot", "times")
    )


def _compute_term_weights(model: NaiveBayesModel) -> DataFrame:
    """For each `slot`, map observed labels to their log-likelihood `gains` over an unseen term."""
    label_index = (
        F.array_position(_array_literal(model.labels, "string"), F.col("label")).cast(
            "int"
        )
        - 1
    )
    gain = F.struct(label_index, F.log1p(F.col("count") / _SMOOTHING))
    return model.counts.groupBy("slot").agg(
        F.map_from_entries(F.collect_list(gain)).alias("gains")
    )


def _uses(texts: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Tokenize and hash each `text` into one row per `slot`, with the term frequency in `times`."""
    return _hash_terms(
        texts.withColumn("terms", _tokenize(F.col("text"), F.col("mark"))), model.slots
    )


def _score_texts(
    term_counts: DataFrame, weights: DataFrame, model: NaiveBayesModel
) -> DataFrame:
    """Compute per-label log-likelihood `scores` for each `_block` and `text`.

    Terms are summed in slot order to keep floating-point rounding deterministic.
    """
    group_keys = "_block", "text"
    weighted_df = term_counts.join(weights.hint("merge"), ["_block", "slot"], "left")
    terms = F.collect_list(F.struct("slot", "times", "gains"))
    terms = F.array_sort(terms, lambda left, right: left["slot"] - right["slot"]).alias(
        "terms"
    )
    grouped_df = weighted_df.groupBy(*group_keys).agg(
        terms, F.sum("times").alias("length")
    )

    def add_term_scores(scores: Column, term: Column) -> Column:
        def add_gain(score: Column, label_index: Column) -> Column:
            return score + term["times"] * F.coalesce(
                term["gains"][label_index], F.lit(0.0)
            )

        return F.transform(scores, add_gain)

    unseen_log_probs = _array_literal(
        -math.log(count / _SMOOTHING + model.slots) for count in model.terms
    )
    base_scores = F.transform(
        unseen_log_probs, lambda log_prob: log_prob * F.col("length")
    )
    return grouped_df.select(
        *group_keys, F.aggregate("terms", base_scores, add_term_scores).alias("scores")
    )


def _add_arrays(first: Column, second: Column) -> Column:
    return F.zip_with(first, second, add)


def _array_literal(values: Iterable, element_type: str = "double") -> Column:
    """Build an array literal, passing it to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _feature_columns(task: ClassificationTask) -> list[Column]:
    """Return the text columns, followed by a token for the amount's sign and order of magnitude."""
    magnitude = F.ceil(F.log2(F.abs("amount") + 1)).cast("string")
    sign = F.when(F.col("amount") < 0, "MINUS").otherwise("PLUS")
    return [*map(F.col, task.text_columns), F.concat(sign, magnitude)]


def _explode_feature_texts(task: ClassificationTask) -> Column:
    """Explode the feature columns into one row per `text`, with the column index in `mark`."""
    return F.posexplode(F.array(*_feature_columns(task))).alias("mark", "text")


def _tokenize(text: Column, column_index: Column) -> Column:
    """Return word tokens plus a whole-text token, namespaced by their source column's index."""
    separator = F.concat(F.lit(" "), column_index.cast("string"))
    words = F.regexp_replace(
        F.concat(F.lit(" "), F.upper(text)), r"[^\p{L}\d]+", separator
    )
    return F.array_append(F.split(F.ltrim(words), " "), words)
