"""Supervised entity matching that predicts whether two names refer to the same vendor."""

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import firm_key, trigrams, without_accents
from outlay.session import run_concurrently, spread
from outlay.sources.files import Files
from outlay.sources.scratch import materialize_with_metric

log = logging.getLogger(__name__)

# Hold out every fifth labeled pair (by pair_id) for evaluation.
_HOLDOUT_MODULUS = 5


def train_and_score(pairs: DataFrame, run_dir: str) -> DataFrame:
    """Train on the labeled pairs and return pair_id, split, score and predicted for every pair.

    Write the model to `<run_dir>/model` and holdout precision, recall and F1 to
    `<run_dir>/metrics.json`. Saved models are never overwritten, so each training run needs its
    own directory.
    """
    label = F.col("same_vendor")
    split = F.col("split")
    predicted = F.col("predicted")
    split_expr = (
        F.when(label.isNull(), "unlabeled")
        .when(F.col("pair_id") % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features_df, train_count = materialize_with_metric(
        with_features(spread(pairs)).withColumn("split", split_expr),
        F.count_if(split == "train"),
    )
    model = train(features_df.filter(split == "train")) if train_count else None
    scored_df = score(features_df, model)

    true_positives = F.count_if(predicted & label)
    metrics_df = scored_df.filter(split == "test").agg(
        F.count("*").alias("test_pairs"),
        F.try_divide(true_positives, F.count_if(predicted)).alias("precision"),
        F.try_divide(true_positives, F.count_if(label)).alias("recall"),
        F.try_divide(
            2 * true_positives, F.count_if(predicted) + F.count_if(label)
        ).alias("f1"),
    )
    save_actions = [lambda: model.save(f"{run_dir}/model")] if model else []
    metrics, *_ = run_concurrently(pairs.sparkSession, metrics_df.first, *save_actions)
    log.info("On %d held-out pairs: precision %s, recall %s, F1 %s", *metrics)
    Files(pairs.sparkSession).write_state(f"{run_dir}/metrics.json", metrics.asDict())
    return scored_df.select("pair_id", "split", "score", "predicted")


def load_model(run_dir: str) -> LogisticRegressionModel:
    """Load a model saved by `train_and_score`."""
    return LogisticRegressionModel.load(f"{run_dir}/model")


def with_features(pairs: DataFrame) -> DataFrame:
    """Add symmetric string similarity `features` for `name_a` and `name_b`, ignoring ASCII case."""

    def normalize_name(column: str) -> Column:
        key = firm_key(without_accents(F.coalesce(column, F.lit(""))))
        return F.regexp_replace(key, r"^THE |[^\p{L}\p{N}]", "")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))

    lengths = F.length("a"), F.length("b")
    min_length = F.least(*lengths)
    max_length = F.greatest(*lengths)
    trigram_counts = F.size("grams_a"), F.size("grams_b")
    shared_count = F.size(F.array_intersect("grams_a", "grams_b"))
    edit_distance = F.levenshtein("a", "b")
    # Names are often truncated, which adds one edit per missing character but carries little signal.
    adjusted_distance = edit_distance - (max_length - min_length)
    features = F.array(
        (min_length == 0).cast("double"),
        safe_divide(edit_distance, max_length),
        F.log1p(edit_distance),
        safe_divide(adjusted_distance, min_length),
        F.log1p(adjusted_distance),
        safe_divide(shared_count, trigram_counts[0] + trigram_counts[1] - shared_count),
        safe_divide(shared_count, F.least(*trigram_counts)),
        F.log1p(F.least(*trigram_counts) - shared_count),
    )
    return (
        pairs.withColumns(
            {"a": normalize_name("name_a"), "b": normalize_name("name_b")}
        )
        .withColumns({"grams_a": trigrams("a"), "grams_b": trigrams("b")})
        .select(*pairs.columns, features.alias("features"))
    )


def train(features_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the output of `with_features` to predict `same_vendor`."""
    train_df = features_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("same_vendor").cast("double").alias("label"),
    )
    return LogisticRegression(family="binomial", regParam=0.001, tol=1e-4).fit(train_df)


def score(features_df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add `score` and `predicted`, using normalized Levenshtein similarity if `model` is None."""
    features = F.col("features")
    if model is None:
        match_score = (1 - features[0]) * (1 - features[1])
    else:
        weights = model.coefficients.toArray().tolist()
        margin = sum(features[i] * weight for i, weight in enumerate(weights))
        match_score = 1 / (1 + F.exp(-margin - model.intercept))
    return features_df.withColumn("score", match_score).withColumn(
        "predicted", F.col("score") >= 0.5
    )
