"""Language identification with unigram models that marginalize over all segmentations of a text.

Each language assigns a probability to every piece of a fixed, public vocabulary. The probabilities
are fitted by expectation-maximization (EM), and texts are scored with the forward algorithm, so no
single segmentation is ever selected.
"""

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.llm.batches import (
    Words,
    limit_batch_bytes,
    release_unused_memory,
    slices,
    split_words,
)
from outlay.llm.columns import text_or_empty, with_fields
from outlay.llm.lattice import Lattice, PieceTrie, read_pieces
from outlay.llm.long_words import LongWordLattice
from outlay.session import cached
from outlay.sources.scratch import materialize_as_table

UNDETERMINED = "und"

_LETTER = r"\pL"
_MAX_LANGUAGES = 500
# Fraction of each language's probability mass that is spread uniformly over the vocabulary.
_SMOOTHING = 0.01
# Probability mass that the unknown language spreads uniformly. It lies between `_SMOOTHING` and 1,
# so the unknown language only wins when most of a text's pieces are unseen in every known language.
_UNKNOWN_LANGUAGE_PRIOR = 0.1
# Longer whitespace-delimited words use `LongWordLattice`, which gives the same sums in fewer steps.
_LATTICE_WORD_BYTES = 256
# Input bytes per lattice. Capped because a lattice needs about 150 times that much memory.
_LATTICE_BYTES = 128 << 10


class LanguageModel(NamedTuple):
    """A log prior and a row of log probabilities over `pieces` for each of the `languages`."""

    pieces: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray


def fit_languages(
    docs: DataFrame,
    vocab_path: Path | str,
    docs_per_language: int = 2000,
    steps: int = 3,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using the SentencePiece vocabulary at `vocab_path`.

    Duplicate texts count once. Each language is fitted on the `docs_per_language` full texts with
    the smallest hashes, while its prior is based on all its texts. Rows whose `lang` is null or
    `und` are ignored, and an empty table yields a model with no languages. To bound the model's
    size, more than 500 languages raises a ValueError.
    """
    limit_batch_bytes(docs.sparkSession)
    pieces = read_pieces(vocab_path)
    labeled_df = docs.filter(F.col("lang") != UNDETERMINED).select(
        "lang", "text", _text_hash()
    )
    hashes_df = materialize_as_table(labeled_df.drop("text").distinct())
    doc_counts = dict(
        hashes_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {_MAX_LANGUAGES} different values.")
    log_probs = np.full((len(doc_counts), pieces.count), -np.log(pieces.count))
    if doc_counts:
        with cached(
            _sample(labeled_df, hashes_df, doc_counts, docs_per_language)
        ) as sample_df:
            for _ in range(steps):
                log_probs = _run_em_step(sample_df, pieces, log_probs)
    return LanguageModel(
        pieces, list(doc_counts), np.log(list(doc_counts.values())), log_probs
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior `score`.

    The posterior includes an unknown-language class, so a text in a script that the model has never
    seen scores near 0, regardless of the margin between the known languages.

    A text that is null or has no letters gets `und` and 0, as does every text if the model has no
    languages. Ties are broken by language name. Long words are not truncated, and rows are scored
    independently. Existing `lang_pred` and `score` columns are replaced.
    """
    limit_batch_bytes(docs.sparkSession)
    return with_fields(docs, _classifier_udf(docs, model)(text_or_empty()))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows for which `identify_languages` predicts a language with at least `min_score`.

    If there is a `lang` column, its null and `und` values are filled with the prediction; all other
    values are unchanged. A model with no languages cannot classify, so it only drops texts that
    have no letters.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    packed_df = docs.select(F.struct("*").alias("row"), "text")
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    identified_df = identify_languages(packed_df, model).filter(is_confident)
    if "lang" in docs.columns:
        lang = F.coalesce(F.nullif("row.lang", F.lit(UNDETERMINED)), "lang_pred")
        identified_df = identified_df.withColumn(
            "row", F.col("row").withField("lang", lang)
        )
    return identified_df.select("row.*")


def _text_hash() -> Column:
    return F.xxhash64("text").alias("hash")


def _sample(
    docs: DataFrame, hashes_df: DataFrame, counts: dict[str, int], k: int
) -> DataFrame:
    """Sample the `k` distinct texts with the smallest hashes for each language.

    The result is evenly partitioned, and its `language` column holds the language's index.
    """
    lang_index = (F.array_position(F.lit(list(counts)), F.col("lang")) - 1).cast("int")

    def hash_at_most(limits: list[int]) -> Column:
        return F.col("hash") <= F.get(F.lit(limits), lang_index)

    # Hashes are uniform, so the k smallest fall well within these bounds. Prefilter before ranking.
    bounds = [
        min((2 * k + 100 << 64) // count, 2**64 - 1) - 2**63
        for count in counts.values()
    ]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    bottom_k = (
        hashes_df.filter(hash_at_most(bounds))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    max_hashes = dict(bottom_k.groupBy("lang").max("hash").collect())
    selected_df = docs.filter(hash_at_most([max_hashes.get(lang) for lang in counts]))
    sample_df = selected_df.select(
        lang_index.alias("language"), text_or_empty().alias("text")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        sample_df.distinct()
        .repartition(parallelism)
        .sortWithinPartitions("language", "text")
    )


def _run_em_step(
    sample_df: DataFrame, pieces: PieceTrie, log_probs: np.ndarray
) -> np.ndarray:
    """Run one EM step: compute expected piece counts in each task, then sum them in Spark."""
    log_probs_bc = sample_df.sparkSession.sparkContext.broadcast(log_probs)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                lang_log_probs = log_probs_bc.value[language.as_py()]
                counts = np.zeros(pieces.count)
                for part in slices(texts):
                    for words, lattice in _build_lattices(texts[part], pieces):
                        counts += lattice.expected_uses(
                            lang_log_probs, np.bincount(words.uses)
                        )
                piece_ids = np.flatnonzero(counts)
                columns = (
                    pa.repeat(language, len(piece_ids)),
                    piece_ids,
                    counts[piece_ids],
                )
                yield pa.record_batch(list(columns), ["language", "piece", "uses"])

    expected_df = sample_df.mapInArrow(
        run_e_step, "language int, piece bigint, uses double"
    )
    totals = (
        expected_df.groupBy("language", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    log_probs_bc.unpersist()
    counts = np.zeros_like(log_probs)
    counts[totals["language"].to_numpy(), totals["piece"].to_numpy()] = totals[
        "uses"
    ].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - _SMOOTHING) * probs + _SMOOTHING / pieces.count).astype(
        np.float32
    )


def _classifier_udf(docs: DataFrame, model: LanguageModel):
    # Append the unknown language as the last class, with a prior equivalent to one document.
    pieces = model.pieces
    log_priors = np.append(model.log_priors, 0.0)
    unknown_row = np.full(
        pieces.count, np.log(_UNKNOWN_LANGUAGE_PRIOR / pieces.count), np.float32
    )
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(
        np.vstack([model.log_probs, unknown_row])
    )

    def compute_log_joint(texts: pa.Array) -> np.ndarray:
        log_joint = np.tile(log_priors, (len(texts), 1))
        for words, lattice in _build_lattices(texts, pieces):
            for language, word_scores in enumerate(
                lattice.log_likelihoods(log_probs_bc.value)
            ):
                log_joint[:, language] += words.total(word_scores)
        return log_joint

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
        if len(valid_indices) and len(labels) > 1:
            texts = texts.take(valid_indices)
            log_joint = np.concatenate(
                [compute_log_joint(texts[part]) for part in slices(texts)]
            )
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            predictions[valid_indices] = log_joint[:, :-1].argmax(axis=1)
            scores[valid_indices] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        columns = [pa.array(labels[predictions], pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return identify


def _build_lattices(
    texts: pa.Array, pieces: PieceTrie
) -> Iterator[tuple[Words, Lattice | LongWordLattice]]:
    release_unused_memory()
    words = split_words(pc.utf8_lower(texts))
    is_long = pc.binary_length(words.distinct).to_numpy() > _LATTICE_WORD_BYTES
    for lattice_cls, mask in ((Lattice, ~is_long), (LongWordLattice, is_long)):
        for block in words.only(mask).blocks(_LATTICE_BYTES) if mask.any() else ():
            yield block, lattice_cls(pieces, block.distinct)
