"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the directory of the corpus tables. All stages but the last preserve the `documents` schema.
See each operator for how it handles null, empty and duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outlay.llm import bpe, language, mixing, secrets, simhash
from outlay.llm.inputs import repartition_if_small, read_table, vocabulary_file
from outlay.llm.queries import LANGUAGE_PIECES, MIX, NEAR_DUPLICATES, TOKENIZER
from outlay.sources.scratch import materialize_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that clearly match a labelled language, and fill in missing `lang` values."""
    model = language.fit_languages(docs, vocabulary_file(LANGUAGE_PIECES))
    return language.keep_identified(repartition_if_small(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs, **NEAR_DUPLICATES)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded credentials, and recompute `n_chars`."""
    redacted = secrets.redact_secrets(repartition_if_small(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to approximate its target share of the word count."""
    return mixing.resample(repartition_if_small(docs), **MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning `doc_id`, `lang`, `source`, token `ids` and `n_tokens`."""
    passthrough_cols = ("doc_id", "lang", "source")
    encoded = bpe.encode(
        repartition_if_small(docs), vocabulary_file(TOKENIZER), passthrough_cols
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
