"""Predefined queries. Each takes a SparkSession and the folder containing the corpus tables.

Each query applies one operator to a whole table and reports digests in place of large outputs so
that runs can be compared. Where some or all of a query's columns can be expressed in SQL, `sql/`
has the DuckDB equivalent.
"""

from hashlib import sha256
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outlay.llm import (
    bpe,
    chat,
    clustering,
    decontamination,
    language,
    lm,
    merkle,
    mixing,
    neighbours,
    quality,
    secrets,
    simhash,
    warc,
)
from outlay.llm.columns import document_key, in_fold
from outlay.llm.inputs import repartition_if_small, read_table, vocabulary_file
from outlay.llm.unigrams import unigram_scores
from outlay.operators.joins import salted_join
from outlay.sources.scratch import materialize_as_table, create_scratch_folder

LANGUAGE_PIECES = "piece_bpe_32k.model"
SUBWORDS = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "word_bpe_49k.json"
NEAR_DUPLICATES = {"shingle_words": 3, "max_distance": 3}
MIX = {"weights": (3, 1, 2), "budget": 1.5, "max_copies": 2}


def sql_text(name: str) -> str:
    """Read the statement in `sql/<name>.sql`, which queries views named after the corpus tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text()


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, folder, "documents")
    groups = simhash.near_duplicate_groups(docs, **NEAR_DUPLICATES)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def conversation_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Run `example_digests` on the conversations table."""
    return example_digests(read_table(spark, folder, "conversations"))


def example_digests(turns: DataFrame) -> DataFrame:
    """Return counts and digests computed from each conversation's training examples."""
    return chat.audit_examples(chat.expand_examples(turns, keep_unanswered=True))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the word unigram and attention models.

    Both models are trained on all documents except the `held_out` fold (one of seven).
    """
    docs = _read_documents(spark, folder)
    is_held_out = in_fold(2, 7).alias("held_out")
    subwords = lm.Subwords.read(vocabulary_file(SUBWORDS))
    tokenized_df = lm.with_subwords(docs, subwords).withColumn("key", document_key())
    tokenized_df = materialize_as_table(
        tokenized_df.select("key", is_held_out, "subwords")
    )
    model = lm.fit_text_model(tokenized_df.filter("NOT held_out"), subwords)
    scores = lm.score_texts(tokenized_df, model).drop("subwords")
    joined_df = salted_join(
        scores, unigram_scores(docs, ~is_held_out), ["key"], keys_from=tokenized_df
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return joined_df.select(
        "key.doc_id", "held_out", *count_cols, "base_score", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled (`taken`) per document for a mix 1.5 times the corpus size."""
    measured_df = mixing.measure(_read_documents(spark, folder)).select(
        "doc_id", "source", "size", "draw"
    )
    mixed_df = mixing.mix(materialize_as_table(measured_df), **MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(vectors), queries, k=20)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return quality metrics and filter results, with documents labelled good as the trusted set."""
    trusted_df = read_table(spark, folder, "labels").filter("quality = 1")
    return quality.score_quality(_read_documents(spark, folder), trusted_df)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's plaintext secret counts and digest, plus all its secret spans.

    Spans include encoded secrets. Each covers the full match, so an assignment's span starts at
    the variable name.
    """
    kinds = F.lit([*secrets.KINDS, secrets.OPAQUE])
    plaintext_spans = F.filter("secrets", lambda span: F.size(span["encodings"]) == 0)

    def count_secrets(kind: str) -> Column:
        return F.size(
            F.filter(plaintext_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    def to_full_match(span: Column) -> Column:
        return F.struct(
            span["match_start"].alias("start"),
            F.array_position(kinds, span["kind"]).alias("rank"),
            span["end"].alias("end"),
            span["kind"].alias("kind"),
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        formatted = F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return F.array_join(formatted, ",")

    return secrets.find_secrets(_read_documents(spark, folder)).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in secrets.KINDS),
        F.sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip pages through a WARC archive that stores duplicate payloads as revisit records."""
    raw_path = create_scratch_folder(spark, "captured")
    deduplicated_path = create_scratch_folder(spark, "archive")
    warc.write_pages(repartition_if_small(read_table(spark, folder, "pages")), raw_path)
    warc.deduplicate(spark, raw_path, deduplicated_path)
    pages = warc.read_pages(spark, deduplicated_path, payloads=False)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on all but the `held_out` fold (one of three)."""
    is_held_out = in_fold(1, 3).alias("held_out")
    train_df = read_table(spark, folder, "documents").filter(~is_held_out)
    model = language.fit_languages(train_df, vocabulary_file(LANGUAGE_PIECES))
    predictions = language.identify_languages(_read_documents(spark, folder), model)
    return predictions.select("doc_id", is_held_out, "lang_pred", "score")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    encoded_df = bpe.encode(
        _read_documents(spark, folder), vocabulary_file(TOKENIZER), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each 64-dimensional vector to one of 40 clusters, with per-cluster and total inertia.

    An inertia that overflows 64 bits is null.
    """
    vectors = clustering.quantize(
        repartition_if_small(read_table(spark, folder, "embeddings")), 64
    )
    vectors = materialize_as_table(vectors)
    centroids = clustering.fit_centroids(vectors, clusters=40, passes=5, seed=2)
    assignments = materialize_as_table(
        clustering.assign_clusters(vectors, centroids).drop("vector")
    )

    cluster_inertia = F.when(
        F.every(F.col("distance").isNotNull()), F.try_sum("distance")
    )
    global_window = Window.partitionBy()
    all_non_null = F.every(F.col("cluster_inertia").isNotNull()).over(global_window)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    cluster_stats = (
        assignments.groupBy("cluster")
        .agg(cluster_inertia.alias("cluster_inertia"))
        .withColumn(
            "inertia",
            F.when(all_non_null, F.try_sum("cluster_inertia").over(global_window)),
        )
        .withColumn(
            "centroid_sha256", F.get(F.lit(digests).cast("array<string>"), "cluster")
        )
    )
    joined_df = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined_df.select(*assignments.columns, *cluster_stats.columns[1:])


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.find_overlaps(
        _read_documents(spark, folder), benchmark, 10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's Merkle leaf, language subroot, root and proof digest."""
    return _proof_digests(merkle.build_manifest(_read_documents(spark, folder)))


def receipt_digests(docs: DataFrame) -> DataFrame:
    """Return the `dataset_manifest` columns and whether each `received` text matches them."""
    verification_df = merkle.verify_received(docs, {"text": "received"})
    return _proof_digests(verification_df, "folded_root", "verified")


def _proof_digests(manifest: DataFrame, *extra_cols: str) -> DataFrame:
    proof_digest = merkle.proof_digest().alias("proof_sha256")
    return manifest.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, *extra_cols
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))
