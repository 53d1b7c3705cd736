"""Test quality metrics and scores against a reference, and verdicts against held-out labels."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from xxhash import xxh64_intdigest

from outlay.llm import quality, queries
from outlay.llm.inputs import read_table
from tests.helpers import make_df, collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_text,
    add_conflicting_columns,
)

NUM_BUCKETS = 1 << 15


def compute_quality_metrics(text: bytes) -> tuple:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_word_chars, n_symbols = len(b"".join(words).decode()), len(
        re.findall(rb"[#*$%&|<>]", text)
    )
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        n_word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def compute_ngram_buckets(text: bytes) -> list[int]:
    def chain_hash(seed: int, word_hash: int) -> int:
        return xxh64_intdigest(word_hash.to_bytes(8, "little"), seed)

    word_hashes = [xxh64_intdigest(word, 42) for word in text.split()]
    bigram_hashes = [
        chain_hash(chain_hash(42, first), second)
        for first, second in pairwise(word_hashes)
    ]
    return [ngram_hash % NUM_BUCKETS for ngram_hash in word_hashes + bigram_hashes]


@pytest.mark.parametrize("corpus", ["sample_tables", "odd_corpus"], indirect=True)
def test_metrics_scores_and_threshold_match_reference(spark, corpus):
    rows = read_table_rows(corpus, "documents")
    docs = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    trusted_ids = {
        row["doc_id"]
        for row in read_table_rows(corpus, "labels")
        if row["quality"] == 1
    } - {None}
    trusted_texts = [text for doc_id, text in docs if doc_id in trusted_ids]
    held_out = [text for text in trusted_texts if xxh64_intdigest(text, 42) % 4 == 0]
    raw_counts = Counter(
        bucket for _, text in docs for bucket in compute_ngram_buckets(text)
    )
    target_counts = Counter(
        b
        for text in trusted_texts
        if text not in held_out
        for b in compute_ngram_buckets(text)
    )
    raw_total = raw_counts.total()
    target_total = target_counts.total()
    ratios = {
        b: (target_counts[b] * raw_total / raw_counts[b] + NUM_BUCKETS)
        / (target_total + NUM_BUCKETS)
        for b in raw_counts
    }

    def score(text: bytes) -> float:
        log_ratios = [
            math.log(ratios[bucket]) for bucket in compute_ngram_buckets(text)
        ]
        return sum(log_ratios) / max(len(log_ratios), 1)

    calibration_scores = sorted(
        score(text) for text in held_out if not compute_quality_metrics(text)[-1]
    )
    threshold = (
        math.floor(
            1000 * calibration_scores[math.ceil(len(calibration_scores) / 100) - 1]
        )
        / 1000
        - 0.05
    )
    scored_rows = [
        (doc_id, *compute_quality_metrics(text), score(text)) for doc_id, text in docs
    ]
    expected = {
        (*row[:-1], not row[-2] and row[-1] >= threshold): row[-1]
        for row in scored_rows
    }
    actual = {
        row[:-1]: row[-1]
        for row in collect_sorted_tuples(queries.quality_verdicts(spark, corpus))
    }
    assert actual == pytest.approx(expected, abs=1e-6)


def test_metrics_match_sql(spark, corpus):
    verdicts_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(verdicts_df, corpus, "quality_measures")
    assert verdicts_df.filter(
        "base_failed AND kept OR kept IS NULL OR isnan(score)"
    ).isEmpty()


def test_keeps_clean_and_rejects_low_quality_held_out_documents(spark, sample_tables):
    docs_df, labels_df = (
        read_table(spark, sample_tables, name) for name in ("documents", "labels")
    )
    verdicts_df = quality.score_quality(
        docs_df, labels_df.filter("quality = 1 AND doc_id % 4 > 0")
    )
    held_out_df = labels_df.filter("quality = 0 OR doc_id % 4 = 0")
    eval_df = verdicts_df.filter("NOT base_failed").join(held_out_df, "doc_id")
    keep_rates = dict(
        collect_sorted_tuples(
            eval_df.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k")
        )
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.25


def test_scores_are_length_normalized_and_use_no_python_udfs(
    spark, as_if_large, monkeypatch
):
    plans = []
    original_materialize = quality.materialize_as_table
    monkeypatch.setattr(
        quality,
        "materialize_as_table",
        lambda df: plans.append(df._jdf.queryExecution().toString())
        or original_materialize(df),
    )
    texts = [generate_text(i, 300, "aa" if i < 40 else "cc") for i in range(80)]
    docs_df = add_conflicting_columns(
        documents(spark, [*texts, generate_text(80, 6000, "cc")]), "words", "score"
    )
    trusted_df = make_df(spark, [(i,) for i in range(30)], "doc_id bigint")
    rows = collect_dicts(
        quality.score_quality(docs_df, trusted_df, 1024).orderBy("doc_id")
    )
    assert [row["kept"] for row in rows] == [True] * 40 + [False] * 41
    short_doc_scores = [row["score"] for row in rows[40:80]]
    assert min(short_doc_scores) < rows[80]["score"] < max(short_doc_scores)
    assert "Python" not in plans[0]


def test_falls_back_to_base_rules_without_trusted_documents(spark):
    docs_df = documents(spark, [generate_text(0, 49), generate_text(1, 50), None])
    verdicts = collect_sorted_tuples(
        quality.score_quality(docs_df, docs_df.limit(0)), "doc_id", "kept", "score"
    )
    assert verdicts == [(0, False, 0), (1, True, 0), (2, False, 0)]


def test_millions_of_unmatched_trusted_ids_do_not_change_scores(spark):
    docs_df = documents(
        spark, [generate_text(i, 300, "aa" if i < 40 else "cc") for i in range(80)]
    )
    few_ids_df, many_ids_df = (
        spark.range(start, 30).toDF("doc_id") for start in (0, -3_000_000)
    )
    assert collect_sorted_tuples(
        quality.score_quality(docs_df, many_ids_df)
    ) == collect_sorted_tuples(quality.score_quality(docs_df, few_ids_df))
