"""Test attention against numerical gradients and per-token scoring, and unigrams against SQL."""

import math
import random
from collections import Counter
from itertools import compress, pairwise
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from outlay.llm import lm, queries
from outlay.llm.attention import Network, NetworkShape, initial_weights
from outlay.llm.columns import document_key, in_fold
from outlay.llm.inputs import read_table, vocabulary_file
from outlay.llm.unigrams import unigram_scores
from outlay.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    add_conflicting_columns,
)

TINY_SHAPE = NetworkShape(inputs=7, width=4, classes=5, window=6)
OPENERS = "red blue green black".split()
CLOSERS = "cat dog bird fish".split()


def generate_skip_dependency_text(seed: int, closers: list[str] = CLOSERS) -> str:
    """Generate text in which every third word is determined by the word two positions earlier."""
    indices = random.Random(seed).choices(range(4), k=100)
    return " ".join(f"{OPENERS[i]} and {closers[i]}" for i in indices)


def make_tiny_network() -> Network:
    return Network(
        TINY_SHAPE, 6 * initial_weights(TINY_SHAPE, np.ones(5)).astype(np.float64)
    )


@pytest.fixture(scope="module")
def subwords() -> lm.Subwords:
    return lm.Subwords.read(vocabulary_file(queries.SUBWORDS))


@pytest.fixture(scope="module")
def model(spark, subwords) -> lm.TextModel:
    docs_df = documents(
        spark, [generate_skip_dependency_text(seed) for seed in range(1500)]
    ).repartition(2, "doc_id")
    return lm.fit_text_model(materialize(lm.with_subwords(docs_df, subwords)), subwords)


def test_gradient_matches_finite_differences():
    network = make_tiny_network()
    rng = np.random.default_rng(0)
    inputs, targets = rng.integers(5, size=(2, 3, 6))
    loss_mask = rng.random((3, 6)) < 0.7

    def loss(index: int, delta: float) -> float:
        perturbed = make_tiny_network()
        perturbed.weights[index] += delta
        return -perturbed.log_probs(inputs, targets)[loss_mask].mean()

    numerical_grad = [
        (loss(i, 1e-6) - loss(i, -1e-6)) / 2e-6 for i in range(len(network.weights))
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_grad, abs=1e-7
    )


@pytest.mark.parametrize("scale", [1, 12])
def test_log_probs_match_reference_attention_for_small_and_large_logits(scale):
    def log_softmax(logits: np.ndarray) -> np.ndarray:
        return logits - np.logaddexp.reduce(logits)

    rng = np.random.default_rng(0)
    layers = [rng.normal(0, 0.5, size) for size in TINY_SHAPE.layers()]
    layers[0] *= scale
    embed, query, value, output, (position_bias,), (bias,) = layers
    inputs, targets = rng.integers(5, size=(2, 120, 6))
    expected = np.zeros(inputs.shape)
    for window, pos in np.ndindex(inputs.shape):
        context = embed[inputs[window, : pos + 1]]
        attention = np.exp(
            log_softmax(context @ (context[-1] @ query) + position_bias[pos::-1])
        )
        state = context[-1] + attention @ context @ value
        expected[window, pos] = log_softmax(state @ output + bias)[targets[window, pos]]
    network = Network(TINY_SHAPE, np.concatenate(layers, axis=None).astype(np.float32))
    assert network.log_probs(inputs, targets) == pytest.approx(
        expected, rel=1e-3, abs=1e-3
    )


def test_large_batch_updates_match_reference_adam():
    network = make_tiny_network()
    rng = np.random.default_rng(0)
    exp_avg = 0
    exp_avg_sq = 0
    for step in (1, 2, 3):
        batch = *rng.integers(5, size=(2, 100, 6)), np.ones((100, 6), bool)
        windows = zip(*(np.split(array, 100) for array in batch))
        grad = np.mean([network.gradient(*window).copy() for window in windows], axis=0)
        exp_avg = 0.9 * exp_avg + 0.1 * grad
        exp_avg_sq = 0.99 * exp_avg_sq + 0.01 * grad**2
        update = (
            exp_avg / (1 - 0.9**step) / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-8)
        )
        expected = network.weights - 0.03 * update
        network.learn(*batch, 0.03)
        assert network.weights == pytest.approx(expected)


def test_attention_is_causal():
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 0, 5, 6]])
    first, second = make_tiny_network().log_probs(inputs, np.ones_like(inputs))
    assert np.isclose(first, second).tolist() == [True] * 3 + [False] * 3


def test_vocabulary_probabilities_sum_to_one(model):
    classes = np.arange(model.shape.classes)[:, None].repeat(model.shape.window, axis=1)
    class_log_probs = Network(model.shape, model.weights).log_probs(
        np.full_like(classes, 65), classes
    )
    assert np.exp(
        class_log_probs[model.class_of, 3] + model.log_share
    ).sum() == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("overlap", [0, 8, 31])
def test_overlapping_windows_score_each_token_once(spark, subwords, model, overlap):
    texts = [
        " ".join(generate_skip_dependency_text(7).split()[:n_words])
        for n_words in (0, 7, 31, 32, 55, 56, 130)
    ]
    tokenized_df = lm.with_subwords(
        add_conflicting_columns(documents(spark, texts), "score", "subwords"), subwords
    )
    network = Network(model.shape, model.weights)
    window = model.shape.window
    for packed, score in collect_sorted_tuples(
        lm.score_texts(tokenized_df, model, overlap), "subwords", "score"
    ):
        ids = np.frombuffer(packed, "<u2").tolist()
        expected = 0.0
        for pos, token in enumerate(ids):
            start = max(pos - overlap, 0) // (window - overlap) * (window - overlap)
            context = ([subwords.end, *ids][start : pos + 1] + [0] * window)[:window]
            targets = np.full((1, window), model.class_of[token])
            expected += network.log_probs(model.input_of[context][None], targets)[
                0, pos - start
            ]
            expected += model.log_share[token]
        assert score == pytest.approx(expected / math.log(10), rel=1e-4)


def test_attention_learns_dependencies_beyond_bigrams(spark, subwords, model):
    held_out_df = documents(
        spark,
        [
            generate_skip_dependency_text(9999),
            generate_skip_dependency_text(9999, CLOSERS[::-1]),
        ],
    )
    scores_df = lm.score_texts(lm.with_subwords(held_out_df, subwords), model)
    (_, matched_score), (_, mismatched_score) = collect_sorted_tuples(
        scores_df, "doc_id", "score"
    )
    best_bigram_score = 200 * math.log10(1 / 4)
    assert (
        matched_score > 0.7 * best_bigram_score and mismatched_score < best_bigram_score
    )


def test_subwords_decode_to_full_normalized_text(spark, subwords):
    tokens = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end: b"<end>"
    }
    tokenized_df = lm.with_subwords(documents(spark, EDGE_CASE_TEXTS), subwords)
    for text, packed in collect_sorted_tuples(tokenized_df, "text", "subwords"):
        expected = b" ".join([b"", *(text or "").encode().lower().split()]) + b"<end>"
        assert (
            b"".join(map(tokens.get, np.frombuffer(packed, "<u2").tolist())) == expected
        )


def test_bpe_merges_long_word_without_chunking(spark, subwords):
    word = generate_text(0, 400).replace(" ", "")[:1000]
    parts = [bytes([byte]) for byte in f" {word}".encode()]
    while merges := [
        (subwords.ranks[left + right], pos)
        for pos, (left, right) in enumerate(pairwise(parts))
        if left + right in subwords.ranks
    ]:
        _, pos = min(merges)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    (packed,) = (
        lm.with_subwords(documents(spark, [word]), subwords).select("subwords").first()
    )
    assert np.frombuffer(packed, "<u2").tolist() == [
        *map(subwords.ranks.get, parts),
        subwords.end,
    ]


def test_unigram_counts_and_base_scores_match_reference(spark, odd_corpus):
    docs = read_table_rows(odd_corpus, "documents")
    tokenized_docs = [
        [*(doc["text"] or "").encode().lower().split(), None] for doc in docs
    ]
    train_mask = [
        doc["doc_id"] is None or crc32(b"%d" % doc["doc_id"]) % 7 != 2 for doc in docs
    ]
    counts = Counter(
        token for tokens in compress(tokenized_docs, train_mask) for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = {
        (doc["doc_id"], doc["text"]): {
            "doc_id": doc["doc_id"],
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }
        for doc, tokens in zip(docs, tokenized_docs)
    }
    scores_df = unigram_scores(
        read_table(spark, odd_corpus, "documents"), ~in_fold(2, 7)
    )
    assert_same_rows(
        collect_dicts(scores_df.select("key.doc_id", "*").drop("key")),
        [*expected.values()],
    )


def test_corpus_scores_are_valid_and_unigram_scores_match_sql(spark, corpus):
    scores_df = materialize(queries.text_likelihoods(spark, corpus))
    assert_matches_sql(scores_df, corpus, "unigram_scores")
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scores_df, "score")
    )


@pytest.mark.parametrize("head_bytes", [0, 2000])
def test_words_beyond_broadcast_limit_are_joined(spark, odd_corpus, head_bytes):
    docs_df = read_table(spark, odd_corpus, "documents").withColumn(
        "held_out", in_fold(2, 7)
    )
    scores_df = unigram_scores(docs_df, ~F.col("held_out"), head_bytes)
    joined_df = docs_df.join(scores_df, document_key() == F.col("key"))
    assert_matches_sql(joined_df, odd_corpus, "unigram_scores")
