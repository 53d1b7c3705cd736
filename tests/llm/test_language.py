"""Test the forward algorithm against enumerated segmentations, and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from outlay.llm import language, long_words, queries
from outlay.llm.inputs import read_table, vocabulary_file
from outlay.llm.lattice import Lattice, PieceTrie, read_pieces
from tests.helpers import collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)


def enumerate_segmentations(pieces: PieceTrie, text: bytes) -> list[list[int]]:
    child_by_edge = {edge: node for node, edge in enumerate(pieces.edges.tolist(), 1)}

    def segment_suffix(start: int) -> list[list[int]]:
        segmentations, node = [], 0
        for end, byte in enumerate(text[start:], start + 1):
            if not (node := child_by_edge.get(node * 256 + byte)):
                break
            if pieces.piece_at[node] >= 0:
                segmentations += [
                    [pieces.piece_at[node], *rest] for rest in segment_suffix(end)
                ]
        return segmentations or [[]]

    return segment_suffix(0)


def test_lattice_marginalizes_over_all_segmentations():
    pieces = read_pieces(vocabulary_file(queries.LANGUAGE_PIECES))
    probabilities = np.random.default_rng(0).uniform(0.01, 0.5, pieces.count)
    words = ["a", "thereafter", "\xe9t\xe9", "\U0001f600x"]
    counts = np.array([1, 2, 3, 4])
    likelihoods = []
    expected_counts = np.zeros(pieces.count)
    for word, count in zip(words, counts):
        segmentations = enumerate_segmentations(pieces, f" {word}".encode())
        likelihoods.append(sum(probabilities[path].prod() for path in segmentations))
        for path in segmentations:
            np.add.at(
                expected_counts,
                path,
                count * probabilities[path].prod() / likelihoods[-1],
            )

    lattice = Lattice(pieces, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    assert np.allclose(
        lattice.expected_uses(np.log(probabilities), counts), expected_counts
    )


def compute_forward_log_probs(
    pieces: PieceTrie, log_probs: np.ndarray, text: str
) -> np.ndarray:
    """Return the text's log probability under each row of `log_probs`.

    Use a single byte-level forward pass with no chunking.
    """
    data = b" ".join([b"", *text.lower().encode().split()])
    log_alpha = np.full((len(data) + 1, len(log_probs)), -np.inf)
    log_alpha[0] = 0
    for start in range(len(data)):
        node = 0
        for end in range(start + 1, len(data) + 1):
            if not (node := int(pieces.children[node * 256 + data[end - 1]])):
                break
            if (piece := pieces.piece_at[node]) >= 0:
                log_alpha[end] = np.logaddexp(
                    log_alpha[end], log_alpha[start] + log_probs[:, piece]
                )
    return log_alpha[-1]


def test_long_word_lattice_matches_full_lattice_across_blocks(monkeypatch):
    monkeypatch.setattr(long_words, "_STRETCH_CELLS", 500)
    pieces = read_pieces(vocabulary_file(queries.LANGUAGE_PIECES))
    log_probs = np.random.default_rng(0).uniform(-17, -0.1, (2, pieces.count))
    words = pa.array(
        [generate_text(0, 300).replace(" ", ""), "x" * 900, "a", "министратив" * 50]
    )
    blockwise = long_words.LongWordLattice(pieces, words)
    reference = Lattice(pieces, words)
    assert blockwise.log_likelihoods(log_probs) == pytest.approx(
        reference.log_likelihoods(log_probs)
    )
    piece_counts = (
        lattice.expected_uses(log_probs[0], np.array([1, 2, 3, 4]))
        for lattice in (blockwise, reference)
    )
    assert np.allclose(*piece_counts)


def test_posteriors_match_reference_forward_pass(spark):
    pieces = read_pieces(vocabulary_file(queries.LANGUAGE_PIECES))
    rng = np.random.default_rng(0)
    # Use near-identical languages so the posterior does not saturate, even for long texts.
    log_probs = rng.normal(-np.log(pieces.count), 0.002, (2, pieces.count)).astype(
        np.float32
    )
    model = language.LanguageModel(pieces, ["aa", "bb"], np.log([2, 3]), log_probs)
    log_probs_with_unknown = np.vstack(
        [log_probs, np.full(pieces.count, np.log(0.1 / pieces.count))]
    )
    unspaced = generate_text(0, 1500).replace(" ", "")[:5000]
    texts = [
        "A",
        generate_text(1, 80, "bb"),
        unspaced,
        f"so {unspaced[:700]} and {'这是一种语言。' * 60}",
    ]
    predictions_df = language.identify_languages(documents(spark, texts), model)
    for text, lang_pred, score in collect_sorted_tuples(
        predictions_df, "text", "lang_pred", "score"
    ):
        log_joint = compute_forward_log_probs(
            pieces, log_probs_with_unknown, text
        ) + np.log([2, 3, 1])
        posterior = np.exp(log_joint - np.logaddexp.reduce(log_joint))
        assert lang_pred == model.languages[posterior.argmax()] and score < 0.999
        assert score == pytest.approx(posterior.max(), abs=1e-6)


def test_duplicate_texts_do_not_change_model(spark, odd_corpus):
    docs_df = read_table(spark, odd_corpus, "documents").select("text", "lang")
    models = [
        language.fit_languages(
            docs_df.union(spark.range(n_copies).selectExpr("'le oui'", "'bb'")),
            vocabulary_file(queries.LANGUAGE_PIECES),
            docs_per_language=10,
            steps=1,
        )
        for n_copies in (1, 600_000)
    ]
    assert np.allclose(*(model.log_probs for model in models))
    assert np.array_equal(*(model.log_priors for model in models))


def test_accuracy_on_held_out_documents(spark, corpus):
    docs = read_table_rows(corpus, "documents")
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    rows = collect_dicts(queries.predicted_languages(spark, corpus))
    assert len(rows) == len(docs) and all(0 <= row["score"] <= 1 for row in rows)
    held_out = [row for row in rows if row["held_out"] and labels[row["doc_id"]]]
    assert len(held_out) >= len(docs) / 6
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)


def test_prediction_uses_full_text_and_rejects_texts_without_letters(spark, odd_corpus):
    train_df = read_table(spark, odd_corpus, "documents")
    model = language.fit_languages(
        train_df, vocabulary_file(queries.LANGUAGE_PIECES), 10
    )
    bilingual_text = generate_text(0, 2000, "aa") + " " + generate_text(1, 8000, "bb")
    docs_df = add_conflicting_columns(
        documents(spark, [bilingual_text, *EDGE_CASE_TEXTS]), "score", "lang_pred"
    )
    predicted = dict(
        collect_sorted_tuples(
            language.identify_languages(docs_df, model), "text", "lang_pred"
        )
    )
    texts_with_letters = {
        text for text in predicted if any(map(str.isalpha, text or ""))
    }
    assert predicted[bilingual_text] == "bb"
    assert {
        text for text in predicted if predicted[text] != "und"
    } == texts_with_letters

    filtered_df = language.keep_identified(docs_df, model, min_score=0)
    assert filtered_df.columns == docs_df.columns
    assert set(collect_sorted_tuples(filtered_df, "text", "score")) == {
        (text, "clutter") for text in texts_with_letters
    }


def test_rejects_unseen_scripts_unless_quoted_in_known_language(spark, odd_corpus):
    train_df = read_table(spark, odd_corpus, "documents")
    model = language.fit_languages(train_df, vocabulary_file(queries.LANGUAGE_PIECES))
    unknown_texts = ["это совсем другой язык " * 5, "这是另一种语言。" * 5]
    known_texts = [
        generate_text(700, 3, "cc"),
        generate_text(701, 200, "bb"),
        f"{generate_text(702, 80)} {unknown_texts[0]}",
    ]
    filtered_df = language.keep_identified(
        documents(spark, unknown_texts + known_texts), model
    )
    assert {text for (text,) in collect_sorted_tuples(filtered_df, "text")} == set(
        known_texts
    )


def test_model_without_labels_predicts_undetermined_and_keeps_all_rows(spark):
    docs_df = documents(spark, ["some words"]).selectExpr("*", "string(NULL) AS lang")
    model = language.fit_languages(docs_df, vocabulary_file(queries.LANGUAGE_PIECES))
    assert collect_sorted_tuples(
        language.identify_languages(docs_df, model), "lang_pred", "score"
    ) == [("und", 0)]
    assert collect_sorted_tuples(
        language.keep_identified(docs_df, model)
    ) == collect_sorted_tuples(docs_df)
