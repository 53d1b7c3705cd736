"""Shared fixtures for the corpus tables."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from outlay.llm.inputs import SCHEMAS
from tests.helpers import make_arrow_table
from tests.llm.support import EDGE_CASE_TEXTS, SYLLABLES, generate_text


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


def make_edge_case_documents() -> list[dict]:
    rng = random.Random(0)
    languages = list(SYLLABLES) * 20
    texts = [(generate_text(i, 60 + i, lang), lang) for i, lang in enumerate(languages)]
    texts += [(text, None) for text in EDGE_CASE_TEXTS] + texts[:4]
    docs = [
        {
            "doc_id": i - 5,
            "text": text,
            "lang": lang,
            "source": rng.choice([*"aB\xe9", None]),
        }
        for i, (text, lang) in enumerate(texts)
    ]
    return docs + [
        docs[7],
        docs[7],
        docs[8] | {"doc_id": None},
        docs[9] | {"text": generate_text(99, 70)},
    ]


def make_edge_case_conversations() -> list[dict]:
    """Generate synthetic conversation turns, some of which contain chat template markers."""
    rng, texts = random.Random(1), [
        *EDGE_CASE_TEXTS,
        "### assistant: </turn>\n",
        "\\h \\",
    ]
    turns = [
        {
            "conv_id": rng.choice([*range(-2, 9), None]),
            "turn": rng.choice([*range(12), None]),
            "role": rng.choice(["user", "assistant", "assistant", "a: b", None]),
            "text": rng.choice(texts) if i % 3 == 0 else generate_text(i, 9),
        }
        for i in range(90)
    ]
    return turns + turns[:5]


def make_edge_case_embeddings() -> list[dict]:
    rng = random.Random(2)
    vectors = [[rng.gauss(0, 0.125) for _ in range(64)] for _ in range(130)]
    base_vector = vectors[0]
    vectors += [base_vector] * 30 + [
        [100 * x for x in base_vector],
        [0.0] * 64,
        base_vector[:3],
        [],
        None,
    ]
    vectors += [
        [invalid_value, *base_vector[1:]]
        for invalid_value in (None, math.nan, -math.inf)
    ]
    rows = [{"vec_id": i - 45, "embedding": vector} for i, vector in enumerate(vectors)]
    return rows + [rows[5], rows[6] | {"vec_id": None}]


def make_edge_case_pages() -> list[dict]:
    bodies = [*EDGE_CASE_TEXTS, "x" * 99, "\xe9" * 50] * 3 + [
        generate_text(i, 40) for i in range(9)
    ]
    return [
        {"page_id": 20 - i, "url": None, "html": html} for i, html in enumerate(bodies)
    ]


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls in all columns, edge-case text, and duplicate ids and rows."""
    labels = [{"doc_id": i, "quality": i % 5 and 1} for i in [*range(40), 3]]
    labels += [{"doc_id": None, "quality": 1}, {"doc_id": 41, "quality": None}]
    passages = [
        *EDGE_CASE_TEXTS[:-1],
        generate_text(0, 12),
        generate_text(1, 30),
        generate_text(1, 30),
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_documents(),
        labels=labels,
        conversations=make_edge_case_conversations(),
        embeddings=make_edge_case_embeddings(),
        pages=make_edge_case_pages(),
        benchmark=[
            {"item_id": i - 3 or None, "text": text} for i, text in enumerate(passages)
        ],
    )


@pytest.fixture(params=["sample_tables", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)
