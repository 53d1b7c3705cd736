"""End-to-end tests that each corpus pipeline stage's output propagates to the next stage."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from outlay.llm import queries
from outlay.llm.inputs import SCHEMAS, read_table, vocabulary_file
from outlay.sources.scratch import materialize_as_table
from tests.helpers import make_df, collect_dicts
from tests.llm.support import generate_text, add_conflicting_columns


def test_each_stage_applies_its_transformation(spark, odd_corpus):
    # The password is a dummy test value.
    row_with_secret = (
        900,
        generate_text(900, 80) + " password=made-up-1",
        "aa",
        "tiny",
        0,
    )
    docs_df = read_table(spark, odd_corpus, "documents")
    docs_df = add_conflicting_columns(
        docs_df.union(make_df(spark, [row_with_secret], SCHEMAS["documents"])),
        "score",
        "size",
    )
    input_dtypes = docs_df.dtypes
    results = [collect_dicts(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize_as_table(stage(spark, docs_df, odd_corpus))
        results.append(collect_dicts(docs_df))
    raw, filtered, deduplicated, redacted, mixed = (
        Counter(row["text"] for row in rows) for rows in results[:-1]
    )

    assert {
        text: raw[text] for text in raw if len(text or "") in range(300, 9999)
    }.items() <= (filtered.items())
    assert not filtered.keys() & {None, "", "12 34 $% <>"}
    labels = {row["doc_id"]: row["lang"] for row in results[0]}
    assert None in (labels[row["doc_id"]] for row in results[1])
    assert all(
        row["lang"] and labels[row["doc_id"]] in (None, row["lang"])
        for row in results[1]
    )
    assert deduplicated == Counter(filtered.keys()) != filtered
    redacted_text = row_with_secret[1].replace("made-up-1", "[REDACTED]")
    assert (deduplicated - redacted, redacted - deduplicated) == (
        {row_with_secret[1]: 1},
        {redacted_text: 1},
    )
    assert all(row["n_chars"] == len(row["text"]) for row in results[3])
    assert (
        mixed.keys() <= redacted.keys()
        and mixed[redacted_text] == max(mixed.values()) == 2
    )

    tokenizer = Tokenizer.from_file(str(vocabulary_file(queries.TOKENIZER)))
    expected = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in mixed.elements()
    )
    assert sorted(row["ids"] for row in results[-1]) == sorted(expected)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert (
        result_df.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        and result_df.isEmpty()
    )
