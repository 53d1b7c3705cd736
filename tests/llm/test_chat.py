"""Tests for prefix-target examples: lossless round trips and one reply per loss mask."""

import random
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from outlay.llm import chat, queries
from outlay.llm.inputs import SCHEMAS
from tests.helpers import make_df, collect_dicts, read_table_rows, collect_sorted_tuples
from tests.llm.support import assert_matches_sql, add_conflicting_columns


def conversations(spark, *rows: tuple):
    """Build a DataFrame of conversation turns. All turns in this file are synthetic."""
    return make_df(spark, list(rows), SCHEMAS["conversations"])


def test_round_trip_digests_match_input(spark, corpus):
    audit_df = queries.conversation_digests(spark, corpus)
    assert_matches_sql(audit_df, corpus, "conversation_digests")
    assert "Python" not in audit_df._jdf.queryExecution().executedPlan().toString()

    by_conversation = defaultdict(list)
    expected = set()
    for row in read_table_rows(corpus, "conversations"):
        sort_key = row["turn"] is None, row["turn"]
        by_conversation[row["conv_id"]].append(
            (sort_key, row["role"] or "", row["text"] or "")
        )
    for conv_id, turns in by_conversation.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        full_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        expected.add((conv_id, len(turns), full_hash, len(loss_text), loss_hash))
    assert set(collect_sorted_tuples(audit_df.drop("formatted_chars"))) == expected


def test_each_reply_yields_one_example_with_full_prefix(spark):
    turns_df = conversations(
        spark,
        (1, 3, "assistant", "\U0001f600 two"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "one"),
        (1, 4, "user", "bye"),
        (2, 0, "user", "unanswered"),
    )
    first = "### user: hi</turn>\n### assistant: one</turn>\n"
    second = first + "### assistant: \U0001f600 two</turn>\n"
    examples = collect_sorted_tuples(
        chat.expand_examples(
            add_conflicting_columns(turns_df, "turns", "total", "n_turns")
        )
    )
    assert [(text, text[start:end]) for _, _, text, start, end, *_ in examples] == [
        (first, "one"),
        (second, "\U0001f600 two"),
    ]


def test_control_strings_in_roles_and_texts_round_trip(spark):
    rng = random.Random(0)
    parts = [
        "\\",
        "#",
        "###",
        "### assistant: ",
        "</turn>",
        "</",
        "turn>",
        "\n",
        ": ",
        *"bhec ",
    ]

    def random_text() -> str:
        return "".join(rng.choices(parts, k=rng.randint(0, 6)))

    turns_by_id = {
        conv_id: [
            (rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id in turns_by_id
        for i, turn in enumerate(turns_by_id[conv_id])
    ]
    examples_df = chat.expand_examples(
        conversations(spark, *rows), keep_unanswered=True
    )
    parsed_df = examples_df.withColumns(
        {"turns": chat.parse_turns("text"), "loss": chat.trained_text()}
    )
    for example in collect_dicts(parsed_df):
        prefix = turns_by_id[example["conv_id"]][: example["n_turns"]]
        assert [tuple(turn.values()) for turn in example["turns"]] == prefix
        assert example["loss"] == (
            prefix[-1][1] if prefix[-1][0] == "assistant" else ""
        )
        assert (
            example["text"].count("</turn>")
            == example["text"].count("###")
            == len(prefix)
        )
    assert collect_sorted_tuples(
        examples_df.filter("is_complete"), "conv_id", "n_turns"
    ) == [(conv_id, 4) for conv_id in turns_by_id]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    turns_df = conversations(
        spark,
        (None, None, "assistant", None),
        (None, 1, "user", "b" * 200_000),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, "who"),
    )
    ((parsed,),) = collect_sorted_tuples(
        chat.expand_examples(turns_df).select(chat.parse_turns("text"))
    )
    user_turns = [("user", "a"), ("user", "a"), ("user", "b" * 200_000)]
    assert list(map(tuple, parsed)) == [("", "who"), *user_turns, ("assistant", "")]


def test_long_conversation_examples_are_distributed_across_partitions(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", str(i)) for i in range(1000)]
    unanswered_rows = [(2, i, "user", "") for i in range(100)]
    examples_df = chat.expand_examples(conversations(spark, *rows, *unanswered_rows))
    actual = collect_sorted_tuples(
        examples_df.select("n_turns", chat.trained_text(), F.spark_partition_id())
    )
    assert [row[:2] for row in actual] == [(i + 1, str(i)) for i in range(1, 1000, 2)]
    assert len({partition_id for *_, partition_id in actual}) > 4


def test_audit_includes_long_conversations_without_reshuffling_short_ones(spark):
    lengths = {1: 64, 2: 65, 3: 300}
    rows = [
        (conv_id, i, "assistant", str(i))
        for conv_id in lengths
        for i in range(lengths[conv_id])
    ]
    examples_df = chat.expand_examples(
        conversations(spark, *rows), keep_unanswered=True
    )
    assert collect_sorted_tuples(
        chat.audit_examples(examples_df), "conv_id", "n_turns", "loss_sha256"
    ) == [
        (
            conv_id,
            n_turns,
            sha256("".join(map(str, range(n_turns))).encode()).hexdigest(),
        )
        for conv_id, n_turns in lengths.items()
    ]
    short_audit_df = chat.audit_examples(examples_df.filter("NOT is_dealt"))
    assert (
        short_audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hash")
        <= 1
    )
