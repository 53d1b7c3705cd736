"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each turn is rendered as `### role: text</turn>` plus a newline. Every assistant turn becomes one
training example, with all preceding turns as context and a loss mask covering only its own text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.columns import as_column, prevent_pushdown
from outlay.llm.columns import text_or_empty
from outlay.session import get_shuffle_partitions

ASSISTANT = "assistant"

_OPEN, _AFTER_ROLE, _CLOSE = "### ", ": ", "</turn>\n"
# Delimiter escapes. Backslashes are escaped first, so every output backslash starts an escape.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {":": r"\c"}
_EXAMPLES_PER_BLOCK = 32


def expand_examples(turns: DataFrame, keep_unanswered: bool = False) -> DataFrame:
    """Build one training example per assistant row of `turns` (conv_id, turn, role, text).

    Each example has `conv_id`, `n_turns`, `text`, and a loss mask given as the zero-based code
    point range [`loss_start`, `loss_end`). `is_complete` marks the example containing all turns.
    With `keep_unanswered`, a conversation that does not end in an assistant turn also gets a
    complete example, with an empty mask, so that no turn is dropped.

    Turns are ordered by `turn`, nulls last, then by role and text. Duplicate rows are preserved. A
    null role or text is treated as empty, rows with a null `conv_id` form one conversation, and
    other columns are ignored. Texts are never truncated, and empty input returns no examples.

    A task holds no more of a conversation than its last example contains. Total example size is
    quadratic in conversation length, so the examples of long conversations are repartitioned
    across tasks and flagged with `is_dealt`.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )
    grouped_df = turns.groupBy("conv_id").agg(
        sorted_turns.alias("turns"), F.count("*").alias("total")
    )

    def is_example_end(n_turns: Column) -> Column:
        is_reply = F.element_at("turns", n_turns)["role"] == ASSISTANT
        return is_reply | (F.lit(keep_unanswered) & (n_turns == F.col("total")))

    example_ends = F.filter(F.sequence(F.lit(1), F.size("turns")), is_example_end)
    rendered = F.transform("turns", _render_turn)
    conversations = grouped_df.withColumn("ends", example_ends).withColumn(
        "turns", rendered
    )
    is_long = F.col("total") > 2 * _EXAMPLES_PER_BLOCK
    short_df = _build_examples(conversations.filter(~is_long), is_dealt=False)
    return short_df.union(
        _build_examples(
            _repartition_example_blocks(conversations.filter(is_long)), is_dealt=True
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse an example's text back into an array of (role, text) turns."""

    def parse_turn(turn: Column) -> Column:
        role_end = F.instr(turn, _AFTER_ROLE)
        role = F.substr(turn, F.lit(len(_OPEN) + 1), role_end - len(_OPEN) - 1)
        content = F.substr(turn, role_end + len(_AFTER_ROLE))
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(content, _TEXT_ESCAPES).alias("text"),
        )

    return F.transform(F.array_remove(F.split(as_column(text), _CLOSE), ""), parse_turn)


def trained_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    target_text = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    return _unescape(target_text, _TEXT_ESCAPES)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from examples, to reconcile with the input.

    `turns_sha256` covers the role and text of all turns, each followed by a newline. `loss_sha256`
    covers the target texts in order. The examples must be built with `keep_unanswered`.
    """
    # Examples that were not repartitioned are still co-located by conv_id and need no new shuffle.
    return _audit(examples.filter("NOT is_dealt")).union(
        _audit(examples.filter("is_dealt"))
    )


def _audit(examples: DataFrame) -> DataFrame:
    parsed_df = examples.select(
        "conv_id",
        F.length("text").alias("chars"),
        F.struct("n_turns", trained_text().alias("text")).alias("reply"),
        prevent_pushdown(F.when(F.col("is_complete"), parse_turns("text"))).alias(
            "turns"
        ),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    totals_df = parsed_df.groupBy("conv_id").agg(
        F.max(F.size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
    )
    return totals_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _render_turn(turn: Column) -> Column:
    """Return a turn's rendered text and its loss mask length, in characters, as a target."""
    role = _escape(turn["role"], _ROLE_ESCAPES)
    text = _escape(turn["text"], _TEXT_ESCAPES)
    rendered = F.concat(F.lit(_OPEN), role, F.lit(_AFTER_ROLE), text, F.lit(_CLOSE))
    loss_chars = F.when(turn["role"] == ASSISTANT, F.length(text)).otherwise(0)
    return F.struct(rendered.alias("written"), loss_chars.alias("trained"))


def _repartition_example_blocks(conversations: DataFrame) -> DataFrame:
    """Repartition conversations into blocks of examples, each with only the turns it needs."""
    block_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(_EXAMPLES_PER_BLOCK))
    return (
        conversations.withColumn(
            "start", F.explode(F.when(F.size("ends") > 0, block_starts))
        )
        .withColumn("ends", F.slice("ends", "start", _EXAMPLES_PER_BLOCK))
        .withColumn("turns", F.slice("turns", 1, F.array_max("ends")))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "start"
        )
        .drop("start")
    )


def _build_examples(conversations: DataFrame, is_dealt: bool) -> DataFrame:
    targets_df = conversations.withColumn("n_turns", F.explode("ends"))
    text = F.array_join(F.slice("turns", 1, "n_turns")["written"], "")
    examples = targets_df.withColumn("text", text).withColumn(
        "end", F.length("text") - len(_CLOSE)
    )
    return examples.select(
        "conv_id",
        "n_turns",
        "text",
        (F.col("end") - F.element_at("turns", F.col("n_turns"))["trained"]).alias(
            "loss_start"
        ),
        F.col("end").alias("loss_end"),
        (F.col("n_turns") == F.col("total")).alias("is_complete"),
        F.lit(is_dealt).alias("is_dealt"),
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    for reserved, escape in escapes.items():
        text = F.replace(text, F.lit(reserved), F.lit(escape))
    return text


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    for reserved, escape in reversed(escapes.items()):
        text = F.replace(text, F.lit(escape), F.lit(reserved))
    return text
