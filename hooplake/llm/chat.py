"""Build training examples from conversations with any number of speakers, one per speaker perspective.

Only built-in Spark functions are used. Each turn is rendered as `<|im_start|>HEADER`, a newline, the text,
`<|im_end|>` and a newline. The header is `assistant`, `system` or `user name=SPEAKER`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hooplake.operators.sequences import Sequences

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_SPANS = "array<struct<start: bigint, end: bigint>>"


def rotate_perspectives(
    turns: DataFrame, system_role: str = "system", turns_per_part: int = 512
) -> DataFrame:
    """Render each conversation once per speaker, with that speaker as the assistant and the others as named users.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are ignored. `role` identifies the speaker.
    Returns one row per `conv_id`, `speaker` and `part`, with:

    * `messages`: each turn's `role`, `name`, `content` and `train` flag;
    * `text`: the rendered turns;
    * `loss_spans`: half-open code point ranges to train on, covering the speaker's texts and their end tokens;
    * `n_turns` and `n_loss_chars`.

    Conversations longer than `turns_per_part` continue in parts 1, 2 and so on, which concatenate to the full
    text. No task ever holds more than `turns_per_part` turns of a conversation in a single row.

    Duplicate rows are dropped. Ties on turn number are broken by role, then text; null turn numbers sort last.
    Null text is treated as empty. A null role is rendered as an unnamed user, which like the system gets no
    perspective, so a conversation with only such turns produces no rows. Null ids form one conversation. To
    prevent special token and header injection, `<|` in a text or name becomes `< |`, and whitespace in a name `_`.
    """
    normalized = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        "role",
        F.coalesce("text", F.lit("")).alias("content"),
    )
    ordered = Sequences.of(
        normalized, ["conversation"], ["unnumbered", "turn", "role", "content"]
    ).distinct()
    numbered = ordered.with_running_sums(place=F.lit(1)).rows()
    by_part = numbered.groupBy(
        "conversation", F.floor((F.col("place") - 1) / turns_per_part).alias("part")
    )
    parts = by_part.agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "content"))).alias(
            "turns"
        )
    )
    speakers = normalized.filter(F.col("role") != system_role).select(
        "conversation", F.col("role").alias("speaker")
    )

    perspectives = parts.join(speakers.distinct(), "conversation").withColumn(
        "messages",
        F.transform(
            "turns", lambda turn: _build_message(turn, F.col("speaker"), system_role)
        ),
    )
    examples = perspectives.withColumn("loss_spans", _loss_spans(F.col("messages")))
    loss_chars = F.aggregate(
        "loss_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return examples.select(
        "conversation.conv_id",
        "speaker",
        "part",
        "messages",
        F.array_join(
            F.transform(
                "messages",
                lambda m: F.concat(_render_header(m), _render_body(m), F.lit("\n")),
            ),
            "",
        ).alias("text"),
        "loss_spans",
        F.size("messages").cast("bigint").alias("n_turns"),
        loss_chars.alias("n_loss_chars"),
    )


def _build_message(turn: Column, speaker: Column, system_role: str) -> Column:
    is_assistant = turn.role.eqNullSafe(speaker)
    is_system = turn.role.eqNullSafe(system_role)
    return F.struct(
        F.when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        F.when(
            ~is_assistant & ~is_system,
            F.regexp_replace(_escape_special_tokens(turn.role), r"\s", "_"),
        ).alias("name"),
        _escape_special_tokens(turn.content).alias("content"),
        is_assistant.alias("train"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _render_header(message: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.concat_ws(" name=", message.role, message["name"]),
        F.lit("\n"),
    )


def _render_body(message: Column) -> Column:
    return F.concat(message.content, F.lit(TURN_END))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc.length + F.length(_render_header(message))
        end = start + F.length(_render_body(message))
        appended = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message.train, appended).otherwise(acc.spans)
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).cast("bigint").alias("length"), F.array().cast(_SPANS).alias("spans")
    )
    return F.aggregate(messages, initial, accumulate_spans).spans
