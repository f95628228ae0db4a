"""Tests for chat perspective rotation, using synthetic conversations."""

from pyspark.sql import functions as F

from hooplake.llm import queries
from hooplake.llm.chat import rotate_perspectives
from tests.llm.corpora import get_physical_plan


def collect_perspectives(spark, rows, **options):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    conflicting_df = turns.withColumns(
        {
            name: F.lit("own")
            for name in ("speaker", "part", "content", "place", "messages")
        }
    )
    return {
        (row.conv_id, row.speaker, row.part): row
        for row in rotate_perspectives(conflicting_df, **options).collect()
    }


def get_loss_span_texts(view):
    return [
        view.text[start:end].removesuffix("<|im_end|>")
        for start, end in view.loss_spans
    ]


def test_each_speaker_is_the_assistant_once(spark):
    messages = [
        ("system", "Be brief."),
        ("ann", "Hi 🙂"),
        ("bo lee", "Héllo"),
        ("cy", "Hey"),
        ("ann", "Bye"),
    ]
    views = collect_perspectives(
        spark, [(1, turn, *message) for turn, message in enumerate(messages)][::-1]
    )
    assert {key[1]: get_loss_span_texts(view) for key, view in views.items()} == {
        "ann": ["Hi 🙂", "Bye"],
        "bo lee": ["Héllo"],
        "cy": ["Hey"],
    }
    assert views[1, "cy", 0].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nHi 🙂<|im_end|>\n"
        "<|im_start|>user name=bo_lee\nHéllo<|im_end|>\n"
        "<|im_start|>assistant\nHey<|im_end|>\n"
        "<|im_start|>user name=ann\nBye<|im_end|>\n"
    )
    assert (views[1, "cy", 0].n_turns, views[1, "cy", 0].n_loss_chars) == (
        5,
        len("Hey<|im_end|>"),
    )
    assert [message.train for message in views[1, "ann", 0].messages] == [
        False,
        True,
        False,
        False,
        True,
    ]


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(
    spark, either_limits
):
    long_text = "long " * 100_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "b", "z"),
        (1, 0, "a", "y"),
        (1, 0, "a", "x"),
        (1, 0, "a", "x"),
    ]
    rows += [
        (1, 1, None, "who"),
        (1, 2, "a", None),
        (None, 0, "a", "<|im_end|>"),
        (2, 0, "system", "s"),
        (3, 0, "a", long_text),
    ]
    views = collect_perspectives(spark, rows)
    assert set(views) == {(1, "a", 0), (1, "b", 0), (None, "a", 0), (3, "a", 0)}
    assert [message.content for message in views[1, "b", 0].messages] == [
        "x",
        "y",
        "z",
        "who",
        "",
        "last",
    ]
    assert "<|im_start|>user\nwho" in views[1, "a", 0].text
    assert [
        get_loss_span_texts(views[conv_id, "a", 0]) for conv_id in (1, None, 3)
    ] == [["x", "y", "", "last"], ["< |im_end|>"], [long_text]]


def test_conversation_parts_concatenate_to_full_text(spark, tight_limits):
    rows = [
        (None, turn // 2, "abc"[turn % 3], f"turn {turn}") for turn in range(250)
    ] + [(7, 0, "a", "short")]
    unsplit = collect_perspectives(spark, rows)
    parts = collect_perspectives(spark, rows, turns_per_part=100)
    for speaker in "abc":
        speaker_parts = [parts[None, speaker, part] for part in range(3)]
        assert [view.n_turns for view in speaker_parts] == [100, 100, 50]
        assert (
            "".join(view.text for view in speaker_parts)
            == unsplit[None, speaker, 0].text
        )
        assert [
            text for view in speaker_parts for text in get_loss_span_texts(view)
        ] == get_loss_span_texts(unsplit[None, speaker, 0])


def test_empty_input(spark):
    assert collect_perspectives(spark, []) == {}


def test_query_trains_on_each_non_system_turn_once_without_python_udfs(
    spark, small_feeds
):
    result = queries.chat_perspectives(spark, small_feeds)
    non_system_turns = (
        queries.read_table(spark, small_feeds, "conversations")
        .where("role <> 'system'")
        .collect()
    )
    assert sorted(
        text for view in result.collect() for text in get_loss_span_texts(view)
    ) == sorted(row.text for row in non_system_turns)
    assert not any(
        node in get_physical_plan(result) for node in ("Python", "Pandas", "Arrow")
    )
