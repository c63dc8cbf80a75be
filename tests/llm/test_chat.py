"""Tests for chat formatting, parsing and digests. All chat turns are synthetic."""

import random
from collections import defaultdict

import pytest

from castlake.execution import create_small_df
from castlake.llm.chat import ChatTemplate, digest_chats, format_chats, parse_chats
from tests.llm import corpus
from tests.support import get_executed_plan, sort_rows, collect_sorted_rows

CUSTOM_TEMPLATE = ChatTemplate(
    begin="«go»",
    roles={"user": ("<|user|>", "<|end|>"), "assistant": ("<|bot|>", "<|end|>")},
    other=("<|as|>", "<|says|>", "<|end|>"),
)


def make_turns_df(spark, rows):
    return create_small_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def adversarial_turns(template):
    rng = random.Random(4)
    partial_tokens = [
        fragment for token in template.controls for fragment in (token[:2], token[2:])
    ]
    fragments = [
        *template.controls,
        *partial_tokens,
        "\\",
        "\\\\",
        "\n",
        "é😀",
        "word ",
        "<\\/s>",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        None,
        "",
        *template.other,
    ]
    rows = [
        (conv_id, rng.choice([None, *range(-2, 9)]), rng.choice(roles), text)
        for conv_id in [None, *range(60)]
        for text in [
            None,
            *("".join(rng.choices(fragments, k=size)) for size in range(6)),
        ]
    ]
    rows += [(-1, turn, "assistant", str(turn)) for turn in range(300)]
    return [
        *rows,
        *rows[:20],
        (-2, 0, "assistant", "é</s>" * 400_000),
        (-2, 1, "user", "end"),
    ]


def test_default_template_renders_text_and_loss_spans(spark):
    rows = [(1, 2, "assistant", "é </s>"), (1, 1, "user", "a\\b"), (1, 3, "tool", None)]
    (row,) = format_chats(make_turns_df(spark, rows)).collect()
    assert row.text == r"<s>[INST]a\\b[/INST][ANSWER]é <\/s></s>[ROLE]tool[TEXT][/TEXT]"
    assert [row.text[span.start : span.end] for span in row.loss_spans] == [r"é <\/s>"]


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_turns_round_trip_in_single_and_multipart_chats(spark, template):
    rows = adversarial_turns(template)
    chats = defaultdict(list)
    for conv_id, turn, role, text in rows:
        chats[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    turns_df = corpus.with_conflicting_columns(
        make_turns_df(spark, rows), "part", "turns", "chat"
    )
    formatted_df = format_chats(turns_df, template, part_turns=4)
    parts_by_conv = defaultdict(list)
    for row in (
        parse_chats(formatted_df, template)
        .orderBy(formatted_df.part.asc_nulls_last())
        .collect()
    ):
        parts_by_conv[row.conv_id].append(row)
    assert len(parts_by_conv[-1]) == 75

    expected = []
    for conv_id, chat in chats.items():
        chat = [turn[2:] for turn in sorted(chat)]
        full_text = "".join(part.text for part in parts_by_conv[conv_id])
        assert [
            tuple(turn) for part in parts_by_conv[conv_id] for turn in part.turns
        ] == chat
        assert full_text.rfind(template.begin) == 0
        turns_digest = corpus.sha256(
            "".join(f"{role}\n{text}\n" for role, text in chat)
        )
        loss_text = "".join(text for role, text in chat if role == "assistant")
        expected.append(
            (
                conv_id,
                len(chat),
                turns_digest,
                len(loss_text),
                corpus.sha256(loss_text),
                len(full_text),
            )
        )
    assert collect_sorted_rows(digest_chats(formatted_df, template)) == sort_rows(
        expected
    )


def test_part_size_limit_holds_with_duplicate_and_null_turn_numbers(spark, tiny_slices):
    chats = {
        1: [
            (0, "user", "first"),
            *[(3, "assistant", "again")] * 200,
            (2**40, "user", "last"),
        ],
        2: [
            (-5, "system", "first"),
            *((None, "user", f'é\x00"{n:03}') for n in range(150)),
        ],
        3: [(90, "user", "left as it is")],
        None: [
            (7, role, f"{n // 3:02}")
            for role in ("assistant", "user")
            for n in range(60)
        ],
    }
    rows = [(conv_id, *turn) for conv_id, chat in chats.items() for turn in chat]
    random.Random(0).shuffle(rows)
    parsed_df = parse_chats(format_chats(make_turns_df(spark, rows), part_turns=8))
    parts = parsed_df.orderBy("part").collect()
    assert max(len(part.turns) for part in parts) == 8
    assert [(part.conv_id, part.part) for part in parts if part.whole] == [(3, 11)]
    for conv_id, chat in chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            turn[1:] for turn in chat
        ]
        assert "".join(part.text for part in conv_parts).rfind("<s>") == 0


def test_single_part_chats_are_grouped_in_one_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    formatted_df = format_chats(
        make_turns_df(spark, [(1, 1, "user", "a"), (2, None, "user", "b")])
    )
    # The other two exchanges only shuffle each conversation's first part number.
    assert get_executed_plan(formatted_df).count("Exchange") == 3
    assert collect_sorted_rows(formatted_df, "conv_id", "whole") == [
        (1, True),
        (2, True),
    ]


def test_single_and_multipart_digests_share_grouping_shuffle(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    turns_df = make_turns_df(
        spark, [(1, 1, "user", "a"), (2, 1, "user", "b"), (2, 9, "user", "c")]
    )
    digests_df = digest_chats(format_chats(turns_df, part_turns=4))
    assert get_executed_plan(digests_df).count("partial_collect_list") == 1


def test_handles_empty_input(spark):
    assert digest_chats(format_chats(make_turns_df(spark, []))).collect() == []


@pytest.mark.parametrize("begin", ["", "<", "[INST]", "[INST]x", "##", "a\\b", "]x"])
def test_rejects_ambiguous_templates(begin):
    with pytest.raises(ValueError):
        ChatTemplate(begin=begin)
