"""Test chat formatting with exact round trips. All turns are synthetic."""

import hashlib
from random import Random

import pyarrow as pa
import pytest

from marketframe.llm.chat import ChatFormat, ChatTemplate, format_chats, parse_chats
from marketframe.llm.queries import chat_digests
from marketframe.sources.frames import create_local_df
from tests.llm.support import collect_by_id, random_text, with_clashing_columns

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


@pytest.fixture(scope="module")
def chat(spark):
    return ChatFormat(spark)


@pytest.mark.parametrize("learn_close", [False, True])
def test_segments_are_encoded_separately_and_loss_mask_covers_only_responses(
    spark, learn_close
):
    chat = ChatFormat(spark, ChatTemplate(learn_close=learn_close))
    turns = create_local_df(
        spark, [(1, 1, "assistant", " world"), (1, 0, "user", "Hello")], TURNS_SCHEMA
    )
    row = format_chats(turns, chat).first()
    texts = pa.array(["user", "Hello", "assistant", " world"])
    user, hello, assistant, world = chat.tokenizer.codec().encode(texts).to_pylist()
    prompt_ids = [50257, *user, 50258, *hello, 50259, 50257, *assistant, 50258]
    assert row.input_ids == [*prompt_ids, *world, 50259]
    assert row.loss_mask == [False] * len(prompt_ids) + [True] * len(world) + [
        learn_close
    ]


def test_text_cannot_inject_control_tokens(spark, chat):
    fragments = [
        "<turn>",
        "</turn>",
        "<say>",
        "<|endoftext|>",
        "\\",
        "<",
        "turn>",
        "\n",
        "é",
        "😀",
    ]
    rng = Random(0)
    texts = ["".join(rng.choices(fragments, k=8)) for _ in range(200)]
    rows = [(conv_id, 0, text, text) for conv_id, text in enumerate(texts)]
    rows += [(conv_id, 1, "assistant", text) for conv_id, text in enumerate(texts)]
    parsed = collect_by_id(
        parse_chats(
            format_chats(create_local_df(spark, rows, TURNS_SCHEMA), chat), chat
        ),
        "conv_id",
    )
    for conv_id, text in enumerate(texts):
        assert parsed[conv_id].turns == [(text, text), ("assistant", text)]
        assert parsed[conv_id].loss_text == text
        assert [
            parsed[conv_id].formatted.count(control) for control in fragments[:4]
        ] == [2, 2, 2, 0]


def test_null_and_duplicate_turns_are_ordered_deterministically(spark, chat):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    turns = create_local_df(
        spark,
        [*rows, rows[1], (None, 0, "assistant", random_text(0, 50_000))],
        TURNS_SCHEMA,
    )
    digests = collect_by_id(chat_digests(with_clashing_columns(turns)), "conv_id")
    expected_transcript = b"\n\nuser\na\nuser\nb\nuser\nb\nuser\nlast\n"
    assert digests[1][1:4] == (5, hashlib.sha256(expected_transcript).hexdigest(), 0)
    assert (
        digests[None].loss_sha256
        == hashlib.sha256(random_text(0, 50_000).encode()).hexdigest()
    )


def test_long_conversation_is_split_into_parts(spark, chat):
    turns = create_local_df(
        spark, [(1, n, "assistant", f"{n},") for n in range(25)], TURNS_SCHEMA
    )
    parts = (
        parse_chats(format_chats(turns, chat, turns_per_part=10), chat)
        .orderBy("part")
        .collect()
    )
    assert [len(part.turns) for part in parts] == [10, 10, 5]
    assert "".join(part.loss_text for part in parts) == "".join(
        f"{n}," for n in range(25)
    )


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(create_local_df(spark, [], TURNS_SCHEMA)).isEmpty()


def test_rejects_control_string_that_cannot_be_escaped(spark):
    with pytest.raises(ValueError, match="control string"):
        ChatFormat(spark, ChatTemplate(say="\n"))
