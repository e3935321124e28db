"""Convert conversations to token ids and loss masks for training.

A turn is formatted as ``<turn>role<say>text</turn>``. Roles and texts are tokenized separately and
the three markers are inserted as reserved ids, so no token spans a boundary and message text cannot
inject a turn.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, struct

from marketframe.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
)
from marketframe.llm.batches import (
    Batches,
    Columns,
    map_groups,
    map_stream,
    sanitize_text,
)
from marketframe.llm.bpe import Codec, Tokenizer, Vocabulary, load_vocabulary

TURNS_PER_PART = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """The turn markers, and the roles whose text is included in the loss.

    Markers must have at least two characters and no backslash. If ``learn_close`` is set, the loss
    also includes the closing marker of those roles' turns.
    """

    open: str = "<turn>"
    say: str = "<say>"
    close: str = "</turn>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_close: bool = False


class ChatFormat:
    """A chat template bound to a vocabulary. The markers get the next three unused token ids."""

    def __init__(
        self,
        spark: SparkSession,
        template: ChatTemplate = ChatTemplate(),
        vocabulary: Vocabulary | None = None,
    ) -> None:
        vocabulary = vocabulary or load_vocabulary()
        markers = [template.open, template.say, template.close]
        control_tokens = [
            *markers,
            *(special.decode() for special in vocabulary.specials),
        ]
        if any(len(token) < 2 or "\\" in token for token in control_tokens):
            raise ValueError(
                "a control string needs two or more characters and no backslash"
            )
        pieces = [*vocabulary.pieces, *(marker.encode() for marker in markers)]
        self.template = template
        self.open_id, self.say_id, self.close_id = range(
            len(vocabulary.pieces), len(pieces)
        )
        self.tokenizer = Tokenizer.of(spark, vocabulary._replace(pieces=pieces))
        self._control_start = re.compile(
            "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_tokens)
        )

    def escape(self, text: str) -> str:
        r"""Double each backslash and break each control string with one, as in ``<\/turn>``."""
        return self._control_start.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    @staticmethod
    def unescape(text: str) -> str:
        """Undo ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


def format_chats(
    turns: DataFrame, chat_format: ChatFormat, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Tokenize ``conv_id, turn, role, text`` rows into ``conv_id, part, input_ids, loss_mask``.

    Each conversation produces one row, unless its turn numbers reach ``turns_per_part``, in which
    case it is split into parts that separate tasks can assemble. Nothing is truncated.

    Turns are ordered by turn number, with ties broken by role and then text. Turns with a null
    number come last, in a null part. A null role or text is treated as empty. Duplicate rows are
    kept as separate turns. Rows with a null ``conv_id`` form one conversation. Empty input produces
    empty output.
    """

    def assemble_parts(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Columns:
        ids, mask, turn_offsets = _encode_turns(batch, chat_format)
        return {
            "conv_id": batch["conv_id"].take(group_offsets[:-1]),
            "part": batch["part"].take(group_offsets[:-1]),
            "input_ids": to_list_array(ids, turn_offsets[group_offsets]),
            "loss_mask": to_list_array(mask, turn_offsets[group_offsets]),
        }

    id_cols = (col(name).cast("long").alias(name) for name in ("conv_id", "turn"))
    part_col = floor(col("turn") / turns_per_part).alias("part")
    turns_with_part = turns.select(
        *id_cols, part_col, sanitize_text("role"), sanitize_text("text")
    )
    return map_groups(
        turns_with_part.withColumn("group", struct("conv_id", "part").cast("string")),
        ["group"],
        ["turn", "role", "text"],
        assemble_parts,
        "conv_id long, part long, input_ids array<int>, loss_mask array<boolean>",
    )


def parse_chats(formatted: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Decode the output of ``format_chats`` using only its token ids and loss masks.

    Returns ``conv_id``, ``part``, ``turns`` (the role and text of each turn), ``loss_text`` (the
    text selected by the loss mask) and ``formatted`` (the full text, with markers and escapes).
    """

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        codec = chat_format.tokenizer.codec()
        for batch in batches:
            yield {
                "conv_id": batch["conv_id"],
                "part": batch["part"],
                **_read(batch, chat_format, codec),
            }

    return map_stream(
        formatted.select("conv_id", "part", "input_ids", "loss_mask"),
        decode_batches,
        "conv_id long, part long, turns array<struct<role: string, text: string>>, "
        "loss_text string, formatted string",
    )


def _encode_turns(
    turns: pa.RecordBatch, chat_format: ChatFormat
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids and loss mask of ``turns``, and the turn offsets."""
    segments = [*turns["role"].to_pylist(), *turns["text"].to_pylist()]
    escaped = pa.array(map(chat_format.escape, segments), pa.large_string())
    segment_ids, segment_offsets = from_lists(
        chat_format.tokenizer.codec().encode(escaped)
    )
    role_lengths, text_lengths = np.split(np.diff(segment_offsets), 2)
    offsets = lengths_to_offsets(role_lengths + text_lengths + 3)
    open_pos = offsets[:-1]
    say_pos = offsets[:-1] + 1 + role_lengths
    close_pos = offsets[1:] - 1

    ids = np.empty(offsets[-1], np.int32)
    ids[open_pos], ids[say_pos], ids[close_pos] = (
        chat_format.open_id,
        chat_format.say_id,
        chat_format.close_id,
    )
    ids[concat_ranges(np.append(open_pos, say_pos) + 1, np.diff(segment_offsets))] = (
        segment_ids
    )

    # Build the mask as a prefix sum of +1 at the start of each loss span and -1 at its end.
    loss_roles = pa.array(chat_format.template.learned_roles, turns["role"].type)
    is_loss_turn = pc.is_in(turns["role"], loss_roles).to_numpy(zero_copy_only=False)
    deltas = np.zeros(len(ids) + 1, np.int8)
    deltas[say_pos[is_loss_turn] + 1] += 1
    deltas[close_pos[is_loss_turn] + chat_format.template.learn_close] -= 1
    return ids, np.cumsum(deltas[:-1], dtype=np.int8) > 0, offsets


def _read(batch: pa.RecordBatch, chat_format: ChatFormat, codec: Codec) -> Columns:
    ids, offsets = from_lists(batch["input_ids"])
    open_pos, say_pos, close_pos = (
        np.flatnonzero(ids == marker_id)
        for marker_id in (chat_format.open_id, chat_format.say_id, chat_format.close_id)
    )

    def decode_texts(positions: np.ndarray, text_offsets: np.ndarray) -> pa.Array:
        decoded = codec.decode(to_list_array(ids[positions], text_offsets))
        return pa.array([chat_format.unescape(text) for text in decoded], pa.string())

    def decode_between(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return decode_texts(
            concat_ranges(starts + 1, ends - starts - 1),
            lengths_to_offsets(ends - starts - 1),
        )

    turns = pa.StructArray.from_arrays(
        [decode_between(open_pos, say_pos), decode_between(say_pos, close_pos)],
        ["role", "text"],
    )
    loss_pos = np.flatnonzero(
        from_lists(batch["loss_mask"])[0] & (ids != chat_format.close_id)
    )
    return {
        "turns": to_list_array(turns, np.searchsorted(open_pos, offsets)),
        "loss_text": decode_texts(loss_pos, np.searchsorted(loss_pos, offsets)),
        "formatted": codec.decode(batch["input_ids"]),
    }
