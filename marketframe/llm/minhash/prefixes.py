"""Prefix filtering: index each signature by its rarest tokens, ranked by corpus frequency."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from marketframe.llm.arrays import (
    list_sums,
    mix64,
    lengths_to_offsets,
    pack_ints,
    to_list_array,
)
from marketframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_stream,
    select_id_and_text,
)
from marketframe.llm.joins import materialize_to_parquet
from marketframe.llm.messages import (
    MESSAGE_SCHEMA,
    read_replies,
    sum_counts,
    to_messages,
)
from marketframe.llm.minhash.signatures import MinHash
from marketframe.llm.text import to_utf8_buffer

_TOKENS_PER_BLOCK = 1 << 17
_BLOCKS_PER_BUCKET = 2


def build_signature_blocks(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Materialize numbered blocks of ``documents`` with their MinHash ``signatures``.

    Each document has a ``doc_id``, ``n_shingles``, and a 128-bit ``set_hash`` of its shingles.
    """

    def compute_signatures(batch: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        set_hashes = np.column_stack(
            [list_sums(shingles, offsets), list_sums(mix64(shingles), offsets)]
        )
        fields = (
            batch["doc_id"],
            np.diff(offsets),
            [row.tobytes() for row in set_hashes],
        )
        documents = pa.StructArray.from_arrays(
            fields, ["doc_id", "n_shingles", "set_hash"]
        )
        return documents, minhash.signatures(shingles, offsets)

    def build_block(parts: list[tuple[pa.StructArray, np.ndarray]]) -> Columns:
        documents = pa.concat_arrays([part_docs for part_docs, _ in parts])
        return {
            "documents": to_list_array(documents, lengths_to_offsets([len(documents)])),
            "signatures": [b"".join(signatures.tobytes() for _, signatures in parts)],
        }

    def generate_blocks(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(compute_signatures(batch))
            if sum(signatures.size for _, signatures in buffer) >= _TOKENS_PER_BLOCK:
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    schema = (
        "documents array<struct<doc_id: long, n_shingles: long, set_hash: binary>>, "
        "signatures binary"
    )
    blocks = map_stream(select_id_and_text(docs), generate_blocks, schema)
    return materialize_to_parquet(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def build_rare_prefixes(blocks: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the documents from ``build_signature_blocks`` that may have a near duplicate.

    Each row includes a ``sketch`` and a ``prefix``. The prefix lists those of the document's rarest
    tokens that also occur in another signature, each with its corpus ``frequency``.
    """
    n_buckets = max(1, math.ceil(blocks.count() / _BLOCKS_PER_BUCKET))
    prefix_length = minhash.prefix_length

    def decode_signatures(block: pa.RecordBatch) -> np.ndarray:
        return (
            to_utf8_buffer(block["signatures"])[0]
            .view(np.uint64)
            .reshape(-1, minhash.coordinates)
        )

    def count_block_tokens(block: pa.RecordBatch) -> Columns:
        tokens, counts = np.unique(decode_signatures(block), return_counts=True)
        return to_messages(block["block"][0], tokens, counts, n_buckets)

    def aggregate_counts(messages: pa.RecordBatch, _: np.ndarray) -> Columns:
        _, totals, indices_per_message = sum_counts(messages)
        packed_totals = [pack_ints(totals[indices]) for indices in indices_per_message]
        return {
            "block": messages["block"],
            "bucket": messages["bucket"],
            "totals": packed_totals,
        }

    def select_prefixes(
        block: pa.RecordBatch, block_replies: pa.RecordBatch
    ) -> Columns:
        totals = read_replies(block_replies, "totals")
        signatures = decode_signatures(block)
        documents = block["documents"].flatten()
        tokens, token_indices = np.unique(signatures, return_inverse=True)
        sorted_keys = np.sort(
            totals.astype(np.int64)[token_indices] * len(tokens) + token_indices, axis=1
        )
        frequencies, prefix_indices = np.divmod(
            sorted_keys[:, :prefix_length], len(tokens)
        )
        is_shared = frequencies > 1
        postings = pa.StructArray.from_arrays(
            [tokens.view(np.int64)[prefix_indices[is_shared]], frequencies[is_shared]],
            ["token", "frequency"],
        )
        candidate_rows = np.flatnonzero(is_shared[:, -1])
        return {
            **{
                field.name: documents.field(field.name).take(candidate_rows)
                for field in documents.type
            },
            "sketch": [
                sketch.tobytes()
                for sketch in minhash.sketches(signatures[candidate_rows])
            ],
            "prefix": to_list_array(
                postings, lengths_to_offsets(is_shared[candidate_rows].sum(axis=1))
            ),
        }

    requests = map_batches(
        blocks.drop("documents"), count_block_tokens, MESSAGE_SCHEMA, batch_bytes=1
    )
    schema = "block long, bucket long, totals binary"
    replies = materialize_to_parquet(
        map_groups(requests, ["bucket"], [], aggregate_counts, schema)
    )
    schema = (
        "doc_id long, n_shingles long, set_hash binary, sketch binary, "
        "prefix array<struct<token: long, frequency: long>>"
    )
    return map_cogroups(blocks, replies, ["block"], select_prefixes, schema)
