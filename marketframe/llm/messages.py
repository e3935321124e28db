"""Count or look up hashes in packed batches when there are too many to shuffle as single rows.

Each block of texts sorts its distinct hashes and sends one message to each bucket (a hash range).
Replies preserve that order, so they do not need to repeat the hashes. A bucket receives each hash
at most once per block, so frequent hashes do not cause skew.
"""

import numpy as np
import pyarrow as pa

from marketframe.llm.arrays import pack_ints, run_offsets, unpack_ints
from marketframe.llm.batches import Columns
from marketframe.llm.text import to_utf8_buffer

MESSAGE_SCHEMA = "block long, bucket long, hashes binary, counts binary"


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition hashes into ``n_buckets`` equal-width buckets and return the bucket ids."""
    return ((hashes >> 32) * n_buckets >> 32).view(np.int64)


def to_messages(
    block_id: pa.Scalar, hashes: np.ndarray, counts: np.ndarray, n_buckets: int
) -> Columns:
    """Pack a block's sorted, distinct hashes and their counts into ``MESSAGE_SCHEMA`` rows."""
    buckets = assign_buckets(hashes, n_buckets)
    offsets = run_offsets(buckets)
    return {
        "block": pa.repeat(block_id, len(offsets) - 1),
        "bucket": buckets[offsets[:-1]],
        "hashes": [chunk.tobytes() for chunk in np.split(hashes, offsets[1:-1])],
        "counts": [pack_ints(chunk) for chunk in np.split(counts, offsets[1:-1])],
    }


def read_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated ``hashes`` of all rows and the indices that split them by row."""
    data, offsets = to_utf8_buffer(batch["hashes"])
    return data.view(np.uint64), offsets[1:-1] // 8


def sum_counts(
    messages: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their total counts, and each message's indices into them."""
    all_hashes, split_indices = read_hashes(messages)
    unique_hashes, inverse = np.unique(all_hashes, return_inverse=True)
    counts = np.hstack(
        [unpack_ints(packed) for packed in messages["counts"].to_pylist()]
    )
    return (
        unique_hashes,
        np.bincount(inverse, counts).astype(np.int64),
        np.split(inverse, split_indices),
    )


def read_replies(replies: pa.RecordBatch, column: str) -> np.ndarray:
    """Unpack and concatenate all bucket replies for one block, in the order of its hashes."""
    return np.hstack(
        [
            unpack_ints(packed)
            for packed in replies.sort_by("bucket")[column].to_pylist()
        ]
    )
