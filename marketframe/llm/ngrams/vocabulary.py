"""Count the words in a corpus, assign ids by frequency, and encode texts as those ids.

Texts are grouped into blocks, each with its own list of distinct words. The vocabulary is bucketed
by word hash, and each block emits one message per bucket with the matching part of that list.
The vocabulary can therefore be any size, and even the most frequent word is shuffled only once per
block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from marketframe.llm.arrays import (
    from_lists,
    list_sums,
    lengths_to_offsets,
    pack_ints,
    search_sorted_keys,
    concat_ranges,
    to_list_array,
    unpack_ints,
)
from marketframe.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    map_stream,
)
from marketframe.llm.joins import materialize_to_parquet
from marketframe.llm.messages import (
    MESSAGE_SCHEMA,
    read_hashes,
    read_replies,
    sum_counts,
    to_messages,
)
from marketframe.llm.text import tokenize_whitespace
from marketframe.storage import release

# Reserved hashes for each text's start and end markers. Only the end marker counts as a token.
_START, _END = 0, 1

# Words with counts within 2% of a common value form a frequency band and get consecutive ids.
_BANDS_PER_DECADE = 64

# A block has far fewer distinct words than tokens, so one bucket can serve several blocks.
_BLOCKS_PER_BUCKET = 4

_TEXT_FIELDS_SCHEMA = "doc_ids array<long>, learned array<boolean>, lengths array<long>"


class Unigrams(NamedTuple):
    """Unigram statistics, stored as the first id and approximate count of each frequency band.

    With 64-bit counts there are at most about 1,200 bands. The last band is for unknown words.
    """

    first_ids: np.ndarray
    band_counts: np.ndarray
    n_tokens: int
    n_distinct: int

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the approximate training count for each word id."""
        return self.band_counts[self.first_ids.searchsorted(ids, "right") - 1]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed probabilities, treating all unknown words as a single word."""
        return (counts + 1) / (self.n_tokens + self.n_distinct + 1)


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table with one row per ``bucket``, plus the overall unigram statistics.

    Each row holds the bucket's sorted word ``hashes``, their exact ``counts``, and ``first_ids``:
    the id of the bucket's first word in each of its frequency bands, in ascending order.
    """

    buckets: DataFrame
    n_buckets: int
    unigrams: Unigrams


def build_word_blocks(texts: DataFrame, block_tokens: int) -> DataFrame:
    """Tokenize ``doc_id, text, learned`` rows and materialize numbered blocks of whole texts."""

    def tokenize_into_blocks(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            words = tokenize_whitespace(batch["text"])
            offsets = words.offsets + 2 * np.arange(len(words.offsets))
            tokens = np.full(offsets[-1], _END, np.uint64)
            tokens[offsets[:-1]] = _START
            tokens[concat_ranges(offsets[:-1] + 1, np.diff(words.offsets))] = (
                words.hashes()
            )
            rows = batch.drop_columns("text")
            buffer.append(rows.append_column("tokens", to_list_array(tokens, offsets)))
            if sum(len(rows["tokens"].values) for rows in buffer) >= block_tokens:
                yield _block(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _block(pa.concat_batches(buffer))

    blocks = map_stream(
        texts,
        tokenize_into_blocks,
        f"{_TEXT_FIELDS_SCHEMA}, hashes binary, counts binary, tokens binary",
    )
    return materialize_to_parquet(
        blocks.withColumn("block", monotonically_increasing_id()), packed=True
    )


def build_vocabulary(blocks: DataFrame) -> Vocabulary:
    """Build the training vocabulary. Frequent words get small ids, which compress well."""

    def aggregate_buckets(
        messages: pa.RecordBatch, bucket_offsets: np.ndarray
    ) -> Columns:
        rows = []
        for start, end in zip(bucket_offsets, bucket_offsets[1:]):
            hashes, counts, _ = sum_counts(messages[start:end])
            hashes = hashes[counts > 0]
            counts = counts[counts > 0]
            bands, band_indices = np.unique(
                _frequency_bands(counts), return_inverse=True
            )
            band_sizes = np.bincount(band_indices)
            token_counts = np.bincount(
                band_indices, counts * (hashes != _START)
            ).astype(np.int64)
            rows.append(
                (
                    hashes.tobytes(),
                    pack_ints(counts),
                    list(zip(bands, band_sizes, token_counts)),
                )
            )
        columns = dict(zip(("hashes", "counts", "bands"), zip(*rows)))
        return {"bucket": messages["bucket"].take(bucket_offsets[:-1]), **columns}

    n_buckets = max(1, math.ceil(blocks.count() / _BLOCKS_PER_BUCKET))
    schema = (
        "bucket long, hashes binary, counts binary, "
        "bands array<struct<band: long, size: long, tokens: long>>"
    )
    counts_df = materialize_to_parquet(
        map_groups(
            _build_count_messages(blocks, n_buckets),
            ["bucket"],
            [],
            aggregate_buckets,
            schema,
        )
    )
    bucket_bands_df = counts_df.select("bucket", inline("bands"))
    band_totals = (
        bucket_bands_df.groupBy("band").sum("size", "tokens").toArrow().sort_by("band")
    )
    bands, band_sizes, token_counts = (
        column.to_numpy() for column in band_totals.columns
    )
    unigrams = Unigrams(
        first_ids=lengths_to_offsets(band_sizes),
        band_counts=np.append(np.rint(10.0 ** (-bands / _BANDS_PER_DECADE)), 0),
        n_tokens=int(token_counts.sum()),
        n_distinct=max(int(band_sizes.sum()) - 1, 0),
    )

    band_starts = pa.table({"band": bands, "start": unigrams.first_ids[:-1]})
    offset_in_band = F.sum("size").over(
        Window.partitionBy("band").orderBy("bucket")
    ) - col("size")
    first_ids_df = (
        bucket_bands_df.join(
            broadcast(blocks.sparkSession.createDataFrame(band_starts)), "band"
        )
        .withColumn("first_id", col("start") + offset_in_band)
        .groupBy("bucket")
        .agg(sort_array(collect_list("first_id")).alias("first_ids"))
    )
    buckets_df = materialize_to_parquet(
        counts_df.drop("bands").join(first_ids_df, "bucket")
    )
    release(counts_df)
    return Vocabulary(buckets_df, n_buckets, unigrams)


def encode_blocks(blocks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``tokens`` as vocabulary ids and add each text's exact unigram score.

    The result is materialized and the input blocks are released.
    """
    unigrams = vocabulary.unigrams

    def look_up_words(messages: pa.RecordBatch, bucket: pa.RecordBatch) -> Columns:
        counts = unpack_ints(bucket["counts"][0].as_py()).astype(np.int64)
        bands = _frequency_bands(counts)
        ids = np.full(len(counts) + 1, unigrams.first_ids[-1])
        band_sizes = np.unique(bands, return_counts=True)[1]
        ids[np.argsort(bands, kind="stable")] = concat_ranges(
            from_lists(bucket["first_ids"])[0], band_sizes
        )
        query_hashes, split_points = read_hashes(messages)
        indices_by_block = np.split(
            search_sorted_keys(read_hashes(bucket)[0], query_hashes), split_points
        )
        counts = np.append(counts, 0)
        return {
            "block": messages["block"],
            "bucket": messages["bucket"],
            "ids": [pack_ints(ids[indices]) for indices in indices_by_block],
            "totals": [pack_ints(counts[indices]) for indices in indices_by_block],
        }

    def encode_block(block: pa.RecordBatch, replies: pa.RecordBatch) -> Columns:
        tokens = unpack_ints(block["tokens"][0].as_py()).astype(np.int64)
        counts = read_replies(replies, "totals").astype(np.int64)
        offsets = lengths_to_offsets(from_lists(block["lengths"])[0])

        def sum_per_text(word_values: np.ndarray) -> list[np.ndarray]:
            token_values = word_values.take(tokens)
            token_values[offsets[:-1]] = 0
            return [list_sums(token_values, offsets)]

        return {
            **{
                name: block[name] for name in ("block", "doc_ids", "learned", "lengths")
            },
            "n_known": sum_per_text(counts > 0),
            "base_scores": sum_per_text(np.log10(unigrams.probabilities(counts))),
            "tokens": [pack_ints(read_replies(replies, "ids").take(tokens))],
        }

    # Include buckets that received no words in training, since they must also handle lookups.
    all_buckets_df = (
        blocks.sparkSession.range(vocabulary.n_buckets)
        .toDF("bucket")
        .join(vocabulary.buckets.hint("merge"), "bucket", "left")
        .withColumn("counts", coalesce("counts", lit(pack_ints(np.empty(0, np.int64)))))
    )
    messages_df = _build_count_messages(blocks, vocabulary.n_buckets).drop("counts")
    schema = "block long, bucket long, ids binary, totals binary"
    replies_df = map_cogroups(
        messages_df, all_buckets_df, ["bucket"], look_up_words, schema
    )
    schema = f"block long, {_TEXT_FIELDS_SCHEMA}, n_known array<long>, base_scores array<double>, tokens binary"
    texts_df = blocks.drop("hashes", "counts")
    encoded_df = materialize_to_parquet(
        map_cogroups(texts_df, replies_df, ["block"], encode_block, schema), packed=True
    )
    release(blocks)
    return encoded_df


def _frequency_bands(counts: np.ndarray) -> np.ndarray:
    """Map each count to its frequency band. The most frequent words get the lowest band."""
    return -np.rint(np.log10(counts) * _BANDS_PER_DECADE).astype(np.int16)


def _build_count_messages(blocks: DataFrame, n_buckets: int) -> DataFrame:
    def split_by_bucket(block: pa.RecordBatch) -> Columns:
        counts = unpack_ints(block["counts"][0].as_py())
        return to_messages(block["block"][0], read_hashes(block)[0], counts, n_buckets)

    return map_batches(
        blocks.select("block", "hashes", "counts"),
        split_by_bucket,
        MESSAGE_SCHEMA,
        batch_bytes=1,
    )


def _block(rows: pa.RecordBatch) -> Columns:
    """Pack many texts into one row whose ``tokens`` are indices into its sorted word ``hashes``."""
    dict_encoded = rows["tokens"].flatten().dictionary_encode()
    hashes, hash_indices = np.unique(
        dict_encoded.dictionary.to_numpy().view(np.uint64), return_inverse=True
    )
    tokens = hash_indices.astype(np.uint32).take(dict_encoded.indices.to_numpy())
    lengths = rows["tokens"].value_lengths().to_numpy().astype(np.int64)
    is_training = rows["learned"].to_numpy(zero_copy_only=False)
    block_offsets = lengths_to_offsets([len(rows)])
    return {
        "doc_ids": to_list_array(rows["doc_id"], block_offsets),
        "learned": [is_training],
        "lengths": [lengths],
        "hashes": [hashes.tobytes()],
        "counts": [
            pack_ints(
                np.bincount(
                    tokens[np.repeat(is_training, lengths)], minlength=len(hashes)
                )
            )
        ],
        "tokens": [pack_ints(tokens)],
    }
