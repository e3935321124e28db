"""Spark jobs that compile a lexicon from a corpus and use it to encode and decode DataFrames."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, log2
from pyspark.sql.types import StructType

from marketframe.llm.arrays import from_lists, to_list_array
from marketframe.llm.batches import Batches, Columns, map_stream, select_id_and_text
from marketframe.llm.bpe.codec import Codec, Vocabulary, load_vocabulary
from marketframe.llm.bpe.transducer import Transducer
from marketframe.llm.joins import materialize_to_parquet
from marketframe.llm.mapped import mmap_arrays, create_model_dir, save_arrays
from marketframe.llm.text import to_binary_array, to_utf8_buffer

# Each distinct word is encoded once per batch, so batches larger than the default are faster.
_BATCH_BYTES = 3 << 20
_COUNTS_PER_TASK = 1 << 21
_BANDS_PER_DOUBLING = 16

# Longer words rarely repeat, so they are merged at encode time instead of being precompiled.
_MAX_COMPILED_WORD_LENGTH = 64


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast vocabulary and an optional lexicon path, from which tasks build a ``Codec``."""

    shared: Broadcast
    lexicon_path: str | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        vocabulary: Vocabulary | None = None,
        lexicon_path: str | None = None,
    ) -> "Tokenizer":
        """Create a tokenizer by broadcasting ``vocabulary`` (default: ``load_vocabulary()``)."""
        fields = tuple(vocabulary or load_vocabulary())
        return cls(spark.sparkContext.broadcast(fields), lexicon_path)

    def codec(self) -> Codec:
        """Build a codec for one task, memory-mapping the lexicon if there is one."""
        lexicon = (
            Transducer(**mmap_arrays(self.lexicon_path)) if self.lexicon_path else None
        )
        return Codec(Vocabulary(*self.shared.value), lexicon)


def compile_lexicon(
    docs: DataFrame,
    tokenizer: Tokenizer,
    words: int = 100_000,
    output_dir: str | None = None,
) -> Tokenizer:
    """Compile up to ``words`` of the most frequent words into a lexicon file in ``output_dir``.

    Words that occur only once are excluded. The lexicon affects only encoding speed, never the
    token IDs, so it can be reused for any corpus.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        codec, partial_counts = tokenizer.codec(), []
        for batch in batches:
            partial_counts.append(codec.words(batch["text"])[0].value_counts())
            if sum(map(len, partial_counts)) > _COUNTS_PER_TASK:
                yield _sum_word_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield _sum_word_counts(partial_counts)

    word_bands_df = materialize_to_parquet(
        map_stream(
            select_id_and_text(docs),
            count_words,
            "word binary, count long",
            _BATCH_BYTES,
        )
        .where(length("word") <= _MAX_COMPILED_WORD_LENGTH)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .where(col("count") > 1)
        .select("word", floor(log2("count") * _BANDS_PER_DOUBLING).alias("band"))
    )
    # Select whole frequency bands to avoid a global top-k sort, which would end in a single task.
    bands = (
        word_bands_df.groupBy("band")
        .count()
        .toArrow()
        .sort_by([("band", "descending")])
    )
    top_bands = bands["band"].to_numpy()[np.cumsum(bands["count"].to_numpy()) <= words]
    top_df = word_bands_df.where(
        col("band") >= float(top_bands[-1] if len(top_bands) else "inf")
    )
    top_words = top_df.toArrow()["word"].combine_chunks().cast(pa.large_binary())
    ids = tokenizer.codec().encode_words(top_words)
    lexicon = Transducer.compile(dict(zip(top_words.to_pylist(), ids.to_pylist())))
    path = save_arrays(
        create_model_dir(docs.sparkSession, output_dir), lexicon._asdict()
    )
    return replace(tokenizer, lexicon_path=path)


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``n_tokens`` and ``ids``.

    The IDs match the ``tokenizers`` library with ``add_special_tokens=False``; special tokens in
    the text map to their special IDs. ``ids`` is an array or, if ``packed``, a binary value of
    little-endian 32-bit integers, which Spark transfers much faster. No shuffle is required.

    Null or empty text produces no IDs. Rows are encoded independently, so duplicate rows and null
    ``doc_id`` values are preserved, and empty input produces empty output.
    """

    def encode(batches: Batches) -> Iterator[Columns]:
        codec = tokenizer.codec()
        for batch in batches:
            ids = codec.encode(batch["text"])
            values, offsets = from_lists(ids)
            if packed:
                ids = to_binary_array(values.astype("<u4").view(np.uint8), 4 * offsets)
            yield {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets), "ids": ids}

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_stream(select_id_and_text(docs), encode, schema, _BATCH_BYTES)


def decode_ids(
    encoded: DataFrame, tokenizer: Tokenizer, keep_ids: bool = False
) -> DataFrame:
    """Decode packed or array ``ids`` into a ``text`` column, keeping special tokens.

    A null ``ids`` value decodes to an empty string, null and unknown elements are skipped, and
    invalid UTF-8 becomes U+FFFD. Any existing ``text`` column is replaced.
    """
    input_df = encoded.drop("text")
    output_fields = [
        field for field in input_df.schema if keep_ids or field.name != "ids"
    ]

    def decode(batches: Batches) -> Iterator[Columns]:
        codec = tokenizer.codec()
        for batch in batches:
            ids = batch["ids"]
            if not pa.types.is_list(ids.type):
                data, offsets = to_utf8_buffer(ids)
                ids = to_list_array(data.view("<u4"), offsets // 4)
            yield {
                **dict(zip(batch.schema.names, batch.columns)),
                "text": codec.decode(ids),
            }

    return map_stream(
        input_df, decode, StructType(output_fields).add("text", "string").toDDL()
    )


def _sum_word_counts(counts: list[pa.StructArray]) -> Columns:
    table = pa.Table.from_struct_array(pa.concat_arrays(counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return {
        "word": totals["values"].combine_chunks(),
        "count": totals["counts_sum"].to_numpy(),
    }
