"""Find documents that contain a benchmark item, even if its passages are reordered.

A seed is an n-gram of ``min_match`` words. A fixed-size Bloom filter of the benchmark's seeds
reduces each document to an excerpt: the spans that may match, which is empty for most documents.
Excerpts are deduplicated and joined to the items on their seeds, then greedy string tiling measures
the item coverage of each candidate pair. There is no limit on the size of the benchmark.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from marketframe.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    remaining_lengths,
    to_list_array,
)
from marketframe.llm.batches import (
    Columns,
    map_batches,
    select_id_and_text,
    sanitize_text,
)
from marketframe.llm.joins import (
    with_hash_join_hint,
    skew_safe_join,
    materialize_to_parquet,
)
from marketframe.llm.text import tokenize_alphanumeric, window_hashes
from marketframe.llm.tiling import greedy_string_tiling

# Blocked Bloom filter: each seed sets three bits in one of 2**21 64-bit blocks (16 MB).
# False positives only make excerpts longer and do not affect the result.
_BITMAP_WORD_BITS = 21
_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for matching a document to a benchmark item.

    Tiles of at least ``min_match`` words must cover at least a ``coverage`` fraction of the item.
    """

    min_match: int = 4
    coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.coverage <= 1:
            raise ValueError(f"{self} would match everything or nothing")


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, coverage, tiles`` for each matching document and benchmark item.

    Words are runs of letters and digits, compared case-insensitively. Each tile has an
    ``item_start``, a ``start`` in the document and a ``length``, all in words and zero-based.

    Texts are searched in full. A text that is null, empty or shorter than ``min_match`` words
    matches nothing. Duplicate items count once, duplicate documents produce duplicate rows, and
    null ids are preserved. If either input is empty, so is the result.
    """
    items = materialize_to_parquet(_hash_benchmark_items(benchmark, config))
    candidates = materialize_to_parquet(
        _extract_candidate_excerpts(docs, items, config)
    )
    excerpts = materialize_to_parquet(
        candidates.select("excerpt", "words", "seeds").dropDuplicates(["excerpt"])
    )

    seeds = excerpts.select("excerpt", explode(array_distinct("seeds")).alias("seed"))
    seed_matches = skew_safe_join(
        seeds,
        materialize_to_parquet(_select_discriminative_seeds(items, config)),
        "seed",
        "excerpt",
    )
    pairs = materialize_to_parquet(seed_matches.select("excerpt", "item").distinct())
    pairs_with_items = skew_safe_join(pairs, items.drop("seeds"), "item", "excerpt")
    matches = materialize_to_parquet(
        _compute_tile_coverage(
            skew_safe_join(pairs_with_items, excerpts.drop("seeds"), "excerpt", "item"),
            config,
        )
    )

    doc_tiles = transform(
        "tiles", lambda t: t.withField("start", col("positions")[t.start])
    )
    return skew_safe_join(
        candidates.drop("words", "seeds"), matches, "excerpt", "doc_id"
    ).select(
        "doc_id", col("item.id").alias("item_id"), "coverage", doc_tiles.alias("tiles")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and its match count (``n_items``).

    ``item_id`` and ``coverage`` describe the item with the highest coverage, with ties broken by
    smallest id. Clean documents get null and 0. Rows that share an id, including a null id, are
    evaluated together.
    """
    best_item_id = min_by("item_id", struct(-col("coverage"), "item_id"))
    leaks = (
        find_benchmark_leaks(docs, benchmark, config)
        .groupBy(col("doc_id").alias("leaking_id"))
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        docs.select("doc_id")
        .join(leaks, col("doc_id").eqNullSafe(col("leaking_id")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            *leaks.columns[1:],
        )
        .fillna(0, ["n_items", "coverage"])
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, keeping all columns."""
    contaminated_ids = with_hash_join_hint(
        materialize_to_parquet(
            find_benchmark_leaks(docs, benchmark, config).select("doc_id").distinct()
        )
    )
    return docs.join(
        contaminated_ids, docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]), "anti"
    )


def _hash_benchmark_items(benchmark: DataFrame, config: TilingConfig) -> DataFrame:
    """Return each distinct ``item`` with its word hashes and seed hashes, in text order."""

    def hash_batch(batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        is_seed = remaining_lengths(words.offsets) >= config.min_match
        seeds = window_hashes(hashes, config.min_match)[is_seed]
        return {
            "item": batch["item"],
            "item_words": to_list_array(hashes, words.offsets),
            "seeds": to_list_array(seeds, lengths_to_offsets(is_seed)[words.offsets]),
        }

    item_key = struct(col("item_id").alias("id"), xxhash64("text").alias("hash")).alias(
        "item"
    )
    distinct_items = benchmark.select(item_key, sanitize_text()).distinct()
    item_type = distinct_items.schema["item"].dataType.simpleString()
    return map_batches(
        distinct_items,
        hash_batch,
        f"item {item_type}, item_words array<long>, seeds array<long>",
    )


def _extract_candidate_excerpts(
    docs: DataFrame, items: DataFrame, config: TilingConfig
) -> DataFrame:
    """Return each document's ``seeds`` that pass the Bloom filter, with ``words`` and ``positions``.

    Documents without a hit are omitted. In ``words``, a zero marks the gap between two spans.
    ``excerpt`` is a digest of the words.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        words = tokenize_alphanumeric(batch["text"])
        hashes = words.hashes()
        seeds = window_hashes(hashes, config.min_match)
        blocks = bloom_filter.value.take(
            (seeds >> (64 - _BITMAP_WORD_BITS)).view(np.int64)
        )
        hits = np.flatnonzero(
            (blocks != 0) & (remaining_lengths(words.offsets) >= config.min_match)
        )
        for shift in _BIT_SHIFTS:
            hits = hits[blocks[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]

        covered = np.unique(hits[:, None] + np.arange(config.min_match))
        doc_indices = parent_indices(np.searchsorted(covered, words.offsets))
        gaps = 1 + np.flatnonzero((np.diff(covered) > 1) & (np.diff(doc_indices) == 0))
        excerpt_words = np.insert(hashes[covered], gaps, 0)
        positions = np.insert(covered - words.offsets[doc_indices], gaps, -1)
        hit_rows, counts = np.unique(
            np.insert(doc_indices, gaps, doc_indices[gaps]), return_counts=True
        )
        offsets = lengths_to_offsets(counts)
        digests = [
            hashlib.sha256(excerpt_words[start:end]).digest()[:16]
            for start, end in zip(offsets, offsets[1:])
        ]
        hit_offsets = np.append(
            np.searchsorted(hits, words.offsets[hit_rows]), len(hits)
        )
        return {
            "doc_id": batch["doc_id"].take(hit_rows),
            "excerpt": digests,
            "words": to_list_array(excerpt_words, offsets),
            "positions": to_list_array(positions.astype(np.int32), offsets),
            "seeds": to_list_array(seeds[hits], hit_offsets),
        }

    schema = "doc_id long, excerpt binary, words array<long>, positions array<int>, seeds array<long>"
    return map_batches(select_id_and_text(docs), extract_excerpts, schema)


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {s}) & 63))" for s in _BIT_SHIFTS
    )
    blocks = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned("seed", 64 - _BITMAP_WORD_BITS).alias("index"))
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(1 << _BITMAP_WORD_BITS, np.int64)
    bitmap[blocks["index"].to_numpy()] = blocks["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _select_discriminative_seeds(items: DataFrame, config: TilingConfig) -> DataFrame:
    """Return ``item, seed`` pairs, excluding each item's most frequent seeds (prefix filtering).

    A boilerplate phrase would otherwise pair every document containing it with every item
    containing it. Seeds are dropped, most frequent first, only while the dropped seeds cannot reach
    the coverage threshold on their own, so no match is lost.
    """
    seeds = items.select(
        "item",
        size("item_words").alias("n_words"),
        posexplode("seeds").alias("start", "seed"),
    )
    repeated_seeds = materialize_to_parquet(
        seeds.groupBy("seed").count().where(col("count") > 1)
    )
    rank = struct((-coalesce("count", lit(1))).alias("rarity"), "start", "seed")
    word_positions = sequence("start", col("start") + config.min_match - 1)
    seed_words = (
        skew_safe_join(seeds, repeated_seeds, "seed", "item", "left")
        .repartition("item")
        .select(
            "item", "n_words", rank.alias("rank"), explode(word_positions).alias("word")
        )
    )
    is_first = (
        row_number().over(Window.partitionBy("item", "word").orderBy("rank")) == 1
    )
    n_covered = count_if("is_first").over(Window.partitionBy("item").orderBy("rank"))
    return (
        seed_words.withColumn("is_first", is_first)
        .withColumn("coverage", n_covered / col("n_words"))
        .where(col("coverage") >= config.coverage)
        .select("item", "rank.seed")
        .distinct()
    )


def _compute_tile_coverage(pairs: DataFrame, config: TilingConfig) -> DataFrame:
    def tile_batch(batch: pa.RecordBatch) -> Columns:
        items, excerpts = (
            np.split(values, offsets[1:-1])
            for values, offsets in map(
                from_lists, (batch["item_words"], batch["words"])
            )
        )
        tiles = [
            sorted(greedy_string_tiling(*pair, config.min_match))
            for pair in zip(items, excerpts)
        ]
        return {
            "excerpt": batch["excerpt"],
            "item": batch["item"],
            "coverage": [
                sum(t.length for t in pair_tiles) / len(item)
                for pair_tiles, item in zip(tiles, items)
            ],
            "tiles": tiles,
        }

    schema = (
        f"excerpt binary, item {pairs.schema['item'].dataType.simpleString()}, coverage double, "
        "tiles array<struct<item_start: int, start: int, length: int>>"
    )
    eligible_pairs = pairs.where(size("words") / size("item_words") >= config.coverage)
    return map_batches(eligible_pairs, tile_batch, schema).where(
        col("coverage") >= config.coverage
    )
