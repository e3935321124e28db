"""Find and cluster near duplicates without enumerating all pairs within a cluster.

Documents with identical shingle sets are deduplicated first. The rest go into an inverted index
keyed by their rarest signature tokens (prefix filtering). The posting lists of frequent tokens are
skipped, and collisions are counted on a compact sketch instead. The posting lists are then
processed in two passes:

1. Each document votes for a leader among the documents it collides with, and its full shingle set
   is compared with the documents in that leader's cell (a group of documents verified together).
   This links almost every cluster of duplicates with a linear amount of work.
2. The posting lists are scanned again, this time in full but skipping pairs that are already
   connected. The cells of the remaining candidates are compared, so that no edge is missed.

Posting lists and cells of any size are split into bounded tiles, and each cell emits only a
spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    mode,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketframe.llm.arrays import parent_indices, run_offsets, to_list_array
from marketframe.llm.batches import Columns, map_groups, select_id_and_text
from marketframe.llm.components import connected_components
from marketframe.llm.joins import (
    with_hash_join_hint,
    skew_safe_join,
    materialize_to_parquet,
)
from marketframe.llm.minhash.prefixes import build_rare_prefixes, build_signature_blocks
from marketframe.llm.minhash.signatures import MinHash
from marketframe.llm.text import to_utf8_buffer

# Minimum weight of a document, in shingles, when sizing cells. Longer documents fill a cell sooner.
_TYPICAL_SHINGLE_COUNT = 1000

# Why a document was assigned to a cell, stored in the "tie" column as a priority. The cell with the
# highest priority is the document's primary cell.
_AS_LEADER, _BY_SHORT_LISTS, _BY_LONG_LISTS = range(3)


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with
    that id is kept. Text is split on ASCII whitespace and A-Z is lowercased; a text with too few
    words forms a single shingle. ``tile`` is the number of documents compared at once and does not
    affect the result.

    A null or blank text has no shingles and no edges. Rows that share an id are treated as one
    document, which can match through any of their texts. A row with a null id has no edges and no
    component, and is kept. Empty input produces empty output.
    """
    blocks = build_signature_blocks(docs, minhash)
    hashed_docs = blocks.select(inline("documents"))
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    exact_duplicates = materialize_to_parquet(
        _link_exact_duplicates(hashed_docs.where(is_linkable))
    )
    prefixes = build_rare_prefixes(blocks, minhash).where(is_linkable)
    unique_docs = prefixes.join(exact_duplicates, ["doc_id", "set_hash"], "anti")
    indexed_docs = materialize_to_parquet(unique_docs.distinct().drop("set_hash"))

    cells = materialize_to_parquet(
        _cells(_assign_leaders(indexed_docs, minhash, tile), tile)
    )
    member_ids = with_hash_join_hint(cells.select("doc_id"))
    texts = materialize_to_parquet(
        select_id_and_text(docs).join(member_ids, "doc_id", "semi").distinct()
    )
    singletons = cells.select("doc_id", "cell", col("doc_id").alias("component"))
    first_pass_edges = materialize_to_parquet(
        _verify_candidates(singletons, texts, minhash)
    )

    primary_cells = cells.groupBy("doc_id").agg(
        max_by("cell", struct("tie", "cell")).alias("cell")
    )
    assigned_docs = (
        indexed_docs.join(primary_cells, "doc_id")
        .join(
            connected_components(first_pass_edges).toDF("doc_id", "component"),
            "doc_id",
            "left",
        )
        .withColumn("component", coalesce("component", "doc_id"))
    )
    second_pass_edges = _verify_candidates(
        materialize_to_parquet(
            _build_unresolved_cells(
                materialize_to_parquet(assigned_docs), minhash, tile
            )
        ),
        texts,
        minhash,
    )

    all_edges = materialize_to_parquet(
        first_pass_edges.union(second_pass_edges).union(
            exact_duplicates.select("doc_id", "first")
        )
    )
    components = connected_components(all_edges).toDF("doc_id", "component")
    component_id = coalesce("component", "doc_id")
    return hashed_docs.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows that ``near_duplicates`` keeps, with all columns and one row per id."""
    dropped_or_repeated = materialize_to_parquet(
        near_duplicates(docs, minhash)
        .where(col("doc_id").isNotNull())
        .groupBy("doc_id", "kept")
        .count()
        .where(~col("kept") | (col("count") > 1))
    )
    deduplicated = docs.join(
        with_hash_join_hint(dropped_or_repeated.select("doc_id")), "doc_id", "anti"
    )
    repeated_ids = dropped_or_repeated.where("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(with_hash_join_hint(repeated_ids), "doc_id", "semi")
        first_row = min_by(struct("*"), struct("text")).alias("row")
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(first_row).select("row.*")
        )
    return deduplicated.to(docs.schema.toNullable())


def _link_exact_duplicates(hashed_docs: DataFrame) -> DataFrame:
    """Map each exact duplicate to ``first``, the smallest id with the same shingle set."""
    set_hashes = hashed_docs.select("set_hash", "doc_id")
    duplicate_hashes = materialize_to_parquet(
        set_hashes.groupBy("set_hash")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(col("first") < col("last"))
        .drop("last")
    )
    return skew_safe_join(set_hashes, duplicate_hashes, "set_hash", "doc_id").where(
        col("doc_id") != col("first")
    )


def _assign_leaders(indexed_docs: DataFrame, minhash: MinHash, tile: int) -> DataFrame:
    """Assign each candidate document a ``leader`` for its short and for its long posting lists.

    In a short list, a document votes for the smallest id it collides with. Potentially long lists
    are not compared pairwise yet: their documents vote for the one with the most frequent prefix
    tokens, which in a cluster of near duplicates is the text that the others are variants of.
    """

    def vote_for_leaders(batch: pa.RecordBatch, list_offsets: np.ndarray) -> Columns:
        list_starts = list_offsets[parent_indices(list_offsets)]
        no_leader = len(batch)
        leader_rows = np.full(len(batch), no_leader)
        for later, earlier in _candidate_pairs(
            batch, list_starts, np.arange(len(batch)) - list_starts, minhash
        ):
            np.minimum.at(leader_rows, later, earlier)
            np.minimum.at(leader_rows, earlier, earlier)
        voter_rows = np.flatnonzero(leader_rows < no_leader)
        return {
            "doc_id": batch["doc_id"].take(voter_rows),
            "n_shingles": batch["n_shingles"].take(voter_rows),
            "leader": batch["doc_id"].take(leader_rows[voter_rows]),
        }

    is_short = col("frequency") <= tile
    short_postings = indexed_docs.select(
        "doc_id", "n_shingles", "sketch", inline("prefix")
    ).where(is_short)
    short_votes = map_groups(
        short_postings,
        ["token"],
        ["doc_id"],
        vote_for_leaders,
        "doc_id long, n_shingles long, leader long",
    )

    log_frequency_sum = aggregate(
        "prefix", lit(0.0), lambda acc, x: acc + log(x.frequency)
    )
    long_postings = (
        indexed_docs.withColumn("commonness", log_frequency_sum)
        .select("doc_id", "n_shingles", "commonness", inline("prefix"))
        .where(~is_short)
    )
    leader = max_by("doc_id", struct("commonness", "doc_id")).alias("leader")
    token_leaders = long_postings.groupBy("token").agg(
        leader, F.count("*").alias("length")
    )
    token_leaders = materialize_to_parquet(
        token_leaders.where(col("length") > 1).drop("length")
    )
    long_votes = skew_safe_join(long_postings, token_leaders, "token", "doc_id")
    return (
        short_votes.withColumn("tie", lit(_BY_SHORT_LISTS))
        .union(long_votes.select(*short_votes.columns, lit(_BY_LONG_LISTS)))
        .groupBy("doc_id", "tie")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            mode("leader", True).alias("leader"),
        )
    )


def _cells(followers: DataFrame, tile: int) -> DataFrame:
    """Hash-partition each leader's followers into bounded cells, replicating the leader to each."""
    followers = materialize_to_parquet(followers)
    load = F.sum(greatest("n_shingles", lit(_TYPICAL_SHINGLE_COUNT))) / (
        tile * _TYPICAL_SHINGLE_COUNT
    )
    leaders = materialize_to_parquet(
        followers.groupBy("leader").agg(ceil(load).alias("n_cells"))
    )
    follower_cells = skew_safe_join(followers, leaders, "leader", "doc_id").select(
        "doc_id",
        xxhash64("leader", pmod(xxhash64("doc_id"), "n_cells")).alias("cell"),
        "tie",
    )
    leader_replicas = leaders.withColumn(
        "number", explode(_index_range(col("n_cells")))
    )
    return (
        follower_cells.union(
            leader_replicas.select(
                "leader", xxhash64("leader", "number"), lit(_AS_LEADER)
            )
        )
        .groupBy("doc_id", "cell")
        .agg(F.max("tie").alias("tie"))
    )


def _build_unresolved_cells(
    assigned_docs: DataFrame, minhash: MinHash, tile: int
) -> DataFrame:
    """Build a new cell from the unconnected candidates of each pair of cells.

    Each posting list is split into chunks, with the chunks of its largest component last. Every
    pair of chunks forms a tile unless both belong to that component, so a list that is already
    connected needs no comparisons.
    """
    postings = assigned_docs.select(
        "doc_id", "component", explode("prefix.token").alias("token")
    )
    chunk_counts = materialize_to_parquet(
        postings.groupBy("token", "component")
        .count()
        .groupBy("token")
        .agg(
            max_by("component", "count").alias("largest"),
            ceil(F.max("count") / tile).alias("inside"),
            ceil((F.sum("count") - F.max("count")) / tile).alias("outside"),
        )
        .where(col("outside") > 0)
    )
    n_inside = col("inside")
    n_outside = col("outside")
    posting_hash = xxhash64("doc_id", "token")
    is_in_largest = col("component") == col("largest")
    chunk = when(is_in_largest, n_outside + pmod(posting_hash, n_inside)).otherwise(
        pmod(posting_hash, n_outside)
    )
    n_paired_chunks = when(is_in_largest, n_outside).otherwise(n_outside + n_inside)
    tiles = (
        skew_safe_join(postings, chunk_counts, "token", "doc_id")
        .join(assigned_docs.drop("component", "prefix"), "doc_id")
        .withColumns({"chunk": chunk, "other": explode(_index_range(n_paired_chunks))})
        .select(
            *("token", "doc_id", "component", "cell", "n_shingles", "sketch"),
            least("chunk", "other").alias("low"),
            greatest("chunk", "other").alias("high"),
            expr("if(chunk = other, component, chunk)").alias("side"),
        )
    )

    def find_unconnected_candidates(
        batch: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Columns:
        component_ids = batch["component"].to_numpy()
        cell_ids = batch["cell"].to_numpy()
        side_offsets = run_offsets(
            parent_indices(tile_offsets), batch["side"].to_numpy()
        )
        tile_starts = tile_offsets[parent_indices(tile_offsets)]
        unique_cells, cell_indices = np.unique(cell_ids, return_inverse=True)
        row_cell_keys = [np.empty(0, np.int64)]
        for a, b in _candidate_pairs(
            batch,
            tile_starts,
            side_offsets[parent_indices(side_offsets)] - tile_starts,
            minhash,
        ):
            is_unresolved = (component_ids[a] != component_ids[b]) & (
                cell_ids[a] != cell_ids[b]
            )
            a, b = a[is_unresolved], b[is_unresolved]
            row_cell_keys.append(
                np.unique(
                    [
                        a * len(unique_cells) + cell_indices[b],
                        b * len(unique_cells) + cell_indices[a],
                    ]
                )
            )
        rows, other_cell_indices = np.divmod(
            np.unique(np.concatenate(row_cell_keys)), len(unique_cells)
        )
        row_offsets = run_offsets(rows)
        return {
            **{
                name: batch[name].take(rows[row_offsets[:-1]])
                for name in ("doc_id", "cell", "component")
            },
            "others": to_list_array(unique_cells[other_cell_indices], row_offsets),
        }

    schema = "doc_id long, cell long, component long, others array<long>"
    return (
        map_groups(
            tiles,
            ["token", "low", "high"],
            ["side"],
            find_unconnected_candidates,
            schema,
        )
        .groupBy("doc_id", "cell", "component")
        .agg(explode(array_distinct(flatten(collect_set("others")))).alias("other"))
        .select("doc_id", expr("cell ^ other AS cell"), "component")
    )


def _verify_candidates(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Verify candidates on full shingle sets and return a spanning forest over each cell's components."""

    def find_spanning_edges(batch: pa.RecordBatch, cell_offsets: np.ndarray) -> Columns:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        sketches = minhash.sketches(minhash.signatures(shingles, offsets))
        component_ids = batch["component"].to_numpy().copy()
        cell_indices = parent_indices(cell_offsets)
        cell_starts = cell_offsets[cell_indices]
        sizes = np.diff(offsets)
        n_earlier = (np.arange(len(batch)) - cell_starts) * (sizes > 0)
        edges = []
        for later, earlier in minhash.candidates(
            sketches, sizes, cell_starts, n_earlier
        ):
            row_offsets = run_offsets(later)
            for row, candidates in zip(
                later[row_offsets[:-1]], np.split(earlier, row_offsets[1:-1])
            ):
                cell_components = component_ids[
                    cell_starts[row] : cell_offsets[cell_indices[row] + 1]
                ]
                # Duplicates match on the first comparison, so start with one candidate and grow
                # the chunk only while unconnected candidates remain.
                chunk_size = 1
                while len(
                    candidates := candidates[
                        component_ids[candidates] != component_ids[row]
                    ]
                ):
                    chunk = candidates[:chunk_size]
                    candidates = candidates[chunk_size:]
                    chunk_size = 16 * chunk_size
                    for other in chunk[minhash.confirms(shingles, offsets, row, chunk)]:
                        if component_ids[other] != component_ids[row]:
                            edges.append((row, other))
                            cell_components[cell_components == component_ids[row]] = (
                                component_ids[other]
                            )
        id_pairs = batch["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return {"doc_id": id_pairs[:, 0], "other": id_pairs[:, 1]}

    with_texts = skew_safe_join(members, texts, "doc_id", "cell")
    return map_groups(
        with_texts, ["cell"], ["doc_id"], find_spanning_edges, "doc_id long, other long"
    )


def _candidate_pairs(
    batch: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sketches = (
        to_utf8_buffer(batch["sketch"])[0].view(np.uint32).reshape(len(batch), -1)
    )
    return minhash.candidates(sketches, batch["n_shingles"].to_numpy(), starts, counts)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)
