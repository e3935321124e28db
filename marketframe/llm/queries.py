"""Queries that run each operator over a full table, replacing large outputs with digests."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from marketframe.llm.batches import Batches, Columns, map_stream, iter_rows
from marketframe.llm.bpe import Tokenizer, compile_lexicon, decode_ids, encode_texts
from marketframe.llm.chat import TURNS_PER_PART, ChatFormat, format_chats, parse_chats
from marketframe.llm.decontamination import flag_contamination
from marketframe.llm.joins import with_hash_join_hint, materialize_to_parquet
from marketframe.llm.licenses import scan_licenses, train_license_classifier
from marketframe.llm.minhash import MinHash, near_duplicates
from marketframe.llm.neighbours import build_index, nearest_neighbours
from marketframe.llm.ngrams import train_and_score
from marketframe.llm.pages import extract_main_text
from marketframe.llm.secret_scan import DETECTORS, scan_secrets
from marketframe.llm.tables import read_corpus
from marketframe.llm.toxicity import score_toxicity, train_toxicity


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and of live and example secrets.

    A span covers the full match, so an assignment's span starts at its keyword.
    """
    kinds = lit([detector.kind for detector in DETECTORS])
    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_sortable_span(secret: Column) -> Column:
        span = concat_ws(":", secret.kind, secret.match_start, secret.end).alias("span")
        return struct(secret.match_start, array_position(kinds, secret.kind), span)

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span)).span, ",")

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_secrets("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            size(filter_secrets("verdict", v)).cast("long").alias(f"n_{v}")
            for v in ("live", "example")
        ),
    )


def chat_digests(turns_df: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's transcript and loss text."""
    chat_format = ChatFormat(turns_df.sparkSession)
    in_first_part = col("turn").between(0, TURNS_PER_PART - 1).eqNullSafe(True)
    multipart_ids_df = with_hash_join_hint(
        materialize_to_parquet(
            turns_df.where(~in_first_part).select("conv_id").distinct()
        )
    )
    join_condition = turns_df["conv_id"].eqNullSafe(multipart_ids_df["conv_id"])
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    single_part_df, multipart_df = (
        parse_chats(
            format_chats(
                turns_df.join(multipart_ids_df, join_condition, how), chat_format
            ),
            chat_format,
        ).select(
            "conv_id",
            "part",
            size("turns").alias("n_turns"),
            array_join(lines, "").alias("transcript"),
            "loss_text",
            length("formatted").alias("formatted_chars"),
        )
        for how in ("anti", "semi")
    )
    digest_cols = sha2("transcript", 256), length("loss_text"), sha2("loss_text", 256)
    single_part_digests_df = single_part_df.select(
        "conv_id", "n_turns", *digest_cols, "formatted_chars"
    )
    return _digest_parts(multipart_df).union(single_part_digests_df)


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one kept in each cluster."""
    return near_duplicates(
        read_corpus(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license notices and the license family they confirm."""
    docs_df = read_corpus(spark, data_dir, "documents")
    return scan_licenses(docs_df, train_license_classifier(docs_df))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    docs_df, benchmark_df = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs_df, benchmark_df)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other embeddings for each embedding whose id is divisible by 100."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings_df), embeddings_df.where(col("vec_id") % 100 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs_df = read_corpus(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity(
        docs_df, read_corpus(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs_df = read_corpus(spark, data_dir, "documents")
    tokenizer = compile_lexicon(docs_df, Tokenizer.of(spark))
    encoded_df = encode_texts(docs_df, tokenizer, packed=True)
    decoded_df = decode_ids(
        encoded_df.withColumn("ids_sha256", sha2("ids", 256)), tokenizer
    )
    return decoded_df.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    is_held_out = _assign_fold(7) == 2
    scores_df = train_and_score(
        read_corpus(spark, data_dir, "documents"), learned=~is_held_out
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign each document to a fold, deterministically across runs and engines."""
    return crc32(col("doc_id").cast("string")) % n_folds


def _digest_parts(parts_df: DataFrame) -> DataFrame:
    """Hash multipart conversations by streaming their parts in order, as SHA-256 is sequential."""
    columns = (
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )

    def digest_conversation(conv_id: int, parts: Iterator[tuple]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, _, part_turns, transcript, loss_text, part_chars in parts:
            turns_hash.update(transcript.encode())
            loss_hash.update(loss_text.encode())
            n_turns += part_turns
            loss_chars += len(loss_text)
            formatted_chars += part_chars
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Batches) -> Iterator[Columns]:
        digests = (
            digest_conversation(*group)
            for group in groupby(iter_rows(batches), itemgetter(0))
        )
        while rows := list(islice(digests, 10_000)):
            yield dict(zip(columns, zip(*rows)))

    schema = ", ".join(
        f"{name} {'string' if 'sha256' in name else 'long'}" for name in columns
    )
    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return map_stream(sorted_df, digest_partition, schema)
