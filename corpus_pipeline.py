"""Preprocessing pipeline from raw documents to token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All
stages but the last preserve their input columns, including any extra ones. Null text is treated as
empty and passes every filter; see each operator for how it handles other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.bpe import Tokenizer, compile_lexicon, decode_ids, encode_texts
from marketframe.llm.decontamination import drop_contaminated
from marketframe.llm.joins import materialize_to_parquet
from marketframe.llm.minhash import drop_near_duplicates
from marketframe.llm.secret_scan import redact_secrets
from marketframe.llm.tables import read_corpus
from marketframe.llm.toxicity import drop_toxic, train_toxicity


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on ``labels`` and drop documents at or above their language's toxicity threshold."""
    return drop_toxic(docs, train_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, 0.8 similarity threshold)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item, in any order."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, except well-known example values, without dropping any documents.

    URL passwords, private keys and opaque tokens that look like placeholders are also left as is.
    """
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, BPE ``ids`` and decoded ``text``."""
    tokenizer = compile_lexicon(docs, Tokenizer.of(spark))
    return decode_ids(encode_texts(docs, tokenizer), tokenizer, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
