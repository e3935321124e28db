"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketframe.sources.frames import create_local_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
SYLLABLES = "ba de ki lo mu ne pi ro su tü ve zo".split()
WORDS = ["".join(parts) for parts in product(SYLLABLES, repeat=3)]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "key row score count cell component kept first block excerpt _salt host".split()
)


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` random words."""
    return " ".join(Random(seed).choices(WORDS, k=num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in the text with random words."""
    rng, words = Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame from texts (using the index as id) or (id, text[, source]) tuples."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source, *_ = (
            (*row, "web") if isinstance(row, tuple) else (index, row, "web")
        )
        records.append((doc_id, text, "en", source, text and len(text) or 0))
    return create_local_df(spark, records, DOCUMENTS_SCHEMA).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns with internal or dotted names, which every operator must tolerate."""
    return df.withColumns({name: lit("extra") for name in (*CLASHING_NAMES, "a.b")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows into a dict keyed by the ``key`` column."""
    return {row[key]: row for row in df.collect()}


def collect_sorted_ids(df: DataFrame) -> list:
    """Collect the document ids in ascending order, nulls first."""
    return [row.doc_id for row in df.select("doc_id").orderBy("doc_id").collect()]
