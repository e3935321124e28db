"""Read and validate the input tables for the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from marketframe.llm.batches import configure_for_text
from marketframe.sources.tables import SchemaError, table_path

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
    "embeddings": ("vec_id", "embedding"),
}


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of a table. Raises ``SchemaError`` if a required column is missing."""
    configure_for_text(spark)
    path = table_path(data_dir, table)
    df = spark.read.parquet(path)
    actual_columns = {name.lower() for name in df.columns}
    if missing := [
        name for name in REQUIRED_COLUMNS[table] if name not in actual_columns
    ]:
        raise SchemaError(f"{path} lacks {', '.join(missing)}")
    return df
