"""Resumable end-to-end pipeline from raw price data to test-set scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from marketframe.forecasting.evaluation import forecast_vs_actual
from marketframe.functions.aggregates import mae
from marketframe.models.scoring import score_returns
from marketframe.operators.datasets import (
    MarketContext,
    build_feature_table,
    build_return_splits,
)
from marketframe.operators.splits import SPLITS
from marketframe.plans.ingest import PRICE_TABLES, load_price_history
from marketframe.sources.records import read_current_models, read_forecasts
from marketframe.sources.tables import input_fingerprint, read_table, read_tables
from marketframe.storage import Database
from marketframe.storage.splits import save_splits, split_table_name
from marketframe.universe import START_DATE


def run_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Load, curate, split, compare and score, saving each stage. Return a per-stock summary.

    All inputs are validated before anything is written. Each table is tagged with a fingerprint
    of its inputs. A rerun against the same database reuses tables whose fingerprint matches, so
    the job resumes after an interruption and recomputes only the stages whose inputs changed.
    """
    read_tables(spark, data_dir, PRICE_TABLES)
    releases = read_table(spark, data_dir, "macro_releases")
    forecasts = read_forecasts(spark, data_dir)
    models = read_current_models(spark, data_dir)

    def fingerprint(*tables: str) -> str:
        return input_fingerprint(spark, data_dir, tables, start)

    database = database or Database.scratch(spark)
    bars = load_price_history(
        spark, data_dir, database=database, start=start, tag=fingerprint(*PRICE_TABLES)
    )
    stocks, peers = (
        bars.where(col("source") == table).drop("source") for table in PRICE_TABLES
    )
    features = database.save(
        "features",
        build_feature_table(stocks, MarketContext(releases, peers)),
        "Bars with known economic figures and peers' bars. Target: the next day's return.",
        tag=fingerprint(*PRICE_TABLES, "macro_releases"),
    )
    splits = save_splits(
        database, build_return_splits(stocks), tag=fingerprint("price_bars")
    )
    comparison = database.save(
        "forecast_comparison",
        forecast_vs_actual(forecasts, database.table(split_table_name("val"))),
        "Delivered forecasts beside the actual returns of the validation split.",
        tag=fingerprint("price_bars", "forecasts"),
    )
    scores = database.save(
        "test_scores",
        score_returns(database.table(split_table_name("test")), models),
        "Each stock's latest saved model on the test split.",
        tag=fingerprint("price_bars", "saved_models"),
    )
    return _build_summary(features, splits, comparison, scores)


def _build_summary(
    features: DataFrame, splits: DataFrame, comparison: DataFrame, scores: DataFrame
) -> DataFrame:
    summary = features.groupBy("symbol").agg(
        count("*").alias("feature_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    split_counts = (
        count_if(col("split") == split).alias(f"{split}_rows") for split in SPLITS
    )
    for stage_stats in (
        splits.groupBy("symbol").agg(*split_counts),
        comparison.groupBy("symbol").agg(count("*").alias("compared_rows")),
        scores.dropna(subset=["actual", "predictions"])
        .groupBy("symbol")
        .agg(
            count("*").alias("scored_rows"),
            mae("predictions", "actual").alias("test_mae"),
        ),
    ):
        summary = summary.join(stage_stats, "symbol", "left")
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_rows")]
    )
