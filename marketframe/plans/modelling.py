"""Jobs that train pooled models across all stocks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from marketframe.functions.names import ticker_column_name
from marketframe.models.components import fit_pca
from marketframe.models.direction import (
    fit_direction,
    label_direction,
    predict_direction,
)
from marketframe.models.linear import (
    RIDGE_PENALTIES,
    RidgeModel,
    fit_ridge,
    compare_pooled_vs_single,
)
from marketframe.models.portfolio import backtest_portfolio
from marketframe.models.regimes import assign_regimes
from marketframe.models.search import explain, leaderboard, search_models
from marketframe.operators.datasets import POOLED_FEATURES, POOLED_RETURNS
from marketframe.operators.matrix import FeatureMatrix
from marketframe.operators.returns import return_target
from marketframe.operators.splits import SPLITS, shared_date_split
from marketframe.panel import STOCKS
from marketframe.plans.datasets import pooled_dataset
from marketframe.sources.context import read_market_context
from marketframe.sources.frames import create_local_df
from marketframe.sources.prices import daily_bars, add_trading_date
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.sources.tables import input_fingerprint, read_table
from marketframe.stats.moments import preaggregate_moments, compute_moments
from marketframe.storage import Database, materialize
from marketframe.universe import (
    EXCHANGE_RATES,
    INDICES,
    LARGE_STOCKS,
    MACRO_SERIES,
    START_DATE,
)

_POOLED_COLUMNS = (*POOLED_FEATURES, "target")
_PEER_VALUES = (*BAR_VALUE_COLUMNS, "returns")
_PEER_GROUPS = {"fx": EXCHANGE_RATES, "idx": INDICES, "tech": LARGE_STOCKS}


def pooled_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Return ridge weights and RMSE per penalty, and save the best model as ``pooled_ridge``."""
    database = database or Database.scratch(spark)
    return _tune_ridge(pooled_dataset(spark, data_dir), database, penalties)


def portfolio_backtest(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Run a daily portfolio backtest of the saved ``pooled_ridge`` model against buy-and-hold."""
    dataset = materialize(pooled_dataset(spark, data_dir))
    database = database or Database.scratch(spark)
    if _tune_ridge(dataset, database, RIDGE_PENALTIES).isEmpty():
        return backtest_portfolio(dataset.limit(0).withColumn("predictions", lit(0.0)))
    predictions = expr(RidgeModel.load(database, "pooled_ridge").sql())
    return backtest_portfolio(
        dataset.where("split != 'train'").withColumn("predictions", predictions)
    )


def pooled_vs_single_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the pooled model with a single-stock model for each stock."""
    train_val_df = pooled_dataset(spark, data_dir).where("split != 'test'")
    model_input = materialize(
        train_val_df.select("symbol", *POOLED_RETURNS, "target", "split")
    )
    return compare_pooled_vs_single(model_input, POOLED_RETURNS, "target")


def direction_classifier(
    spark: SparkSession, data_dir: str, *, database: Database | None = None
) -> DataFrame:
    """Train and save ``direction_model``; predict the probability of a positive next-day return."""
    labeled_df = label_direction(materialize(pooled_dataset(spark, data_dir)))
    model = fit_direction(labeled_df.where("split = 'train'"), POOLED_FEATURES)
    if model is not None:
        database = database or Database.scratch(spark)
        database.save_model("direction_model", model)
        model = database.load_model("direction_model")
    scored_df = predict_direction(labeled_df, model)
    return scored_df.select(*STOCKS.key, "split", "label", "probability", "predicted")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA loadings of the pooled features and target."""
    return fit_pca(pooled_dataset(spark, data_dir), _POOLED_COLUMNS).to_frame(spark)


def pca_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three PCA scores per stock and date, and assign one of three regimes."""
    dataset = materialize(pooled_dataset(spark, data_dir))
    components = fit_pca(dataset, _POOLED_COLUMNS)
    scores = {f"pc{number}": components.score(number) for number in (1, 2, 3)}
    return assign_regimes(
        dataset.withColumns(scores).select(*STOCKS.key, *scores), list(scores)
    )


def tuned_model_search(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Select the model with the lowest validation error and score the wide table's test split.

    Writes all trials to the ``search_trials`` table and saves the best model as ``search_winner``.
    If it is a ridge regression, its weights are also written to the ``search_ridge`` table.
    """
    fingerprint = _search_fingerprint(spark, data_dir, start)
    targets = materialize(_read_split_targets(spark, data_dir, start))
    context = read_market_context(spark, data_dir, start=start)
    wide_df = context.attach(targets)
    matrix = context.matrix(_aggregate_train_val_days(targets))
    daily_context = context.attach(targets.select("date").distinct())
    trials = search_models(wide_df, "returns", matrix=matrix, daily=daily_context)

    database = database or Database.scratch(spark)
    test_df = wide_df.where("split = 'test'")
    if trials:
        database.save_model("search_winner", trials[0].model)
        if trials[0].ridge:
            trials[0].ridge.save(database, "search_ridge")
        scored_df = trials[0].model.transform(test_df)
    else:
        scored_df = test_df.withColumn("predictions", lit(None).cast("double"))
    ranking = leaderboard(spark, trials)
    database.save(
        "search_trials",
        ranking,
        "Every model tried, by validation error.",
        tag=fingerprint,
    )
    best_trial = ranking.where("place = 1").select(
        struct("family", "settings", "val_rmse")
    )
    return scored_df.withColumn("winner", best_trial.scalar()).select(
        *STOCKS.key, col("returns").alias("actual"), "predictions", "winner.*"
    )


def explain_search_winner(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    start: date = START_DATE,
) -> DataFrame:
    """Rank all features of the wide table by weight or importance in the best saved model.

    Runs ``tuned_model_search`` first unless the database has a result with the same fingerprint.
    """
    database = database or Database.scratch(spark)
    if not database.versioned("search_trials").has_tag(
        _search_fingerprint(spark, data_dir, start)
    ):
        tuned_model_search(spark, data_dir, database=database, start=start)
    best_trial = (
        database.table("search_trials").where("place = 1").select("family", "settings")
    )
    family, settings = best_trial.first() or ("", "")
    if family == "ridge":
        model = RidgeModel.load(database, "search_ridge")
    else:
        model = database.load_model("search_winner") if family else None
    return explain(spark, model).withColumns(
        {"family": lit(family), "settings": lit(settings)}
    )


def feature_group_value(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = START_DATE,
    penalties: Sequence[float] = RIDGE_PENALTIES,
) -> DataFrame:
    """Compare ridge RMSE using bar features alone, with each context group, and with all groups.

    The data is scanned once, regardless of the number of feature groups and penalties.
    """
    daily_moments = _aggregate_train_val_days(
        _read_split_targets(spark, data_dir, start)
    )
    context = read_market_context(spark, data_dir, start=start)
    moments_by_split = compute_moments(context.matrix(daily_moments), "split")
    train = moments_by_split.get("train")
    val = moments_by_split.get("val")

    groups = {
        "own": [],
        "macro": [ticker_column_name("value", series) for series in MACRO_SERIES],
    }
    for group, peers in _PEER_GROUPS.items():
        groups[group] = [
            ticker_column_name(name, peer) for peer in peers for name in _PEER_VALUES
        ]
    groups["all"] = [
        name for group_features in groups.values() for name in group_features
    ]

    rows = []
    for group, group_features in groups.items() if train else ():
        for trial, penalty in enumerate(penalties, start=1):
            model = fit_ridge(
                train, "returns", penalty, [*BAR_VALUE_COLUMNS, *group_features]
            )
            baseline = RidgeModel("returns", penalty, model.intercept, [], [], [], [])
            counts = len(model.features), train.n, val.n if val else 0
            errors = model.rmse(train), model.rmse(val), baseline.rmse(val)
            rows.append((group, trial, model.penalty, *counts, *errors))
    schema = """
        feature_set STRING, trial INT, penalty DOUBLE, features INT, n_train BIGINT, n_val BIGINT,
        train_rmse DOUBLE, val_rmse DOUBLE, baseline_rmse DOUBLE
    """
    return create_local_df(spark, rows, schema)


def _tune_ridge(
    dataset: DataFrame, database: Database, penalties: Sequence[float]
) -> DataFrame:
    train, val, test = map(compute_moments(dataset, "split").get, SPLITS)
    models = (
        [fit_ridge(train, "target", penalty) for penalty in penalties] if train else []
    )
    best_model = min(models, key=lambda model: model.rmse(val) or 0.0, default=None)
    if best_model:
        best_model.save(database, "pooled_ridge")

    rows = []
    for trial, model in enumerate(models, start=1):
        params = (model.penalty, model.intercept, *model.weights)
        rows.append(
            (trial, *params, model.rmse(val), model.rmse(test), model is best_model)
        )
    weights_ddl = ", ".join(f"weight_{name} DOUBLE" for name in POOLED_FEATURES)
    schema = f"""
        trial INT, penalty DOUBLE, intercept DOUBLE, {weights_ddl},
        val_rmse DOUBLE, test_rmse DOUBLE, is_best BOOLEAN
    """
    return create_local_df(database.spark, rows, schema)


def _read_split_targets(spark: SparkSession, data_dir: str, start: date) -> DataFrame:
    """Read bars with next-day ``returns``, split at the same cutoff dates for all stocks."""
    downloads = read_table(spark, data_dir, "price_bars")
    targets = return_target(daily_bars(downloads, start=start))
    return shared_date_split(targets, add_trading_date(downloads, start), gap=1)


def _aggregate_train_val_days(df: DataFrame) -> FeatureMatrix:
    return preaggregate_moments(
        df.where("returns IS NOT NULL AND split != 'test'"), "split", "date"
    )


def _search_fingerprint(spark: SparkSession, data_dir: str, start: date) -> str:
    return input_fingerprint(
        spark, data_dir, ["price_bars", "macro_releases", "peer_bars"], start
    )
