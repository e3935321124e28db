"""Backtest simple models without look-ahead bias.

Every function expects ``returns`` and ``split`` columns. The model is AR(1): an ordinary least
squares (OLS) regression of each row's return on the previous row's.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    expr,
    inline,
    isnotnull,
    last,
    lit,
    log1p,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from marketframe.functions.aggregates import mae, rmse
from marketframe.functions.numeric import ColumnOrName, as_column
from marketframe.operators.columns import melt
from marketframe.operators.trailing import trailing_moments
from marketframe.panel import STOCKS, Panel


def walk_forward_predict(df: DataFrame, *, panel: Panel = STOCKS) -> DataFrame:
    """Predict each validation and test row with a mean and an AR(1) fit over all earlier rows."""
    expanding_window = panel.before()
    fitted_df = df.withColumn("previous", panel.lag("returns")).withColumns(
        {
            "mean_prediction": avg("returns").over(expanding_window),
            "line": _fit_ols("returns", "previous", expanding_window),
        }
    )
    return fitted_df.where("split != 'train'").select(
        *panel.key,
        "split",
        col("returns").alias("actual"),
        "mean_prediction",
        _predict_ols("line", "previous").alias("ar_prediction"),
    )


def retraining_backtest(
    df: DataFrame,
    refit_every: Sequence[int] = (1, 21, 100),
    *,
    recent_rows: int = 250,
    min_rows: int = 30,
    panel: Panel = STOCKS,
) -> DataFrame:
    """Compute the ``rmse`` over validation and test rows for each retraining schedule.

    The model is refitted every ``refit_every`` rows, on an expanding (``all``) or a rolling
    (``recent``) window. Window functions compute a fit on the rows preceding every row, and each
    schedule forward-fills the fits from its own refit points.
    """
    lagged_df = df.withColumn("previous", panel.lag("returns")).dropna(
        subset=["returns", "previous"]
    )
    expanding_fit = _fit_ols("returns", "previous", panel.before())
    eval_with_lookback_df = lagged_df.withColumns(
        {
            "all": when(panel.position() > min_rows, expanding_fit),
            "last_x": panel.lag("previous"),
            "last_y": panel.lag("returns"),
            "split_ahead": panel.lead("split", recent_rows),
        }
    ).where("split_ahead IS DISTINCT FROM 'train'")
    rolling_fit = expr(f"""
        CASE WHEN past.n >= {min_rows} AND past.xx > 0 THEN struct(
            past.mean_y - past.xy / past.xx * past.mean_x AS intercept, past.xy / past.xx AS slope)
        END
    """)
    eval_df = (
        trailing_moments(
            eval_with_lookback_df,
            recent_rows,
            "last_x",
            "last_y",
            name="past",
            panel=panel,
        )
        .where("split != 'train'")
        .withColumns({"recent": rolling_fit, "step": panel.position() - 1})
    )

    def build_schedule(interval: int, fit_col: str) -> Column:
        # Wrap the fit in an array so that ignorenulls does not skip a refit that returned null.
        refit = when(col("step") % interval == 0, array(fit_col))
        latest_fit = last(refit, ignorenulls=True).over(panel.so_far)[0].alias("line")
        return struct(
            lit(interval).alias("refit_every"),
            lit(fit_col).alias("history"),
            latest_fit,
        )

    schedules = [
        build_schedule(interval, fit_col)
        for interval in refit_every
        for fit_col in ("all", "recent")
    ]
    predictions_df = (
        eval_df.withColumn("schedules", array(*schedules))
        .select(*panel.by, "returns", "previous", inline("schedules"))
        .withColumn("prediction", _predict_ols("line", "previous"))
        .where("prediction IS NOT NULL")
    )
    return predictions_df.groupBy(*panel.by, "refit_every", "history").agg(
        count("*").alias("n"), rmse("prediction", "returns").alias("rmse")
    )


def compare_targets(
    df: DataFrame, *, min_rows: int = 30, panel: Panel = STOCKS
) -> DataFrame:
    """Compare the validation errors of models trained on ``simple`` and on ``log`` returns.

    Log predictions are converted back to simple returns, so both are evaluated on the same scale.
    """
    lagged_df = df.withColumn("previous", panel.lag("returns")).where(
        "returns > -1 AND previous > -1"
    )
    train_returns = when(col("split") == "train", col("returns"))
    series_window = panel.whole
    fitted_df = lagged_df.withColumns(
        {
            "train_rows": count(train_returns).over(series_window),
            "simple": _fit_ols(train_returns, "previous", series_window),
            "log": _fit_ols(log1p(train_returns), log1p("previous"), series_window),
        }
    )
    validation_df = fitted_df.where(
        (col("split") == "val")
        & (col("train_rows") >= min_rows)
        & isnotnull("simple.slope")
    )
    prediction_cols = {
        "simple": _predict_ols("simple", "previous"),
        "log": expm1(_predict_ols("log", log1p("previous"))),
    }
    predictions_df = melt(
        validation_df,
        [*panel.by, "returns"],
        prediction_cols,
        "target_kind",
        "prediction",
    )
    return predictions_df.groupBy(*panel.by, "target_kind").agg(
        count("*").alias("n"),
        mae("prediction", "returns").alias("mae"),
        rmse("prediction", "returns").alias("rmse"),
    )


def _fit_ols(y: ColumnOrName, x: ColumnOrName, window: WindowSpec) -> Column:
    """Return the OLS intercept and slope over a window. Both are null if ``x`` is constant."""
    return struct(
        regr_intercept(y, x).over(window).alias("intercept"),
        regr_slope(y, x).over(window).alias("slope"),
    )


def _predict_ols(fit_col: str, x: ColumnOrName) -> Column:
    return col(f"{fit_col}.intercept") + col(f"{fit_col}.slope") * as_column(x)
