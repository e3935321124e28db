"""Live tables: results that are updated incrementally by recomputing only what a batch affects.

Each one first upserts the batch into its own table of cleaned inputs. It then runs the regular batch
operators on the affected part of that table and upserts their output. The affected rows are derived
from the batch alone, so replaying a batch recovers an update that failed between the two steps.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    posexplode,
    rank,
    sort_array,
    when,
)

from marketframe.functions.aggregates import mae
from marketframe.functions.dates import wall_clock_date, period_start
from marketframe.models.scoring import score_linear
from marketframe.operators.columns import union_by_name
from marketframe.operators.latest import get_latest_rows
from marketframe.operators.macro import attach_macro
from marketframe.operators.releases import RELEASE_KEY
from marketframe.operators.resample import downsample
from marketframe.operators.returns import return_target, simple_returns
from marketframe.panel import STOCKS
from marketframe.sources.prices import DOWNLOAD_RANK_COLUMNS, ranked_bars
from marketframe.sources.records import FORECAST_KEY
from marketframe.sources.schemas import BAR_VALUE_COLUMNS
from marketframe.storage import Database, materialize
from marketframe.storage.keyed import MONTH
from marketframe.universe import MACRO_SERIES


class LiveBars:
    """Cleaned daily bars. A lower-ranked download never overwrites a stored bar."""

    inputs = ("price_bars",)

    def __init__(
        self, database: Database, name: str, values: Sequence[str] = BAR_VALUE_COLUMNS
    ) -> None:
        self.table = database.keyed(
            name, STOCKS.key, DOWNLOAD_RANK_COLUMNS, time="date"
        )
        self.values = values

    def update(self, downloads: DataFrame) -> DataFrame:
        """Upsert raw downloads and return the batch's bars, even those outranked by stored ones."""
        return self.table.upsert(ranked_bars(downloads, self.values))

    def read(self) -> DataFrame:
        """Return each bar with the ``fetch_id`` of its download."""
        return self.table.read().drop("ts")


class LinkedBars:
    """Cleaned daily bars for results in which a row depends on the previous or next bar.

    An index table lists the months in which each stock has bars. This locates the neighbours of a
    changed bar without scanning the full history, even for late data or after a long trading halt.
    """

    def __init__(
        self, database: Database, name: str, values: Sequence[str] = BAR_VALUE_COLUMNS
    ) -> None:
        self._bars = LiveBars(database, name, values)
        self._months = database.keyed(f"{name}_months", ("symbol",))
        self.table = self._bars.table
        self.columns = (*STOCKS.key, *values)

    def update(
        self,
        downloads: DataFrame,
        extra_days: DataFrame | None = None,
        all_from: date | None = None,
    ) -> DataFrame:
        """Upsert raw downloads and return the touched (symbol, month) cells and their neighbours.

        The symbols and dates in ``extra_days`` also mark months as touched. Each cell records whether
        it ``is_touched`` or ``follows`` a touched cell, plus its stock's ``first`` and ``last`` touched
        date. If ``all_from`` is set, every stock's cells from that month onward are included too.
        """
        touched_days = [
            self._bars.update(downloads).select(*STOCKS.key, lit(True).alias("is_bar"))
        ]
        if extra_days is not None:
            touched_days.append(extra_days.select(*STOCKS.key))
        month = period_start("date", "month")
        month_index = (
            union_by_name(touched_days)
            .groupBy("symbol")
            .agg(
                sort_array(collect_set(when(col("is_bar"), month))).alias("months"),
                collect_set(month).alias("touched"),
                F.min("date").alias("first"),
                F.max("date").alias("last"),
            )
        )
        if self._months.exists():
            stored_index = self._months.read().select(
                "symbol", col("months").alias("known")
            )
            merged_months = expr("sort_array(array_union(months, nvl(known, months)))")
            month_index = (
                month_index.join(stored_index, "symbol", "left")
                .withColumn("months", merged_months)
                .drop("known")
            )

        cells = (
            self._months.upsert(month_index)
            .select("*", posexplode("months").alias("index", MONTH))
            .withColumn("is_touched", array_contains("touched", col(MONTH)))
            .withColumn(
                "follows", expr("array_contains(touched, get(months, index - 1))")
            )
            .where(
                "is_touched OR follows OR array_contains(touched, get(months, index + 1))"
            )
            .drop("months", "touched", "index")
        )
        if all_from:
            later_cells = self._cells(self._months.read()).where(
                col(MONTH) >= all_from.replace(day=1)
            )
            agg_exprs = (
                F.max(name).alias(name)
                for name in ("is_touched", "follows", "first", "last")
            )
            cells = (
                union_by_name([cells, later_cells])
                .groupBy("symbol", MONTH)
                .agg(*agg_exprs)
            )
        return cells

    def update_targets(
        self, downloads: DataFrame, name: str, all_from: date | None = None
    ) -> DataFrame:
        """Upsert raw downloads and return the bars whose next return, ``name``, may have changed.

        If ``all_from`` is set, every stock's bars from that date onward are returned too.
        """
        cells = self.update(downloads, all_from=all_from)
        bars = return_target(self.table.read_cells(cells), name=name)
        is_affected = (
            (col("is_touched") | STOCKS.lead("is_touched"))
            & (coalesce(STOCKS.lead("date"), "date") >= col("first"))
            & (col("date") <= col("last"))
        )
        needs_update = is_affected | (col("date") >= lit(all_from))
        return (
            bars.withColumn("wanted", needs_update)
            .where("wanted")
            .select(*self.columns, name)
        )

    def history(self, symbols: DataFrame) -> DataFrame:
        """Return all bars for the given symbols, which must be distinct."""
        cells = self._cells(self._months.read_cells(symbols))
        return self.table.read_cells(cells).select(*self.columns)

    @staticmethod
    def _cells(month_index: DataFrame) -> DataFrame:
        return month_index.select("symbol", explode("months").alias(MONTH))


class LiveWeeklyBars:
    """Weekly bars. Affected weeks are rebuilt from daily bars, so a corrected high never persists."""

    inputs = ("price_bars",)

    def __init__(self, database: Database, name: str) -> None:
        self.bars = LiveBars(database, f"{name}_bars")
        self.table = database.keyed(name, ("symbol", "week_start"), time="week_start")

    def update(self, downloads: DataFrame) -> None:
        """Upsert raw downloads and recompute the affected weeks."""
        week = period_start("date", "week")
        months = array(
            *(period_start(day, "month") for day in (week, date_add(week, 6)))
        )
        cells = (
            self.bars.update(downloads)
            .select(
                "symbol",
                week.alias("week"),
                explode(array_distinct(months)).alias(MONTH),
            )
            .groupBy("symbol", MONTH)
            .agg(collect_set("week").alias("touched"))
        )
        daily_bars = self.bars.table.read_cells(cells).where(
            array_contains("touched", week)
        )
        weekly_bars = downsample(daily_bars, ("week",)).withColumnRenamed(
            "period_start", "week_start"
        )
        self.table.upsert(weekly_bars.drop("grain", "dividends"))

    def read(self) -> DataFrame:
        """Return one row per stock and week."""
        return self.table.read()


class LiveScores:
    """Each bar's predicted next-day return, plus the ``actual`` return once the next bar arrives.

    Opening the table rescores any stock whose stored rows do not match its model in ``models``.
    """

    inputs = ("price_bars",)

    def __init__(self, database: Database, name: str, models: DataFrame) -> None:
        self.bars = LinkedBars(database, f"{name}_bars")
        self.table = database.keyed(name, STOCKS.key, time="date")
        self.models = models
        if self.table.exists():
            self._rescore_stale()

    def update(self, downloads: DataFrame) -> None:
        """Upsert raw downloads and score the affected bars."""
        self._score(self.bars.update_targets(downloads, "actual"))

    def read(self) -> DataFrame:
        """Return one row per bar."""
        return self.table.read()

    def _rescore_stale(self) -> None:
        current_models = self.models.select(
            "symbol", col("model_id").alias("current_id")
        )
        used_models = self.table.read().select("symbol", "model_id").distinct()
        mismatched = used_models.join(current_models, "symbol", "left").where(
            "NOT model_id <=> current_id"
        )
        stale_symbols = materialize(mismatched.select("symbol").distinct())
        if not stale_symbols.isEmpty():
            self._score(return_target(self.bars.history(stale_symbols), name="actual"))

    def _score(self, bars: DataFrame) -> None:
        scored = score_linear(bars, self.models)
        self.table.upsert(
            scored.select(*STOCKS.key, "model_id", "actual", "predictions")
        )


class LiveFeatures:
    """Closing prices with point-in-time macro values and, optionally, the next day's ``returns``.

    The bars a release applies to depend on its publication time, never on its arrival time.
    """

    inputs = ("price_bars", "macro_releases")

    def __init__(
        self,
        database: Database,
        name: str,
        series: Sequence[str] = MACRO_SERIES,
        *,
        with_target: bool = True,
    ) -> None:
        self.bars = LinkedBars(database, f"{name}_bars", ("close",))
        self.releases = database.keyed(f"{name}_releases", RELEASE_KEY)
        self.table = database.keyed(name, STOCKS.key, time="date")
        self.series = series
        self.with_target = with_target

    def update(self, downloads: DataFrame, releases: DataFrame) -> None:
        """Upsert raw downloads and releases, and recompute the affected feature rows."""
        relevant_releases = releases.where(
            col("series_id").isin(*self.series) & isnotnull("value")
        )
        new_releases = self.releases.upsert(
            relevant_releases.dropDuplicates(list(RELEASE_KEY))
        )
        first_published = new_releases.agg(
            wall_clock_date(F.min("realtime_start"))
        ).first()[0]
        affected_bars = self.bars.update_targets(downloads, "returns", first_published)
        features = attach_macro(affected_bars, self.releases.candidates(), self.series)
        features = features if self.with_target else features.drop("returns")
        self.table.upsert(features, whole_from=first_published)

    def read(self) -> DataFrame:
        """Return one row per bar."""
        return self.table.read()


class LiveLatestReleases:
    """The latest version of each series' most recent period, and its number of ``versions``."""

    inputs = ("regional_releases",)

    def __init__(self, database: Database, name: str) -> None:
        self.versions = database.keyed(f"{name}_versions", RELEASE_KEY)
        self.table = database.keyed(name, ("series_id",))

    def update(self, releases: DataFrame) -> None:
        """Upsert releases. Only each series' most recent period in a batch can affect the result."""
        newest_first = Window.partitionBy("series_id").orderBy(desc("date"))
        deduplicated = releases.where("value IS NOT NULL").dropDuplicates(
            list(RELEASE_KEY)
        )
        ranked = deduplicated.withColumn("age", rank().over(newest_first))
        upserted = self.versions.upsert(ranked.where("age = 1").drop("age"))

        versions = self.versions.read_cells(upserted.select("series_id").distinct())
        periods = versions.groupBy("series_id", "date").agg(
            max_by("value", "realtime_start").alias("value"),
            wall_clock_date(F.max("realtime_start")).alias("published"),
            count("*").alias("versions"),
        )
        self.table.upsert(get_latest_rows(periods, ("series_id",), ("date",)))

    def read(self) -> DataFrame:
        """Return one row per series."""
        return self.table.read()


class LiveForecastErrors:
    """Each stock's forecast error per month. Forecasts and prices may arrive in either order."""

    inputs = ("forecasts", "price_bars")

    def __init__(self, database: Database, name: str) -> None:
        self.bars = LinkedBars(database, f"{name}_bars", ("close",))
        self.forecasts = database.keyed(f"{name}_forecasts", FORECAST_KEY, time="date")
        self.table = database.keyed(name, ("symbol", "month_start"), time="month_start")

    def update(self, forecasts: DataFrame, downloads: DataFrame) -> None:
        """Upsert forecasts and raw downloads, and recompute the errors of the affected months."""
        valid_forecasts = forecasts.select(*FORECAST_KEY, "returns").dropna()
        forecast_days = self.forecasts.upsert(
            valid_forecasts.dropDuplicates(list(FORECAST_KEY))
        )
        cells = self.bars.update(downloads, forecast_days)
        actuals = simple_returns(self.bars.table.read_cells(cells), name="actual")
        affected_cells = cells.where("is_touched OR follows").select("symbol", MONTH)
        predictions = self.forecasts.read_cells(affected_cells)
        matched = predictions.join(
            actuals.select(*STOCKS.key, "actual").hint("merge"), STOCKS.key
        )
        self.table.upsert(
            matched.groupBy("symbol", col(MONTH).alias("month_start")).agg(
                count("actual").alias("n"),
                mae("returns", "actual").alias("mae"),
                avg(col("returns") - col("actual")).alias("bias"),
            )
        )

    def read(self) -> DataFrame:
        """Return one row per stock and month, excluding stored months with no remaining matches."""
        return self.table.read().where("n > 0")
