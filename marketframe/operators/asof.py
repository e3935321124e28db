"""As-of joins: match each row to the most recent row of another table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, desc, last, lit, struct

from marketframe.functions.names import quoted, require_unique_names
from marketframe.operators.columns import select_columns
from marketframe.panel import STOCKS, Panel


def asof_join(
    left: DataFrame, right: DataFrame, *, strict: bool = False, panel: Panel = STOCKS
) -> DataFrame:
    """Join each left row to the latest right row of the same series on or before its date.

    ``right`` must be unique on the panel's key. With ``strict``, right rows from the same day are
    excluded. Unmatched left rows get nulls.
    """
    value_columns = [name for name in right.columns if name not in panel.key]
    require_unique_names([*left.columns, *value_columns])
    packed = right.select(*panel.key, struct(*map(quoted, value_columns)).alias("_row"))
    return (
        asof_fill(left, packed, strict=strict, panel=panel)
        .select("*", "_row.*")
        .drop("_row")
    )


def asof_fill(
    left: DataFrame, right: DataFrame, *, strict: bool = False, panel: Panel = STOCKS
) -> DataFrame:
    """Like ``asof_join``, but forward-fill each right column from its latest non-null value.

    Right rows may share a date as long as they populate different columns.

    Both sides are unioned into one timeline per series, which takes one shuffle and one sort. An
    inequality join would instead pair each left row with every earlier right row.
    """
    value_columns = [name for name in right.columns if name not in panel.key]
    output_columns = require_unique_names([*left.columns, *value_columns])
    timeline = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    fill_window = (
        Window.partitionBy(*panel.by)
        .orderBy(panel.time, desc("_is_left") if strict else asc("_is_left"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumns(
        {
            name: last(quoted(name), ignorenulls=True).over(fill_window)
            for name in value_columns
        }
    )
    return select_columns(filled.where("_is_left"), output_columns)
