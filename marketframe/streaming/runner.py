"""Run a streaming query that updates a live table from one or more streams."""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from marketframe.operators.columns import union_by_name
from marketframe.streaming.feeds import checked_batch


class LiveTable(Protocol):
    """A stored result that is updated incrementally from batches arriving in any order.

    ``update`` takes one batch for each of ``inputs``. It must be idempotent: retrying an update,
    even after a partial failure, must produce the same table as running it once.
    """

    inputs: tuple[str, ...]

    def update(self, *batches: DataFrame) -> object:
        """Apply new input rows."""

    def read(self) -> DataFrame:
        """Return the current result."""


def start_updates(
    table: LiveTable,
    streams: Mapping[str, DataFrame],
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that updates ``table`` from its input streams.

    ``every`` is the trigger interval. Without it, the query processes all available data and stops.

    The inputs are unioned into one stream, so their updates never overlap and one checkpoint covers
    them all. Restarting from that checkpoint replays at most the unfinished batch.

    There is no watermark. Prices can be corrected years later, so late rows are never dropped, and
    state is kept in tables rather than in executor memory.
    """
    merged = union_by_name(
        streams[name].select(struct("*").alias(name)) for name in table.inputs
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        inputs = (
            batch.where(isnotnull(name)).select(f"{name}.*") for name in table.inputs
        )
        table.update(*map(checked_batch, inputs, table.inputs))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = merged.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
    return writer.foreachBatch(process_batch).start()
