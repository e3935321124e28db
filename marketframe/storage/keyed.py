"""Versioned merge-on-read tables, where upsert cost scales with the size of the update."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    desc,
    first,
    isnull,
    lit,
    map_from_entries,
    pmod,
    row_number,
    shiftright,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from marketframe.operators.latest import get_latest_rows
from marketframe.panel import Panel
from marketframe.storage.tables import VersionedTable
from marketframe.storage.versions import VERSION_COLUMN

MONTH = "month"
PARTITION_COLUMN = "table_part"

# Above this many changed keys, shuffle the affected partitions instead of broadcasting the keys.
MAX_BROADCAST_KEYS = 200_000

# Maximum size, in 64-bit words, of the Bloom filter broadcast in place of a large key set.
_BLOOM_FILTER_WORDS = 1 << 20

# Target number of stored rows that each update task reads, deduplicates and recomputes.
ROWS_PER_TASK = 500_000

# Maps each partition to its (version, row count) layers, oldest first: the base, then any deltas.
Layers = dict[int, list[tuple[int, int]]]


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per ``key``. Key columns must not be null.

    Reads deduplicate by key, keeping the row with the highest ``rank`` and breaking ties by the
    latest write. An upsert therefore writes only its own rows and is idempotent, so a restarted
    stream can safely replay it.

    Rows are logically partitioned by the month of the key column ``time`` and by hashing the first
    other key column into ``buckets`` buckets. Only partitions with deltas are merged on read, and
    each partition is compacted independently after ``compact_after`` upserts. Upserts sort rows by
    partition without a shuffle; saves and compactions also rebalance each partition into few files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        rank: Sequence[str] = (),
        *,
        time: str | None = None,
        buckets: int = 16,
        compact_after: int = 30,
    ) -> None:
        if time is not None and time not in key:
            raise ValueError(f"{time} is not part of the key")
        super().__init__(spark, path)
        self.key = tuple(key)
        self.rank = (*rank, VERSION_COLUMN)
        self.time = time
        self.series = next(name for name in key if name != time)
        self.buckets = (
            self.versions.get().details["buckets"] if self.exists() else buckets
        )
        self.compact_after = compact_after

    def save(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which must be unique by key. Returns the new version."""
        return self._write(df, {}, gather=True)

    def upsert(self, df: DataFrame, *, whole_from: date | None = None) -> DataFrame:
        """Upsert ``df``, which must be unique by key, and return the written rows for cheap reuse.

        Set ``whole_from`` if ``df`` contains every row from that date onward. Months entirely in
        that range are then overwritten, so later reads do not have to merge them with older rows.
        """
        if self.exists() and df.schema.simpleString() != self.schema().simpleString():
            raise ValueError(
                f"rows do not match the schema of {self.versions.root.path}"
            )
        retained_layers = self._layers() if self.exists() else {}
        if whole_from:
            first_full_month = (
                whole_from.year * 12 + whole_from.month + (whole_from.day > 1)
            )
            retained_layers = {
                part: part_layers
                for part, part_layers in retained_layers.items()
                if part < first_full_month * self.buckets
            }
        new_version = self._write(df, retained_layers)
        if parts_to_compact := [
            part
            for part, part_layers in self._layers().items()
            if part_layers[self.compact_after :]
        ]:
            self.compact(parts_to_compact)
        return super().read(new_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current version."""
        return self._merged(self._layers(version), version)

    def read_cells(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows that match ``keys_df``, scanning only the relevant partitions.

        ``keys_df`` holds distinct series, or distinct (series, ``MONTH``) pairs if the table has a
        time column. Its other columns are joined onto the result. A table of daily series is
        shuffled once, by series, so downstream per-series operations can reuse the partitioning.
        """
        key_counts = dict(keys_df.groupBy(self._part(MONTH)).count().collect())
        layers = {
            part: part_layers
            for part, part_layers in self._layers().items()
            if part in key_counts
        }
        stored_df = self._scan(layers)
        can_broadcast = sum(key_counts.values()) <= MAX_BROADCAST_KEYS
        if can_broadcast:
            keys_df = broadcast(keys_df)
        if not self.time:
            return self._resolve(stored_df.join(keys_df, self.series))
        with_month_df = stored_df.withColumn(MONTH, trunc(self.time, "month"))
        if len(self.key) > 2:
            return self._resolve(with_month_df.join(keys_df, [self.series, MONTH]))

        panel = Panel((self.series,), self.time)
        if can_broadcast:
            return self._resolve(
                panel.colocate(with_month_df.join(keys_df, [self.series, MONTH]))
            )
        prefiltered_df = _bloom_filter_rows(
            with_month_df, keys_df, [self.series, MONTH], sum(key_counts.values())
        )
        n_tasks = (
            sum(n_rows for part_layers in layers.values() for _, n_rows in part_layers)
            // ROWS_PER_TASK
        )
        return self._resolve(
            self._join_by_series(panel.colocate(prefiltered_df, n_tasks), keys_df)
        )

    def read_with_outcome(
        self, since: int, compare_cols: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows with an ``outcome`` column: inserted, updated or unchanged.

        A row is updated if any of ``compare_cols`` (default: all non-key columns) differs from
        version ``since``. Comparison is null-safe. Both snapshots are resolved in one shuffle.
        """
        current_layers = self._layers()
        previous_layers = self._layers(since)
        combined_layers = {
            part: sorted({*part_layers, *previous_layers.get(part, ())})
            for part, part_layers in current_layers.items()
        }
        resolved_df, unresolved_df = self.divide(combined_layers)
        columns = self.schema().names
        values = struct(
            *(compare_cols or [name for name in columns if name not in self.key])
        )
        is_preexisting = col(VERSION_COLUMN) <= since

        rank_window = Window.partitionBy(*self.key).orderBy(*map(desc, self.rank))
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        previous_values = first(when(is_preexisting, values), ignorenulls=True)
        ranked_df = unresolved_df.withColumns(
            {
                "_place": row_number().over(rank_window),
                "_before": previous_values.over(unbounded_window),
            }
        )
        outcome = (
            when(isnull("_before"), "inserted")
            .when(values.eqNullSafe(col("_before")), "unchanged")
            .otherwise("updated")
        )
        return (
            ranked_df.where("_place = 1")
            .select(*columns, outcome.alias("outcome"))
            .union(
                resolved_df.select(
                    *columns, when(is_preexisting, "unchanged").otherwise("inserted")
                )
            )
        )

    def candidates(self) -> DataFrame:
        """Return all stored rows with their version number, including superseded rows."""
        return self._scan(self._layers())

    def compact(self, parts: Collection[int] | None = None) -> int:
        """Compact only the given partitions, defaulting to all partitions with deltas."""
        layers = self._layers()
        parts = (
            [part for part, part_layers in layers.items() if part_layers[1:]]
            if parts is None
            else parts
        )
        layers_to_compact = {part: layers.pop(part) for part in parts}
        return self._write(self._merged(layers_to_compact), layers, gather=True)

    def divide(
        self, layers: Layers | None = None, version: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into those known to be current and those that need a shuffle to deduplicate."""
        layers = self._layers() if layers is None else layers
        updated_layers = {
            part: part_layers for part, part_layers in layers.items() if part_layers[1:]
        }
        resolved_df = self._scan(
            {
                part: part_layers
                for part, part_layers in layers.items()
                if not part_layers[1:]
            },
            version,
        )
        n_delta_rows = sum(
            n_rows
            for part_layers in updated_layers.values()
            for _, n_rows in part_layers[1:]
        )
        if not 0 < n_delta_rows <= MAX_BROADCAST_KEYS:
            return resolved_df, self._scan(updated_layers, version)

        base_df = self._scan(
            {part: part_layers[:1] for part, part_layers in updated_layers.items()},
            version,
        )
        delta_df = self._scan(
            {part: part_layers[1:] for part, part_layers in updated_layers.items()},
            version,
        )
        delta_keys_df = broadcast(delta_df.select(*self.key))
        unmatched_df, matched_df = (
            base_df.join(delta_keys_df, list(self.key), how) for how in ("anti", "semi")
        )
        return resolved_df.unionByName(unmatched_df), delta_df.unionByName(matched_df)

    def _merged(self, layers: Layers, version: int | None = None) -> DataFrame:
        resolved_df, unresolved_df = self.divide(layers, version)
        return resolved_df.drop(VERSION_COLUMN).unionByName(
            self._resolve(unresolved_df)
        )

    def _join_by_series(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Join on series and month, matching months by map lookup so Spark shuffles only by series."""
        month_map = map_from_entries(
            collect_list(struct(MONTH, struct(*keys_df.columns)))
        )
        lookup_df = keys_df.groupBy(self.series).agg(month_map.alias("_cells"))
        joined_df = df.join(lookup_df, self.series).withColumn(
            "_cell", col("_cells")[col(MONTH)]
        )
        join_keys = (self.series, MONTH)
        extra_cols = (
            col("_cell")[name].alias(name) for name in keys_df.drop(*join_keys).columns
        )
        return joined_df.where("_cell IS NOT NULL").select(
            *join_keys, *df.drop(*join_keys).columns, *extra_cols
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df, self.key, self.rank).drop(VERSION_COLUMN)

    def _part(self, time: str | None) -> Column:
        month = year(time) * 12 + F.month(time) if self.time else lit(0)
        return (month * self.buckets + pmod(xxhash64(self.series), self.buckets)).cast(
            "int"
        )

    def _write(
        self, df: DataFrame, retained_layers: Layers, *, gather: bool = False
    ) -> int:
        """Write ``df``, sorted by partition, as a new version on top of ``retained_layers``."""
        with_partition_df = df.withColumn(PARTITION_COLUMN, self._part(self.time))

        def build_metadata(number: int) -> dict:
            written_df = self.spark.read.schema(with_partition_df.schema).parquet(
                self.versions.path(number)
            )
            row_counts = written_df.groupBy(PARTITION_COLUMN).count().collect()
            updated_layers = {
                part: [*retained_layers.get(part, ()), (number, n_rows)]
                for part, n_rows in row_counts
            }
            return {
                "buckets": self.buckets,
                "layers": list((retained_layers | updated_layers).items()),
            }

        output_df = (
            with_partition_df.hint("rebalance", PARTITION_COLUMN)
            if gather
            else with_partition_df
        )
        writer = output_df.sortWithinPartitions(PARTITION_COLUMN).write
        return self.versions.add(
            writer.parquet, schema=df.schema.json(), describe=build_metadata
        ).number

    def _scan(self, layers: Layers, version: int | None = None) -> DataFrame:
        """Read ``layers`` with their version column. Parquet statistics prune other partitions."""
        schema = (
            self.schema(version)
            .add(PARTITION_COLUMN, "integer")
            .add(VERSION_COLUMN, "integer")
        )
        parts_by_version: dict[int, list[int]] = {}
        for part, part_layers in layers.items():
            for number, _ in part_layers:
                parts_by_version.setdefault(number, []).append(part)
        predicates = (
            f"{VERSION_COLUMN} = {n} AND {_partition_predicate(parts)}"
            for n, parts in parts_by_version.items()
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.versions.root.path)
            .parquet(
                *map(
                    self.versions.path,
                    sorted(parts_by_version) or [self.current_version()],
                )
            )
            .where(
                f"{_partition_predicate(layers)} AND ({' OR '.join(predicates)})"
                if layers
                else "false"
            )
            .drop(PARTITION_COLUMN)
        )

    def _layers(self, version: int | None = None) -> Layers:
        raw_layers = self.versions.get(version).details["layers"]
        return {
            part: [(number, n_rows) for number, n_rows in part_layers]
            for part, part_layers in raw_layers
        }


def _bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], n_keys: int
) -> DataFrame:
    """Prefilter ``rows`` with a Bloom filter built from ``keys_df``. May keep false positives."""
    key_hash = xxhash64(*on)
    word_index = pmod(
        shiftright(key_hash, 6), lit(min(n_keys // 8 + 1, _BLOOM_FILTER_WORDS))
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined_df = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter_df), "_word"
    )
    return joined_df.where(col("_bits").bitwiseAND(bit_mask) != 0).drop(
        "_word", "_bits"
    )


def _partition_predicate(parts: Collection[int]) -> str:
    return f"{PARTITION_COLUMN} IN ({', '.join(map(str, sorted(parts)))})"
