"""Regression trees, random forests and gradient boosting, trained on histograms aggregated by Spark.

The algorithms and defaults match MLlib's, but training is cheaper. Daily features, which are the
same for all rows of a day, are never joined to the rows: a node's per-day sums give the histograms
of all of them at once. One pass over the data adds a level to the trees of every model. Rows are
binned once and stored in binary blocks, so each pass avoids per-row conversion to NumPy.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_date, xxhash64

from marketframe.functions.names import quoted
from marketframe.operators.kernels import to_numpy
from marketframe.storage import materialize, release

Settings = Mapping[str, object]

_COMMON_SETTINGS = {"maxDepth": 5, "maxBins": 32, "minInstancesPerNode": 1, "seed": 0}
DEFAULT_SETTINGS = {
    "tree": _COMMON_SETTINGS,
    "forest": {**_COMMON_SETTINGS, "numTrees": 20},
    "boosting": {**_COMMON_SETTINGS, "maxIter": 20, "stepSize": 0.1},
}

# As in MLlib, bin edges are computed from a sample of this many rows, or maxBins squared if larger.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# Gains of equivalent splits differ only by rounding error. Ties go to the first feature.
_TIE_TOLERANCE = 1e-9

# Blocks are large values that compress poorly. Small row groups limit how many are read at once.
_BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
}


class TreeEnsemble(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage that adds ``predictions`` by evaluating fitted trees as one SQL expression."""

    expression = Param(Params._dummy(), "expression", "the prediction in SQL")
    importances = Param(
        Params._dummy(), "importances", "each feature's gain from its splits"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("predictions", expr(self.getOrDefault("expression")))


def fit_trees(
    train: DataFrame,
    target: str,
    means: Mapping[str, float],
    trials: Sequence[tuple[str, Settings]],
    daily: DataFrame | None = None,
) -> list[TreeEnsemble]:
    """Fit one model per (family, settings) trial on the features in ``means``, imputing nulls.

    Missing values are replaced by the feature's mean. ``daily`` has one row per ``date`` in
    ``train`` and holds the features that depend only on the date.
    """
    daily_names = [
        name for name in means if daily is not None and name in daily.columns
    ]
    row_names = [name for name in means if name not in daily_names]
    day = (unix_date("date") if daily_names else lit(0)).alias("day")

    def impute(names: Sequence[str]) -> list[Column]:
        return [
            expr(f"{mean_imputation_sql(name, means)} AS x{i}")
            for i, name in enumerate(names)
        ]

    daily_features = _DailyFeatures(np.zeros(1), [])
    if daily_names:
        days, *columns = map(
            to_numpy, daily.select(day, *impute(daily_names)).toArrow().sort_by("day")
        )
        daily_features = _DailyFeatures(days, columns)
    narrow_df = train.select(
        day, col(quoted(target)).cast("double").alias("y"), *impute(row_names)
    )
    materialized_df = materialize(narrow_df)
    rows = materialized_df.select(xxhash64(*materialized_df.columns).alias("draw"), "*")

    configs = [
        (family, {**DEFAULT_SETTINGS[family], **settings})
        for family, settings in trials
    ]
    bin_counts = {settings["maxBins"] for _, settings in configs}
    bins = {size: _Bins.measure(rows, daily_features, size) for size in bin_counts}
    blocks = materialize(
        _pack_blocks(rows, daily_features, list(bins.values())), _BLOCK_WRITE_OPTIONS
    )
    release(materialized_df)

    models = [
        _EnsembleState(family, settings, bins[settings["maxBins"]])
        for family, settings in configs
    ]
    while active_trees := [
        (model, tree) for model in models for tree in model.growing()
    ]:
        for (model, tree), sums in zip(
            active_trees, _aggregate_histograms(blocks, active_trees)
        ):
            model.deepen(tree, sums)
    release(blocks)
    return [model.to_stage([*row_names, *daily_names], means) for model in models]


def mean_imputation_sql(name: str, means: Mapping[str, float]) -> str:
    """Return a SQL expression that replaces a feature's nulls with its mean."""
    return f"coalesce(double({quoted(name)}), {means[name]!r}D)"


@dataclass
class _DailyFeatures:
    """Sorted days, and one array of per-day values for each daily feature."""

    days: np.ndarray
    columns: list[np.ndarray]


class _TrainingRows:
    """A batch of training rows. ``draw`` is a row hash that keeps sampling partition-independent."""

    def __init__(
        self, rows: pa.Table | pa.RecordBatch, daily_features: _DailyFeatures
    ) -> None:
        row_hashes, days, self.y, *self.own = map(to_numpy, rows.columns)
        self.draw = row_hashes.view(np.uint64)
        self.day = np.searchsorted(daily_features.days, days)
        self.shared = daily_features.columns

    def feature(self, index: int) -> np.ndarray:
        is_row_level = index < len(self.own)
        return (
            self.own[index]
            if is_row_level
            else self.shared[index - len(self.own)][self.day]
        )


class _Bins:
    """Bin ``edges`` per feature. A node has one cell per row-level feature bin and one per day."""

    def __init__(
        self, edges: list[np.ndarray], daily_features: _DailyFeatures, size: int
    ) -> None:
        self.edges, self.size = edges, size
        self.column = f"bins{size}"
        self.dtype = np.min_scalar_type(size)
        self.n_own = len(edges) - len(daily_features.columns)
        self.n_cells = self.n_own * size + len(daily_features.days)
        self.of_days = list(
            map(np.searchsorted, edges[self.n_own :], daily_features.columns)
        )

    @classmethod
    def measure(
        cls, rows: DataFrame, daily_features: _DailyFeatures, size: int
    ) -> "_Bins":
        sample = _TrainingRows(
            rows.orderBy("draw").limit(max(size**2, _BIN_EDGE_SAMPLE_ROWS)).toArrow(),
            daily_features,
        )
        features = map(sample.feature, range(len(sample.own) + len(sample.shared)))
        return cls(
            [_compute_bin_edges(values, size) for values in features],
            daily_features,
            size,
        )

    def of_own(self, rows: _TrainingRows) -> np.ndarray:
        """Return every row's bin index for each row-level feature."""
        return np.array(list(map(np.searchsorted, self.edges, rows.own)), self.dtype)

    def histograms(self, cells: np.ndarray) -> np.ndarray:
        """Convert one node's cells into a matrix with one histogram per feature."""
        bin_cells, day_cells = np.split(cells, [self.n_own * self.size])
        daily_histograms = [
            np.bincount(bins, day_cells, self.size) for bins in self.of_days
        ]
        return np.vstack([bin_cells.reshape(-1, self.size), *daily_histograms])


class _BinnedBlock:
    """One decoded block from ``_pack_blocks``, with its features binned according to ``bins``."""

    def __init__(self, packed: Mapping[str, bytes], bins: _Bins) -> None:
        self.draw = np.frombuffer(packed["draw"], np.uint64)
        self.y = np.frombuffer(packed["y"])
        self.day = np.frombuffer(packed["day"], np.int32)
        self.own = np.frombuffer(packed[bins.column], bins.dtype).reshape(
            bins.n_own, len(self.y)
        )
        self.shared = bins.of_days
        self.cells = (
            np.vstack([self.own, self.day]) + bins.size * np.c_[: bins.n_own + 1]
        )

    def feature(self, index: int) -> np.ndarray:
        is_row_level = index < len(self.own)
        return (
            self.own[index]
            if is_row_level
            else self.shared[index - len(self.own)].take(self.day)
        )


@dataclass
class _Tree:
    """A tree in training: node predictions, ``open`` nodes that may still split, and its splits.

    ``splits`` maps a node to (feature, edge index, gain, left child). The right child is left + 1.
    """

    weight: float
    salt: np.uint64
    depth: int = 0
    values: list[float] = field(default_factory=lambda: [0.0])
    open: list[int] = field(default_factory=lambda: [0])
    splits: dict[int, tuple[int, int, float, int]] = field(default_factory=dict)

    def leaves(self, rows: _BinnedBlock) -> np.ndarray:
        node_ids = np.zeros(len(rows.y), np.int32)
        for node, (feature, edge, _, left) in self.splits.items():
            node_ids += (node_ids == node) * (
                np.int32(left - node) + (rows.feature(feature) > edge)
            )
        return node_ids

    def sql(self, features: Sequence[str], bins: _Bins, node: int = 0) -> str:
        if node not in self.splits:
            return f"{self.weight * self.values[node]!r}D"
        feature, edge, _, left = self.splits[node]
        threshold = float(bins.edges[feature][edge])
        branches = self.sql(features, bins, left), self.sql(features, bins, left + 1)
        return f"if({features[feature]} <= {threshold!r}D, {', '.join(branches)})"


class _EnsembleState:
    """Training state of one trial. Forest trees grow in parallel, boosted trees sequentially."""

    def __init__(self, family: str, settings: Settings, bins: _Bins) -> None:
        self.is_forest = family == "forest"
        self.settings = settings
        self.bins = bins
        self.random = np.random.default_rng(settings["seed"] % 2**64)
        num_trees = settings.get("numTrees", 1)
        self.trees = [self._new_tree(1 / num_trees) for _ in range(num_trees)]
        # Bootstrap sample counts for forests: Poisson(1) quantiles, indexed by a 16-bit hash.
        poisson_cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
        self.times_drawn = np.searchsorted(
            poisson_cdf, np.arange(2**16) / 2**16
        ).astype(np.uint8)

    def growing(self) -> list[_Tree]:
        """Return the trees that need another pass. Boosting adds a tree once the last is done."""
        if not self.trees[-1].open and len(self.trees) < self.settings.get(
            "maxIter", 0
        ):
            self.trees.append(self._new_tree(self.settings["stepSize"]))
        return [tree for tree in self.trees if tree.open]

    def amounts(self, tree: _Tree, rows: _BinnedBlock) -> np.ndarray:
        """Return each row's histogram contribution as a complex number.

        The real part is the count and the imaginary part the target, so one addition sums both.
        """
        if self.is_forest:
            return self.times_drawn[(rows.draw * tree.salt) >> np.uint64(48)] * (
                1 + 1j * rows.y
            )
        if len(self.trees) == 1:
            return 1 + 1j * rows.y
        predictions = (
            prev.weight * np.take(prev.values, prev.leaves(rows))
            for prev in self.trees[:-1]
        )
        return 1 + 2j * (rows.y - sum(predictions))

    def deepen(self, tree: _Tree, sums: np.ndarray) -> None:
        """Add one level, giving each open node the split that most reduces the squared error."""
        first_child = len(tree.values)
        for node, cells in zip(tree.open, sums):
            counts, totals = map(self.bins.histograms, (cells.real, cells.imag))
            tree.values[node] = float(totals[0].sum() / max(counts[0].sum(), 1))
            if tree.depth < self.settings["maxDepth"]:
                self._split(tree, node, counts, totals)
        tree.depth += 1
        at_max_depth = tree.depth >= self.settings["maxDepth"]
        tree.open = [] if at_max_depth else list(range(first_child, len(tree.values)))

    def to_stage(
        self, names: Sequence[str], means: Mapping[str, float]
    ) -> TreeEnsemble:
        importances = np.zeros(len(names))
        for tree in self.trees:
            scale = (
                sum(split[2] for split in tree.splits.values()) if self.is_forest else 1
            )
            for feature, _, gain, _ in tree.splits.values():
                importances[feature] += gain / scale
        features = [mean_imputation_sql(name, means) for name in names]
        stage = TreeEnsemble()
        terms = (tree.sql(features, self.bins) for tree in self.trees)
        stage.set(stage.expression, " + ".join(terms))
        stage.set(stage.importances, dict(zip(names, importances.tolist())))
        return stage

    def _new_tree(self, weight: float) -> _Tree:
        return _Tree(
            float(weight), self.random.integers(2**64, dtype=np.uint64) | np.uint64(1)
        )

    def _split(
        self, tree: _Tree, node: int, counts: np.ndarray, totals: np.ndarray
    ) -> None:
        sizes = _left_right_sums(counts)
        means = _left_right_sums(totals) / np.maximum(sizes, 1)
        gains = (
            sizes.prod(axis=0)
            / np.maximum(sizes.sum(axis=0), 1)
            * (means[0] - means[1]) ** 2
        )
        gains[sizes.min(axis=0) < self.settings["minInstancesPerNode"]] = 0
        if self.is_forest and len(self.trees) > 1:
            gains[self.random.permutation(len(gains))[math.ceil(len(gains) / 3) :]] = 0
        feature, edge = np.unravel_index(
            np.argmax(gains >= gains.max() * (1 - _TIE_TOLERANCE)), gains.shape
        )
        if (gain := float(gains[feature, edge])) > 0:
            tree.splits[node] = int(feature), int(edge), gain, len(tree.values)
            tree.values += means[:, feature, edge].tolist()


def _pack_blocks(
    rows: DataFrame, daily_features: _DailyFeatures, binnings: Sequence[_Bins]
) -> DataFrame:
    """Pack each Arrow batch into one block, storing every column as the raw bytes of an array."""
    names = ["draw", "y", "day", *(bins.column for bins in binnings)]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_rows = _TrainingRows(batch, daily_features)
            binned = (bins.of_own(batch_rows) for bins in binnings)
            arrays = (
                batch_rows.draw,
                batch_rows.y,
                batch_rows.day.astype(np.int32),
                *binned,
            )
            yield pa.record_batch([[array.tobytes()] for array in arrays], names)

    return rows.mapInArrow(pack_batches, ", ".join(f"{name} BINARY" for name in names))


def _aggregate_histograms(
    blocks: DataFrame, active_trees: Sequence[tuple[_EnsembleState, _Tree]]
) -> list[np.ndarray]:
    """Sum the cells of each tree's open nodes. The result size is independent of the row count."""
    sizes = [len(tree.open) * model.bins.n_cells for model, tree in active_trees]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [
            np.zeros((len(tree.values), model.bins.n_cells), complex)
            for model, tree in active_trees
        ]
        for packed in (packed for batch in batches for packed in batch.to_pylist()):
            binned = {
                bins: _BinnedBlock(packed, bins)
                for bins in {model.bins for model, _ in active_trees}
            }
            for (model, tree), tree_sums in zip(active_trees, sums):
                block = binned[model.bins]
                node_offsets = tree.leaves(block).astype(np.intp) * model.bins.n_cells
                contributions = model.amounts(tree, block)
                for cell_ids in block.cells:
                    np.add.at(tree_sums.ravel(), node_offsets + cell_ids, contributions)
        flat = np.concatenate(
            [
                tree_sums[tree.open].ravel()
                for (_, tree), tree_sums in zip(active_trees, sums)
            ]
        )
        nonzero = np.flatnonzero(flat)
        yield pa.record_batch(
            {"cell": nonzero, "n": flat.real[nonzero], "total": flat.imag[nonzero]}
        )

    partial_sums = blocks.mapInArrow(
        aggregate_partition, "cell BIGINT, n DOUBLE, total DOUBLE"
    )
    cell_ids, counts, totals = map(
        to_numpy, partial_sums.groupBy("cell").sum("n", "total").toArrow()
    )
    flat = np.zeros(sum(sizes), complex)
    flat[cell_ids] = counts + 1j * totals
    cells_by_tree = np.split(flat, np.cumsum(sizes)[:-1])
    return [
        cells.reshape(len(tree.open), -1)
        for (_, tree), cells in zip(active_trees, cells_by_tree)
    ]


def _left_right_sums(histograms: np.ndarray) -> np.ndarray:
    """Return the cumulative sums to the left and right of every bin edge."""
    return np.stack(
        [histograms.cumsum(1)[:, :-1], histograms[:, ::-1].cumsum(1)[:, -2::-1]]
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges, at midpoints between adjacent values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    edge_indices = []
    target_count = stride = len(values) / max_bins
    for index, (count, next_count) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        if abs(count - target_count) < abs(next_count - target_count):
            edge_indices.append(index)
            target_count += stride
    return midpoints[edge_indices]
