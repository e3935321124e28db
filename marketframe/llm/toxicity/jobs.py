"""Train the toxicity network, calibrate it by language, and apply it to a corpus."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from marketframe.llm.batches import (
    release_memory,
    split_batches,
    select_id_and_text,
    sanitize_text,
)
from marketframe.llm.joins import (
    ID_BROADCAST_BYTES,
    can_broadcast,
    with_hash_join_hint,
    materialize_to_parquet,
)
from marketframe.llm.sampling import sample_documents
from marketframe.llm.toxicity.network import (
    NetworkConfig,
    Network,
    fit_network,
    word_buckets,
)

DEFAULT_THRESHOLD = 0.5

_SCORE_BINS = 100
_CALIBRATION_SHARE = 0.1
_MIN_CALIBRATION_ROWS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast network, bounded in size by its config, and per-language score thresholds."""

    shared: Broadcast
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the probability that the full ``text`` is toxic. Null text is scored as empty."""
        broadcast_network = self.shared

        @arrow_udf("double")
        def predict_toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            *params, bucket_to_row = broadcast_network.value
            for texts in text_batches:
                chunks = split_batches([pa.record_batch({"text": texts})])
                scores = [
                    Network(*params).scores(chunk["text"], bucket_to_row)
                    for chunk in chunks
                ]
                yield pa.array(np.concatenate(scores))
            release_memory()

        return predict_toxicity(sanitize_text())

    def threshold(self) -> Column:
        """Return the threshold for the row's ``lang``. Scores at or above it are rejected."""
        cases = (
            when(col("lang") == lang, value) for lang, value in self.thresholds.items()
        )
        return coalesce(*cases, lit(DEFAULT_THRESHOLD))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: NetworkConfig = NetworkConfig(),
    sample_rows: int = 6000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The network is fitted on a sample of at most ``sample_rows`` full texts and ``sample_bytes``
    per class. The remaining labelled documents (at least 10%) are held out for calibration: each
    language with at least 20 examples of each class gets the threshold with the fewest errors.

    Null labels and labels without a matching document are ignored. Conflicting labels resolve to
    toxic.
    """
    is_valid = col("toxic").isin(0, 1) & col("doc_id").isNotNull()
    labels = materialize_to_parquet(
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .where(is_valid)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sample = _stratified_sample(docs, labels, sample_rows, sample_bytes)
    network, bucket_to_row = _fit_on_sample(sample, config).compacted()
    model = ToxicityModel(
        docs.sparkSession.sparkContext.broadcast((*network, bucket_to_row))
    )

    holdout = materialize_to_parquet(
        labels.join(sample.select("doc_id"), "doc_id", "anti")
    )
    calibration_docs = docs.where(
        col("lang").isin(_calibration_languages(docs, holdout))
    )
    # If the labels are too large to broadcast, join them only after scoring: scoring the extra
    # documents is cheaper than shuffling their text.
    if can_broadcast(holdout, ID_BROADCAST_BYTES):
        calibration_docs = calibration_docs.join(broadcast(holdout), "doc_id", "semi")
    scored = calibration_docs.select("doc_id", "lang", model.score().alias("score"))
    return replace(
        model,
        thresholds=calibrate_thresholds(
            scored.join(with_hash_join_hint(holdout), "doc_id")
        ),
    )


def calibrate_thresholds(scored: DataFrame) -> dict[str, float]:
    """Return the threshold with the fewest classification errors for each language.

    ``scored`` has columns ``lang, score, toxic`` and should contain only a few languages. Ties go
    to the threshold closest to the default.
    """
    score_bin = least(floor(col("score") * _SCORE_BINS), lit(_SCORE_BINS - 1))
    histograms: dict[str, np.ndarray] = {}
    for lang, toxic, index, count in (
        scored.groupBy("lang", "toxic", score_bin).count().collect()
    ):
        histograms.setdefault(lang, np.zeros((2, _SCORE_BINS), np.int64))[
            toxic, index
        ] = count

    candidates = np.arange(1, _SCORE_BINS) / _SCORE_BINS
    thresholds = {}
    for lang, (clean, toxic) in histograms.items():
        if min(clean.sum(), toxic.sum()) >= _MIN_CALIBRATION_ROWS:
            errors = np.cumsum(toxic - clean)[:-1]
            best = candidates[errors == errors.min()]
            thresholds[lang] = float(best[np.abs(best - DEFAULT_THRESHOLD).argmin()])
    return thresholds


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score``, the language's ``threshold`` and ``rejected`` for each row.

    The score depends only on the full text; null text is treated as empty. Null or uncalibrated
    languages use the default threshold. Rows are scored independently, so duplicate rows and null
    ids are preserved, and an empty input gives an empty output.
    """
    score = model.score().alias("score")
    threshold = model.threshold().alias("threshold")
    scored = docs.select("doc_id", score, threshold)
    return scored.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` rejects. Keeps all columns; needs no shuffle."""
    return docs.where(model.score() < model.threshold())


def _calibration_languages(docs: DataFrame, labels: DataFrame) -> list[str]:
    """Return the languages with enough documents of each class for calibration."""
    minority_count = least(*(count_if(col("toxic") == label) for label in (0, 1)))
    counts = (
        docs.select("doc_id", col("lang").cast("string").alias("lang"))
        .dropna()
        .join(with_hash_join_hint(labels), "doc_id")
        .groupBy("lang")
        .agg(minority_count.alias("rows"))
    )
    return [
        row.lang for row in counts.where(col("rows") >= _MIN_CALIBRATION_ROWS).collect()
    ]


def _fit_on_sample(sample: DataFrame, config: NetworkConfig) -> Network:
    """Fit on the sample in deterministic order, keeping only its word hash buckets in memory."""
    table, encoded_texts = sample.select("doc_id", "text", "toxic").toArrow(), []
    order = pc.sort_indices(
        table, [("doc_id", "ascending"), ("text", "ascending")]
    ).to_numpy()
    labels = table["toxic"].to_numpy()[order]
    for batch in split_batches(table.to_batches()):
        bucket_ids, offsets = word_buckets(batch["text"], config.buckets)
        encoded_texts += np.split(bucket_ids, offsets[1:-1])
    del table
    pa.default_memory_pool().release_unused()
    return fit_network([encoded_texts[index] for index in order], labels, config)


def _stratified_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample each class in random order until reaching ``max_rows`` or ``max_bytes``."""
    eligible = labels.where(pmod(xxhash64("doc_id"), 100) >= 100 * _CALIBRATION_SHARE)
    clean, toxic = (
        sample_documents(eligible.where(col("toxic") == y), max_rows) for y in (0, 1)
    )
    sampled = materialize_to_parquet(
        select_id_and_text(docs, col("lang").cast("string").alias("lang"))
        .join(broadcast(clean.union(toxic)), "doc_id")
        .where(octet_length("text") <= max_bytes)
    )
    sizes = sampled.groupBy("toxic", "draw").agg(
        F.sum(octet_length("text")).alias("bytes")
    )
    sorted_sizes = sizes.toArrow().sort_by("draw").to_pandas()
    within_budget = sorted_sizes[
        sorted_sizes.groupby("toxic")["bytes"].cumsum() <= max_bytes
    ]
    max_draws = within_budget.groupby("toxic")["draw"].max().items()
    cutoffs = (when(col("toxic") == label, max_draw) for label, max_draw in max_draws)
    return sampled.where(col("draw") <= coalesce(*cutoffs, lit(None)))
