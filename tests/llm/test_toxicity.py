"""Test the toxicity network's gradients and held-out accuracy. The insults are nonsense words."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from marketframe.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from marketframe.llm.toxicity.jobs import calibrate_thresholds
from marketframe.llm.toxicity.network import (
    NetworkConfig,
    Network,
    fit_network,
    word_buckets,
)
from marketframe.sources.frames import create_local_df
from tests.llm.support import (
    WORDS,
    collect_by_id,
    documents,
    collect_sorted_ids,
    random_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def text_of(seed):
    """Generate random text. Every fifth seed adds an insult with a suffix that rarely repeats."""
    rng = Random(seed)
    words = random_text(seed, 20 + seed % 200).split()
    if seed % 5 == 0:
        insult = rng.choice(["grobl", "snarf", "wretz"]) + rng.choice(WORDS)
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9999, 1),
    ]
    docs = documents(
        spark, [*map(text_of, range(600)), None, (1, text_of(1)), (None, "x")]
    )
    return train_toxicity(
        with_clashing_columns(docs), create_local_df(spark, labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_texts(spark, model):
    scores = score_toxicity(
        documents(spark, [(n, text_of(n)) for n in range(600, 1100)]), model
    )
    assert (
        np.mean([row.rejected == (row.doc_id % 5 == 0) for row in scores.collect()])
        >= 0.99
    )


def test_scores_full_text_and_keeps_edge_case_rows(spark, model):
    long_text = random_text(1, 60_000)
    rows = [
        (0, long_text),
        (1, f"{long_text} snarfing"),
        (2, None),
        (3, ""),
        (3, ""),
        (None, "ba"),
    ]
    docs = with_clashing_columns(documents(spark, rows)).withColumn("lang", lit(None))
    filtered_df = drop_toxic(docs, model)
    scores = collect_by_id(score_toxicity(docs, model))
    assert (filtered_df.columns, collect_sorted_ids(filtered_df)) == (
        docs.columns,
        [None, 0, 2, 3, 3],
    )
    assert 0 <= scores[2].score == scores[3].score < 0.5 < scores[1].score <= 1


def test_per_language_thresholds_minimize_errors(spark, model):
    scores = {"de": (0.05, 0.205), "fr": (0.695, 0.9), "en": (0.1, 0.9)}
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ] * 20
    rows += [("rare", 0.1, 1), ("rare", 0.05, 0)]
    thresholds = calibrate_thresholds(
        create_local_df(spark, rows, "lang STRING, score DOUBLE, toxic INT")
    )
    assert thresholds == {"de": 0.2, "fr": 0.7, "en": 0.5}
    strict_model = ToxicityModel(model.shared, {"en": 0.0})
    assert drop_toxic(documents(spark, ["ba"]), strict_model).isEmpty()


def test_languages_outside_the_training_sample_are_calibrated(spark):
    # Four sampled texts cannot cover six languages. A seventh language has too few rows to
    # calibrate, and some rows have a null language.
    languages = [*(f"l{n // 50}" for n in range(330)), *[None] * 50]
    rows = [(n, random_text(n, 10), lang, n % 2) for n, lang in enumerate(languages)]
    docs = create_local_df(
        spark, rows, "doc_id BIGINT, text STRING, lang STRING, toxic INT"
    )
    trained_model = train_toxicity(
        docs.drop("toxic"), docs.select("doc_id", "toxic"), sample_rows=2
    )
    assert sorted(trained_model.thresholds) == [f"l{n}" for n in range(6)]


def test_wide_filters_learn_word_order():
    texts = [
        f"{random_text(n, 2)} {('dog you', 'you dog')[n % 2]} {random_text(-n, 2)}"
        for n in range(1200)
    ]
    config = NetworkConfig(buckets=1 << 14, embedding_rate=1.0)
    labels = np.arange(1200) % 2
    words, offsets = word_buckets(pa.array(texts[:1000]), config.buckets)
    network = fit_network(np.split(words, offsets[1:-1]), labels[:1000], config)
    assert (
        np.mean((network.scores(pa.array(texts[1000:])) >= 0.5) == labels[1000:])
        >= 0.95
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.3, shape) for shape in ((64, 3), (2, 4, 3), 4, 4, 1))
    )
    texts = pa.array([random_text(0, 9), random_text(1, 5)])
    labels = np.array([1, 0])
    words, offsets = word_buckets(texts, 64)
    embedding_rows, gradients = network.gradients(
        np.split(words, offsets[1:-1]), labels
    )
    dense_grad = np.zeros((64, 3))
    np.add.at(dense_grad, embedding_rows, gradients.embeddings)

    def compute_loss(perturbed_network):
        return -np.log(np.abs(1 - labels - perturbed_network.scores(texts))).mean()

    for name, grad in gradients._replace(embeddings=dense_grad)._asdict().items():
        step = rng.normal(0, 1e-3, grad.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + s})
            for s in (step, -step)
        )
        assert compute_loss(plus) - compute_loss(minus) == pytest.approx(
            2 * np.sum(grad * step), abs=1e-6
        )


def test_model_trained_without_labels_rejects_nothing(spark):
    docs = documents(spark, [text_of(0)])
    assert collect_sorted_ids(
        drop_toxic(docs, train_toxicity(docs, create_local_df(spark, [], LABEL_SCHEMA)))
    ) == [0]
