"""Classify paragraphs by multinomial logistic regression on binary word n-gram features."""

from collections.abc import Mapping, Sequence
from itertools import product
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketframe.llm.arrays import (
    run_start_mask,
    list_sums,
    parent_indices,
    search_sorted_keys,
    remaining_lengths,
)
from marketframe.llm.licenses.notices import (
    COPYRIGHT_LINE,
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    MENTION_TEMPLATES,
    OTHER_LICENSES,
    LicenseFamily,
)
from marketframe.llm.text import tokenize_alphanumeric, window_hashes

UNKNOWN_CLASS = 0

_MAX_NGRAM_ORDER = 3
_PREFILTER_BITS = 18
_EXAMPLES_PER_FAMILY = 200


class Features(NamedTuple):
    """A sparse binary matrix in CSR format: column indices (``columns``) and row ``offsets``."""

    columns: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, paragraphs: pa.Array, vocabulary: np.ndarray) -> "Features":
        """Encode which n-grams of the sorted ``vocabulary`` each paragraph contains."""
        rows, hashes = _hash_word_ngrams(paragraphs, vocabulary)
        columns = search_sorted_keys(vocabulary, hashes)
        flat_indices = np.sort((rows * len(vocabulary) + columns)[columns >= 0])
        rows, columns = np.divmod(
            flat_indices[run_start_mask(flat_indices)], len(vocabulary)
        )
        return cls(columns, np.searchsorted(rows, np.arange(len(paragraphs) + 1)))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a dense matrix."""
        return list_sums(weights.take(self.columns, axis=0), self.offsets)

    def transposed(self, n_columns: int) -> "Features":
        """Return the transpose of this matrix."""
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(self.columns[order], np.arange(n_columns + 1))
        return Features(parent_indices(self.offsets)[order], offsets)


class LicenseClassifier(NamedTuple):
    """A fitted model: weights per n-gram and class, and the n-grams of each template.

    The first class is "unknown". Model size depends only on the templates, not on the corpus.
    """

    classes: list[str]
    grams: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Features
    template_classes: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        """Return calibrated class probabilities for each paragraph."""
        return _softmax(features.times(self.weights) + self.intercepts)

    def similarity(self, features: Features, row: int, class_id: int) -> float:
        """Return the highest n-gram containment of any of a class's templates in a paragraph."""
        ngram_mask = np.zeros(len(self.grams))
        ngram_mask[
            features.columns[features.offsets[row] : features.offsets[row + 1]]
        ] = 1
        start, end = np.searchsorted(self.template_classes, [class_id, class_id + 1])
        offsets = self.templates.offsets[start : end + 1]
        class_templates = Features(
            self.templates.columns[offsets[0] : offsets[-1]], offsets - offsets[0]
        )
        return float((class_templates.times(ngram_mask) / np.diff(offsets)).max())


def fit_classifier(
    families: Mapping[str, LicenseFamily], corpus_texts: Sequence[str], seed: int
) -> LicenseClassifier:
    """Train and calibrate a classifier on augmented notices from each licence family.

    Negative examples are the hard negatives and ``corpus_texts``, excluding texts that match a
    template. 20% of the examples are held out to tune the temperature and the unknown class prior.
    """
    labelled_families = list(enumerate(families.values(), 1))
    templates = [
        (label, text)
        for label, family in labelled_families
        for text in family.templates()
    ]
    license_names = [name for family in families.values() for name in family.names]
    hard_negatives = [
        *(
            template.format(name)
            for template, name in product(GRANT_TEMPLATES, OTHER_LICENSES)
        ),
        *(
            template.format(name)
            for template, name in product(MENTION_TEMPLATES, license_names)
        ),
        *HARD_NEGATIVES * 10,
    ]
    template_texts = [text for _, text in templates]
    vocabulary = np.unique(
        _hash_word_ngrams(pa.array([*template_texts, *hard_negatives]))[1]
    )
    template_features = Features.of(pa.array(template_texts), vocabulary)

    rng = Random(seed)
    corpus_negatives = _drop_template_matches(
        corpus_texts, template_features, vocabulary
    ) or [""]
    examples = [
        (UNKNOWN_CLASS, text)
        for text in (*corpus_negatives, *hard_negatives, *[""] * 50)
    ]
    examples += [
        (UNKNOWN_CLASS, _augment_notice(text, corpus_negatives, rng))
        for text in hard_negatives
    ]
    for label, family in labelled_families:
        notices = [*family.templates(), *family.passages * 5]
        n_repeats = -(-_EXAMPLES_PER_FAMILY // len(notices))
        examples += [
            (label, _augment_notice(text, corpus_negatives, rng))
            for text in notices * n_repeats
        ]
        examples += [(label, f"{COPYRIGHT_LINE} {text}") for text in notices]
    rng.shuffle(examples)
    n_holdout = len(examples) // 5

    def featurize(rows: list[tuple[int, str]]) -> tuple[Features, np.ndarray]:
        labels, texts = zip(*rows)
        return Features.of(pa.array(texts), vocabulary), np.array(labels)

    shape = len(vocabulary), len(families) + 1
    weights, intercepts = _fit_logistic_regression(
        *featurize(examples[n_holdout:] + templates), shape
    )
    weights, intercepts = _calibrate(
        *featurize(examples[:n_holdout]), weights, intercepts
    )
    template_classes = np.array([label for label, _ in templates])
    return LicenseClassifier(
        ["unknown", *families],
        vocabulary,
        weights,
        intercepts,
        template_features,
        template_classes,
    )


def _hash_word_ngrams(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each n-gram.

    If ``vocabulary`` is given, keep only hashes whose high bits match one of its entries.
    """
    words = tokenize_alphanumeric(texts)
    hashes = words.hashes()
    n_remaining = remaining_lengths(words.offsets)
    row_indices = parent_indices(words.offsets)
    prefilter = np.full(1 << _PREFILTER_BITS, vocabulary is None)
    if vocabulary is not None:
        prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    rows, matched_hashes = [], []
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        ngram_hashes = window_hashes(hashes, order)
        is_candidate = prefilter.take(
            (ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
        )
        positions = np.flatnonzero(is_candidate & (n_remaining >= order))
        rows.append(row_indices[positions])
        matched_hashes.append(ngram_hashes[positions])
    return np.concatenate(rows), np.concatenate(matched_hashes)


def _drop_template_matches(
    texts: Sequence[str], templates: Features, vocabulary: np.ndarray
) -> list[str]:
    membership = np.zeros((len(vocabulary), len(templates.offsets) - 1), np.int16)
    membership[templates.columns, parent_indices(templates.offsets)] = 1
    columns, offsets = Features.of(pa.array(texts, pa.string()), vocabulary)
    thresholds = 0.8 * np.diff(templates.offsets)
    overlaps = (
        membership[text_columns].sum(axis=0)
        for text_columns in np.split(columns, offsets[1:-1])
    )
    return [
        text for text, counts in zip(texts, overlaps) if (counts < thresholds).all()
    ]


def _augment_notice(notice: str, context_texts: Sequence[str], rng: Random) -> str:
    """Randomly drop a word and add surrounding text, to mimic notices in real documents."""
    words = notice.split()
    if len(words) > 15 and rng.random() < 0.5:
        del words[rng.randrange(10)]
    prefix, suffix = (
        rng.choice(context_texts) if rng.random() < 0.4 else "" for _ in range(2)
    )
    return " ".join([prefix, *words, suffix])


def _fit_logistic_regression(
    features: Features, labels: np.ndarray, shape: tuple[int, int], steps: int = 120
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the log loss with a small ridge penalty, using gradient descent with momentum."""
    features_t = features.transposed(shape[0])
    parameters = np.zeros((shape[0] + 1, shape[1]), np.float32)
    velocity = np.zeros_like(parameters)
    for _ in range(steps):
        errors = _softmax(features.times(parameters) + parameters[-1])
        errors[np.arange(len(labels)), labels] -= 1
        gradient = np.vstack([features_t.times(errors), errors.sum(axis=0)]) / len(
            labels
        )
        velocity = 0.95 * velocity - 2.0 * (gradient + 1e-5 * parameters)
        parameters += velocity
    return parameters[:-1], parameters[-1]


def _calibrate(
    features: Features, labels: np.ndarray, weights: np.ndarray, intercepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply the logit scale and unknown-class bias that minimise held-out log loss."""
    logits = features.times(weights) + intercepts
    is_unknown = np.float32(np.arange(len(intercepts)) == UNKNOWN_CLASS)

    def log_loss(params: tuple[float, float]) -> float:
        probs = _softmax(params[0] * logits + params[1] * is_unknown)
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).mean()

    param_grid = product(
        np.geomspace(0.5, 2, 9).tolist(), np.linspace(-2, 2, 9).tolist()
    )
    scale, bias = min(param_grid, key=log_loss)
    return scale * weights, scale * intercepts + bias * is_unknown


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
