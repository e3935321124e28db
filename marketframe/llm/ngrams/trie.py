"""An n-gram trie with Elias-Fano encoded levels (Pibiri and Venturini, 2017).

Each level stores the last word of its n-grams, grouped by context. A context's word ids are offset
past the last value of the previous context, so the level forms one increasing sequence and a word
is found by a successor query on its offset id. The pointers to each context's first child are also
increasing and use the same encoding.

The model is interpolated: p(w | context) = share(context w) + backoff(context) p(w | shorter
context), where the share is the n-gram's discounted probability. Bigrams use Dirichlet smoothing
and longer n-grams use absolute discounting. Both depend only on n-grams with the same first two
words, so a trie over any set of such prefixes is self-contained. Shares and backoff weights are
quantized to one byte.
"""

from collections.abc import Mapping

import numpy as np

from marketframe.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from marketframe.llm.ngrams import elias_fano
from marketframe.llm.ngrams.elias_fano import EliasFano

DISCOUNT = 0.9
PRIOR_STRENGTH = 20_000.0

# A code is -log10(probability) in steps of 1/16. The last code is reserved for zero probability.
_CODES_PER_DECADE = 16
_ONE, _ZERO = 0, 255
PROBABILITY_CODEBOOK = np.append(10.0 ** (-np.arange(_ZERO) / _CODES_PER_DECADE), 0)


def build_trie(
    ngrams: np.ndarray, counts: np.ndarray, first_word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the trie arrays. ``ngrams`` needs one row per position and sorted, distinct columns."""
    node_offsets = [run_offsets(*ngrams[: level + 1]) for level in range(len(ngrams))]
    cumulative_counts = lengths_to_offsets(counts)
    arrays = elias_fano.encode(ngrams[0, node_offsets[0][:-1]], "words0")
    for level in range(1, len(ngrams)):
        parent_offsets = node_offsets[level - 1]
        child_offsets = node_offsets[level]
        pointers = np.searchsorted(child_offsets, parent_offsets)
        words = ngrams[level, child_offsets[:-1]]
        context_indices = parent_indices(pointers)
        bases = lengths_to_offsets(words[pointers[1:] - 1] + 1)
        arrays |= elias_fano.encode(bases[context_indices] + words, f"words{level}")
        arrays |= elias_fano.encode(pointers, f"pointers{level - 1}")

        ngram_counts = np.diff(cumulative_counts[child_offsets])
        context_counts = np.diff(cumulative_counts[parent_offsets])
        if level == 1:
            shares = ngram_counts / (
                first_word_counts[child_offsets[:-1]] + PRIOR_STRENGTH
            )
        else:
            shares = (ngram_counts - DISCOUNT) / context_counts[context_indices]
            backoffs = DISCOUNT * np.diff(pointers) / context_counts
            arrays[f"backoffs{level - 1}"] = _quantize(backoffs)
        arrays[f"shares{level}"] = _quantize(shares)
    return arrays


class Trie:
    """Queries the arrays produced by ``build_trie`` in place."""

    def __init__(self, arrays: Mapping[str, np.ndarray], order: int) -> None:
        self._arrays = arrays
        self._words = [EliasFano(arrays, f"words{level}") for level in range(order)]
        self._pointers = [
            EliasFano(arrays, f"pointers{level}") for level in range(order - 1)
        ]

    @classmethod
    def empty(cls, order: int) -> "Trie":
        """Create a trie with no n-grams."""
        ngrams = np.empty((order, 0), np.int64)
        return cls(build_trie(ngrams, ngrams[0], ngrams[0]), order)

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Traverse the trie for each n-gram and return the codes from the bigram level onward.

        Rows alternate: bigram share, bigram backoff, trigram share, and so on. Missing n-grams get
        a share of zero and a backoff weight of one.
        """
        codes = np.full((2 * len(ngrams) - 3, ngrams.shape[1]), _ZERO, np.uint8)
        codes[1::2] = _ONE
        active_indices = np.arange(ngrams.shape[1])
        nodes = np.zeros(ngrams.shape[1], np.int64)
        for level, words in enumerate(ngrams):
            # Adjacent n-grams with a common prefix share one lookup, so sorted input is fastest.
            words = words.take(active_indices)
            runs = run_offsets(nodes, words)
            run_results = self._children(
                level, nodes.take(runs[:-1]), words.take(runs[:-1])
            )
            nodes, is_found = (
                np.repeat(result, np.diff(runs)) for result in run_results
            )
            active_indices = active_indices[is_found]
            nodes = nodes[is_found]
            for row, name in enumerate(
                (f"shares{level}", f"backoffs{level}"), 2 * level - 2
            ):
                if name in self._arrays:
                    codes[row][active_indices] = self._arrays[name].take(nodes)
        return codes

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child index for each (parent, word) pair and a mask of which ones exist."""
        if not level:
            return self._words[0].successors(words)
        pointers = self._pointers[level - 1]
        values = self._words[level]
        runs = run_offsets(parents)
        contexts = parents[runs[:-1]]
        run_lengths = np.diff(runs)
        starts = pointers.at(contexts)
        ends = pointers.at(contexts + 1)
        bases = (values.at(np.maximum(starts - 1, 0)) + 1) * (starts > 0)
        children, is_equal = values.successors(np.repeat(bases, run_lengths) + words)
        return children, is_equal & (children < np.repeat(ends, run_lengths))


def _quantize(probabilities: np.ndarray) -> np.ndarray:
    codes = np.rint(-_CODES_PER_DECADE * np.log10(probabilities))
    return np.clip(codes, _ONE, _ZERO - 1).astype(np.uint8)
