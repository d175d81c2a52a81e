"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted arrays of hashes.

Each n-gram is a row of code points. Text is lowercased, and each run of non-word characters is
collapsed to a single space.
"""

import unicodedata
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewise.llm.batches import (
    get_bytes_and_offsets,
    extend_hashes,
    lengths_to_offsets,
    rolling_hashes,
)

SPACE = ord(" ")

# The lowest-order model backs off to a uniform distribution over this many characters.
ALPHABET_SIZE = 2**16
DISCOUNT_LIMITS = (0.1, 0.9)


@dataclass(frozen=True)
class Windows:
    """Dictionary-encoded n-grams of a batch: text ``t`` has ``distinct[numbers[offsets[t] : offsets[t + 1]]]``."""

    distinct: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Windows":
        """Extract one n-gram per character, left-padding each text with spaces. Texts without letters have none."""
        code_points, offsets = _normalise_texts(texts)
        padded = np.insert(code_points, np.repeat(offsets[:-1], order - 1), SPACE)
        starts = np.arange(len(code_points)) + np.repeat(
            np.arange(len(texts)) * (order - 1), np.diff(offsets)
        )
        encoded = pa.array(rolling_hashes(padded, order)[starts]).dictionary_encode()
        indices = encoded.indices.to_numpy()
        distinct_starts = np.empty(len(encoded.dictionary), np.int64)
        distinct_starts[indices] = starts
        return cls(
            padded[distinct_starts[:, None] + np.arange(order)], indices, offsets
        )

    def mean_per_text(self, values: np.ndarray) -> np.ndarray:
        """Average ``values`` (one per distinct n-gram) over each text. Texts without n-grams get 0."""
        totals = np.concatenate([[0], np.cumsum(values[self.numbers])])[self.offsets]
        return np.diff(totals) / np.maximum(np.diff(self.offsets), 1)


@dataclass(frozen=True)
class NgramLevel:
    """One n-gram order: discounted probabilities (``shares``) of ``grams``, backoff weights (``left``) of ``contexts``."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Estimate a model from distinct n-grams and their counts, returning the lowest order first.

    Lower orders use continuation counts: the number of distinct characters seen before each n-gram.
    """
    levels = []
    for _ in range(ngrams.shape[1]):
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), *DISCOUNT_LIMITS)
        contexts, context_indices, num_successors = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts)
        hashes, sort_order = np.unique(_hash_ngrams(ngrams), return_index=True)
        probs = ((counts - discount) / totals[context_indices])[sort_order]
        backoffs = discount * num_successors / totals
        levels.append(
            NgramLevel(
                hashes, probs.astype(np.float32), contexts, backoffs.astype(np.float32)
            )
        )

        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return levels[::-1]


def compute_probabilities(
    models: list[list[NgramLevel]], ngrams: np.ndarray
) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(ngrams)), 1 / ALPHABET_SIZE)
    for order, levels in enumerate(zip(*models), 1):
        hashes, ngram_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            _hash_ngrams(ngrams[:, -order:-1]), return_inverse=True
        )
        for model_probs, level in zip(probs, levels):
            model_probs *= _lookup(level.contexts, level.left, contexts, missing=1.0)[
                context_indices
            ]
            model_probs += _lookup(level.grams, level.shares, hashes, missing=0.0)[
                ngram_indices
            ]
    return probs


def _lookup(
    keys: np.ndarray, values: np.ndarray, queries: np.ndarray, missing: float
) -> np.ndarray:
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, values[indices], missing)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return reduce(extend_hashes, ngrams.T, np.zeros(len(ngrams), np.uint64))


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the normalised texts, and each text's offsets."""
    code_points = np.frombuffer(
        str(get_bytes_and_offsets(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    char_counts = np.bincount(code_points)
    char_map = np.full(len(char_counts), SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        is_letter[code_point] = chr(code_point).isalpha()
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])

    has_letter = np.diff(lengths_to_offsets(is_letter[code_points])[offsets]) > 0
    code_points = char_map[code_points]
    after_word = np.concatenate([[False], code_points != SPACE])
    after_word[offsets] = False
    keep_mask = ((code_points != SPACE) | after_word[:-1]) & np.repeat(
        has_letter, np.diff(offsets)
    )
    return code_points[keep_mask], lengths_to_offsets(keep_mask)[offsets]
