"""The gap-weighted subsequence kernel of Lodhi et al. (2002), and an SVM on Nystroem landmarks."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallygrove.llm.batches import expand_ranges, lengths_to_offsets, find_run_starts

# Each occurrence is packed into one integer sort key: word index, subsequence hash, gap count.
_HASH_BITS, _GAP_BITS = 40, 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by shared subsequences of `length` characters.

    An occurrence may skip up to `max_gaps` characters, and each gap multiplies its weight by
    `decay`. Word boundaries count as characters. The kernel is the cosine similarity of two words'
    weight vectors raised to `degree`, which keeps spurious matches from adding up over a sentence.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 2

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 <= self.max_gaps < 2**_GAP_BITS:
            raise ValueError(
                f"subsequences need 2 characters and under {2**_GAP_BITS} gaps"
            )

    def embed(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as parallel arrays: word index, subsequence hash, weight."""
        padded = "".join(f"\x02{word}\x03" for word in words)
        chars = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        char_word_ids = np.repeat(np.arange(len(words), dtype=np.uint64), sizes)

        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_word_ids[: -offsets[-1]] == char_word_ids[offsets[-1] :]
            )
            hashes = np.zeros(len(starts), np.uint64)
            for offset in (0, *offsets):
                hashes = (hashes + chars[starts + offset]) * _HASH_MULTIPLIER
            entries = char_word_ids[starts] << _HASH_BITS | hashes >> 64 - _HASH_BITS
            occurrences.append(entries << _GAP_BITS | offsets[-1] + 1 - self.length)
        sorted_keys = np.sort(np.concatenate(occurrences)).view(np.int64)

        run_starts = find_run_starts(sorted_keys >> _GAP_BITS)
        decays = self.decay ** np.arange(2**_GAP_BITS)
        weights = np.add.reduceat(decays[sorted_keys & 2**_GAP_BITS - 1], run_starts)
        entries = sorted_keys[run_starts] >> _GAP_BITS
        word_ids = entries >> _HASH_BITS
        subsequences = entries & 2**_HASH_BITS - 1
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return word_ids, subsequences, weights / norms[word_ids]


class Landmarks:
    """Landmark words for the Nystroem approximation, with an inverted index on subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self._kernel, self._words = kernel, words
        word_ids, subsequences, weights = kernel.embed(words)
        order = np.argsort(subsequences, kind="stable")
        self._numbers = word_ids[order]
        self._weights = weights[order]
        self._subsequences = subsequences[order]
        slots = self._subsequences >> _HASH_BITS - _PREFILTER_BITS
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, None, 2**_PREFILTER_BITS)
        ).astype(np.int32)

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between `words` (rows) and the landmarks (columns)."""
        word_ids, subsequences, weights = self._kernel.embed(words)
        slots = subsequences >> _HASH_BITS - _PREFILTER_BITS
        starts = self._slot_bounds[slots]
        n_entries = self._slot_bounds[slots + 1] - starts
        query_idx = np.repeat(np.arange(len(slots)), n_entries)
        landmark_idx = expand_ranges(starts, n_entries)
        products = weights[query_idx] * self._weights[landmark_idx]
        products *= subsequences[query_idx] == self._subsequences[landmark_idx]
        shape = len(words), len(self._words)
        flat_idx = word_ids[query_idx] * shape[1] + self._numbers[landmark_idx]
        cosines = np.bincount(flat_idx, products, shape[0] * shape[1]).astype(
            np.float32
        )
        return cosines.reshape(shape) ** self._kernel.degree

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix. It maps `similarities` to
        Nystroem features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.similarities(self._words).astype(np.float64)
        )
        above_tolerance = eigenvalues > 1e-5
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method and return `(weights, bias)`."""
    x_signed = np.column_stack([features, np.ones(len(features))])
    x_signed *= np.where(is_positive, 1.0, -1.0)[:, None]

    def objective(weights: np.ndarray) -> float:
        return weights @ weights + cost * np.sum(
            np.maximum(1 - x_signed @ weights, 0) ** 2
        )

    weights = np.zeros(x_signed.shape[1])
    while True:
        hessian = np.eye(len(weights)) / cost
        rhs = np.zeros(len(weights))
        for batch in np.array_split(x_signed, len(x_signed) // 2048 + 1):
            x_active = batch[batch @ weights < 1]
            hessian = hessian + x_active.T @ x_active
            rhs = rhs + x_active.sum(axis=0)
        step = np.linalg.solve(hessian, rhs) - weights
        target_loss = objective(weights) * (1 - 1e-9)
        candidates = (weights + step / 2**n_backtracks for n_backtracks in range(20))
        if (
            new_weights := next(
                (w for w in candidates if objective(w) < target_loss), None
            )
        ) is None:
            return weights[:-1], float(weights[-1])
        weights = new_weights
