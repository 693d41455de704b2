"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", 2021).

Each element generates an ascending sequence of exponentially spaced points, each assigned to a
pseudorandom register. A register stores its minimum point, quantized to a power of ``BASE``.
Sketches are merged by taking the register-wise maximum. Two sets match in a register with probability
at least their Jaccard similarity, independently for each register.
"""

import numpy as np

from chatmood.llm.words import Fingerprints

# The paper's configuration for two-byte registers, suitable for sets of up to 1e18 elements.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# The increment, shifts and multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_POINTS_PER_BATCH = 2**15
_SEARCH_STEPS = 24


def compute_sketches(sets: Fingerprints, n_registers: int) -> np.ndarray:
    """Return one row of registers per set. An empty set yields all zeros.

    An element stops generating points once they exceed every register minimum of its set, so a set of
    n elements needs about n + m log m points for m registers instead of n * m.
    """
    minima = np.full((len(sets.counts), n_registers), np.inf)
    elements = sets.values
    set_indices = sets.owners
    last_points = np.zeros(len(sets.values))
    n_generated = 0
    while len(elements):
        seed_offsets = (
            np.arange(n_generated, n_generated + 1 + n_generated // 3, dtype=np.uint64)[
                :, None
            ]
            * _INCREMENT
        )
        block_size = max(1, _POINTS_PER_BATCH // len(seed_offsets))
        for start in range(0, len(elements), block_size):
            block = slice(start, start + block_size)
            last_points[block] = _generate_points(
                minima,
                _mix(elements[block] + seed_offsets),
                set_indices[block],
                last_points[block],
            )
        n_generated += len(seed_offsets)
        active = last_points < minima.max(axis=1)[set_indices]
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = last_points[active]
    levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return levels.clip(0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each set union."""
    return np.maximum(first, second)


class JointLikelihood:
    """Joint likelihood model of Jaccard similarity for sketched pairs of non-empty sets with known sizes.

    In addition to counting equal registers, it uses which sketch is greater in the remaining ones.
    This is more accurate than the fraction of equal registers whenever the set sizes differ.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._observed = np.stack(
            [first > second, first < second, first == second]
        ).sum(axis=2)
        self._shares = np.stack([first_sizes, second_sizes]) / (
            first_sizes + second_sizes
        )

    def log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each pair's ``similarity``, up to an additive constant."""
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        prob_greater = -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / np.log(
            BASE
        )
        probabilities = np.vstack([prob_greater, 1 - prob_greater.sum(axis=0)])
        return (
            self._observed * np.log(probabilities.clip(min=np.finfo(float).tiny))
        ).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, found by ternary search on the concave log-likelihood."""
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(_SEARCH_STEPS):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            is_increasing = self.log_likelihood(left) < self.log_likelihood(right)
            low = np.where(is_increasing, left, low)
            high = np.where(is_increasing, high, right)
        return (low + high) / 2

    def may_reach(self, threshold: float, false_negative_rate: float) -> np.ndarray:
        """Return False where a likelihood-ratio test rules out ``threshold``, with error at most ``false_negative_rate``."""
        mle = self.estimate()
        return self.log_likelihood(mle.clip(min=threshold)) - self.log_likelihood(
            mle
        ) >= np.log(false_negative_rate)


def _generate_points(
    minima: np.ndarray,
    random_bits: np.ndarray,
    set_indices: np.ndarray,
    last_points: np.ndarray,
) -> np.ndarray:
    """Update ``minima`` with one point per random value (one column per element) and return each element's last point."""
    n_registers = minima.shape[1]
    uniform = ((random_bits >> np.uint64(24)).view(np.int64) + 0.5) / 2**40
    points = last_points - np.log(uniform).cumsum(axis=0)
    register_indices = (random_bits.view(np.int64) & (2**24 - 1)) * n_registers >> 24
    np.minimum.at(
        minima.ravel(),
        (set_indices * n_registers + register_indices).ravel(),
        points.ravel(),
    )
    return points[-1]


def _mix(states: np.ndarray) -> np.ndarray:
    for shift, multiplier in _MIX_STEPS:
        states ^= states >> np.uint64(shift)
        states *= np.uint64(multiplier)
    return states
