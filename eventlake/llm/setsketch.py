"""SetSketch (Ertl, 2021): a mergeable set sketch with locality-sensitive registers.

Each element generates points with exponentially distributed spacing and assigns them to random registers. A
register stores the quantized negative logarithm of its minimum point. The fraction of equal registers in two
sketches approximates the sets' Jaccard similarity, and the sketch of their union is the element-wise maximum.
"""

import numpy as np

from eventlake.llm.arrays import GOLDEN_GAMMA, mix64, row_indices

# The paper's settings for two-byte registers, which cover sets of up to 10**18 elements.
BASE = 1.001
RATE = 20.0
REGISTER = np.dtype("<u2")

# The false-negative rate for a pair at the threshold is below exp(-_LOG_LIKELIHOOD_MARGIN), under one in a million.
_LOG_LIKELIHOOD_MARGIN = 14.0
_GRID = np.linspace(0, 1, 65)


def sketch(elements: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute a row of registers for each set in a ragged array of 64-bit hashes. An empty set gives all zeros."""
    min_points = np.full((len(offsets) - 1, num_registers), np.inf)
    set_idx = row_indices(offsets)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        draw_idx = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 3, dtype=np.uint64
        )
        random_bits = mix64(elements + draw_idx[:, None] * GOLDEN_GAMMA)
        points = last_points - np.cumsum(
            np.log(((random_bits >> 24).view(np.int64) + 0.5) / (1 << 40)), axis=0
        )
        register_idx = set_idx * num_registers + (
            (random_bits & 0xFFFFFF) * num_registers >> 24
        ).view(np.int64)
        np.minimum.at(min_points.reshape(-1), register_idx.ravel(), points.ravel())
        # An element's points only increase, so drop it once it can no longer update any of its set's registers.
        active = np.flatnonzero(points[-1] < min_points.max(axis=1)[set_idx])
        elements = elements[active]
        set_idx = set_idx[active]
        last_points = points[-1, active]
        num_drawn = int(draw_idx[-1])
    values = np.floor(1 - np.log(min_points / (RATE * num_registers)) / np.log(BASE))
    return np.clip(values, 0, np.iinfo(REGISTER).max).astype(REGISTER)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(left, right)


class JointEstimate:
    """Maximum-likelihood estimate of Jaccard similarity for pairs of sketches with known set cardinalities."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self._above = (left > right).sum(axis=1)[:, None]
        self._below = (left < right).sum(axis=1)[:, None]
        self._equal = left.shape[1] - self._above - self._below
        self._left_share = (left_sizes / (left_sizes + right_sizes))[:, None]
        self.greatest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )
        log_likelihoods = self._log_likelihood(self.greatest[:, None] * _GRID)
        self.similarity = self.greatest * _GRID[log_likelihoods.argmax(axis=1)]
        self._best = log_likelihoods.max(axis=1)

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        def prob_greater(share: np.ndarray, other_share: np.ndarray) -> np.ndarray:
            return -np.log1p(
                -np.maximum(share - other_share * similarity, 0) * (BASE - 1) / BASE
            ) / np.log(BASE)

        p_above = prob_greater(self._left_share, 1 - self._left_share)
        p_below = prob_greater(1 - self._left_share, self._left_share)
        outcomes = (
            (self._above, p_above),
            (self._below, p_below),
            (self._equal, 1 - p_above - p_below),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def allows(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs for which a similarity of at least ``threshold`` passes a likelihood-ratio test."""
        threshold_log_likelihood = self._log_likelihood(np.array([[threshold]]))[:, 0]
        is_plausible = (self.similarity >= threshold) | (
            self._best - threshold_log_likelihood <= _LOG_LIKELIHOOD_MARGIN
        )
        return is_plausible & (self.greatest >= threshold)


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Flag pairs whose similarity may reach ``threshold``. Hoeffding's bound prunes before the likelihood test."""
    num_registers = left.shape[1]
    is_candidate = (left == right).sum(axis=1) >= threshold * num_registers - np.sqrt(
        _LOG_LIKELIHOOD_MARGIN * num_registers / 2
    )
    estimate = JointEstimate(
        *(array[is_candidate] for array in (left, right, left_sizes, right_sizes))
    )
    is_candidate[is_candidate] = estimate.allows(threshold)
    return is_candidate
