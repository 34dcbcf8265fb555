"""SetSketch (Ertl, VLDB 2021): a MinHash variant with logarithmically quantized minima.

Each 16-bit register stores floor(1 - log_b(x)), where x is the minimum of one exponential random
variable per element. The sketch of a union is the element-wise maximum of the input sketches, and
the register collision probability of two sets is at least their Jaccard similarity.
"""

import numpy as np

from offerlens.llm.batches import GOLDEN_GAMMA, mix64, group_indices

# Base and rate from the paper for 16-bit registers, which support sets of up to 10^18 elements.
BASE = 1.001
RATE = 20

# Log-likelihood margin: reject a similarity if the maximum likelihood estimate is more than e^14
# times as likely. The false rejection rate is about 1 in 10^7.
LIKELIHOOD_MARGIN = 14

REGISTER = np.dtype("<u2")


def compute_sketches(
    elements: np.ndarray, counts: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. Empty sets yield all zeros.

    Each element seeds a Poisson process whose arrivals are assigned to random registers. The
    process stops early once its arrival time exceeds all of the set's current minima, so the cost
    for a large set is not multiplied by the number of registers.
    """
    set_ids = group_indices(counts)
    minima = np.full((len(counts), n_registers), np.inf)
    last_arrivals = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        steps = np.arange(n_draws, n_draws + n_draws // 4 + 1, dtype=np.uint64)
        random_bits = mix64(elements + GOLDEN_GAMMA * steps[:, None])
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40
        arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0)
        register_ids = ((random_bits & 0xFFFFFF).view(np.int64) * n_registers) >> 24
        np.minimum.at(
            minima.ravel(),
            (set_ids * n_registers + register_ids).ravel(),
            arrivals.ravel(),
        )
        is_active = arrivals[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_arrivals = arrivals[-1][is_active]
        n_draws += len(steps)
    registers = np.floor(1 - np.log(minima / (RATE * n_registers)) / np.log(BASE))
    return np.clip(registers, 0, np.iinfo(REGISTER).max).astype(REGISTER)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sets with known cardinalities.

    Based on how many registers of one sketch are greater than, less than or equal to the other's.
    """

    def __init__(
        self,
        sketch_a: np.ndarray,
        sketch_b: np.ndarray,
        size_a: np.ndarray,
        size_b: np.ndarray,
    ):
        self._above = np.count_nonzero(sketch_a > sketch_b, axis=-1)
        self._below = np.count_nonzero(sketch_a < sketch_b, axis=-1)
        self._level = sketch_a.shape[-1] - self._above - self._below
        self._share = size_a / (size_a + size_b)
        self._ceiling = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood, which is concave in `similarity`."""
        p_greater = _prob_register_greater(self._share - (1 - self._share) * similarity)
        p_less = _prob_register_greater(1 - self._share - self._share * similarity)
        p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
        unequal_terms = self._above * np.log(p_greater) + self._below * np.log(p_less)
        return unequal_terms + self._level * np.log(p_equal)

    def estimate(self) -> np.ndarray:
        """Return the maximum likelihood similarity, found by bisection to within 0.001."""
        midpoint = self._ceiling / 2
        for depth in range(2, 11):
            is_increasing = self.log(midpoint + 1e-6) > self.log(midpoint)
            midpoint = (
                midpoint + np.where(is_increasing, 1, -1) * self._ceiling / 2**depth
            )
        return midpoint

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return whether each pair could meet `threshold`, given its set sizes and registers."""
        mle = self.estimate()
        is_within_margin = self.log(mle) - self.log(threshold) <= LIKELIHOOD_MARGIN
        return ((mle >= threshold) | is_within_margin) & (
            self._ceiling >= threshold - 1e-9
        )


def _prob_register_greater(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return P(a set's register is greater), given the fraction of the union unique to that set."""
    return np.maximum(
        -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE), 1e-12
    )
