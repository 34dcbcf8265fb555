"""Numeric expressions for features and probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped to [epsilon, 1 - epsilon] so that the log loss is always finite.
PROBABILITY_EPSILON = 1e-15


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def safe_divide(numerator: Column, denominator: Column, default: float) -> Column:
    """Divide, returning `default` when the denominator is zero."""
    return F.when(denominator == 0, default).otherwise(
        F.try_divide(numerator, denominator)
    )


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide integers, rounding negative values down too. Exact over the full bigint range."""
    truncated = F.call_function("div", value, F.lit(divisor))
    return truncated - flag(value % divisor < 0)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def threshold(probability: Column, cut: float = 0.5) -> Column:
    """Return 1 if the probability is strictly greater than `cut`, and 0 otherwise."""
    return flag(probability > cut)


def log_loss(probability: Column, label: Column) -> Column:
    """Compute the per-row log loss in nats, or null if the probability is null."""
    clipped = (
        F.when(probability < PROBABILITY_EPSILON, PROBABILITY_EPSILON)
        .when(probability > 1 - PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
        .otherwise(probability)
    )
    return -F.log(F.when(label == 1, clipped).otherwise(1 - clipped))


def binary_entropy(rate: Column) -> Column:
    """Compute the entropy of a Bernoulli distribution in nats, or null for a rate of 0 or 1."""
    return -(rate * F.log(rate) + (1 - rate) * F.log(1 - rate))


def seeded_hash(keys: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a pseudo-random bigint determined only by the row's keys, the seed and the namespace.

    Unlike `rand`, the result is deterministic across partitionings and task retries.
    Different namespaces produce independent values.
    """
    # xxhash64 skips nulls, so include a null indicator for each key.
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *keys, *map(F.isnull, keys))


def seeded_uniform(keys: Sequence[str], seed: int, namespace: str) -> Column:
    """Map the row's `seeded_hash` to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(keys, seed, namespace), 11) / float(2**53)
