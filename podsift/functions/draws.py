"""Deterministic random numbers derived from a seed and row keys.

``rand(seed)`` depends on the partitioning and on the row order of a retried task. Hashing the row key gives each row
the same value regardless of how the input is ordered or partitioned.
"""

_MANTISSA = 2**52


def uniform(seed: int, *keys: str) -> str:
    """Sample uniformly from the open interval (0, 1)."""
    return f"((shiftrightunsigned(xxhash64({seed}L, {', '.join(keys)}), 12) + 0.5D) / {_MANTISSA}D)"


def normal(seed: int, *keys: str) -> str:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    return f"(sqrt(-2 * ln({uniform(seed, *keys, '1')})) * cos(2 * pi() * {uniform(seed, *keys, '2')}))"
