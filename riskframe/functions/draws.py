"""Deterministic pseudorandom values derived by hashing row keys.

Unlike ``rand(seed)``, these values do not depend on partitioning or row order, so a task that
is retried after an executor is lost produces the same results.
"""

from __future__ import annotations

from riskframe.functions.expressions import text

DEFAULT_SEED = 42


def random_key(seed: int, salt: str, *keys: str) -> str:
    """Build SQL for a random 64-bit integer. Different salts produce independent values."""
    return f"xxhash64(xxhash64({text(f'{salt}:{seed}')}, {', '.join(keys)}))"


def random_unit(seed: int, salt: str, *keys: str) -> str:
    """Build SQL for a uniform random double in [0, 1)."""
    return f"(shiftrightunsigned({random_key(seed, salt, *keys)}, 11) / {2**53}D)"


def random_index(size: int | str, seed: int, salt: str, *keys: str) -> str:
    """Build SQL for a uniform random integer in [0, ``size``)."""
    return f"pmod({random_key(seed, salt, *keys)}, {size})"
