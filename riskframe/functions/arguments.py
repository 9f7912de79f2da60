"""Validation and conversion helpers for the plain Python values that operators accept and return."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Iterable, Mapping
from fractions import Fraction


def require_choice(value: object, choices: Collection, description: str) -> None:
    """Raise ``ValueError`` unless ``value`` is one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"Unknown {description} {value!r}; choose from {list(choices)}"
        )


def require_options(
    function: Callable, options: Iterable[str], description: str
) -> None:
    """Raise ``ValueError`` unless every option names a parameter of ``function`` other than its first."""
    valid_options = list(inspect.signature(function).parameters)[1:]
    for option in options:
        require_choice(option, valid_options, f"option of {description}")


def as_fraction(value: float | Fraction) -> Fraction:
    """Convert a proportion to the nearest simple fraction, so that 0.3 of 10 rows is exactly 3."""
    return Fraction(value).limit_denominator(10**6)


def rank_by_score(scores: Mapping[str, float | None]) -> list[str]:
    """Sort names by descending score, with missing scores last. Ties keep their input order."""
    return sorted(scores, key=lambda name: (scores[name] is None, -(scores[name] or 0)))
