"""Special functions that the statistical tests need and Spark SQL does not provide."""

from __future__ import annotations

import math

import numpy as np


def digamma(x: str) -> str:
    """Build SQL for the digamma function at ``x`` >= 1, using six recurrence steps and the asymptotic series."""
    recurrence_sum = " + ".join(f"1D / ({x} + {step})" for step in range(6))
    y = f"DOUBLE({x} + 6)"
    series = (
        f"ln({y}) - 0.5D / {y} - pow({y}, -2) / 12 + pow({y}, -4) / 120"
        f" - pow({y}, -6) / 252 + pow({y}, -8) / 240"
    )
    return f"({series} - ({recurrence_sum}))"


def kolmogorov_tail(x: str) -> str:
    """Build SQL for the survival function of the Kolmogorov distribution at ``x``.

    Each of the two classical series is used in the range where five terms reach double precision.
    """
    terms = range(1, 6)
    small_x_series = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / ({x}), 2) / 8)" for k in terms
    )
    large_x_series = " + ".join(
        f"({(-1) ** (k - 1)}) * exp(-2 * pow({k} * ({x}), 2))" for k in terms
    )
    return (
        f"CASE WHEN ({x}) < 0.05D THEN 1D"
        f" WHEN ({x}) < 1D THEN 1 - sqrt(2 * pi()) / ({x}) * ({small_x_series})"
        f" ELSE 2 * ({large_x_series}) END"
    )


def correlation_p_value(correlation: float, n_rows: int) -> float:
    """Return the two-sided p-value of a Pearson correlation (Student's t, ``n_rows`` - 2 degrees of freedom).

    Under the null hypothesis, Fisher's z has a density proportional to ``cosh(z) ** -dof``. Integrating it is
    numerically stable for any sample size, whereas the textbook formula's gamma functions suffer from cancellation.
    """
    if abs(correlation) >= 1:
        return 0.0
    return min(
        1.0,
        _tail_integral(math.atanh(abs(correlation)), n_rows - 2)
        / _tail_integral(0, n_rows - 2),
    )


def _tail_integral(start: float, dof: int) -> float:
    """Apply the trapezoidal rule on a log grid scaled to the density's decay, omitting the constant step factor."""
    offsets = np.exp(np.arange(-40, 5, 0.1)) / (math.sqrt(dof) + dof * math.tanh(start))
    log_cosh = np.log1p(2 * np.sinh((start + offsets) / 2) ** 2)
    return float(offsets @ np.exp(-dof * log_cosh))
