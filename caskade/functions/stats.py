"""Test statistics and their tail probabilities.

The tail functions run on results with one row per column tested, so they
are small vectorised helpers applied after all data-sized work is done.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

# Ship these helpers to Python workers by value, so workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ks_p_value(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov–Smirnov p-value.

    ``p = 2 * sum_{k=1..terms} (-1)^(k-1) exp(-2 k^2 lambda^2)`` with
    ``lambda = D * sqrt(n m / (n + m))``; 1 when ``lambda < 0.2``; clipped to [0, 1].
    """
    lam = d * F.sqrt(n * m / (n + m))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)), F.lit(0.0),
        lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(-2.0 * k * k * lam * lam))
    p = F.when(lam < 0.2, F.lit(1.0)).otherwise(2.0 * series)
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))


def _normal_two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v))
                 else math.erfc(abs(v) / math.sqrt(2.0))).astype("float64")


normal_two_sided_p = pandas_udf(_normal_two_sided, DoubleType())
normal_two_sided_p.__doc__ = "Two-sided standard normal tail 2 * (1 - Phi(|z|))."


def chi2_upper_tail(x: float, dof: float) -> float:
    """P(X >= x) for a chi-square variable with ``dof`` degrees of freedom."""
    if x is None or dof is None or (isinstance(x, float) and math.isnan(x)):
        return float("nan")
    if math.isinf(x):
        return 0.0
    if dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, x / 2.0)


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        total, term, ap = 1.0 / a, 1.0 / a, a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


@pandas_udf(DoubleType())
def chi2_p_value(stat: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper tail of the chi-square distribution, vectorised over a result table."""
    out = [chi2_upper_tail(float(s), float(d)) if pd.notna(s) and pd.notna(d) else np.nan
           for s, d in zip(stat, dof)]
    return pd.Series(out, dtype="float64")
