"""Drift statistics against brute-force NumPy versions on small built tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from caskade.functions.stats import chi2_upper_tail
from caskade.schema import REFERENCE_FILE

RNG = np.random.default_rng(5)


def _table(spark, ref, cur, col="x"):
    rows = [(REFERENCE_FILE, None if v is None else float(v)) for v in ref]
    rows += [("incoming/a.csv" if i % 2 else "incoming/b.csv", None if v is None else float(v))
             for i, v in enumerate(cur)]
    return spark.createDataFrame(rows, f"source_file string, {col} double")


def _ks(a, b):
    a, b = np.sort(a), np.sort(b)
    pts = np.union1d(a, b)
    fa = np.searchsorted(a, pts, side="right") / len(a)
    fb = np.searchsorted(b, pts, side="right") / len(b)
    return float(np.max(np.abs(fa - fb)))


def _psi(a, b, bins=10):
    lo, hi = min(a.min(), b.min()), max(a.max(), b.max())
    if hi == lo:
        return 0.0
    edges = [lo + i * (hi - lo) / bins for i in range(1, bins)]
    ba = np.array([sum(x >= e for e in edges) for x in a])
    bb = np.array([sum(x >= e for e in edges) for x in b])
    ra = np.bincount(ba, minlength=bins) / len(a) + 1e-10
    rb = np.bincount(bb, minlength=bins) / len(b) + 1e-10
    return float(np.sum((rb - ra) * np.log(rb / ra)))


def test_chi_square_tail_known_values():
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(11.070497693516351, 5) == pytest.approx(0.05, rel=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0
