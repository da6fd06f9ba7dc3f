"""Small linear models, fitted in memory on a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_constant(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_margin(x: np.ndarray, positive: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss (Newton steps)."""
    x, y = with_constant(x), np.where(positive, 1.0, -1.0)
    w, before = np.zeros(x.shape[1]), None
    for _ in range(steps):
        active = y * (x @ w) < 1
        if before is not None and (active == before).all():
            break
        before, a = active, x[active]
        w = np.linalg.solve(a.T @ a + ridge * np.eye(len(w)), a.T @ y[active])
    return w


def fit_probability(x: np.ndarray, positive: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression (Newton steps)."""
    x = with_constant(x)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ w)
        slope = x.T @ (p - positive) + ridge * w
        curve = (x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


#: The range of the hashes that rows are sampled by: so large that no label's share of it rounds to 0.
HASHES = 1 << 62


def even_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each non-null label, the same ones on every run.

    Rows are chosen by a hash of ``key``; labels with fewer rows keep all.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, int(HASHES * min(1.0, per_label / count))).otherwise(share)
    return rows.where(F.col(label).isNotNull()
                      & (F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(HASHES)) < share))
