"""Least squares from distributed sufficient statistics, and reproducible row splits.

``normal_equations`` makes one pass over the rows and returns only the small cross-product
matrix; the solve happens on the driver over (p+1) x (p+1) numbers, whatever the row count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Precision of the split hash: 53 bits, the mantissa of a double.
_UNIT_BITS = 53


@dataclass
class LinearFit:
    features: list[str]
    intercept: float
    weights: list[float]

    def predict(self, values: Sequence[float]) -> float:
        return float(self.intercept + np.dot(self.weights, values))

    def prediction(self) -> Column:
        """The fitted value as a Column expression over the feature columns."""
        expr = F.lit(self.intercept)
        for name, w in zip(self.features, self.weights):
            expr = expr + F.lit(w) * F.col(name)
        return expr


@dataclass
class CrossProducts:
    terms: list[str]          # "1" (the intercept) followed by the feature names
    xtx: np.ndarray
    xty: np.ndarray
    rows: int
    yty: float = 0.0

    def __add__(self, other: CrossProducts) -> CrossProducts:
        return CrossProducts(self.terms, self.xtx + other.xtx, self.xty + other.xty,
                             self.rows + other.rows, self.yty + other.yty)

    def sse(self, fit: LinearFit) -> float:
        """Sum of squared errors of ``fit`` over these rows: y'y - 2 w'X'y + w'X'X w."""
        idx = [0] + [self.terms.index(f) for f in fit.features]
        w = np.array([fit.intercept] + list(fit.weights))
        a, b = self.xtx[np.ix_(idx, idx)], self.xty[idx]
        return max(0.0, float(self.yty - 2.0 * w @ b + w @ a @ w))


def _cross_product_aggs(features: Sequence[str], label: str) -> list[Column]:
    terms = ["1"] + list(features)
    cols = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    for i in range(len(terms)):
        for j in range(i, len(terms)):
            aggs.append(F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(cols[i] * y).alias(f"xy_{i}"))
    return aggs


def _cross_products(row, terms: list[str]) -> CrossProducts:
    p = len(terms)
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"] or 0.0
        xty[i] = row[f"xy_{i}"] or 0.0
    return CrossProducts(terms, xtx, xty, int(row["n"]), float(row["yy"] or 0.0))


def normal_equations(df: DataFrame, features: Sequence[str], label: str) -> CrossProducts:
    """``X'X``, ``X'y`` and ``y'y`` with an intercept column, from one aggregation pass."""
    row = df.agg(*_cross_product_aggs(features, label)).first()
    return _cross_products(row, ["1"] + list(features))


def normal_equations_by(df: DataFrame, group: str, features: Sequence[str],
                        label: str) -> dict[object, CrossProducts]:
    """Cross products per value of ``group`` (e.g. a fold number), from one aggregation pass.

    The result has one small row per group; partial sums are combined before the shuffle.
    """
    rows = df.groupBy(group).agg(*_cross_product_aggs(features, label)).collect()
    terms = ["1"] + list(features)
    return {r[group]: _cross_products(r, terms) for r in rows}


def cross_validate(folds: dict[object, CrossProducts], candidates: dict[str, Sequence[str]]
                   ) -> dict[str, float]:
    """Mean validation RMSE per candidate feature set, exactly, from per-fold cross products.

    For each fold, the candidate is solved on the other folds' summed cross products and its
    squared error on the held-out fold follows from that fold's cross products. Least squares
    without regularisation is unchanged by rescaling features, so scaled candidates score the
    same as unscaled ones.
    """
    keys = sorted(folds)
    total = None
    for k in keys:
        total = folds[k] if total is None else total + folds[k]
    scores = {}
    for name, cols in candidates.items():
        errors = []
        for k in keys:
            fit = solve_any_rank(total + _negate(folds[k]), cols)
            held = folds[k]
            errors.append(math.sqrt(held.sse(fit) / held.rows) if held.rows else 0.0)
        scores[name] = float(np.mean(errors))
    return scores


def _negate(cp: CrossProducts) -> CrossProducts:
    return CrossProducts(cp.terms, -cp.xtx, -cp.xty, -cp.rows, -cp.yty)


def solve_least_squares(cp: CrossProducts, features: Sequence[str] | None = None) -> LinearFit:
    """Solve for intercept and weights, optionally on a subset of the features.

    Fails when the design matrix is rank-deficient (collinear features or too few rows), since
    the weights are then not unique.
    """
    names = list(features) if features is not None else cp.terms[1:]
    idx = [0] + [cp.terms.index(f) for f in names]
    a = cp.xtx[np.ix_(idx, idx)]
    b = cp.xty[idx]
    if cp.rows < len(idx) or np.linalg.matrix_rank(a) < len(idx):
        raise ValueError(f"features {names} are collinear or there are too few rows to fit them")
    solution = np.linalg.solve(a, b)
    return LinearFit(names, float(solution[0]), [float(w) for w in solution[1:]])


def solve_any_rank(cp: CrossProducts, features: Sequence[str]) -> LinearFit:
    """Least squares that also answers when the weights are not unique.

    A feature that never varies gets weight 0. Among the weights of collinear features, which all
    have the same error, the smallest are chosen.
    """
    mean = cp.xtx[0] / cp.rows
    spread = np.diag(cp.xtx) / cp.rows - mean ** 2
    varied = [f for f in features
              if spread[cp.terms.index(f)] > 1e-12 * max(1.0, mean[cp.terms.index(f)] ** 2)]
    idx = [0] + [cp.terms.index(f) for f in varied]
    a, b = cp.xtx[np.ix_(idx, idx)], cp.xty[idx]
    if np.linalg.matrix_rank(a) == len(idx):
        solution = np.linalg.solve(a, b)
    else:
        solution = np.linalg.lstsq(a, b, rcond=None)[0]
    weights = dict(zip(varied, solution[1:]))
    return LinearFit(list(features), float(solution[0]), [float(weights.get(f, 0.0)) for f in features])


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit:
    """Ordinary least squares with an intercept and no regularisation, over all rows."""
    return solve_least_squares(normal_equations(df, features, label))


def hash_unit(*cols, seed: int) -> Column:
    """A value in [0, 1) fixed by the columns' values and ``seed`` alone.

    Unlike ``randomSplit``, the result does not depend on partitioning or row order, so reruns
    and retried tasks put every row on the same side.
    """
    h = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols], F.lit(seed))
    scale = float(1 << _UNIT_BITS)
    return F.pmod(h, F.lit(1 << _UNIT_BITS)).cast("double") / F.lit(scale)


def split_side(key_cols: Sequence[str], train_weight: float = 0.6, seed: int = 11) -> Column:
    """``'train'`` or ``'test'`` per row from a seeded hash of its key."""
    return F.when(hash_unit(*key_cols, seed=seed) < F.lit(train_weight), F.lit("train")) \
            .otherwise(F.lit("test"))


def fold_of(key_cols: Sequence[str], folds: int = 3, seed: int = 11) -> Column:
    """Fold number 0..folds-1 per row from a seeded hash of its key."""
    return F.floor(hash_unit(*key_cols, seed=seed) * F.lit(folds)).cast("int")
