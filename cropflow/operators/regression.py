"""Ordinary least squares from distributed sufficient statistics.

A fit needs only the feature means and the centred cross-product matrix.
Both come from one partial + final aggregate: each task summarises its rows
and Spark merges the summaries, so the data never leaves the executors and
a hot group costs no more than any other. The p x p systems are solved with
numpy in a pandas function applied to the tiny per-group statistics table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropflow.functions import col_of
from cropflow.operators.columns import drop_incomplete

# Relative eigenvalue floor of the feature correlation matrix below which the
# least-squares minimiser is treated as not unique.
SINGULAR_TOLERANCE = 1e-10


def slopes_solver(tolerance: float = SINGULAR_TOLERANCE) -> Callable:
    """A function from centred sums of products to slopes and remaining squares, or None if they are not unique.

    It is made here rather than defined in the module so that Python workers get it by value.
    """

    def slopes(sxx, sxy, syy):
        import numpy as np

        diag = np.diag(sxx)
        if np.any(diag <= 0) or not np.all(np.isfinite(sxx)):
            return None
        scale = 1.0 / np.sqrt(diag)
        corr = sxx * np.outer(scale, scale)
        eig = np.linalg.eigvalsh(corr)
        if eig.min() <= tolerance * max(eig.max(), 1.0):
            return None
        beta = scale * np.linalg.solve(corr, sxy * scale)
        return beta, max(float(syy - beta @ sxy), 0.0)

    return slopes


@dataclass(frozen=True)
class Moments:
    """Rows, means and centred sums of products of some features and, last, a target.

    Those of two groups of rows add up to those of both, so fits over growing
    parts of a table need each row only once.
    """

    rows: int
    means: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, row, width: int) -> Moments:
        """From a row of ``ols_statistics`` over ``width`` columns, the target included."""
        products = np.empty((width, width))
        for i in range(width):
            for j in range(i, width):
                products[i, j] = products[j, i] = row[f"__s{i}_{j}"]
        return cls(row["__n"], np.array([row[f"__m{i}"] for i in range(width)]), products)

    def __add__(self, other: Moments) -> Moments:
        rows, apart = self.rows + other.rows, other.means - self.means
        between = np.outer(apart, apart) * (self.rows * other.rows / rows)
        return Moments(rows, self.means + apart * other.rows / rows, self.products + other.products + between)

    def fit(self) -> np.ndarray | None:
        """Slopes of the least-squares fit, or None if it is not unique."""
        solved = slopes_solver()(self.products[:-1, :-1], self.products[:-1, -1], self.products[-1, -1])
        return None if solved is None else solved[0]

    def squared_error(self, slopes: np.ndarray, centre: np.ndarray) -> float:
        """Summed squared errors on these rows of the plane through ``centre`` with the given slopes."""
        weights = np.append(-slopes, 1.0)
        return float(weights @ self.products @ weights + self.rows * (weights @ (self.means - centre)) ** 2)


def ols_statistics(df: DataFrame, features: Sequence[str], target: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group: row count, means and centred sums of products, in one pass.

    Only rows whose target and features are all neither NULL nor NaN count.
    Spark's ``covar_pop`` keeps a running mean and co-moment per pair and
    merges partial states pairwise, so the centred sums come out of a single
    partial + final aggregate -- one scan, no join -- without the
    cancellation that raw sums of squares suffer.
    """
    g = list(group_cols)
    names = list(features) + [target]
    keys = [f"__g{i}" for i in range(len(g))]
    rows = drop_incomplete(
        df.select(*[col_of(c).alias(k) for c, k in zip(g, keys)], *[col_of(c).cast("double").alias(c) for c in names]),
        names,
    )
    n = F.count(F.lit(1))
    aggs = [n.alias("__n")]
    aggs += [F.avg(col_of(c)).alias(f"__m{i}") for i, c in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append((F.covar_pop(col_of(names[i]), col_of(names[j])) * n).alias(f"__s{i}_{j}"))
    return rows.groupBy(*keys).agg(*aggs)


def ols_fit(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    group_cols: Sequence[str] = (),
    with_r_squared: bool = False,
) -> DataFrame:
    """Least-squares coefficients of ``target`` on ``features`` plus an intercept.

    One row per (group, term): ``term`` is ``intercept`` or a feature name,
    ``coefficient`` its value and ``rows_used`` the group's rows; with
    ``with_r_squared`` also ``r_squared`` (NULL when the target is constant).
    Groups whose minimiser is not unique give no rows.
    """
    g = list(group_cols)
    feats = list(features)
    p = len(feats)
    stats = ols_statistics(df, feats, target, g)
    keys = [f"__g{i}" for i in range(len(g))]

    slopes = slopes_solver()

    # Self-contained so that it ships to Python workers by value.
    def solve(batches):
        import numpy as np
        import pandas as pd

        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                sxx = np.empty((p, p))
                for i in range(p):
                    for j in range(i, p):
                        sxx[i, j] = sxx[j, i] = r[f"__s{i}_{j}"]
                sxy = np.array([r[f"__s{i}_{p}"] for i in range(p)])
                syy = float(r[f"__s{p}_{p}"])
                solved = slopes(sxx, sxy, syy)
                if solved is None:
                    continue
                beta, ssr = solved
                means_x = np.array([r[f"__m{i}"] for i in range(p)])
                intercept = float(r[f"__m{p}"] - beta @ means_x)
                r2 = None if syy <= 0 else 1.0 - ssr / syy
                group = [r[k] for k in keys]
                for term, coef in [("intercept", intercept)] + list(zip(feats, beta.tolist())):
                    out.append(group + [term, float(coef), int(r["__n"]), r2])
            yield pd.DataFrame(out, columns=keys + ["term", "coefficient", "rows_used", "r_squared"])

    key_types = [stats.schema[k].dataType for k in keys]
    schema = T.StructType(
        [T.StructField(k, t) for k, t in zip(keys, key_types)]
        + [
            T.StructField("term", T.StringType()),
            T.StructField("coefficient", T.DoubleType()),
            T.StructField("rows_used", T.LongType()),
            T.StructField("r_squared", T.DoubleType()),
        ]
    )
    fitted = stats.mapInPandas(solve, schema)
    cols = [F.col(k).alias(c) for k, c in zip(keys, g)] + ["term", "coefficient", "rows_used"]
    if with_r_squared:
        cols.append("r_squared")
    return fitted.select(*cols)


def linear_prediction(df: DataFrame, coefficients: dict[str, float], out: str = "prediction") -> DataFrame:
    """Add ``out = intercept + sum(coefficient * feature)`` from fitted literals."""
    pred = F.lit(float(coefficients.get("intercept", 0.0)))
    for term, coef in coefficients.items():
        if term == "intercept":
            continue
        pred = pred + F.lit(float(coef)) * col_of(term).cast("double")
    return df.withColumn(out, pred)
