"""Smooth trend curves with 95% bands, as the tables behind trend charts.

The smoother is a penalised cubic regression spline in x (truncated power basis with
equally spaced interior knots, x rescaled to [0, 1] for conditioning).  The penalty on the
bends at the knots is the one with the least generalised cross-validation error, so the data
decide how much a curve may bend.  The basis is a list of Column expressions: one aggregation
gives the (p x p) Gram matrix and the (p) cross products over any number of points, and every
penalty is tried on these alone.  The band is the fitted mean plus or minus the Student t
quantile times its standard error, the penalty counted as prior knowledge.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.numerics import student_t_quantile

#: Penalties to choose from, for each point: from none to speak of to a plain cubic.
PENALTIES = tuple(10.0 ** (k / 4) for k in range(-40, 9))


def _basis(u: Column, knots: list[float]) -> list[Column]:
    cols = [F.lit(1.0), u, u * u, u * u * u]
    for k in knots:
        cols.append(F.pow(F.greatest(u - F.lit(k), F.lit(0.0)), F.lit(3.0)))
    return cols


def _basis_np(u: np.ndarray, knots: list[float]) -> np.ndarray:
    cols = [np.ones_like(u), u, u * u, u ** 3] + [np.maximum(u - k, 0.0) ** 3 for k in knots]
    return np.column_stack(cols)


def penalised_fit(gram: np.ndarray, rhs: np.ndarray, yy: float, n: int,
                  penalised: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Coefficients, inverse matrix, residual sum of squares and degrees of freedom used, at the best penalty.

    ``penalised`` is 1 for the coefficients that the penalty pulls to zero, else 0.
    """
    best = None
    for penalty in PENALTIES:
        inverse = np.linalg.pinv(gram + penalty * n * np.diag(penalised), rcond=1e-13, hermitian=True)
        beta = inverse @ rhs
        rss = max(yy - 2 * float(beta @ rhs) + float(beta @ gram @ beta), 0.0)
        used = float(np.trace(inverse @ gram))
        error = rss / max(n - used, 1e-9) ** 2
        if best is None or error < best[0]:
            best = error, beta, inverse, rss, used
    return best[1:]


def smooth_curve(df: DataFrame, x: str, y: str, points: int = 80, knots: int = 10,
                 level: float = 0.95) -> list[tuple[float, float, float, float]]:
    """Fit the spline of ``y`` on ``x`` and return (x, fit, lower, upper) at ``points`` points."""
    data = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    lo, hi, n, centre = data.agg(F.min(x), F.max(x), F.count("*"), F.avg(y)).first()
    if not n:
        return []
    span = (hi - lo) or 1.0
    n_knots = max(0, min(knots, int(n) - 5))
    inner = [(i + 1) / (n_knots + 1) for i in range(n_knots)]
    basis = _basis((F.col(x) - F.lit(lo)) / F.lit(span), inner)
    p = len(basis)
    # Values are taken from their mean, which keeps digits in the sums of squares.
    value = F.col(y) - F.lit(centre)
    aggs = [F.sum(basis[i] * basis[j]).alias(f"g{i}_{j}") for i in range(p) for j in range(i, p)]
    aggs += [F.sum(basis[i] * value).alias(f"b{i}") for i in range(p)]
    row = data.agg(*aggs, F.sum(value * value).alias("yy")).first()
    gram = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            gram[i, j] = gram[j, i] = row[f"g{i}_{j}"]
    rhs = np.array([row[f"b{i}"] for i in range(p)])
    beta, inverse, rss, used = penalised_fit(gram, rhs, float(row["yy"]), n, np.array([0.0] * 4 + [1.0] * n_knots))
    dof = max(n - used, 1.0)
    tq = student_t_quantile(0.5 + level / 2.0, dof)
    grid = np.linspace(0.0, 1.0, points)
    xb = _basis_np(grid, inner)
    fit = centre + xb @ beta
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", xb, inverse, xb) * rss / dof, 0.0))
    return [(float(lo + g * span), float(f), float(f - tq * s), float(f + tq * s))
            for g, f, s in zip(grid, fit, se)]


def curves_table(spark, curves: dict[str, list[tuple[float, float, float, float]]]) -> DataFrame:
    rows = [(name, i + 1, *pt) for name, pts in curves.items() for i, pt in enumerate(pts)]
    return spark.createDataFrame(rows, "curve string, point int, x double, fit double, "
                                       "lower double, upper double")


def log10_column(c: str) -> Column:
    return F.when(F.col(c) > 0, F.log10(F.col(c)))
