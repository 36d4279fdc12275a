"""Ordinary least squares with intercept, fitted from one aggregate pass.

The fit needs only the means and the centred second moments of the label and
features over complete rows.  Spark's ``covar_pop`` merges partial moments
with a numerically stable update, so one aggregation over any number of rows
returns a (p+1) x (p+1) matrix; the solve, the alias check and the
statistics run on the driver on that small matrix.  Scoring is a Column
expression, so predictions stay in whole-stage codegen and a null feature
gives a null prediction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelspark.functions.numerics import student_t_two_sided_p

ALIAS_TOLERANCE = 1e-7


@dataclass
class LinearFit:
    """A fitted linear model: terms in order, intercept first."""

    features: list[str]
    intercept: float | None
    coefficients: dict[str, float | None]
    std_errors: dict[str, float | None] = field(default_factory=dict)
    t_values: dict[str, float | None] = field(default_factory=dict)
    p_values: dict[str, float | None] = field(default_factory=dict)
    n_rows: int = 0
    rss: float | None = None
    feature_means: dict[str, float | None] = field(default_factory=dict)

    @property
    def used(self) -> list[str]:
        return [f for f in self.features if self.coefficients.get(f) is not None]

    def prediction(self) -> Column:
        """Column of predictions; null when the fit failed or a used feature is null."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        expr = F.lit(float(self.intercept))
        for f in self.used:
            expr = expr + F.lit(float(self.coefficients[f])) * F.col(f)
        return expr

    def terms(self) -> list[str]:
        return ["intercept"] + list(self.features)

    def table(self, spark) -> DataFrame:
        """Coefficient table: term, estimate, std_error, t_value, p_value, n_rows."""
        rows = []
        for term in self.terms():
            est = self.intercept if term == "intercept" else self.coefficients.get(term)
            rows.append((term, est, self.std_errors.get(term), self.t_values.get(term),
                         self.p_values.get(term), int(self.n_rows)))
        return spark.createDataFrame(
            rows, "term string, estimate double, std_error double, t_value double, "
                  "p_value double, n_rows bigint")


def moment_columns(label: str, features: Sequence[str], complete: Column) -> list[Column]:
    """Aggregates for the fit: count, means and population covariances over complete rows."""
    names = list(features) + [label]
    only = {c: F.when(complete, F.col(c)) for c in names}
    cols = [F.count_if(complete).alias("_n")]
    cols += [F.avg(only[c]).alias(f"_mean_{i}") for i, c in enumerate(names)]
    for i in range(len(names)):
        for j in range(i, len(names)):
            cols.append(F.covar_pop(only[names[i]], only[names[j]]).alias(f"_cov_{i}_{j}"))
    return cols


def complete_rows(label: str, features: Sequence[str]) -> Column:
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return cond


def solve_moments(row: dict, label: str, features: Sequence[str]) -> LinearFit:
    """Least squares from the aggregated moments, with aliased features left out."""
    features = list(features)
    p = len(features)
    n = int(row["_n"] or 0)
    if n == 0:
        return LinearFit(features, None, {f: None for f in features}, n_rows=0)
    means = np.array([row[f"_mean_{i}"] for i in range(p + 1)], dtype=float)
    cov = np.zeros((p + 1, p + 1))
    for i in range(p + 1):
        for j in range(i, p + 1):
            v = row[f"_cov_{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else float(v)
    kept: list[int] = []
    for j in range(p):
        var_j = cov[j, j]
        if var_j <= 0:
            continue
        if kept:
            ckk = cov[np.ix_(kept, kept)]
            ckj = cov[kept, j]
            resid = var_j - ckj @ np.linalg.solve(ckk, ckj)
        else:
            resid = var_j
        if resid > ALIAS_TOLERANCE * var_j:
            kept.append(j)
    coefficients: dict[str, float | None] = {f: None for f in features}
    std_errors: dict[str, float | None] = {}
    t_values: dict[str, float | None] = {}
    p_values: dict[str, float | None] = {}
    y = p
    if kept:
        ckk = cov[np.ix_(kept, kept)]
        cky = cov[kept, y]
        beta = np.linalg.solve(ckk, cky)
        intercept = float(means[y] - beta @ means[kept])
        rss = max(n * (cov[y, y] - beta @ cky), 0.0)
        inv = np.linalg.inv(ckk * n)
    else:
        beta = np.zeros(0)
        intercept = float(means[y])
        rss = max(n * cov[y, y], 0.0)
        inv = np.zeros((0, 0))
    dof = n - (len(kept) + 1)
    sigma2 = rss / dof if dof > 0 else float("nan")
    for k, j in enumerate(kept):
        coefficients[features[j]] = float(beta[k])
    if dof > 0:
        xbar = means[kept]
        var_b0 = sigma2 * (1.0 / n + (xbar @ inv @ xbar if kept else 0.0))
        ses = [math.sqrt(max(sigma2 * inv[k, k], 0.0)) for k in range(len(kept))]
        se0 = math.sqrt(max(var_b0, 0.0))
        entries = [("intercept", intercept, se0)] + [
            (features[j], float(beta[k]), ses[k]) for k, j in enumerate(kept)]
        for term, est, se in entries:
            std_errors[term] = se
            t = est / se if se > 0 else None
            t_values[term] = t
            p_values[term] = student_t_two_sided_p(t, dof) if t is not None else None
    return LinearFit(features, intercept, coefficients, std_errors, t_values, p_values, n, rss)


def fit_linear(df: DataFrame, label: str, features: Sequence[str],
               extra: Sequence[Column] = ()) -> tuple[LinearFit, dict]:
    """Fit by one aggregation; ``extra`` aggregates ride along in the same pass.

    Returns the fit and the collected row (for the extra aggregates).
    """
    complete = complete_rows(label, features)
    row = df.agg(*moment_columns(label, features, complete), *extra).first().asDict()
    fit = solve_moments(row, label, features)
    fit.feature_means = {}
    return fit, row


def fit_by_group(df: DataFrame, label: str, features: Sequence[str], group: str) -> dict[str | None, LinearFit]:
    """One fit for each value of ``group``, and one for all rows under None, from a single pass.

    ``group`` must be a short list of non-null names: one row of moments for each comes to the driver.
    """
    complete = complete_rows(label, features)
    rows = df.rollup(group).agg(*moment_columns(label, features, complete)).collect()
    return {row[group]: solve_moments(row.asDict(), label, features) for row in rows}
