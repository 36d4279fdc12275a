"""Smooth curves against a penalised least-squares fit of the points themselves."""

import numpy as np
import pytest

from reelspark.operators import charts
from reelspark.operators.charts import PENALTIES, smooth_curve
from reelspark.plans.profiles import smoothed_trend_curves
from tests.support import data_dir

SHAPES = {"line": lambda x: 2 + x / 10, "wave": lambda x: 3 + np.sin(x), "ranks": lambda x: np.log(x + 1)}


def augmented_fit(x, y, knots=10, points=80):
    """The fit at the penalty with the least generalised cross-validation error, from the design matrix."""
    def design(u):
        return np.column_stack([u ** 0, u, u ** 2, u ** 3] + [np.maximum(u - (k + 1) / (knots + 1), 0) ** 3 for k in range(knots)])

    n, u = len(x), (x - x.min()) / (x.max() - x.min())
    best = None
    for penalty in PENALTIES:
        pull = np.hstack([np.zeros((knots, 4)), np.sqrt(penalty * n) * np.eye(knots)])
        q, r = np.linalg.qr(np.vstack([design(u), pull]))
        beta = np.linalg.solve(r, q[:n].T @ y)
        error = ((y - design(u) @ beta) ** 2).sum() / (n - (q[:n] ** 2).sum()) ** 2
        if best is None or error < best[0]:
            best = error, design(np.linspace(0, 1, points)) @ beta
    return best[1]


@pytest.mark.parametrize("shape", SHAPES)
def test_curve_equals_a_fit_of_the_points(spark, shape):
    rng = np.random.default_rng(2)
    x = rng.uniform(0, 10, 400)
    y = SHAPES[shape](x) + rng.normal(0, 0.3, 400)
    curve = np.array(smooth_curve(spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "x double, y double"), "x", "y"))
    assert np.abs(curve[:, 1] - augmented_fit(x, y)).max() < 1e-4
    truth = SHAPES[shape](curve[:, 0])
    assert ((curve[:, 2] <= truth) & (truth <= curve[:, 3])).mean() > 0.8
    assert np.abs(curve[:, 1] - truth).mean() < 0.1


def test_few_or_equal_points(spark):
    def curve(rows):
        return smooth_curve(spark.createDataFrame(rows, "x double, y double"), "x", "y")

    assert curve([]) == curve([(None, 1.0), (1.0, None)]) == []
    assert all(abs(p[1] - 2) < 1e-6 for p in curve([(1.0, 1.0), (1.0, 3.0)])[:1])
    assert all(abs(p[1] - 4) < 1e-6 for p in curve([(float(i), 4.0) for i in range(3)] * 5))


def test_points_of_a_curve_are_made_once(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(charts, "smooth_curve", lambda df, x, y: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or [])
    smoothed_trend_curves(spark, data_dir("sf0.001"))
    assert len(plans) == 4 and not [p for p in plans if "Aggregate" in p]
