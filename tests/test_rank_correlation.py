"""Kendall's tau against a comparison of all pairs."""

import math

import numpy as np
import pytest

from tillroll.operators.rank_correlation import kendall_tau


def all_pairs(x, y):
    dx, dy = np.sign(x[:, None] - x[None, :]), np.sign(y[:, None] - y[None, :])
    return (dx * dy).sum() / math.sqrt((dx != 0).sum() * (dy != 0).sum())


@pytest.mark.parametrize("bounds", [1, 4, 128])
def test_tau_is_that_of_all_pairs(spark, bounds):
    """A third of the rows share one value; few bounds make most pairs meet, many almost none."""
    rng = np.random.default_rng(8)
    x = np.where(rng.random(700) < 0.35, 1.0, np.round(rng.normal(size=700) * 20))
    y = np.round(0.3 * x + rng.normal(size=700) * 9, 1)
    rows = [*zip(x.tolist(), y.tolist()), (None, 1.0), (2.0, None), (float("nan"), 3.0)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(5)
    n, tau = kendall_tau(df, "a", "b", bounds=bounds)
    assert n == 700 and math.isclose(tau, all_pairs(x, y), rel_tol=1e-12)


def test_tau_at_the_ends_and_of_constants(spark):
    df = spark.createDataFrame([(k, 2 * k, -k, 7) for k in range(50)], "a int, up int, down int, same int")
    assert math.isclose(kendall_tau(df, "a", "up")[1], 1.0) and math.isclose(kendall_tau(df, "a", "down")[1], -1.0)
    assert kendall_tau(df, "a", "same") == (50, None)
    assert kendall_tau(df.limit(0), "a", "up") == (0, None)
