"""Customer counts from stored sketches, and demand forecasts, against exact figures."""

import numpy as np

from tests.frames import duckdb_result
from tillroll.operators import customers_sql
from tillroll.plans import jobs


def test_shared_customers_are_close_to_exact(spark, sf001):
    key = ["country", "month_a", "month_b"]
    found = jobs.customers_shared_between_months_job(spark, sf001).toPandas()
    exact = duckdb_result(customers_sql.CUSTOMERS_SHARED_BETWEEN_MONTHS_SQL, sf001)
    exact[key[1:]] = exact[key[1:]].apply(lambda dates: dates.dt.date)
    both = found.merge(exact, on=key, suffixes=("", "_exact"))
    assert len(both) == len(found) == len(exact) > 100
    allowed = np.maximum(2, 0.05 * both.n_either_exact)
    assert (abs(both.n_both - both.n_both_exact) <= allowed).all() and (abs(both.n_either - both.n_either_exact) <= allowed).all()


def plain_forecast(demand, n_train):
    best = None
    for alpha in (k / 10 for k in range(1, 10)):
        level, error = demand[0], 0.0
        for d in demand[1:n_train]:
            error += (d - level) ** 2
            level = alpha * d + (1 - alpha) * level
        if best is None or round(error, 6) < best[0]:
            best = (round(error, 6), alpha, level)
    _, alpha, level = best
    tested = demand[n_train:]
    smoothing = np.mean([abs(d - level) for d in tested])
    line = np.polyfit(range(n_train), demand[:n_train], 1)
    trend = np.mean([abs(d - np.polyval(line, n_train + k)) for k, d in enumerate(tested)])
    for d in tested:
        level = alpha * d + (1 - alpha) * level
    return alpha, smoothing, trend, level
