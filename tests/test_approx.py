"""Approximate aggregates stay within their stated error of the exact results."""

import numpy as np
import pytest

from tillroll.operators import approx, sales
from tillroll.plans import jobs


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return jobs.clean_transactions_job(spark, sf0001)


def within_one_percent_of_rank(values, row):
    values = np.sort(np.array(values, dtype=float))
    for share, name in ((0.25, "p25"), (0.5, "median"), (0.75, "p75")):
        low, high = (np.searchsorted(values, row[name], side) / len(values) for side in ("left", "right"))
        assert low - 0.01 <= share <= high + 0.01


def test_quantiles(clean):
    for row in approx.approx_numeric_quantiles(clean).collect():
        values = [r[0] for r in clean.select(row["column_name"]).collect()]
        assert row["n"] == len(values)
        within_one_percent_of_rank(values, row)
    spend = [r["total_sales"] for r in sales.customer_sales(clean).collect()]
    row = approx.approx_customer_spend_quantiles(clean).first()
    assert row["n_customers"] == len(spend)
    within_one_percent_of_rank(spend, row)


def test_distinct_counts(clean):
    for estimate, exact in (
        (approx.approx_customers_by_country, sales.customers_by_country),
        (approx.approx_daily_invoice_counts, sales.daily_invoice_counts),
    ):
        found, true = dict(estimate(clean).collect()), dict(exact(clean).collect())
        assert found.keys() == true.keys() and found
        assert all(abs(found[k] - n) <= 0.05 * n for k, n in true.items())
