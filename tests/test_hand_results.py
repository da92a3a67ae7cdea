"""Operator results on the hand-built lines, worked out by hand."""

import math
from decimal import Decimal

from tests import fixtures
from tillroll.operators import  sales


def close(a, b, tol=1e-6):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_numeric_summary_of_total(spark):
    clean = fixtures.clean_hand_lines(spark)
    row = [r for r in sales.numeric_summary(clean).collect() if r["column_name"] == "total"][0]
    assert row["n"] == 11
    assert close(row["mean"], 5.340909) and close(row["std"], 10.521569)
    assert (row["min"], row["p25"], row["median"], row["p75"], row["max"]) == (-12.0, -2.5, 5.0, 12.25, 20.0)


def test_top_customers(spark):
    got = [(r["rank"], r["customer_id"], r["total_sales"]) for r in sales.top_customers(fixtures.clean_hand_lines(spark)).orderBy("rank").collect()]
    assert got == [(1, 2, Decimal("32.500")), (2, 4, Decimal("32.000")), (3, 1, Decimal("15.000")), (4, 3, Decimal("1.250"))]
