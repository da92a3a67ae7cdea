"""Approximate versions of the heavy aggregates, each with a stated error.

Quantiles use Spark's ``percentile_approx`` (a mergeable summary whose rank
error is 1/accuracy of the count, returning values of the column) and
distinct counts use HyperLogLog++ (``approx_count_distinct``), both fixed in
memory per group whatever the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import sales_lines
from tillroll.operators.sales import SUMMARY_COLUMNS, customer_sales

# Rank error of 1/ACCURACY of the count: well inside one percent.
ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ estimates.
DISTINCT_RSD = 0.01
QUARTILES = [0.25, 0.5, 0.75]


def approx_numeric_quantiles(clean: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Exact count and approximate quartiles per column, in one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"n_{i}"))
        aggs.append(F.percentile_approx(F.col(c).cast(T.DoubleType()), QUARTILES, ACCURACY).alias(f"q_{i}"))
    one = clean.agg(*aggs)
    entries = ", ".join(f"'{c}', n_{i}, q_{i}[0], q_{i}[1], q_{i}[2]" for i, c in enumerate(cols))
    return one.select(F.expr(f"stack({len(cols)}, {entries}) AS (column_name, n, p25, median, p75)"))


def approx_customer_spend_quantiles(clean: DataFrame) -> DataFrame:
    sums = customer_sales(clean).select(F.col("total_sales").cast(T.DoubleType()).alias("s"))
    return sums.agg(F.count("s").alias("n_customers"), F.percentile_approx("s", QUARTILES, ACCURACY).alias("q")).select(
        "n_customers", F.col("q")[0].alias("p25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("p75")
    )


def approx_customers_by_country(clean: DataFrame) -> DataFrame:
    return clean.groupBy("country").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("n_customers_approx")
    )


def approx_daily_invoice_counts(clean: DataFrame) -> DataFrame:
    return (
        sales_lines(clean)
        .groupBy(F.to_date("invoice_ts").alias("invoice_date"))
        .agg(F.approx_count_distinct("invoice_no", DISTINCT_RSD).alias("n_invoices_approx"))
    )
