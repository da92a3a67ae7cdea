"""What customers did, each scored beside all others or counted over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import sales_lines
from tillroll.operators.quantiles import value_positions
from tillroll.session import checkpointed

#: Entries of a sketch, as a power of two: distinct counts are off by under one percent in most cases.
SKETCH_BITS = 14


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, invoices and spend, each scored from 1 to 5.

    A score is 1 plus five times the share of customers that are strictly
    worse, rounded down, so equal customers score alike.  Scores change at four
    values of a measure; these are found first and each customer is compared
    with them alone.
    """
    customers = checkpointed(
        sales_lines(clean)
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date("invoice_ts")).alias("last_day"),
            F.countDistinct("invoice_no").alias("n_invoices"),
            F.sum("total").cast(T.DecimalType(32, 3)).alias("total_spend"),
        )
    )
    head = customers.agg(F.count(F.lit(1)).alias("n"), F.max("last_day").alias("last")).first()
    customers = customers.withColumn("recency_days", F.datediff(F.lit(head["last"]), "last_day"))

    def score(measure: F.Column) -> F.Column:
        values = value_positions(customers.select(measure.alias("v")), "v")
        steps = [F.min(F.when(F.col("below") * 5 >= step * head["n"], F.col("v"))) for step in range(1, 5)]
        reached = [F.when(measure >= least, 1).otherwise(0) for least in values.agg(*steps).first() if least is not None]
        return sum(reached, F.lit(1)).cast(T.IntegerType())

    return customers.select(
        "customer_id",
        "recency_days",
        "n_invoices",
        "total_spend",
        score(-F.col("recency_days")).alias("recency_score"),
        score(F.col("n_invoices")).alias("frequency_score"),
        score(F.col("total_spend")).alias("spend_score"),
    )


def daily_customer_sketches(clean: DataFrame) -> DataFrame:
    """One small summary of the customers of each country and day, to be stored.

    Summaries of any days can be united and intersected, so they answer for
    every period without the lines.
    """
    return sales_lines(clean).groupBy("country", F.to_date("invoice_ts").alias("day")).agg(
        F.theta_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")
    )


def customers_shared_between_months(sketches: DataFrame) -> DataFrame:
    """Per country and two months with sales: about how many customers bought in both, and in either."""
    months = checkpointed(
        sketches.groupBy("country", F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("customers", F.lit(SKETCH_BITS)).alias("customers"))
    )
    a, b = (months.select("country", F.col("month").alias(f"month_{side}"), F.col("customers").alias(side)) for side in "ab")
    return (
        a.join(b, "country")
        .filter("month_a < month_b")
        .select(
            "country",
            "month_a",
            "month_b",
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("n_both"),
            F.theta_sketch_estimate(F.theta_union("a", "b", F.lit(SKETCH_BITS))).alias("n_either"),
        )
    )
