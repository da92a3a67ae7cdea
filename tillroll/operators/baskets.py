"""What is bought together, what each product brings in, and who comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.operators.cleaning import sales_lines
from tillroll.session import checkpointed


def association_rules(clean: DataFrame, least_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``least_percent`` percent of all sales
    invoices hold together, one row per direction.

    A pair is no more frequent than either product, so rare products go before
    pairs are made: what is left of an invoice is at most the few products
    that are frequent overall, and pairs are counted in the task that makes them.
    """
    items = checkpointed(sales_lines(clean).select("invoice_no", "stock_code").distinct())
    n = items.agg(F.countDistinct("invoice_no").alias("n")).first()["n"]
    enough = F.col("n_invoices") * 100 >= F.lit(least_percent * n)
    products = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_invoices")).filter(enough)
    products = checkpointed(products)
    invoices = items.join(products.select("stock_code"), "stock_code").groupBy("invoice_no").agg(F.collect_set("stock_code").alias("codes"))
    pairs = (
        invoices.select("codes", F.explode("codes").alias("if_code"))
        .select("if_code", F.explode("codes").alias("then_code"))
        .filter("if_code < then_code")
        .groupBy("if_code", "then_code")
        .agg(F.count(F.lit(1)).alias("n_invoices"))
        .filter(enough)
    )
    both_ways = pairs.select(
        F.explode(F.array(F.struct("if_code", "then_code"), F.struct(F.col("then_code").alias("if_code"), F.col("if_code").alias("then_code")))).alias("rule"),
        "n_invoices",
    ).select("rule.*", "n_invoices")
    together, n_if, n_then, all_invoices = (F.col(c).cast("double") for c in ("n_invoices", "n_if", "n_then", "n"))
    return (
        both_ways.withColumn("n", F.lit(n))
        .join(products.toDF("if_code", "n_if"), "if_code")
        .join(products.toDF("then_code", "n_then"), "then_code")
        .select(
            "if_code",
            "then_code",
            "n_invoices",
            (together / all_invoices).alias("support"),
            (together / n_if).alias("confidence"),
            (together * all_invoices / (n_if * n_then)).alias("lift"),
        )
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product: its most frequent description (ties: the first by code
    point), invoices, units and revenue of sales, units and amount returned.

    ``lines`` are clean lines that still have their ``description``.
    """
    is_sale = F.col("total") >= 0

    def summed(column: str, condition, dtype: str):
        return F.sum(F.when(condition, F.col(column)).otherwise(0)).cast(dtype)

    named = lines.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("n"),
        summed("quantity", is_sale, "long").alias("units_sold"),
        summed("total", is_sale, "decimal(32,3)").alias("revenue"),
        (-summed("quantity", ~is_sale, "long")).alias("units_returned"),
        summed("total", ~is_sale, "decimal(32,3)").alias("return_amount"),
    )
    usual = F.min(F.when(F.col("description").isNotNull(), F.struct(-F.col("n"), F.col("description").alias("name"))))
    figures = ["units_sold", "revenue", "units_returned", "return_amount"]
    products = named.groupBy("stock_code").agg(usual["name"].alias("description"), *[F.sum(c).alias(c) for c in figures])
    invoices = sales_lines(lines).select("stock_code", "invoice_no").distinct().groupBy("stock_code").agg(F.count(F.lit(1)).alias("n_invoices"))
    return products.join(invoices, "stock_code", "left").select(
        "stock_code",
        "description",
        F.coalesce("n_invoices", F.lit(0)).cast(T.LongType()).alias("n_invoices"),
        "units_sold",
        F.col("revenue").cast(T.DecimalType(32, 3)).alias("revenue"),
        "units_returned",
        F.col("return_amount").cast(T.DecimalType(32, 3)).alias("return_amount"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Of the customers who first bought in one month, how many bought in each
    month from then to the last one with sales; months without any are listed."""
    months = sales_lines(clean).select("customer_id", F.trunc("invoice_ts", "month").alias("month")).distinct()
    # A customer has at most one entry for each month of trading.
    customers = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_list("month").alias("months"))
    active = customers.select("cohort_month", F.explode("months").alias("month")).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("by_month"), F.max("month").alias("latest")
    )
    # One row per cohort, so the last month of all is found in one small task.
    last = F.max("latest").over(Window.partitionBy())
    n_active = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    size = F.try_element_at("by_month", F.col("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (
        cohorts.withColumn("last", last)
        .select("cohort_month", "by_month", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month"))
        .select(
            "cohort_month",
            since.cast("int").alias("months_since"),
            size.alias("cohort_size"),
            n_active.alias("n_active"),
            (n_active / size).alias("retention"),
        )
    )
