"""Profiles, customer, country and calendar aggregates of clean lines.

Every function takes clean lines (see ``cleaning.clean_transactions``) and
returns a small result table.  Aggregates are partial before the shuffle, so
a dominant country or customer costs one row per task, not one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.functions.means import exact_mean
from tillroll.operators.calendar import WHOLE_DAY_CALENDAR, tag_special_dates
from tillroll.operators.cleaning import sales_lines
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.ranking import top_n, top_n_with_others
from tillroll.session import checkpointed

HOME_COUNTRY = "United Kingdom"
SUMMARY_COLUMNS = ("quantity", "unit_price", "total")
QUARTILES = (0.25, 0.5, 0.75)


def dataset_profile(clean: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type, and the table's row
    and column counts."""
    spark = clean.sparkSession
    fields = clean.schema.fields
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "position int, column_name string, data_type string",
    )
    n_rows = clean.count()
    return meta.select(
        "position",
        "column_name",
        "data_type",
        F.lit(n_rows).cast(T.LongType()).alias("n_rows"),
        F.lit(len(fields)).cast(T.IntegerType()).alias("n_columns"),
    )


def numeric_summary(clean: DataFrame, cols: Sequence[str] = SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column, over
    every clean line (returns included)."""
    spark = clean.sparkSession
    clean = checkpointed(clean.select(*cols))
    moments = clean.agg(
        *[
            agg
            for i, c in enumerate(cols)
            for agg in (
                F.count(c).alias(f"n_{i}"),
                F.avg(F.col(c).cast(T.DoubleType())).alias(f"mean_{i}"),
                F.stddev_samp(F.col(c).cast(T.DoubleType())).alias(f"std_{i}"),
                F.min(F.col(c).cast(T.DoubleType())).alias(f"min_{i}"),
                F.max(F.col(c).cast(T.DoubleType())).alias(f"max_{i}"),
            )
        ]
    ).first()
    qs = exact_quantiles(clean, cols, QUARTILES)
    rows = []
    for i, c in enumerate(cols):
        q = qs[c]
        rows.append(
            (
                c,
                moments[f"n_{i}"],
                moments[f"mean_{i}"],
                moments[f"std_{i}"],
                moments[f"min_{i}"],
                q[0.25],
                q[0.5],
                q[0.75],
                moments[f"max_{i}"],
            )
        )
    return spark.createDataFrame(
        rows,
        "column_name string, n bigint, mean double, std double, min double, p25 double, median double, p75 double, max double",
    )


def customers_by_country(clean: DataFrame) -> DataFrame:
    """Distinct customers per country over every clean line."""
    return clean.groupBy("country").agg(F.countDistinct("customer_id").alias("n_customers"))


def top_countries_by_customers(clean: DataFrame, n: int = 5, other: str = "Others") -> DataFrame:
    """The ``n`` countries with most customers and one row for the rest."""
    return top_n_with_others(customers_by_country(clean), "country", "n_customers", n, other).select(
        "rank", "country", "n_customers"
    )


def country_share(clean: DataFrame, n: int = 5, other: str = "Others") -> DataFrame:
    """Percentage share of each row of ``top_countries_by_customers``."""
    top = top_countries_by_customers(clean, n, other)
    # At most n + 1 rows, so one window over all of them is bounded.
    everything = F.sum("n_customers").over(Window.partitionBy())
    return top.withColumn("share_pct", F.try_divide(F.col("n_customers") * F.lit(100.0), everything)).select(
        "rank", "country", "n_customers", "share_pct"
    )


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Net total per (invoice, customer, timestamp) with the calendar labels
    that follow from the timestamp."""
    keys = ["invoice_no", "customer_id", "invoice_ts", "year", "month_name", "day_name", "time_of_day", "special_date"]
    return clean.groupBy(*keys).agg(F.sum("total").alias("total"))


def customer_sales(clean: DataFrame) -> DataFrame:
    """Gross sales per customer over sales lines (exact decimal sum)."""
    return sales_lines(clean).groupBy("customer_id").agg(F.sum("total").alias("total_sales"))


def top_customers(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest gross sales, ties by id."""
    return top_n(customer_sales(clean), [F.col("total_sales").desc(), F.col("customer_id").asc()], n).select(
        "rank", "customer_id", "total_sales"
    )


def customer_spend_summary(clean: DataFrame) -> DataFrame:
    """Count, mean and exact quartiles of gross sales per customer."""
    spark = clean.sparkSession
    sums = checkpointed(customer_sales(clean).select(F.col("total_sales").cast(T.DoubleType()).alias("s")))
    head = sums.agg(F.count("s").alias("n"), F.avg("s").alias("mean")).first()
    q = exact_quantiles(sums, ["s"], (0.25, 0.75))["s"]
    return spark.createDataFrame(
        [(head["n"], head["mean"], q[0.25], q[0.75])], "n_customers bigint, mean double, p25 double, p75 double"
    )


def country_sales_stats(clean: DataFrame, exclude: Sequence[str] = (HOME_COUNTRY,)) -> DataFrame:
    """Per country outside ``exclude``: distinct sales invoices, revenue and
    mean line total, in one aggregate."""
    sales = sales_lines(clean)
    if exclude:
        sales = sales.filter(~F.col("country").isin(list(exclude)) | F.col("country").isNull())
    return sales.groupBy("country").agg(
        F.countDistinct("invoice_no").alias("n_invoices"),
        F.sum("total").alias("revenue"),
        exact_mean("total").alias("avg_line_total"),
    )


def _top_countries(clean: DataFrame, metric: str, n: int, exclude: Sequence[str]) -> DataFrame:
    stats = country_sales_stats(clean, exclude).select("country", metric)
    return top_n(stats, [F.col(metric).desc(), F.col("country").asc()], n).select("rank", "country", metric)


def top_countries_by_invoices(clean: DataFrame, n: int = 10, exclude: Sequence[str] = (HOME_COUNTRY,)) -> DataFrame:
    return _top_countries(clean, "n_invoices", n, exclude)


def top_countries_by_revenue(clean: DataFrame, n: int = 10, exclude: Sequence[str] = (HOME_COUNTRY,)) -> DataFrame:
    return _top_countries(clean, "revenue", n, exclude)


def top_countries_by_avg_line(clean: DataFrame, n: int = 10, exclude: Sequence[str] = (HOME_COUNTRY,)) -> DataFrame:
    return _top_countries(clean, "avg_line_total", n, exclude)


def avg_line_by_weekday(clean: DataFrame) -> DataFrame:
    """Sales lines and mean line total per weekday."""
    return (
        sales_lines(clean)
        .groupBy("day_name")
        .agg(F.count(F.lit(1)).alias("n_lines"), exact_mean("total").alias("avg_line_total"))
    )


def daily_invoice_counts(clean: DataFrame) -> DataFrame:
    """Distinct sales invoices per calendar date; dates without sales are absent."""
    return (
        sales_lines(clean)
        .groupBy(F.to_date("invoice_ts").alias("invoice_date"))
        .agg(F.countDistinct("invoice_no").alias("n_invoices"))
    )


def daily_invoice_summary(clean: DataFrame) -> DataFrame:
    daily = daily_invoice_counts(clean)
    return daily.agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("n_invoices").alias("mean_invoices"),
        F.min("n_invoices").alias("min_invoices"),
        F.max("n_invoices").alias("max_invoices"),
    )


def avg_daily_invoices_by_weekday(clean: DataFrame) -> DataFrame:
    daily = daily_invoice_counts(clean)
    return daily.groupBy(F.date_format("invoice_date", "EEEE").alias("day_name")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("n_invoices").alias("avg_invoices")
    )


def avg_daily_invoices_by_month(clean: DataFrame) -> DataFrame:
    """Mean daily invoice count per month name, years pooled."""
    daily = daily_invoice_counts(clean)
    return daily.groupBy(F.date_format("invoice_date", "MMMM").alias("month_name")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("n_invoices").alias("avg_invoices")
    )


def special_date_invoices(
    clean: DataFrame,
    exclude_years: Sequence[int] = (2010,),
    calendar: DataFrame | None = None,
    calendar_name: str = WHOLE_DAY_CALENDAR,
) -> DataFrame:
    """Distinct sales invoices per (special date, year).

    With ``calendar``, lines are relabelled with that calendar's periods
    (by default the whole-day calendar) before counting.
    """
    sales = sales_lines(clean)
    if exclude_years:
        sales = sales.filter(~F.col("year").isin(list(exclude_years)))
    if calendar is not None:
        sales = tag_special_dates(sales, calendar, calendar_name)
    return sales.groupBy("special_date", "year").agg(F.countDistinct("invoice_no").alias("n_invoices"))


def monthly_sales_by_country(clean: DataFrame) -> DataFrame:
    """Sales lines, distinct invoices and revenue per (year, month, country)."""
    return (
        sales_lines(clean)
        .groupBy("year", F.month("invoice_ts").alias("month"), "country")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("invoice_no").alias("n_invoices"),
            F.sum("total").alias("revenue"),
        )
    )


def sales_subtotals(clean: DataFrame) -> DataFrame:
    """Invoices, customers and revenue by country, month and weekday at every level.

    ``level`` names the columns a row is grouped by, joined by ``+`` (``all``
    for the grand total); the others are null.  Invoices and customers are
    counted anew at each level, so nobody counts twice.  Lines are summed per
    invoice first, which is all that the eight levels then read.
    """
    columns = ["country", "month", "day_name"]
    month = F.trunc("invoice_ts", "month").alias("month")
    invoices = sales_lines(clean).groupBy("country", month, "day_name", "invoice_no", "customer_id").agg(F.sum("total").alias("total"))
    named = F.concat_ws("+", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in columns])
    levels = invoices.cube(*columns).agg(
        named.alias("named"),
        F.countDistinct("invoice_no").alias("n_invoices"),
        F.countDistinct("customer_id").alias("n_customers"),
        F.sum("total").cast(T.DecimalType(32, 3)).alias("revenue"),
    )
    level = F.when(F.col("named") == "", "all").otherwise(F.col("named")).alias("level")
    # Without any lines there is no grand total either.
    return levels.filter("n_invoices > 0").select(level, *columns, "n_invoices", "n_customers", "revenue")


def return_rate_by_country(clean: DataFrame) -> DataFrame:
    """Per country: sales and return lines and amounts, and the returned
    amount as a share of the sales amount (null without sales)."""
    is_sale = F.col("total") >= 0
    per = clean.groupBy("country").agg(
        F.sum(F.when(is_sale, 1).otherwise(0)).cast(T.LongType()).alias("n_sales_lines"),
        F.sum(F.when(~is_sale, 1).otherwise(0)).cast(T.LongType()).alias("n_return_lines"),
        F.coalesce(F.sum(F.when(is_sale, F.col("total"))), F.lit(0)).cast(T.DecimalType(32, 3)).alias("sales_amount"),
        F.coalesce(F.sum(F.when(~is_sale, F.col("total"))), F.lit(0)).cast(T.DecimalType(32, 3)).alias("return_amount"),
    )
    share = F.try_divide(-F.col("return_amount").cast(T.DoubleType()), F.col("sales_amount").cast(T.DoubleType()))
    return per.withColumn("return_share", F.when(F.col("sales_amount") > 0, share))
