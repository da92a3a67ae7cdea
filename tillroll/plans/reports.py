"""Report jobs: write groups of result tables under one run id.

Each report persists the clean lines once, computes its sections from that
table and appends every section to its own result table, partitioned by run
id.  Running a report again with the same run id replaces that run's rows
only, so a rerun after a stop leaves no partial copy behind.  Each job
returns a summary with one row per written section.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import charts, clustering, forecast, knn, rank_tests, returns, sales, segment_quality, stats, text
from tillroll.plans.inputs import invoice_lines_path, persisted_clean_lines
from tillroll.session import new_run_folder, new_run_id, output_root
from tillroll.sources.readers import read_columns
from tillroll.sources.sinks import append_run_results, read_run, write_and_reread

SUMMARY_SCHEMA = "run_id string, section string, n_rows bigint, seconds double"
# Sections written at once; each is its own chain of Spark jobs, and small
# sections would otherwise leave most executors idle.
CONCURRENT_SECTIONS = 4


def once(build: Callable[[], object]) -> Callable[[], object]:
    """``build`` run at most once, even when sections ask for it together."""
    lock = threading.Lock()
    result: list = []

    def get():
        with lock:
            if not result:
                result.append(build())
        return result[0]

    return get


def report_root(spark: SparkSession) -> str:
    return f"{output_root(spark)}/reports"


def _write_sections(
    spark: SparkSession, report: str, sections: list[tuple[str, Callable[[], DataFrame]]], run_id: str | None = None
) -> DataFrame:
    run_id = run_id or new_run_id()

    def write(section: tuple[str, Callable[[], DataFrame]]) -> tuple:
        name, build = section
        start = time.time()
        path = f"{report_root(spark)}/{report}/{name}"
        result = build()
        append_run_results(result, path, run_id)
        n = read_run(spark, path, run_id, schema=result.schema).count()
        return (run_id, name, n, time.time() - start)

    with ThreadPoolExecutor(max_workers=CONCURRENT_SECTIONS) as pool:
        rows = list(pool.map(write, sections))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def write_stages(spark: SparkSession, report: str, stages: list[Callable[[], list[tuple[str, Callable[[], DataFrame]]]]]) -> DataFrame:
    """Stages one after another under one run id; only the sections within a stage run together."""
    run_id = new_run_id()
    return reduce(DataFrame.union, [_write_sections(spark, report, stage(), run_id) for stage in stages])


def descriptive_sections(clean: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("dataset_profile", lambda: sales.dataset_profile(clean)),
        ("numeric_summary", lambda: sales.numeric_summary(clean)),
        ("customers_by_country", lambda: sales.customers_by_country(clean)),
        ("top_countries_by_customers", lambda: sales.top_countries_by_customers(clean)),
        ("top_customers", lambda: sales.top_customers(clean)),
        ("customer_spend_summary", lambda: sales.customer_spend_summary(clean)),
        ("top_countries_by_invoices", lambda: sales.top_countries_by_invoices(clean)),
        ("top_countries_by_revenue", lambda: sales.top_countries_by_revenue(clean)),
        ("top_countries_by_avg_line", lambda: sales.top_countries_by_avg_line(clean)),
        ("avg_line_by_weekday", lambda: sales.avg_line_by_weekday(clean)),
        ("daily_invoice_summary", lambda: sales.daily_invoice_summary(clean)),
        ("avg_daily_invoices_by_weekday", lambda: sales.avg_daily_invoices_by_weekday(clean)),
        ("avg_daily_invoices_by_month", lambda: sales.avg_daily_invoices_by_month(clean)),
        ("special_date_invoices", lambda: sales.special_date_invoices(clean)),
        ("return_summary", lambda: returns.return_summary(clean)),
        ("return_ratio", lambda: returns.return_ratio(clean)),
        ("top_return_customers_by_amount", lambda: returns.top_return_customers_by_amount(clean)),
        ("top_return_customers_by_count", lambda: returns.top_return_customers_by_count(clean)),
        ("top_return_countries_by_amount", lambda: returns.top_return_countries_by_amount(clean)),
        ("top_return_countries_by_count", lambda: returns.top_return_countries_by_count(clean)),
    ]


def chart_sections(clean: DataFrame) -> list[tuple[str, Callable[[], DataFrame]]]:
    return [
        ("country_share", lambda: sales.country_share(clean)),
        ("sales_timeline", lambda: charts.sales_timeline(clean)),
        ("invoice_histogram", lambda: charts.invoice_histogram(clean)),
        ("weekday_time_crosstab", lambda: charts.weekday_time_crosstab(clean)),
        ("special_date_yearly_mean", lambda: charts.special_date_yearly_mean(clean)),
        ("daily_revenue_trend", lambda: forecast.trend_line(clean)),
    ]


def descriptive_statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, numeric summary, customers, countries, daily invoices,
    special dates and returns, written under one run id."""
    clean = persisted_clean_lines(spark, data_dir)
    return _write_sections(spark, "descriptive", descriptive_sections(clean))


def chart_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables behind the charts, written under one run id."""
    clean = persisted_clean_lines(spark, data_dir)
    return _write_sections(spark, "charts", chart_sections(clean))


def segmentation_sections(clean: DataFrame, spark: SparkSession) -> list[tuple[str, Callable[[], DataFrame]]]:
    points = write_and_reread(
        clustering.scaled_points(clustering.customer_features(clean)), new_run_folder(spark, "customer_points")
    )
    centers = once(lambda: clustering.kmeans_fit(points))

    def segments():
        return clustering.assign_nearest(points, clustering.SCALED_COLUMNS, centers())

    return [
        ("kmeans_elbow", lambda: clustering.kmeans_elbow(points)),
        ("customer_correlation", lambda: stats.correlation_matrix(clustering.customer_features(clean), clustering.FEATURE_COLUMNS)),
        ("kmeans_segments", lambda: segments().select("customer_id", "cluster")),
        ("kmeans_centroids", lambda: clustering.kmeans_centroids(points, centers())),
        ("customer_silhouette", lambda: segment_quality.silhouette(segments(), clustering.SCALED_COLUMNS)),
    ]


def kmeans_customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elbow inertias, segments, centroids with inertia, and silhouette."""
    clean = persisted_clean_lines(spark, data_dir)
    return _write_sections(spark, "segmentation", segmentation_sections(clean, spark))


def full_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, report, charts, tests, trend, classifier, segmentation,
    forecast and terms, one after another, on one input and one run id."""
    clean = persisted_clean_lines(spark, data_dir)
    predictions = once(lambda: write_and_reread(knn.knn_classify(clean), new_run_folder(spark, "knn_predictions")))

    def terms() -> DataFrame:
        descriptions = read_columns(spark, invoice_lines_path(data_dir), ["description"])
        return text.top_terms(text.term_frequencies(descriptions, "description"))

    stages = [
        lambda: [(f"report_{name}", build) for name, build in descriptive_sections(clean)],
        lambda: [(f"chart_{name}", build) for name, build in chart_sections(clean)],
        lambda: [
            ("kruskal_wallis", lambda: rank_tests.kruskal_wallis_report(clean)),
            ("line_correlation", lambda: rank_tests.line_correlation(clean)),
        ],
        lambda: [("daily_trend_fit", lambda: forecast.daily_trend_fit(clean))],
        lambda: [
            ("knn_report", lambda: knn.classification_report(predictions())),
            ("knn_confusion_matrix", lambda: knn.confusion_matrix(predictions())),
        ],
        lambda: [(f"segmentation_{name}", build) for name, build in segmentation_sections(clean, spark)],
        lambda: [
            ("trend_forecast", lambda: forecast.trend_forecast(clean)),
            ("forecast_errors", lambda: forecast.forecast_errors(clean)),
        ],
        lambda: [("description_term_cloud", terms)],
    ]
    return write_stages(spark, "full_run", stages)
