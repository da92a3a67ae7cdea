"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``invoice_lines``, ``promo_calendar``,
``excluded_codes`` and ``country_aliases`` (and ``events`` / ``documents``
for the generic jobs).  Jobs that persist tables write them under the
session's checkpoint folder (``spark.checkpoint.dir``), one fresh folder per
run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approx, baskets, charts, cleaning, clustering, customers, forecast, knn, rank_correlation, rank_tests, returns, sales, segment_quality, spellings, stats, text
from tillroll.operators.calendar import special_dates_by_calendar
from tillroll.plans.inputs import clean_lines, invoice_lines_path, load_inputs, persisted_clean_lines
from tillroll.session import new_run_folder, new_run_id, output_root
from tillroll.sources.readers import read_columns, read_table, read_transactions
from tillroll.sources.sinks import RUN_COLUMN, append_run_results, read_run, write_and_reread

# --- sources and cleaning -------------------------------------------------


def read_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines with the declared schema, every row as delivered."""
    return read_transactions(spark, invoice_lines_path(data_dir))


def clean_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines, written as a Parquet table and read back."""
    path = new_run_folder(spark, "clean_lines")
    return write_and_reread(clean_lines(spark, data_dir), path)


def cleaning_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines removed per cleaning rule; the removed lines go to a quarantine table."""
    inputs = load_inputs(spark, data_dir)
    audited = cleaning.cleaning_audit(inputs.raw, inputs.excluded_codes, inputs.country_aliases)
    removed = write_and_reread(audited.filter(F.col("reason") != "kept"), new_run_folder(spark, "quarantine"))
    return cleaning.audit_counts(removed, inputs.raw.count())


def dedup_first_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with only the first line per deduplication key kept."""
    raw = read_transactions(spark, invoice_lines_path(data_dir))
    return cleaning.dedup_first(raw)


def exclude_non_product_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines without non-product stock codes."""
    inputs = load_inputs(spark, data_dir)
    return cleaning.exclude_values(inputs.raw, "stock_code", inputs.excluded_codes)


def tag_special_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct invoice timestamp labelled under every promotion calendar."""
    inputs = load_inputs(spark, data_dir)
    return special_dates_by_calendar(inputs.raw.select("invoice_ts"), inputs.calendar)


def spelling_proposals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and product descriptions that may be misspelt, each with the commoner spelling it resembles."""
    raw = read_transactions(spark, invoice_lines_path(data_dir))
    country, description = (
        spellings.spelling_proposals(raw, c).select(F.lit(c).alias("column"), "*") for c in ("country", "description")
    )
    return country.union(description)


# --- descriptive report ---------------------------------------------------


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.dataset_profile(clean_lines(spark, data_dir))


def numeric_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.numeric_summary(clean_lines(spark, data_dir))


def customers_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customers_by_country(clean_lines(spark, data_dir))


def top_countries_by_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_customers(clean_lines(spark, data_dir))


def invoice_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.invoice_totals(clean_lines(spark, data_dir)).select(
        "invoice_no", "customer_id", "invoice_ts", "year", "month_name", "day_name", "time_of_day", "special_date", "total"
    )


def top_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_customers(clean_lines(spark, data_dir))


def customer_spend_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.customer_spend_summary(clean_lines(spark, data_dir))


def top_countries_by_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_invoices(clean_lines(spark, data_dir))


def top_countries_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_revenue(clean_lines(spark, data_dir))


def top_countries_by_avg_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_countries_by_avg_line(clean_lines(spark, data_dir))


def avg_line_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_line_by_weekday(clean_lines(spark, data_dir))


def daily_invoice_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_invoice_counts(clean_lines(spark, data_dir))


def daily_invoice_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_invoice_summary(clean_lines(spark, data_dir))


def avg_daily_invoices_by_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_daily_invoices_by_weekday(clean_lines(spark, data_dir))


def avg_daily_invoices_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.avg_daily_invoices_by_month(clean_lines(spark, data_dir))


def special_date_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.special_date_invoices(clean_lines(spark, data_dir))


def special_date_invoices_whole_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    return sales.special_date_invoices(clean_lines(spark, data_dir), calendar=inputs.calendar)


# --- returns --------------------------------------------------------------


def return_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_groups(clean_lines(spark, data_dir))


def return_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_summary(clean_lines(spark, data_dir))


def return_summary_line_grain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_summary_line_grain(clean_lines(spark, data_dir))


def return_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.return_ratio(clean_lines(spark, data_dir))


def top_return_customers_by_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_return_customers_by_amount(clean_lines(spark, data_dir))


def top_return_customers_by_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_return_customers_by_count(clean_lines(spark, data_dir))


def top_return_countries_by_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_return_countries_by_amount(clean_lines(spark, data_dir))


def top_return_countries_by_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.top_return_countries_by_count(clean_lines(spark, data_dir))


# --- chart data -----------------------------------------------------------


def country_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.country_share(clean_lines(spark, data_dir))


def sales_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.sales_timeline(clean_lines(spark, data_dir))


def invoice_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.invoice_histogram(clean_lines(spark, data_dir))


def weekday_time_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.weekday_time_crosstab(clean_lines(spark, data_dir))


def special_date_yearly_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.special_date_yearly_mean(clean_lines(spark, data_dir))


# --- tests, correlation and trend -----------------------------------------


def kruskal_wallis_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three Kruskal–Wallis tests, appended under a run id and read back."""
    report = rank_tests.kruskal_wallis_report(clean_lines(spark, data_dir))
    return _append_and_read(spark, report, "kruskal_wallis")


def kruskal_pairwise_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_tests.kruskal_pairwise_report(clean_lines(spark, data_dir))


def kruskal_events_value_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, "events", ["event_type", "value"])
    return stats.kruskal_wallis(events, "event_type", "value")


def line_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = rank_tests.line_correlation(clean_lines(spark, data_dir))
    return _append_and_read(spark, matrix, "line_correlation")


def line_rank_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kendall's rank correlation of quantity, price and total over all sales lines, which outliers don't sway."""
    return rank_correlation.rank_correlations(cleaning.sales_lines(clean_lines(spark, data_dir)), ("quantity", "unit_price", "total"))


def customer_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = clustering.customer_features(clean_lines(spark, data_dir))
    return stats.correlation_matrix(features, clustering.FEATURE_COLUMNS)


def daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_revenue(clean_lines(spark, data_dir))


def daily_trend_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = forecast.daily_trend_fit(clean_lines(spark, data_dir))
    return _append_and_read(spark, fit, "daily_trend_fit")


def trend_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.trend_line(clean_lines(spark, data_dir))


def trend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.trend_forecast(clean_lines(spark, data_dir))


def trend_forecast_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = forecast.forecast_errors(clean_lines(spark, data_dir))
    return _append_and_read(spark, errors, "trend_forecast")


# --- classifier -----------------------------------------------------------


def one_hot_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.one_hot_features(clean_lines(spark, data_dir))


def knn_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.knn_split(clean_lines(spark, data_dir))


def _knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions written once to the run folder, so the metrics reuse them."""
    folder = new_run_folder(spark, "knn_predictions")
    return write_and_reread(knn.knn_classify(persisted_clean_lines(spark, data_dir)), folder)


def knn_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _knn_predictions(spark, data_dir)


def knn_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.accuracy(_knn_predictions(spark, data_dir))


def knn_confusion_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.confusion_matrix(_knn_predictions(spark, data_dir))


def knn_time_of_day_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report; report and confusion matrix appended under one run id."""
    pred = _knn_predictions(spark, data_dir)
    run_id = new_run_id()
    folder = f"{output_root(spark)}/reports"
    append_run_results(knn.confusion_matrix(pred), f"{folder}/knn_confusion_matrix", run_id)
    append_run_results(knn.classification_report(pred), f"{folder}/knn_report", run_id)
    return read_run(spark, f"{folder}/knn_report", run_id).drop(RUN_COLUMN)


# --- segmentation ---------------------------------------------------------


def customer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.customer_features(clean_lines(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_run_folder(spark, "customer_points")
    features = clustering.customer_features(clean_lines(spark, data_dir))
    return write_and_reread(clustering.scaled_points(features), folder)


def kmeans_elbow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_elbow(_points(spark, data_dir))


def kmeans_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return clustering.kmeans_segments(points, clustering.kmeans_fit(points))


def kmeans_centroids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return clustering.kmeans_centroids(points, clustering.kmeans_fit(points))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir)
    return clustering.assign_nearest(points, clustering.SCALED_COLUMNS, clustering.kmeans_fit(points))


def customer_silhouette_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_quality.silhouette(_segments(spark, data_dir), clustering.SCALED_COLUMNS)


def customer_segment_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean silhouette of each customer segment, the latter to within 0.02."""
    scores = segment_quality.segment_quality(_segments(spark, data_dir), clustering.SCALED_COLUMNS)
    return scores.select("cluster", F.col("n_points").alias("n_customers"), "silhouette")


def _append_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    run_id = new_run_id()
    path = f"{output_root(spark)}/reports/{name}"
    append_run_results(df, path, run_id)
    return read_run(spark, path, run_id, schema=df.schema).drop(RUN_COLUMN)


# --- text -----------------------------------------------------------------


def _descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the description column of the raw lines is read."""
    return read_columns(spark, invoice_lines_path(data_dir), ["description"])


def term_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.term_frequencies(_descriptions(spark, data_dir), "description")


def description_term_cloud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.top_terms(text.term_frequencies(_descriptions(spark, data_dir), "description"))


def recorded_term_cloud_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The term cloud appended to the table of all runs, and this run's rows read back."""
    return _append_and_read(spark, description_term_cloud_job(spark, data_dir), "description_terms")


def document_term_frequencies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_table(spark, data_dir, "documents", ["text"])
    return text.term_frequencies(documents, "text")


def approx_frequent_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.frequent_terms(_descriptions(spark, data_dir), "description")


# --- approximate aggregates -----------------------------------------------


def approx_numeric_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_numeric_quantiles(clean_lines(spark, data_dir))


def approx_customer_spend_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customer_spend_quantiles(clean_lines(spark, data_dir))


def approx_customers_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_customers_by_country(clean_lines(spark, data_dir))


def approx_daily_invoice_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_invoice_counts(clean_lines(spark, data_dir))


# --- further retail views -------------------------------------------------


def monthly_sales_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.monthly_sales_by_country(clean_lines(spark, data_dir))


def return_rate_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.return_rate_by_country(clean_lines(spark, data_dir))


def sales_subtotals_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.sales_subtotals(clean_lines(spark, data_dir))


def customer_rfm_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.rfm_scores(clean_lines(spark, data_dir))


def customers_shared_between_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of each day's customers are written once; the answer comes from them alone."""
    sketches = customers.daily_customer_sketches(clean_lines(spark, data_dir))
    return customers.customers_shared_between_months(write_and_reread(sketches, new_run_folder(spark, "customer_sketches")))


def product_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.product_demand_forecast(persisted_clean_lines(spark, data_dir))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.cohort_retention(clean_lines(spark, data_dir))


def forecast_chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_chart(clean_lines(spark, data_dir))


def product_association_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(clean_lines(spark, data_dir))


def product_sales_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = load_inputs(spark, data_dir)
    lines = cleaning.clean_transactions(
        inputs.raw, inputs.excluded_codes, inputs.country_aliases, inputs.calendar, keep=["description"]
    )
    return baskets.product_sales(lines)


def returns_matched_to_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.match_returns(clean_lines(spark, data_dir))


def clean_export_job(spark: SparkSession, export_path: str, data_dir: str, **csv_options) -> DataFrame:
    """Clean lines of a raw CSV export, written as CSV and read back with their types.

    ``export_path`` is a file or a folder of files that follow one another by
    name; the lookup tables come from ``data_dir``.  ``csv_options`` are those
    of ``read_transactions_csv``.
    """
    raw = read_transactions(spark, export_path, "csv", **csv_options)
    lookups = load_inputs(spark, data_dir)
    clean = cleaning.clean_transactions(raw, lookups.excluded_codes, lookups.country_aliases, lookups.calendar)
    return write_and_reread(clean, new_run_folder(spark, "clean_export"), fmt="csv")
