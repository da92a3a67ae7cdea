"""Jobs against their reference SQL, run in DuckDB over the same tables."""

import pytest

from tests.frames import assert_same_rows, duckdb_result
from tillroll.operators import (
    baskets_sql,
    charts_sql,
    cleaning_sql,
    customers_sql,
    forecast_sql,
    knn_sql,
    returns_sql,
    sales_sql,
    stats_sql,
    text_sql,
)
from tillroll.plans import jobs

CASES = {
    "read_transactions": (jobs.read_transactions_job, cleaning_sql.READ_TRANSACTIONS_SQL),
    "clean_transactions": (jobs.clean_transactions_job, cleaning_sql.CLEAN_LINES_SQL),
    "cleaning_audit": (jobs.cleaning_audit_job, cleaning_sql.CLEANING_AUDIT_COUNTS_SQL),
    "dedup_first_lines": (jobs.dedup_first_lines_job, cleaning_sql.DEDUP_FIRST_LINES_SQL),
    "exclude_non_product_codes": (jobs.exclude_non_product_codes_job, cleaning_sql.EXCLUDE_NON_PRODUCT_CODES_SQL),
    "tag_special_dates": (jobs.tag_special_dates_job, cleaning_sql.TAG_SPECIAL_DATES_SQL),
    "dataset_profile": (jobs.dataset_profile_job, sales_sql.DATASET_PROFILE_SQL),
    "numeric_summary": (jobs.numeric_summary_job, sales_sql.NUMERIC_SUMMARY_SQL),
    "customers_by_country": (jobs.customers_by_country_job, sales_sql.CUSTOMERS_BY_COUNTRY_SQL),
    "top_countries_by_customers": (jobs.top_countries_by_customers_job, sales_sql.TOP_COUNTRIES_BY_CUSTOMERS_SQL),
    "country_share": (jobs.country_share_job, sales_sql.COUNTRY_SHARE_SQL),
    "invoice_totals": (jobs.invoice_totals_job, sales_sql.INVOICE_TOTALS_SQL),
    "top_customers": (jobs.top_customers_job, sales_sql.TOP_CUSTOMERS_SQL),
    "customer_spend_summary": (jobs.customer_spend_summary_job, sales_sql.CUSTOMER_SPEND_SUMMARY_SQL),
    "top_countries_by_invoices": (jobs.top_countries_by_invoices_job, sales_sql.TOP_COUNTRIES_BY_INVOICES_SQL),
    "top_countries_by_revenue": (jobs.top_countries_by_revenue_job, sales_sql.TOP_COUNTRIES_BY_REVENUE_SQL),
    "top_countries_by_avg_line": (jobs.top_countries_by_avg_line_job, sales_sql.TOP_COUNTRIES_BY_AVG_LINE_SQL),
    "avg_line_by_weekday": (jobs.avg_line_by_weekday_job, sales_sql.AVG_LINE_BY_WEEKDAY_SQL),
    "daily_invoice_counts": (jobs.daily_invoice_counts_job, sales_sql.DAILY_INVOICE_COUNTS_SQL),
    "daily_invoice_summary": (jobs.daily_invoice_summary_job, sales_sql.DAILY_INVOICE_SUMMARY_SQL),
    "avg_daily_invoices_by_weekday": (jobs.avg_daily_invoices_by_weekday_job, sales_sql.AVG_DAILY_INVOICES_BY_WEEKDAY_SQL),
    "avg_daily_invoices_by_month": (jobs.avg_daily_invoices_by_month_job, sales_sql.AVG_DAILY_INVOICES_BY_MONTH_SQL),
    "special_date_invoices": (jobs.special_date_invoices_job, sales_sql.SPECIAL_DATE_INVOICES_SQL),
    "special_date_invoices_whole_day": (
        jobs.special_date_invoices_whole_day_job,
        sales_sql.SPECIAL_DATE_INVOICES_WHOLE_DAY_SQL,
    ),
    "return_groups": (jobs.return_groups_job, returns_sql.RETURN_GROUPS_SQL),
    "return_summary": (jobs.return_summary_job, returns_sql.RETURN_SUMMARY_SQL),
    "return_summary_line_grain": (jobs.return_summary_line_grain_job, returns_sql.RETURN_SUMMARY_LINE_GRAIN_SQL),
    "return_ratio": (jobs.return_ratio_job, returns_sql.RETURN_RATIO_SQL),
    "top_return_customers_by_amount": (
        jobs.top_return_customers_by_amount_job,
        returns_sql.TOP_RETURN_CUSTOMERS_BY_AMOUNT_SQL,
    ),
    "top_return_customers_by_count": (
        jobs.top_return_customers_by_count_job,
        returns_sql.TOP_RETURN_CUSTOMERS_BY_COUNT_SQL,
    ),
    "top_return_countries_by_amount": (
        jobs.top_return_countries_by_amount_job,
        returns_sql.TOP_RETURN_COUNTRIES_BY_AMOUNT_SQL,
    ),
    "top_return_countries_by_count": (
        jobs.top_return_countries_by_count_job,
        returns_sql.TOP_RETURN_COUNTRIES_BY_COUNT_SQL,
    ),
    "sales_timeline": (jobs.sales_timeline_job, charts_sql.SALES_TIMELINE_SQL),
    "invoice_histogram": (jobs.invoice_histogram_job, charts_sql.INVOICE_HISTOGRAM_SQL),
    "weekday_time_crosstab": (jobs.weekday_time_crosstab_job, charts_sql.WEEKDAY_TIME_CROSSTAB_SQL),
    "special_date_yearly_mean": (jobs.special_date_yearly_mean_job, charts_sql.SPECIAL_DATE_YEARLY_MEAN_SQL),
    "line_correlation": (jobs.line_correlation_job, stats_sql.LINE_CORRELATION_SQL),
    "customer_features": (jobs.customer_features_job, stats_sql.CUSTOMER_FEATURES_SQL),
    "customer_correlation": (jobs.customer_correlation_job, stats_sql.CUSTOMER_CORRELATION_SQL),
    "daily_revenue": (jobs.daily_revenue_job, forecast_sql.DAILY_REVENUE_SQL),
    "trend_line": (jobs.trend_line_job, forecast_sql.TREND_LINE_SQL),
    "trend_forecast": (jobs.trend_forecast_job, forecast_sql.TREND_FORECAST_SQL),
    "trend_forecast_report": (jobs.trend_forecast_report_job, forecast_sql.TREND_FORECAST_REPORT_SQL),
    "knn_split": (jobs.knn_split_job, knn_sql.KNN_SPLIT_SQL),
    "term_frequencies": (jobs.term_frequencies_job, text_sql.TERM_FREQUENCIES_SQL),
    "description_term_cloud": (jobs.description_term_cloud_job, text_sql.DESCRIPTION_TERM_CLOUD_SQL),
    "document_term_frequencies": (jobs.document_term_frequencies_job, text_sql.DOCUMENT_TERM_FREQUENCIES_SQL),
    "monthly_sales_by_country": (jobs.monthly_sales_by_country_job, sales_sql.MONTHLY_SALES_BY_COUNTRY_SQL),
    "customer_cohort_retention": (jobs.customer_cohort_retention_job, baskets_sql.COHORT_RETENTION_SQL),
    "forecast_chart_data": (jobs.forecast_chart_data_job, forecast_sql.FORECAST_CHART_SQL),
    "product_association_rules": (jobs.product_association_rules_job, baskets_sql.ASSOCIATION_RULES_SQL),
    "product_sales_summary": (jobs.product_sales_summary_job, baskets_sql.PRODUCT_SALES_SQL),
    "returns_matched_to_sales": (jobs.returns_matched_to_sales_job, baskets_sql.MATCHED_RETURNS_SQL),
    "sales_subtotals_report": (jobs.sales_subtotals_report_job, sales_sql.SALES_SUBTOTALS_SQL),
    "customer_rfm_scores": (jobs.customer_rfm_scores_job, customers_sql.RFM_SCORES_SQL),
    "return_rate_by_country": (jobs.return_rate_by_country_job, sales_sql.RETURN_RATE_BY_COUNTRY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf0001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf0001).toPandas(), duckdb_result(sql, sf0001))


@pytest.mark.parametrize("name", ["clean_transactions", "top_customers", "return_summary", "numeric_summary", "cleaning_audit", "product_sales_summary", "returns_matched_to_sales", "customer_cohort_retention", "sales_subtotals_report", "customer_rfm_scores"])
def test_odd_tables(spark, data_root, name):
    """The copy with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    odd = f"{data_root}/odd"
    assert_same_rows(job(spark, odd).toPandas(), duckdb_result(sql, odd))
