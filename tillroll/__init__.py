"""Retail invoice-line analytics on Spark.

The package cleans and enriches raw invoice lines, reports on customers,
countries, trading days and returns, produces chart-ready tables, runs rank
tests, correlation and trend forecasts, classifies the time of day of a sale
with exact nearest neighbours, segments customers with k-means and counts
product-description terms.  Every operator is a ``DataFrame -> DataFrame``
function; the jobs in :mod:`tillroll.plans` compose them over a folder of
Parquet tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
