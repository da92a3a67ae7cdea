"""Streaming jobs over a data folder: each runs the incremental tables to
the end of the available input and returns one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.inputs import invoice_lines_path, load_inputs
from tillroll.session import new_run_folder
from tillroll.sources.schemas import RAW_LINE_SCHEMA
from tillroll.streaming.corrections import current_lines, read_changes, run_corrections
from tillroll.streaming.incremental import IncrementalRetailTables, run_stream


# Files that one micro-batch takes at most, so that a backlog comes in portions.
FILES_PER_BATCH = 1000


def build_tables(spark: SparkSession, data_dir: str, outputs=None) -> IncrementalRetailTables:
    """Run the stream over ``data_dir``'s invoice lines into a fresh folder."""
    root = new_run_folder(spark, "streaming")
    inputs = load_inputs(spark, data_dir)
    tables = (
        IncrementalRetailTables(spark, inputs, f"{root}/tables")
        if outputs is None
        else IncrementalRetailTables(spark, inputs, f"{root}/tables", outputs)
    )
    run_stream(spark, invoice_lines_path(data_dir), tables, f"{root}/checkpoint", FILES_PER_BATCH)
    return tables


def streaming_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ()).clean_table()


def streaming_corrected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines from a stream that keeps the first line of each key as state and passes on corrections."""
    root = new_run_folder(spark, "corrections")
    inputs = load_inputs(spark, data_dir)
    run_corrections(spark, invoice_lines_path(data_dir), inputs, f"{root}/changes", f"{root}/checkpoint", FILES_PER_BATCH)
    return current_lines(read_changes(spark, f"{root}/changes"), inputs, RAW_LINE_SCHEMA)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ("daily_revenue",)).daily_revenue()


def streaming_country_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ("country_sales",)).country_sales()


def streaming_return_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ("return_groups",)).return_groups()


def streaming_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ("hourly_sales",)).hourly_sales()


def streaming_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_tables(spark, data_dir, ("top_customers",)).top_customers()
