"""Loading the retail tables of a data folder and building clean lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions
from tillroll.session import new_run_folder
from tillroll.sources.readers import read_table, table_path
from tillroll.sources.sinks import write_and_reread


@dataclass
class RetailInputs:
    raw: DataFrame
    excluded_codes: DataFrame
    country_aliases: DataFrame
    calendar: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> RetailInputs:
    """Raw invoice lines and the three lookup tables of ``data_dir``."""
    return RetailInputs(
        raw=read_table(spark, data_dir, "invoice_lines"),
        excluded_codes=read_table(spark, data_dir, "excluded_codes", check=False),
        country_aliases=read_table(spark, data_dir, "country_aliases", check=False),
        calendar=read_table(spark, data_dir, "promo_calendar", check=False),
    )


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines of ``data_dir`` as a lazy plan (nothing is written)."""
    inputs = load_inputs(spark, data_dir)
    return clean_transactions(inputs.raw, inputs.excluded_codes, inputs.country_aliases, inputs.calendar)


def persisted_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines written once to a fresh folder of the shared checkpoint
    location and read back, for jobs that scan them several times."""
    return write_and_reread(clean_lines(spark, data_dir), new_run_folder(spark, "clean_lines"))


def invoice_lines_path(data_dir: str) -> str:
    return table_path(data_dir, "invoice_lines")
