"""Incremental cleaning and running aggregates over a stream of invoice lines.

Lines arrive in any order and any batches.  Cleaning keeps the smallest
``row_id`` per (invoice, stock code, quantity, timestamp), so a late line can
replace a line kept earlier, with a different price or country.  Spark's
streaming aggregates cannot retract such a line, so each micro-batch is
handled by a ``foreachBatch`` sink:

1. The row-local rules (alias recoding, null customers, excluded codes,
   derived columns) run on the batch, and the batch is deduplicated.
2. Every deduplication key contains the timestamp, so a key never leaves its
   date: the batch's dates are read back and merged with the batch (smallest
   ``row_id`` wins).
3. The running outputs are computed anew for those dates; the country, return
   and customer outputs are summed from their figures per date.

Nothing is written over.  A batch writes its dates to folders of a new version
and then publishes, in one rename, the list of which version holds each date
of each table.  Readers see the state before or after a batch, never between;
a date that lost its last row drops out of the list.  After a stop the batch
runs again from the published state, so nothing is lost or counted twice.
Replaced versions stay on disk until the folder's owner removes them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import (
    CLEAN_COLUMNS,
    dedup_first,
    drop_missing,
    enrich,
    exclude_values,
    recode_values,
    return_lines,
    sales_lines,
)
from tillroll.operators.ranking import top_n
from tillroll.plans.inputs import RetailInputs
from tillroll.session import checkpointed
from tillroll.sources.schemas import RAW_LINE_SCHEMA

DATE_COLUMN = "invoice_date"
OUTPUTS = ("daily_revenue", "hourly_sales", "country_sales", "return_groups", "top_customers")


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path``, and the path as it takes it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def clean_batch(batch: DataFrame, inputs: RetailInputs) -> DataFrame:
    """The row-local cleaning rules and the within-batch deduplication."""
    df = batch.drop("description")
    df = recode_values(df, "country", inputs.country_aliases)
    df = drop_missing(df, ["customer_id"])
    df = dedup_first(df)
    df = exclude_values(df, "stock_code", inputs.excluded_codes)
    df = enrich(df, inputs.calendar)
    return df.select(*CLEAN_COLUMNS).withColumn(DATE_COLUMN, F.to_date("invoice_ts"))


class IncrementalRetailTables:
    """The clean table and the running outputs under ``root``."""

    def __init__(self, spark: SparkSession, inputs: RetailInputs, root: str, outputs: Sequence[str] = OUTPUTS):
        self.spark = spark
        self.inputs = inputs
        self.root = root.rstrip("/")
        self.outputs = tuple(outputs)

    def clean_table(self) -> DataFrame:
        return self._latest("clean_lines").select(*CLEAN_COLUMNS)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        incoming = checkpointed(clean_batch(batch, self.inputs))
        dates = {r[0].isoformat() for r in incoming.select(DATE_COLUMN).distinct().collect()}
        tables = self._published()
        if not dates and tables:
            return
        version = f"v{uuid.uuid4().hex}"
        merged = incoming
        if "clean_lines" in tables:
            merged = self._read(tables, "clean_lines", dates).select(*incoming.columns).unionByName(incoming)
        self._write_dates(tables, "clean_lines", dedup_first(merged), dates, version)
        self._refresh(tables, dates, version)
        self._publish(tables)

    def _refresh(self, tables: dict, dates: set[str], version: str) -> None:
        touched = self._read(tables, "clean_lines", dates)
        sales = sales_lines(touched)
        revenue = F.sum("total").cast(T.DecimalType(32, 3)).alias("revenue")
        n_invoices = F.countDistinct("invoice_no").alias("n_invoices")
        if "daily_revenue" in self.outputs:
            daily = sales.groupBy(DATE_COLUMN).agg(revenue, n_invoices)
            self._write_dates(tables, "daily_revenue", daily, dates, version)
        if "hourly_sales" in self.outputs:
            hour = F.window("invoice_ts", "1 hour")
            hourly = sales.groupBy(DATE_COLUMN, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_lines"), n_invoices, revenue)
            hourly = hourly.select(DATE_COLUMN, F.col("hour.start").alias("window_start"), "n_lines", "n_invoices", "revenue")
            self._write_dates(tables, "hourly_sales", hourly, dates, version)
        if "country_sales" in self.outputs:
            per_invoice = sales.groupBy(DATE_COLUMN, "country", "invoice_no").agg(revenue)
            self._write_dates(tables, "country_invoices", per_invoice, dates, version)
            per_country = self._read(tables, "country_invoices").groupBy("country").agg(
                n_invoices, F.sum("revenue").cast(T.DecimalType(32, 3)).alias("revenue")
            )
            self._write_whole(tables, "country_sales", per_country, version)
        if "return_groups" in self.outputs:
            per_return = return_lines(touched).select(DATE_COLUMN, "customer_id", "country", "total", "invoice_no").distinct()
            self._write_dates(tables, "return_invoices", per_return, dates, version)
            groups = self._read(tables, "return_invoices").groupBy("customer_id", "country", "total").agg(n_invoices)
            self._write_whole(tables, "return_groups", groups, version)
        if "top_customers" in self.outputs:
            per_day = sales.groupBy(DATE_COLUMN, "customer_id").agg(revenue)
            self._write_dates(tables, "customer_days", per_day, dates, version)
            per_customer = self._read(tables, "customer_days").groupBy("customer_id").agg(
                F.sum("revenue").cast(T.DecimalType(32, 3)).alias("total_sales")
            )
            top = top_n(per_customer, [F.col("total_sales").desc(), F.col("customer_id").asc()], 10)
            self._write_whole(tables, "top_customers", top.select("rank", "customer_id", "total_sales"), version)

    # Versions.  ``tables`` maps each table to its schema and either the version
    # of every date or, for tables without dates, its one version.

    def _folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/version={version}"

    def _write_dates(self, tables: dict, name: str, df: DataFrame, dates: set[str], version: str) -> None:
        """Write ``df``, which holds all rows of ``dates``, as their new version."""
        folder = self._folder(name, version)
        # One file per date unless a date is large, in which case adaptive execution splits it.
        df.hint("rebalance", DATE_COLUMN).write.partitionBy(DATE_COLUMN).parquet(folder)
        written = [n.split("=", 1)[1] for n in self._names(folder) if n.startswith(f"{DATE_COLUMN}=")]
        before = tables[name]["dates"] if name in tables else {}
        others = {d: v for d, v in before.items() if d not in dates}
        tables[name] = {"schema": df.schema.jsonValue(), "dates": others | dict.fromkeys(written, version)}

    def _write_whole(self, tables: dict, name: str, df: DataFrame, version: str) -> None:
        df.write.parquet(self._folder(name, version))
        tables[name] = {"schema": df.schema.jsonValue(), "version": version}

    def _read(self, tables: dict, name: str, dates: set[str] | None = None) -> DataFrame:
        table = tables[name]
        schema = T.StructType.fromJson(table["schema"])
        if "version" in table:
            return self.spark.read.schema(schema).parquet(self._folder(name, table["version"]))
        folders = [
            f"{self._folder(name, version)}/{DATE_COLUMN}={date}"
            for date, version in table["dates"].items()
            if dates is None or date in dates
        ]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}")
        return reader.parquet(*folders).select(*schema.names)

    def _latest(self, name: str) -> DataFrame:
        return self._read(self._published(), name)

    def _names(self, folder: str) -> list[str]:
        fs, path = file_system(self.spark, folder)
        return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []

    def _published(self) -> dict:
        """What the newest list in the ``published`` folder says."""
        lists = [n for n in self._names(f"{self.root}/published") if n.endswith(".json")]
        if not lists:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/published/{lists[-1]}", wholetext=True).first()[0])

    def _publish(self, tables: dict) -> None:
        folder = f"{self.root}/published"
        number = sum(n.endswith(".json") for n in self._names(folder))
        fs, draft = file_system(self.spark, f"{folder}/draft-{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(tables).encode()))
        out.close()
        if not fs.rename(draft, file_system(self.spark, f"{folder}/{number:012d}.json")[1]):
            raise OSError(f"could not publish list {number} in {folder}")

    # Result tables, in the column layout of their batch counterparts.

    def daily_revenue(self) -> DataFrame:
        return self._latest("daily_revenue").select(DATE_COLUMN, "revenue", "n_invoices")

    def hourly_sales(self) -> DataFrame:
        return self._latest("hourly_sales").select("window_start", "n_lines", "n_invoices", "revenue")

    def country_sales(self) -> DataFrame:
        return self._latest("country_sales")

    def return_groups(self) -> DataFrame:
        return self._latest("return_groups")

    def top_customers(self) -> DataFrame:
        return self._latest("top_customers")


def line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw lines as they arrive under ``source``, a folder or one Parquet file."""
    reader = spark.readStream.schema(RAW_LINE_SCHEMA)
    if source.rstrip("/").endswith(".parquet") and not _is_dir(spark, source):
        # A single file: watch its folder, restricted to that file's name.
        source, name = source.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_stream(
    spark: SparkSession,
    source: str,
    tables: IncrementalRetailTables,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every line available under ``source`` and stop.

    Progress is kept in ``checkpoint``: running again with the same folder
    picks up only files not yet processed.
    """
    query = (
        line_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(tables.process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
