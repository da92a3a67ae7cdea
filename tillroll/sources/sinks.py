"""Writers: persisted tables and run-tagged result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.sources.readers import UNQUOTED_EMPTY

RUN_COLUMN = "run_id"

# Quoted text may hold line breaks, so a CSV file is read by one task.  A task
# that writes more rows than this goes on in another file.
CSV_ROWS_PER_FILE = 1 << 19

# CSV that keeps white space, quotes, line breaks, and empty text apart from null.
CSV_TEXT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, replacing what is there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_TEXT, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS", maxRecordsPerFile=CSV_ROWS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_reread(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
    """Persist ``df`` as Parquet or CSV and read it back with the same columns and types."""
    write_table(df, path, fmt, partition_by)
    schema = df.schema
    if fmt == "csv":
        options = CSV_TEXT | {"emptyValue": "", "nullValue": UNQUOTED_EMPTY, "multiLine": True, "mode": "FAILFAST"}
        return df.sparkSession.read.schema(schema).options(**options).csv(path)
    back = df.sparkSession.read.schema(schema).parquet(path) if not partition_by else df.sparkSession.read.parquet(path)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def append_run_results(df: DataFrame, path: str, run_id: str, fmt: str = "parquet") -> None:
    """Add ``df`` to the table at ``path`` under ``run_id``.

    Results are partitioned by run; writing the same run again replaces that
    run's partition only (dynamic partition overwrite), so a rerun after a
    stop leaves no partial copy behind and other runs stay untouched.
    """
    tagged = df.withColumn(RUN_COLUMN, F.lit(run_id).cast(T.StringType()))
    # A per-write option, not the session setting, so writers running at the
    # same time cannot change each other's mode.
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .format(fmt)
        .partitionBy(RUN_COLUMN)
        .save(path)
    )


def read_run(spark: SparkSession, path: str, run_id: str, fmt: str = "parquet", schema: T.StructType | None = None) -> DataFrame:
    """The rows written under ``run_id`` (the run folder is pruned at the scan).

    ``schema`` is that of the written result; without it, a table whose runs
    are all empty cannot be read.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(T.StructType([*schema.fields, T.StructField(RUN_COLUMN, T.StringType())]))
    return reader.load(path).filter(F.col(RUN_COLUMN) == run_id)
