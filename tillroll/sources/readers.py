"""Readers for invoice lines and the lookup tables.

Every reader declares its schema.  Parquet files must carry exactly the
declared column types; a CSV export is parsed in FAILFAST mode so that a row
that does not fit the schema stops the job instead of vanishing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.sources.schemas import RAW_LINE_SCHEMA, TABLE_SCHEMAS

# What the CSV parser puts for a field without text or quotes, to tell it from
# quoted empty text; no real text looks like this.
UNQUOTED_EMPTY = "\u0001null\u0001"

# CSV headers of the raw export and the column each one becomes.
CSV_HEADER_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_ts",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}

# Timestamp layouts of the export besides 2011-01-31 08:26 with or without seconds.
DEFAULT_TS_FORMATS = ("M/d/yyyy H:mm", "M/d/yy H:mm")


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _check_parquet_schema(spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str]) -> None:
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in schema.fields:
        if field.name not in columns:
            continue
        if field.name not in found:
            raise SchemaMismatch(f"{path}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{path}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_parquet_declared(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None, check: bool = True
) -> DataFrame:
    """Read Parquet with a declared schema, pruned to ``columns``.

    With ``check`` the footer is compared with the declaration first, so a
    renamed or retyped column fails the job rather than reading as nulls.
    """
    wanted = list(columns) if columns is not None else schema.fieldNames()
    if check:
        _check_parquet_schema(spark, path, schema, wanted)
    pruned = T.StructType([f for f in schema.fields if f.name in wanted])
    return spark.read.schema(pruned).parquet(path).select(*wanted)


def read_table(
    spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None, check: bool = True
) -> DataFrame:
    """Read one of the known tables of a data folder with its declared schema."""
    return read_parquet_declared(spark, table_path(base_dir, name), TABLE_SCHEMAS[name], columns, check)


def spread(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    cores (a single large file, say) so per-row work runs in parallel.

    Rows are hashed together with their position in the scan, so even a
    value repeated on a third of the rows is split evenly, and a retried
    task sends every row to the same place (no sort is needed, unlike a
    round-robin repartition).  Inputs that are already split are left alone;
    ``scan`` is the input to look at when ``df`` has had work done on it.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (df if scan is None else scan).rdd.getNumPartitions() < cores:
        return df.repartition(cores, F.xxhash64(*[F.col(c) for c in df.columns], F.monotonically_increasing_id()))
    return df


def parse_timestamps(col: Column, formats: Sequence[str] = DEFAULT_TS_FORMATS) -> Column:
    """Text to ``timestamp_ntz`` trying each layout in turn; text that fits
    none of them raises instead of becoming null.  The session's time zone
    plays no part: a clock time that it skips in spring stays as written."""
    iso = F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}"), col.try_cast(T.TimestampNTZType()))
    as_utc = F.coalesce(*[F.try_to_timestamp(F.concat(col, F.lit(" +00:00")), F.lit(f"{fmt} xxx")) for fmt in formats])
    seconds = F.unix_micros(as_utc).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    since_epoch = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    parsed = F.coalesce(iso, F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType()) + since_epoch)
    return F.when(col.isNull(), F.lit(None).cast(T.TimestampNTZType())).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable timestamp: "), col)).cast(T.TimestampNTZType()))
    )


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``_position``, their place in all files in the order of their names.

    The scan numbers the lines of a file without gaps; a table of one row per
    file says how many lines the files before it hold.  It is sent to every
    task: dealt by file, the lines of a file would all meet in one.
    """
    numbered = lines.select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_at"))
    files = numbered.groupBy("_file").agg(F.min("_at").alias("_head"), F.count(F.lit(1)).alias("_lines"))
    before = F.sum("_lines").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_head")).alias("_shift"))
    return numbered.join(F.broadcast(files), "_file").withColumn("_position", F.col("_at") + F.col("_shift"))


def read_transactions_csv(
    spark: SparkSession,
    path: str,
    encoding: str = "ISO-8859-1",
    ts_formats: Sequence[str] = DEFAULT_TS_FORMATS,
    null_tokens: Sequence[str] = ("",),
) -> DataFrame:
    """Read the raw CSV export (Latin-1, header row) into raw lines.

    Text columns are read as declared text and converted with explicit casts
    that raise on bad input.  ``row_id`` is taken from a leading id column when
    the export has one; else it is the line's position, from 0, in all files
    in the order of their names.  Quoted text may hold line breaks, so a file
    is read by one task; split a large export into several files.  Unquoted
    empty fields are null; ``null_tokens`` are further texts that mean null.
    """
    header = spark.read.option("header", True).option("encoding", encoding).csv(path).columns
    text_schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", UNQUOTED_EMPTY)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    id_col = next((h for h in header if h not in CSV_HEADER_NAMES), None)
    if id_col is not None:
        row_id = F.col(f"`{id_col}`").cast(T.LongType())
    else:
        raw = _numbered(raw)
        row_id = F.col("_position")

    def text(name: str) -> Column:
        c = F.col(name)
        return F.when(c.isin(*null_tokens), F.lit(None)).otherwise(c)

    def number(name: str, dtype: T.DataType) -> Column:
        # CustomerID may be written as float text such as '17850.0'.
        c = text(name)
        if isinstance(dtype, T.LongType):
            return c.cast(T.DecimalType(38, 6)).cast(dtype)
        return c.cast(dtype)

    return raw.select(
        row_id.alias("row_id"),
        text("InvoiceNo").alias("invoice_no"),
        text("StockCode").alias("stock_code"),
        text("Description").alias("description"),
        number("Quantity", T.LongType()).alias("quantity"),
        parse_timestamps(text("InvoiceDate"), ts_formats).alias("invoice_ts"),
        number("UnitPrice", T.DecimalType(12, 3)).alias("unit_price"),
        number("CustomerID", T.LongType()).alias("customer_id"),
        text("Country").alias("country"),
    )


def read_transactions(spark: SparkSession, path: str, fmt: str = "parquet", **csv_options) -> DataFrame:
    """Raw invoice lines exactly as delivered: copies, nulls, case and spacing kept."""
    if fmt == "parquet":
        return read_parquet_declared(spark, path, RAW_LINE_SCHEMA)
    if fmt == "csv":
        return read_transactions_csv(spark, path, **csv_options)
    raise ValueError(f"unsupported format {fmt!r}")


def read_columns(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Raw invoice lines pruned to ``columns`` at the scan."""
    if fmt == "parquet":
        return read_parquet_declared(spark, path, RAW_LINE_SCHEMA, columns)
    return read_transactions(spark, path, fmt).select(*columns)
