"""Cleaning and enrichment of raw invoice lines.

The clean table is built in one lazy chain with a single shuffle by key (the
keep-first deduplication).  Lookup tables are inlined when small, so the
null-customer and excluded-code filters reach the Parquet scan as pushed
filters; the code filter is on a deduplication key and so commutes with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tillroll.functions import dates
from tillroll.functions.lookups import MAX_INLINE_ROWS, collect_bounded
from tillroll.operators.calendar import REFERENCE_CALENDAR, tag_special_dates
from tillroll.sources.readers import spread
from tillroll.sources.schemas import CLEAN_LINE_SCHEMA

DEDUP_KEYS = ("invoice_no", "stock_code", "quantity", "invoice_ts")
CLEAN_COLUMNS = tuple(CLEAN_LINE_SCHEMA.fieldNames())
RAW_COLUMNS = ("row_id", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country")

# Reasons a raw line leaves the clean table, in the order the rules apply.
AUDIT_REASONS = ("null_customer", "duplicate", "excluded_code", "kept")


def drop_columns(df: DataFrame, columns: Sequence[str] = ("description",)) -> DataFrame:
    return df.drop(*columns)


def _mapping_expr(col: Column, mapping: Mapping[str, str]) -> Column:
    expr = None
    for src, dst in mapping.items():
        cond = col == F.lit(src)
        expr = F.when(cond, F.lit(dst)) if expr is None else expr.when(cond, F.lit(dst))
    return col if expr is None else expr.otherwise(col)


def recode_values(
    df: DataFrame,
    col: str,
    mapping: Mapping[str, str] | DataFrame,
    from_col: str = "alias",
    to_col: str = "country",
    max_inline: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Replace whole values of ``col`` (exact, case-sensitive) by their mapped value.

    ``mapping`` is a dict or a table of (``from_col``, ``to_col``) pairs with
    unique ``from_col``.  A small table is inlined; a large one is joined.
    """
    if isinstance(mapping, DataFrame):
        rows = collect_bounded(mapping.select(from_col, to_col), max_inline)
        if rows is None:
            lookup = mapping.select(F.col(from_col).alias("_from"), F.col(to_col).alias("_to"))
            joined = df.join(lookup, df[col] == lookup["_from"], "left")
            return joined.withColumn(col, F.coalesce(F.col("_to"), F.col(col))).drop("_from", "_to").select(*df.columns)
        mapping = {r[from_col]: r[to_col] for r in rows if r[from_col] is not None}
    return df.withColumn(col, _mapping_expr(F.col(col), mapping))


def drop_missing(df: DataFrame, subset: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Drop rows with a null in any of ``subset``; written as plain
    ``IS NOT NULL`` predicates so they reach the Parquet scan."""
    cond = None
    for c in subset:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def dedup_first(df: DataFrame, keys: Sequence[str] = DEDUP_KEYS, order_by: str = "row_id") -> DataFrame:
    """Keep the row with the smallest ``order_by`` among rows equal in ``keys``.

    Exact copies collapse to one row.  Spark limits each group to one row on
    the map side before the shuffle, so a heavily repeated key costs one row.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def exclude_values(
    df: DataFrame,
    col: str,
    values: Sequence[str] | DataFrame,
    value_col: str = "stock_code",
    max_inline: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` (exact match); nulls stay."""
    if isinstance(values, DataFrame):
        rows = collect_bounded(values.select(value_col).distinct(), max_inline)
        if rows is None:
            lookup = values.select(F.col(value_col).alias("_excluded")).distinct()
            return df.join(lookup, df[col] == lookup["_excluded"], "left_anti")
        values = [r[value_col] for r in rows if r[value_col] is not None]
    values = list(values)
    if not values:
        return df
    c = F.col(col)
    return df.filter(c.isNull() | ~c.isin(values))


def sales_lines(df: DataFrame) -> DataFrame:
    """Lines with a non-negative total; a zero-price line is a sale."""
    return df.filter(F.col("total") >= 0)


def return_lines(df: DataFrame) -> DataFrame:
    """Lines with a negative total; the sign decides, not the invoice number."""
    return df.filter(F.col("total") < 0)


def line_total(df: DataFrame) -> DataFrame:
    """``total = unit_price * quantity``, exact in decimal."""
    return df.withColumn("total", (F.col("unit_price") * F.col("quantity")).cast(T.DecimalType(22, 3)))


def calendar_parts(df: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    ts = F.col(ts_col)
    return (
        df.withColumn("time_of_day", dates.time_of_day(ts))
        .withColumn("day_name", dates.day_name(ts))
        .withColumn("month_name", dates.month_name(ts))
        .withColumn("year", F.year(ts).cast(T.IntegerType()))
    )


def enrich(df: DataFrame, calendar: DataFrame, calendar_name: str = REFERENCE_CALENDAR) -> DataFrame:
    """Add total, time of day, weekday, month, year and special date."""
    df = calendar_parts(line_total(df))
    return tag_special_dates(df, calendar, calendar_name)


def clean_transactions(
    raw: DataFrame,
    excluded_codes: DataFrame | Sequence[str],
    country_aliases: DataFrame | Mapping[str, str],
    calendar: DataFrame,
    calendar_name: str = REFERENCE_CALENDAR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Raw lines to clean, enriched lines.

    In order: drop the description, recode country aliases, drop lines
    without a customer, keep the first line per (invoice, stock code,
    quantity, timestamp) by ``row_id``, drop non-product codes; then add the
    derived columns.  Dropping null customers first decides which duplicate
    survives.  ``keep`` names raw columns to carry along, such as the description.
    """
    df = drop_columns(raw, [c for c in ("description",) if c not in keep])
    df = recode_values(df, "country", country_aliases)
    df = drop_missing(df, ["customer_id"])
    # The code is a deduplication key, so whole groups go; excluding them
    # first leaves fewer lines to sort.
    df = exclude_values(df, "stock_code", excluded_codes)
    # Each task keeps one line per key before the shuffle, so a line repeated
    # on a third of the rows costs one row per task.  An input of few files is
    # spread first, for those sorts to run side by side.
    df = dedup_first(spread(df, raw))
    df = enrich(df, calendar, calendar_name)
    return df.select(*CLEAN_COLUMNS, *keep)


def cleaning_audit(
    raw: DataFrame,
    excluded_codes: DataFrame | Sequence[str],
    country_aliases: DataFrame | Mapping[str, str],
) -> DataFrame:
    """Every raw line with the first cleaning rule that removes it, or ``kept``.

    Columns: the raw columns (country recoded) plus ``reason``.
    """
    df = recode_values(raw, "country", country_aliases)
    has_customer = F.col("customer_id").isNotNull()
    # Lines without a customer are ranked apart from the rest, so they never
    # decide which line with a customer survives.
    # The first line of each key comes from an aggregate that starts in every
    # task, and the join splits a key with very many copies.  The position in
    # the scan tells exact copies apart.
    numbered = df.withColumns({"_has_customer": has_customer, "_place": F.struct("row_id", F.monotonically_increasing_id().alias("at"))})
    keys = [*DEDUP_KEYS, "_has_customer"]
    firsts = numbered.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]).agg(F.min("_place").alias("_first"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    ranked = numbered.join(firsts, same_key, "left").drop(*[f"_k{i}" for i in range(len(keys))])
    if isinstance(excluded_codes, DataFrame):
        rows = collect_bounded(excluded_codes.select("stock_code").distinct())
        if rows is None:
            codes = excluded_codes.select(F.col("stock_code").alias("_code"), F.lit(True).alias("_excluded")).distinct()
            ranked = ranked.join(codes, ranked["stock_code"] == codes["_code"], "left").drop("_code")
            is_excluded = F.coalesce(F.col("_excluded"), F.lit(False))
        else:
            ranked = ranked.withColumn("_excluded", F.lit(None).cast("boolean"))
            is_excluded = F.col("stock_code").isin([r["stock_code"] for r in rows if r["stock_code"] is not None])
    else:
        ranked = ranked.withColumn("_excluded", F.lit(None).cast("boolean"))
        is_excluded = F.col("stock_code").isin(list(excluded_codes)) if excluded_codes else F.lit(False)
    reason = (
        F.when(~has_customer, "null_customer")
        .when(F.col("_place") != F.col("_first"), "duplicate")
        .when(F.coalesce(is_excluded, F.lit(False)), "excluded_code")
        .otherwise("kept")
    )
    return ranked.withColumn("reason", reason).drop("_place", "_first", "_has_customer", "_excluded")


def audit_counts(audited: DataFrame, n_lines: int | None = None) -> DataFrame:
    """Rows per reason, all four reasons present even when zero.

    With ``n_lines``, the number of all lines, ``audited`` holds the removed
    ones alone, and the rest count as kept.
    """
    counts = {r: F.count_if(F.col("reason") == r) for r in AUDIT_REASONS}
    if n_lines is not None:
        counts["kept"] = F.lit(n_lines) - F.count(F.lit(1))
    one_row = audited.agg(*[n.cast("bigint").alias(r) for r, n in counts.items()])
    stack_args = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in AUDIT_REASONS)
    return one_row.select(F.expr(f"stack({len(AUDIT_REASONS)}, {stack_args}) AS (reason, n_rows)"))
