"""Promotion-calendar lookup: label each timestamp with its period.

A calendar is a table ``(calendar, priority, label, start_ts, end_ts)`` with
half-open periods ``[start_ts, end_ts)``; where periods overlap the smallest
priority wins.  Small calendars (the usual case: a handful of periods) become
one ``CASE WHEN`` expression evaluated inside the scan stage.  A calendar too
large to inline is range-joined instead: periods are cut into the days they
cover, joined on the day of the timestamp and filtered on the exact bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import NO_SPECIAL, special_date
from tillroll.functions.lookups import MAX_INLINE_ROWS, collect_bounded

REFERENCE_CALENDAR = "reference"
WHOLE_DAY_CALENDAR = "whole_day"


def calendar_periods(calendar: DataFrame, name: str, limit: int = MAX_INLINE_ROWS):
    """The periods of calendar ``name`` in priority order, or None if there
    are more than ``limit`` of them."""
    rows = collect_bounded(
        calendar.filter(F.col("calendar") == name).select("priority", "label", "start_ts", "end_ts").distinct(),
        limit,
    )
    if rows is None:
        return None
    rows = sorted(rows, key=lambda r: (r["priority"], r["label"]))
    return [(r["label"], r["start_ts"], r["end_ts"]) for r in rows]


def _tag_by_range_join(df: DataFrame, calendar: DataFrame, name: str, ts_col: str, out_col: str, default: str) -> DataFrame:
    periods = (
        calendar.filter((F.col("calendar") == name) & (F.col("start_ts") < F.col("end_ts")))
        .select("priority", "label", "start_ts", "end_ts")
        .withColumn(
            "_day",
            F.explode(
                F.sequence(
                    F.to_date("start_ts"),
                    F.to_date(F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")),
                )
            ),
        )
    )
    stamps = df.select(F.col(ts_col).alias("_ts")).filter(F.col("_ts").isNotNull()).distinct()
    matches = stamps.join(
        periods,
        (F.to_date(stamps["_ts"]) == periods["_day"])
        & (stamps["_ts"] >= periods["start_ts"])
        & (stamps["_ts"] < periods["end_ts"]),
    )
    best = (
        matches.withColumn(
            "_rn", F.row_number().over(Window.partitionBy("_ts").orderBy(F.col("priority"), F.col("label")))
        )
        .filter(F.col("_rn") == 1)
        .select("_ts", F.col("label").alias("_label"))
    )
    joined = df.join(best, df[ts_col].eqNullSafe(best["_ts"]), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_label"), F.lit(default))).drop("_ts", "_label")


def tag_special_dates(
    df: DataFrame,
    calendar: DataFrame,
    calendar_name: str = REFERENCE_CALENDAR,
    ts_col: str = "invoice_ts",
    out_col: str = "special_date",
    default: str = NO_SPECIAL,
    max_inline: int = MAX_INLINE_ROWS,
) -> DataFrame:
    """Add (or replace) ``out_col`` with the label of the winning period."""
    periods = calendar_periods(calendar, calendar_name, max_inline)
    if periods is not None:
        return df.withColumn(out_col, special_date(F.col(ts_col), periods, default))
    return _tag_by_range_join(df.drop(out_col) if out_col in df.columns else df, calendar, calendar_name, ts_col, out_col, default)


def special_dates_by_calendar(stamps: DataFrame, calendar: DataFrame, ts_col: str = "invoice_ts") -> DataFrame:
    """One row per (calendar, distinct timestamp) with its label.

    All calendars are looked up in one join, on calendar and day; the exact
    bounds and the priorities decide afterwards.
    """
    distinct_ts = stamps.select(ts_col).filter(F.col(ts_col).isNotNull()).distinct()
    names = calendar.filter("calendar is not null").agg(F.collect_set("calendar").alias("names"))
    # One row meets the timestamps: every calendar has a row for each of them.
    grid = distinct_ts.crossJoin(F.broadcast(names)).select(F.explode("names").alias("calendar"), ts_col)
    last_instant = F.col("end_ts") - F.expr("INTERVAL 1 MICROSECOND")
    periods = calendar.filter(F.col("start_ts") < F.col("end_ts")).select(
        F.col("calendar").alias("_calendar"), "priority", "label", "start_ts", "end_ts",
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date(last_instant))).alias("_day"),
    )
    inside = (F.to_date(ts_col) == F.col("_day")) & (F.col(ts_col) >= F.col("start_ts")) & (F.col(ts_col) < F.col("end_ts"))
    best = (
        distinct_ts.join(periods, inside)
        .groupBy(F.col("_calendar").alias("calendar"), ts_col)
        .agg(F.min(F.struct("priority", "label")).alias("_best"))
    )
    return grid.join(best, ["calendar", ts_col], "left").select(
        "calendar", ts_col, F.coalesce("_best.label", F.lit(NO_SPECIAL)).alias("special_date")
    )
