"""Results that must hold at any number of calendars, labels and steps."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from tillroll.functions.means import exact_mean
from tillroll.operators.calendar import special_dates_by_calendar


def test_every_calendar_labels_every_timestamp(spark):
    noon = dt.datetime(2011, 5, 8, 12)
    day = (dt.datetime(2011, 5, 8), dt.datetime(2011, 5, 9))
    rows = [(f"c{k}", 1, "Spring", *day) for k in range(1000)]
    rows += [("mother's", 2, "late", *day), ("mother's", 1, "first", *day), ("never", 1, "x", day[0], day[0])]
    calendar = spark.createDataFrame(rows, "calendar string, priority int, label string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    stamps = spark.createDataFrame([(noon,), (noon,), (day[1],), (None,)], "invoice_ts timestamp_ntz")
    found = {(r[0], r[1]): r[2] for r in special_dates_by_calendar(stamps, calendar).collect()}
    assert len(found) == 2 * 1002
    assert found["mother's", noon] == "first"
    assert found["c7", noon] == "Spring"
    assert found["never", noon] == found["c7", day[1]] == found["mother's", day[1]]


def test_mean_of_amounts_is_not_rounded(spark):
    amounts = spark.createDataFrame([("0.000",), ("0.000",), ("1.000",)], "v string").select(F.col("v").cast("decimal(12,3)").alias("v"))
    assert math.isclose(amounts.agg(exact_mean("v")).first()[0], 1 / 3, rel_tol=1e-12)
    assert amounts.limit(0).agg(exact_mean("v")).first()[0] is None
