"""Small hand-built inputs used across the tests.

All rows are made up for the tests: a few invoices covering duplicates at a
different price, an excluded code, a line without a customer, the country
alias, returns, zero prices and the promotion-period boundaries.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillroll.sources.schemas import CALENDAR_SCHEMA, COUNTRY_ALIASES_SCHEMA, EXCLUDED_CODES_SCHEMA, RAW_LINE_SCHEMA

# (row_id, invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country)
HAND_LINES = [
    (0, "100", "A1", "RED MUG", 2, "2010-12-26 10:00", "2.50", 1, "United Kingdom"),
    (1, "101", "A1", "RED MUGS", 4, "2011-01-12 00:00", "2.50", 1, "United Kingdom"),
    (2, "101", "A1", "RED MUGS", 4, "2011-01-12 00:00", "9.99", 1, "United Kingdom"),
    (3, "101", "POST", "POSTAGE", 1, "2011-01-12 00:00", "18.00", 1, "United Kingdom"),
    (4, "102", "B2", "SET OF 3 CAFÉ JARS", 10, "2011-02-07 23:59", "1.25", 2, "EIRE"),
    (5, "103", "B2", None, 1, "2011-02-08 06:00", "1.25", None, "France"),
    (6, "103", "B2", "CHILD'S GLASS", 1, "2011-02-08 06:00", "1.25", 3, "France"),
    (7, "104", "C3", "LARGE T-LIGHT BOX", 6, "2011-06-30 12:00", "0.00", 3, "France"),
    (8, "105", "C3", "GLASS", 3, "2011-11-26 17:59", "4.00", 4, "Germany"),
    (9, "106", "C3", "GLASS", 5, "2011-11-27 11:59", "4.00", 4, "Germany"),
    (10, "107", "A1", "RED MUG", 8, "2011-11-28 18:00", "2.50", 2, "EIRE"),
    (11, "C108", "A1", "RED MUG", -2, "2011-11-29 09:00", "2.50", 2, "EIRE"),
    (12, "C109", "A1", "RED MUG", -2, "2011-11-30 09:00", "2.50", 2, "EIRE"),
    (13, "C110", "C3", "GLASS", -3, "2011-11-30 15:00", "4.00", 4, "Germany"),
]

# The promotion calendar as the original analysis matches it, and by whole days.
REFERENCE_PERIODS = [
    ("Invierno", "2011-01-12 00:00:00", "2011-02-08 00:00:00"),
    ("Verano", "2011-06-30 00:00:00", "2011-08-08 00:00:00"),
    ("CyberMonday", "2011-11-28 00:00:00", "2011-11-28 00:00:00.000001"),
    ("CyberWeekend", "2011-11-23 00:00:00", "2011-11-27 00:00:00"),
    ("BoxingDay", "2010-12-26 00:00:00", "2010-12-26 00:00:00"),
]
WHOLE_DAY_PERIODS = [
    ("Invierno", "2011-01-12 00:00:00", "2011-02-09 00:00:00"),
    ("Verano", "2011-06-30 00:00:00", "2011-08-09 00:00:00"),
    ("CyberMonday", "2011-11-28 00:00:00", "2011-11-29 00:00:00"),
    ("CyberWeekend", "2011-11-23 00:00:00", "2011-11-28 00:00:00"),
    ("BoxingDay", "2010-12-26 00:00:00", "2010-12-27 00:00:00"),
]
EXCLUDED = ["POST", "DOT", "M", "D", "C2", "BANK CHARGES", "CRUK", "PADS", "ADJUST", "TEST"]


def ts(text: str) -> dt.datetime:
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    raise ValueError(text)


def raw_lines(spark, rows=HAND_LINES):
    data = [(r[0], r[1], r[2], r[3], r[4], ts(r[5]), Decimal(r[6]), r[7], r[8]) for r in rows]
    return spark.createDataFrame(data, RAW_LINE_SCHEMA)


def calendar(spark):
    rows = [("reference", i + 1, label, ts(a), ts(b)) for i, (label, a, b) in enumerate(REFERENCE_PERIODS)]
    rows += [("whole_day", i + 1, label, ts(a), ts(b)) for i, (label, a, b) in enumerate(WHOLE_DAY_PERIODS)]
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def excluded_codes(spark):
    return spark.createDataFrame([(c, "service") for c in EXCLUDED], EXCLUDED_CODES_SCHEMA)


def country_aliases(spark):
    return spark.createDataFrame([("EIRE", "Ireland")], COUNTRY_ALIASES_SCHEMA)


def clean_hand_lines(spark):
    from tillroll.operators.cleaning import clean_transactions

    return clean_transactions(raw_lines(spark), excluded_codes(spark), country_aliases(spark), calendar(spark))
