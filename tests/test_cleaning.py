from decimal import Decimal

from pyspark.sql import functions as F

from tests import fixtures
from tillroll.operators import cleaning
from tillroll.operators.calendar import special_dates_by_calendar


def test_clean_hand_lines(spark):
    rows = {r["row_id"]: r for r in fixtures.clean_hand_lines(spark).collect()}
    # Row 2 is a duplicate despite its price, row 3 an excluded code, row 5 has no customer.
    assert sorted(rows) == [0, 1, 4, 6, 7, 8, 9, 10, 11, 12, 13]
    expected = {
        0: (Decimal("5.000"), "Morning", "Sunday", "NoSpecial"),
        1: (Decimal("10.000"), "EarlyMorn", "Wednesday", "Invierno"),
        4: (Decimal("12.500"), "Evening", "Monday", "Invierno"),
        6: (Decimal("1.250"), "Morning", "Tuesday", "NoSpecial"),
        7: (Decimal("0.000"), "Afternoon", "Thursday", "Verano"),
        8: (Decimal("12.000"), "Afternoon", "Saturday", "CyberWeekend"),
        9: (Decimal("20.000"), "Morning", "Sunday", "NoSpecial"),
        10: (Decimal("20.000"), "Evening", "Monday", "NoSpecial"),
        11: (Decimal("-5.000"), "Morning", "Tuesday", "NoSpecial"),
        12: (Decimal("-5.000"), "Morning", "Wednesday", "NoSpecial"),
        13: (Decimal("-12.000"), "Afternoon", "Wednesday", "NoSpecial"),
    }
    for rid, (total, tod, day, special) in expected.items():
        r = rows[rid]
        assert (r["total"], r["time_of_day"], r["day_name"], r["special_date"]) == (total, tod, day, special)
    assert rows[4]["country"] == "Ireland"
    assert rows[1]["unit_price"] == Decimal("2.500")


def test_clean_schema(spark):
    clean = fixtures.clean_hand_lines(spark)
    assert [f.dataType.simpleString() for f in clean.schema.fields] == [
        "bigint", "string", "string", "bigint", "timestamp_ntz", "decimal(12,3)", "bigint", "string",
        "decimal(22,3)", "string", "string", "string", "int", "string",
    ]


def test_dedup_is_idempotent_and_keeps_first(spark):
    raw = fixtures.raw_lines(spark)
    once = cleaning.dedup_first(raw)
    twice = cleaning.dedup_first(once)
    assert sorted(r["row_id"] for r in once.collect()) == sorted(r["row_id"] for r in twice.collect())
    assert 2 not in {r["row_id"] for r in once.collect()}


def test_exact_copies_count_once(spark):
    rows = fixtures.HAND_LINES + [fixtures.HAND_LINES[0], fixtures.HAND_LINES[0]]
    out = cleaning.dedup_first(fixtures.raw_lines(spark, rows))
    assert out.filter(F.col("row_id") == 0).count() == 1


def test_exclusion_is_case_sensitive_and_keeps_nulls(spark):
    rows = [
        (0, "1", "M", "x", 1, "2011-03-01 10:00", "1.00", 1, "France"),
        (1, "1", "m", "x", 1, "2011-03-01 10:00", "1.00", 1, "France"),
        (2, "1", "MARKETFEE", "x", 1, "2011-03-01 10:00", "1.00", 1, "France"),
        (3, "1", None, "x", 1, "2011-03-01 10:00", "1.00", 1, "France"),
    ]
    out = cleaning.exclude_values(fixtures.raw_lines(spark, rows), "stock_code", fixtures.excluded_codes(spark))
    assert sorted(r["row_id"] for r in out.collect()) == [1, 2, 3]


def test_audit_counts_sum_to_raw(spark):
    audited = cleaning.cleaning_audit(
        fixtures.raw_lines(spark), fixtures.excluded_codes(spark), fixtures.country_aliases(spark)
    )
    counts = {r["reason"]: r["n_rows"] for r in cleaning.audit_counts(audited).collect()}
    assert counts == {"null_customer": 1, "duplicate": 1, "excluded_code": 1, "kept": 11}


def test_whole_day_calendar_includes_last_days(spark):
    labelled = special_dates_by_calendar(fixtures.raw_lines(spark).select("invoice_ts"), fixtures.calendar(spark))
    got = {(r["calendar"], r["invoice_ts"].strftime("%m-%d %H:%M")): r["special_date"] for r in labelled.collect()}
    assert got[("reference", "11-27 11:59")] == "NoSpecial"
    assert got[("whole_day", "11-27 11:59")] == "CyberWeekend"
    assert got[("reference", "11-28 18:00")] == "NoSpecial"
    assert got[("whole_day", "11-28 18:00")] == "CyberMonday"
    assert got[("whole_day", "12-26 10:00")] == "BoxingDay"
    assert got[("reference", "02-08 06:00")] == "NoSpecial"


def test_range_join_matches_inline_calendar(spark):
    from tillroll.operators.calendar import tag_special_dates

    lines = fixtures.raw_lines(spark)
    cal = fixtures.calendar(spark)
    inline = {r["row_id"]: r["special_date"] for r in tag_special_dates(lines, cal, "whole_day").collect()}
    joined = {r["row_id"]: r["special_date"] for r in tag_special_dates(lines, cal, "whole_day", max_inline=0).collect()}
    assert inline == joined


def test_audit_of_a_line_repeated_very_often(spark):
    raw = fixtures.raw_lines(spark)
    copies = raw.filter("row_id = 1").crossJoin(spark.range(100_000)).drop("id")
    audited = cleaning.cleaning_audit(raw.union(copies), fixtures.EXCLUDED, {"EIRE": "Ireland"})
    counts = {r["reason"]: r["n_rows"] for r in cleaning.audit_counts(audited).collect()}
    assert counts == {"null_customer": 1, "duplicate": 100_001, "excluded_code": 1, "kept": 11}
