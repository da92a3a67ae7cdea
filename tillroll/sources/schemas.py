"""Declared schemas of the input tables and of the clean lines."""

from pyspark.sql import types as T

RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
    ]
)

CLEAN_LINE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(12, 3)),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("total", T.DecimalType(22, 3)),
        T.StructField("time_of_day", T.StringType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("special_date", T.StringType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("calendar", T.StringType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("start_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
    ]
)

EXCLUDED_CODES_SCHEMA = T.StructType(
    [T.StructField("stock_code", T.StringType()), T.StructField("reason", T.StringType())]
)

COUNTRY_ALIASES_SCHEMA = T.StructType(
    [T.StructField("alias", T.StringType()), T.StructField("country", T.StringType())]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

DOCUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

TABLE_SCHEMAS = {
    "invoice_lines": RAW_LINE_SCHEMA,
    "promo_calendar": CALENDAR_SCHEMA,
    "excluded_codes": EXCLUDED_CODES_SCHEMA,
    "country_aliases": COUNTRY_ALIASES_SCHEMA,
    "events": EVENTS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
