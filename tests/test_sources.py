import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tillroll.sources import readers, sinks


def test_csv_export(spark, tmp_path):
    path = tmp_path / "lines.csv"
    # A made-up export in Latin-1 with a doubled quote, float customer ids and a missing customer.
    text = (
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        '536365,85123A,"WHITE ""HEART"" CAFÉ",6,12/1/2010 8:26,2.55,17850.0,United Kingdom\n'
        "C536379,D,Discount,-1,12/1/2010 9:41,27.5,,EIRE\n"
    )
    path.write_bytes(text.encode("latin-1"))
    df = readers.read_transactions(spark, str(path), fmt="csv")
    rows = df.orderBy("invoice_no").collect()
    assert rows[0]["description"] == 'WHITE "HEART" CAFÉ'
    assert rows[0]["customer_id"] == 17850 and rows[0]["invoice_ts"].hour == 8
    assert rows[1]["customer_id"] is None and rows[1]["quantity"] == -1
    assert [f.dataType.simpleString() for f in df.schema.fields][5] == "timestamp_ntz"


def test_csv_bad_timestamp_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text(
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
        "1,A,x,1,not a date,1.0,1,France\n"
    )
    with pytest.raises(PySparkException):
        readers.read_transactions(spark, str(path), fmt="csv").collect()


def test_parquet_type_mismatch_fails(spark, tmp_path):
    path = str(tmp_path / "wrong.parquet")
    spark.range(3).select(F.col("id").cast("int").alias("row_id")).write.parquet(path)
    with pytest.raises(readers.SchemaMismatch):
        readers.read_columns(spark, path, ["row_id"])


def test_read_columns_prunes_the_scan(spark, sf0001):
    df = readers.read_columns(spark, f"{sf0001}/invoice_lines.parquet", ["description"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<description:string>" in plan


def test_rerun_replaces_its_own_rows(spark, tmp_path):
    path = str(tmp_path / "results")
    df = spark.range(5)
    sinks.append_run_results(df, path, "run-a")
    sinks.append_run_results(spark.range(2), path, "run-b")
    sinks.append_run_results(df, path, "run-a")
    assert sinks.read_run(spark, path, "run-a").count() == 5
    assert sinks.read_run(spark, path, "run-b").count() == 2


def test_concurrent_reruns_keep_other_runs(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    path = str(tmp_path / "results")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        runs = [f"run-{i}" for i in range(6)]
        with ThreadPoolExecutor(max_workers=3) as pool:
            list(pool.map(lambda r: sinks.append_run_results(spark.range(3), path, r), runs))
        sinks.append_run_results(spark.range(3), path, "run-0")
        assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "static"
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    for r in runs:
        assert sinks.read_run(spark, path, r).count() == 3


def test_csv_lines_are_numbered_by_file_name_in_any_time_zone(spark, tmp_path):
    """Made-up export: a small first file, a larger second one, and a clock time that London skips in spring."""
    folder = tmp_path / "export"
    folder.mkdir()
    head = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    line = '{},A,"two\nlines",1,3/27/2011 1:15,1.0,1,France\n'
    (folder / "2010.csv").write_text(head + line.format(0) + line.format(1))
    (folder / "2011.csv").write_text(head + "".join(line.format(k) for k in range(2, 500)))
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = readers.read_transactions(spark, str(folder), fmt="csv").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(rows) == 500 and all(r["row_id"] == int(r["invoice_no"]) for r in rows)
    assert {(r["invoice_ts"].hour, r["invoice_ts"].minute, r["description"]) for r in rows} == {(1, 15, "two\nlines")}


def test_csv_keeps_every_text(spark, tmp_path):
    texts = ["", None, " x ", 'a "b", c', "a\nb", "a\r\nb", "\\", "\\N", "#1", "É", '"', '""', "a\\\"b", "'", "\t"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(2, "id")
    back = sinks.write_and_reread(df, str(tmp_path / "texts"), fmt="csv")
    assert {r["id"]: r["text"] for r in back.collect()} == dict(enumerate(texts))


def test_csv_files_hold_no_more_rows_when_a_task_writes_more(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS_PER_FILE", 100, raising=False)
    back = sinks.write_and_reread(spark.range(1000).coalesce(1), str(tmp_path / "ids"), fmt="csv")
    per_file = back.groupBy("_metadata.file_path").count().collect()
    assert sum(r["count"] for r in per_file) == 1000 and max(r["count"] for r in per_file) == 100


def test_csv_lines_are_numbered_without_dealing_them_by_file(spark, tmp_path):
    """Made-up export of one line."""
    (tmp_path / "lines.csv").write_text("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n1,A,x,1,3/27/2011 1:15,1.0,1,France\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = readers.read_transactions(spark, str(tmp_path), fmt="csv")._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan
