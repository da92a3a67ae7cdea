"""The incremental tables equal the batch results, whatever the batches."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.frames import assert_same_rows
from tillroll.operators.cleaning import clean_transactions
from tillroll.plans.inputs import RetailInputs, load_inputs
from tillroll.sources.schemas import RAW_LINE_SCHEMA
from tillroll.streaming.corrections import current_lines, run_corrections
from tillroll.streaming.incremental import IncrementalRetailTables


def _split_source(data_dir: str, folder: str, parts: int, seed: int) -> list[str]:
    table = pq.read_table(f"{data_dir}/invoice_lines.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    size = (len(order) + parts - 1) // parts
    for i in range(parts):
        chunk = table.take(order[i * size : (i + 1) * size])
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_corrections_follow_the_batch_and_survive_a_stop(spark, sf0001, tmp_path):
    staging, source, changes = tmp_path / "staging", tmp_path / "source", str(tmp_path / "changes")
    staging.mkdir()
    source.mkdir()
    inputs = load_inputs(spark, sf0001)
    written = 0
    for f in _split_source(sf0001, str(staging), parts=3, seed=5):
        # Each run goes on from the checkpoint of the one before.
        os.rename(f, source / os.path.basename(f))
        run_corrections(spark, str(source), inputs, changes, str(tmp_path / "checkpoint"))
        table = spark.read.parquet(changes)
        so_far = clean_transactions(spark.read.parquet(str(source)), inputs.excluded_codes, inputs.country_aliases, inputs.calendar)
        assert_same_rows(current_lines(table, inputs, RAW_LINE_SCHEMA).toPandas(), so_far.toPandas())
        total = table.count()
        assert 0 < total - written <= 2 * pq.read_metadata(source / os.path.basename(f)).num_rows
        written = total
    assert table.filter("change < 0").count() > 0


def test_corrections_need_no_state_entry_per_invoice_and_survive_a_lost_commit(spark, tmp_path):
    """Made-up lines: later batches replace a line, repeat one, bring an earlier week, and lack an invoice number or a time."""
    inputs = RetailInputs(None, fixtures.excluded_codes(spark), fixtures.country_aliases(spark), fixtures.calendar(spark))
    source, changes, checkpoint = str(tmp_path / "source"), str(tmp_path / "changes"), tmp_path / "checkpoint"
    no_time = "1900-01-01 00:00"
    batches = [
        [(10, "1", "A", "x", 5, "2011-03-01 10:00", "1.00", 1, "France"), (11, None, "A", "x", 5, "2011-03-01 10:00", "1.00", 2, "Spain")],
        [(1, "1", "A", "x", 5, "2011-03-01 10:00", "2.00", 1, "France"), (11, None, "A", "x", 5, "2011-03-01 10:00", "1.00", 2, "Spain")],
        [(12, "1", "A", "x", 5, "2011-03-01 10:00", "3.00", 1, "France"), (3, None, "A", "x", 5, "2011-03-01 10:00", "4.00", 2, "Spain")],
        [(13, "3", "A", "x", 5, "2010-12-30 10:00", "5.00", 3, "Spain"), (14, "4", "A", "x", 5, no_time, "6.00", 4, "Spain")],
        [(4, "4", "A", "x", 5, no_time, "7.00", 4, "Spain")],
    ]
    made = [{(10, 1), (11, 1)}, {(1, 1), (10, -1)}, {(3, 1), (11, -1)}, {(13, 1), (14, 1)}, {(4, 1), (14, -1)}]
    for n, batch in enumerate(batches):
        arrived = fixtures.raw_lines(spark, batch).withColumn("invoice_ts", F.expr("if(year(invoice_ts) = 1900, null, invoice_ts)"))
        arrived.coalesce(1).write.mode("append").parquet(source)
        run_corrections(spark, source, inputs, changes, str(checkpoint))
        # The stop came after the changes were added and before the stream noted the batch as done.
        for note in (f"{n}", f".{n}.crc"):
            (checkpoint / "commits" / note).unlink(missing_ok=True)
        run_corrections(spark, source, inputs, changes, str(checkpoint))
        table = spark.read.parquet(changes)
        assert sorted((r["row_id"], r["change"]) for r in table.filter(F.col("batch") == n).collect()) == sorted(made[n])
    assert table.count() == 10
    assert {r["row_id"] for r in current_lines(table, inputs, RAW_LINE_SCHEMA).collect()} == {1, 3, 4, 13}
    assert not (checkpoint / "state").exists()


def test_replaying_a_batch_changes_nothing(spark, sf0001, tmp_path):
    inputs = load_inputs(spark, sf0001)
    tables = IncrementalRetailTables(spark, inputs, str(tmp_path / "tables"), ("country_sales",))
    batch = inputs.raw
    tables.process_batch(batch, 0)
    first = tables.clean_table().toPandas()
    first_country = tables.country_sales().toPandas()
    tables.process_batch(batch, 0)
    assert_same_rows(tables.clean_table().toPandas(), first)
    assert_same_rows(tables.country_sales().toPandas(), first_country)


def test_a_late_line_empties_a_date_and_a_stop_changes_nothing(spark, tmp_path, monkeypatch):
    """Made-up lines: a return and a sale, each then replaced by a line with a smaller row_id and the opposite sign."""
    inputs = RetailInputs(None, fixtures.excluded_codes(spark), fixtures.country_aliases(spark), fixtures.calendar(spark))
    tables = IncrementalRetailTables(spark, inputs, str(tmp_path / "tables"))
    first = [(10, "1", "A", "x", -5, "2011-03-01 10:00", "1.00", 1, "France"), (11, "2", "A", "x", 5, "2011-03-02 10:00", "1.00", 2, "Spain")]
    late = [(1, "1", "A", "x", -5, "2011-03-01 10:00", "0.00", 1, "France"), (2, "2", "A", "x", 5, "2011-03-02 10:00", "-1.00", 2, "Spain")]
    tables.process_batch(fixtures.raw_lines(spark, first), 0)
    assert [r["country"] for r in tables.country_sales().collect()] == ["Spain"]

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_publish", stop)
        with pytest.raises(InterruptedError):
            tables.process_batch(fixtures.raw_lines(spark, late), 1)
    assert [r["country"] for r in tables.country_sales().collect()] == ["Spain"]
    for _ in range(2):  # the second time as after a stop between publishing and the stream's own commit
        tables.process_batch(fixtures.raw_lines(spark, late), 1)
        assert [(r["country"], r["n_invoices"]) for r in tables.country_sales().collect()] == [("France", 1)]
        assert [(r["customer_id"], r["total"]) for r in tables.return_groups().collect()] == [(2, -5)]
        assert [r["customer_id"] for r in tables.top_customers().collect()] == [1]
        assert [r["invoice_date"].day for r in tables.daily_revenue().collect()] == [1]
        assert [r["window_start"].day for r in tables.hourly_sales().collect()] == [1]
