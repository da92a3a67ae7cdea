"""Deduplication of a stream that passes on corrections.

The first line of each key is held.  When a line arrives that comes before the
held one, the held one is taken back and the new one passed on: the output is a
table of changes, each a line with +1 or -1.  Sums and counts over the changes
are right at any time, and lines whose changes add up to one are the current
ones.

The table of changes is the state as well.  Every key contains the timestamp,
and the changes of a batch are sorted by it, so a batch reads back only the
weeks that its own lines are of.  Nothing is written over: a batch writes its
changes to a draft folder, which one rename makes part of the table.  A batch
that is run again after a stop finds its changes there and adds none.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import (
    CLEAN_COLUMNS,
    DEDUP_KEYS,
    RAW_COLUMNS,
    dedup_first,
    drop_missing,
    enrich,
    exclude_values,
    recode_values,
)
from tillroll.plans.inputs import RetailInputs
from tillroll.sources.readers import spread
from tillroll.sources.schemas import RAW_LINE_SCHEMA
from tillroll.streaming.incremental import file_system, line_stream

LINE_COLUMNS = tuple(c for c in RAW_COLUMNS if c != "description")
CHANGES_SCHEMA = T.StructType(
    [RAW_LINE_SCHEMA[c] for c in LINE_COLUMNS] + [T.StructField("batch", T.LongType()), T.StructField("change", T.IntegerType())]
)
# The time comes first, so that the deduplication leaves the lines sorted by it.
KEY = ("invoice_ts", *[k for k in DEDUP_KEYS if k != "invoice_ts"])
ORDER = "row_id"


def keep_first(lines: DataFrame, held: DataFrame | None = None, key: Sequence[str] = KEY, order: str = ORDER) -> DataFrame:
    """Changes that ``lines`` make to ``held``, the first line of each ``key`` so far (smallest ``order``).

    Each is a line with its ``change``: 1 for a new first line, -1 for the held one that it replaces.
    """
    first = dedup_first(lines, key, order)
    if held is None:
        return first.withColumn("change", F.lit(1))
    new = first.select(F.struct(*lines.columns).alias("new"))
    old = held.select(F.struct(*lines.columns).alias("old"))
    pairs = new.join(old, reduce(and_, [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in key]), "left")
    # Compared as structs, a missing place comes first, as it does in a sort.
    earlier = pairs.filter(F.col("old").isNull() | (F.struct(f"new.{order}") < F.struct(f"old.{order}")))
    both = F.array(*[F.struct(F.col(c).alias("line"), F.lit(n).alias("change")) for c, n in (("new", 1), ("old", -1))])
    return earlier.select(F.inline(both)).filter("line IS NOT NULL").select("line.*", "change")


def standing(changes: DataFrame, key: Sequence[str] = KEY, order: str = ORDER) -> DataFrame:
    """The lines passed on and not taken back.

    A line is replaced only by one before it, so it is passed on once and taken back once at most.
    """
    columns = [*key, order]
    back = changes.filter("change < 0").select(*[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return changes.filter("change > 0").join(back, same, "left_anti")


def same_weeks(lines: DataFrame, time: str = "invoice_ts") -> Column:
    """Whether ``time`` is in a week that ``lines`` have a time in, as few spans that a Parquet scan can skip by."""
    weeks = lines.select(F.date_trunc("week", time).cast("timestamp_ntz").alias("week")).distinct().dropna()
    spans: list[list] = []
    for week in sorted(r["week"] for r in weeks.collect()):
        if spans and spans[-1][1] == week:
            spans[-1][1] += timedelta(weeks=1)
        else:
            spans.append([week, week + timedelta(weeks=1)])
    t = F.col(time)
    return reduce(or_, [(t >= F.lit(a)) & (t < F.lit(b)) for a, b in spans], t.isNull())


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    return spark.read.schema(CHANGES_SCHEMA).parquet(changes)


def run_corrections(
    spark: SparkSession, source: str, inputs: RetailInputs, changes: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Clean all lines available under ``source`` and append the changes they make to the table ``changes``."""
    lines = recode_values(line_stream(spark, source, max_files_per_trigger).drop("description"), "country", inputs.country_aliases)
    lines = exclude_values(drop_missing(lines, ["customer_id"]), "stock_code", inputs.excluded_codes)

    def append(batch: DataFrame, batch_id: int) -> None:
        fs, folder = file_system(spark, f"{changes}/batch={batch_id}")
        if fs.exists(folder):
            return
        held = None
        if fs.exists(folder.getParent()):
            held = standing(read_changes(batch.sparkSession, changes).filter(same_weeks(batch))).select(*LINE_COLUMNS)
        made = keep_first(spread(batch.select(*LINE_COLUMNS)), held)
        # Readers pass over names that begin with an underscore.
        draft = f"{changes}/_draft-{uuid.uuid4().hex}"
        made.sortWithinPartitions("change", "invoice_ts").write.partitionBy("change").parquet(draft)
        if not fs.rename(file_system(spark, draft)[1], folder):
            raise OSError(f"could not add batch {batch_id} to {changes}")

    query = lines.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def current_lines(changes: DataFrame, inputs: RetailInputs, schema: T.StructType) -> DataFrame:
    """The clean lines that a table of changes leaves.  ``schema`` is that of the raw lines."""
    kept = standing(changes).select(*[f.name for f in schema.fields if f.name in LINE_COLUMNS])
    return enrich(kept, inputs.calendar).select(*CLEAN_COLUMNS)
