"""Repeated lines across documents, found as windows of three consecutive lines."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOW = 3

#: Hashes of the overlapping windows of a text: lines are trimmed, blank ones are skipped.
WINDOW_HASHES = f"""
transform(
  sequence(0, size(lines) - {WINDOW}),
  i -> xxhash64({", ".join(f"lines[i + {k}]" for k in range(WINDOW))}))
"""


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows that stand somewhere earlier: ``doc_id`` and ``places``, the
    numbers of their first lines among the document's non-blank lines.

    Earlier means a smaller ``doc_id``, or a smaller place in the same
    document.  A window that overlaps its own first occurrence is not counted.
    """
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line: F.trim(line)), lambda line: line != "")
    windows = (
        docs.select("doc_id", lines.alias("lines"))
        .filter(f"size(lines) >= {WINDOW}")
        .select("doc_id", F.posexplode(F.expr(WINDOW_HASHES)).alias("place", "window"))
    )
    first = (
        windows.groupBy("window")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
        .filter("n > 1")
        .select("window", "first")
    )
    later = F.expr(
        f"first.doc_id is null or doc_id > first.doc_id or (doc_id = first.doc_id and place >= first.place + {WINDOW})"
    )
    return windows.join(first, "window").filter(later).groupBy("doc_id").agg(F.collect_set("place").alias("places"))


@F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_removed", T.IntegerType()))
def _without_lines(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
    out, removed = [], []
    for text, found in zip(texts, places):
        if found is None or text is None:
            out.append(text)
            removed.append(0)
            continue
        covered = {place + k for place in found for k in range(WINDOW)}
        kept, number, dropping, count = [], -1, False, 0
        for line in text.split("\n"):
            if line.strip(" "):
                number += 1
                dropping = number in covered
                count += dropping
            if not dropping:
                kept.append(line)
        out.append("\n".join(kept))
        removed.append(count)
    return pd.DataFrame({"text": pd.Series(out, dtype=object), "n_removed": pd.Series(removed, dtype="int32")})


def remove_repeated_lines(docs: DataFrame, removed: str | None = None) -> DataFrame:
    """``docs`` with later occurrences of repeated three-line windows cut out of ``text``.

    Every window of three consecutive non-blank lines is hashed and counted
    over all documents.  All but the first occurrence go: the places they cover
    are merged, so a long shared passage goes as one, and blank lines after a
    removed line go with it.  Texts of fewer than three lines, null texts and
    rows without ``doc_id`` stay as they are; a text may end up empty.  Other
    columns and their order stay.  ``removed`` names an extra column with the
    number of lines removed.
    """
    found = repeated_windows(docs.select("doc_id", "text")).select(F.col("doc_id").alias("__id"), F.col("places").alias("__places"))
    joined = docs.join(found, docs["doc_id"] == found["__id"], "left").withColumn("__new", _without_lines("text", "__places"))
    columns = [F.col("__new.text").alias("text") if name == "text" else F.col(f"`{name}`") for name in docs.columns]
    return joined.select(*columns, *([F.col("__new.n_removed").alias(removed)] if removed else []))
