"""Spellings that may mean the same value, for a person to look through."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

#: An odd number, so that a text's hash can be moved by one letter without reading it again.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Shortened forms that a task holds before it passes them on.
FORMS_HELD = 1 << 17


def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text in ``plain``, one row per hash of it as it is and with each one of its letters left out.

    Rows are passed on before they are many, since a single text can have thousands of letters.
    """
    for batch in batches:
        forms, held = [], 0
        for row, text in enumerate(batch["plain"]):
            letters = np.frombuffer(text.as_py().encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            letters ^= letters >> np.uint64(32)
            upto = np.append(np.uint64(0), np.cumsum(letters * np.cumprod(np.full(len(letters), BASE, dtype=np.uint64))))
            without = upto[:-1] + (upto[-1] - upto[1:]) * np.uint64(INVERSE)
            forms.append(np.unique(np.append(without, upto[-1])).view(np.int64))
            held += len(forms[-1])
            if held > FORMS_HELD or row == batch.num_rows - 1:
                rows = pa.array(np.repeat(np.arange(row + 1 - len(forms), row + 1), [len(f) for f in forms]))
                yield pa.RecordBatch.from_arrays([batch["place"].take(rows), batch["digits"].take(rows), pa.array(np.concatenate(forms))], names=["place", "digits", "form"])
                forms, held = [], 0


def spelling_proposals(df: DataFrame, column: str, least_letters: int = 5) -> DataFrame:
    """For each rarer spelling in ``column``, the commonest one that differs by at most one letter.

    Case, punctuation and spacing don't count.  Two spellings are alike if they
    are equal once at most one letter is left out of each, that is if a letter
    is missing, added, wrong or misplaced.  Their digits must be equal, since
    "set of 4" is not a misspelt "set of 6".  Shorter texts than
    ``least_letters`` and nulls get no proposal.

    Returns ``spelling``, ``n_rows``, ``proposed``, ``proposed_rows`` and
    ``distance`` (letters to change, 0 to 2).  Nothing is replaced: pass the
    rows you agree with to ``recode_values``.

    Each shortened form keeps only its commonest spelling, so the work grows
    with the number of letters and not with that of similar pairs.
    """
    plain = F.trim(F.regexp_replace(F.upper("spelling"), r"[\p{Punct}\s]+", " "))
    counted = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("spelling")).agg(F.count("*").alias("n_rows"))
    # Numbered in this order, the commonest spelling has the smallest place.
    ordered = counted.withColumn("plain", plain).filter(F.length("plain") >= least_letters).orderBy(F.desc("n_rows"), "spelling")
    spellings = checkpointed(ordered.withColumn("place", F.monotonically_increasing_id()))
    digits = F.xxhash64(F.regexp_replace("plain", "[^0-9]", ""))
    forms = spellings.select("place", digits.alias("digits"), "plain").mapInArrow(shortened, "place long, digits long, form long")
    leading = forms.groupBy("digits", "form").agg(F.min("place").alias("best"), F.max("place").alias("last")).filter("best < last")
    found = forms.join(leading, ["digits", "form"]).groupBy("place").agg(F.min("best").alias("best")).filter("best < place")
    proposed = spellings.select(
        F.col("place").alias("best"), F.col("spelling").alias("proposed"), F.col("n_rows").alias("proposed_rows"), F.col("plain").alias("proposed_plain")
    )
    return (
        found.join(spellings, "place")
        .join(proposed, "best")
        .select("spelling", "n_rows", "proposed", "proposed_rows", F.levenshtein("plain", "proposed_plain", 2).alias("distance"))
        .filter("distance >= 0")
    )
