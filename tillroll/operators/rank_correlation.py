"""Kendall's rank correlation, from discordant pairs that are counted and never formed."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpointed

#: Boundaries per column: a task counts within one of the intervals between them.
BOUNDS = 128


def discordant(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> float:
    """Weighted number of pairs of points in which one has the smaller ``x`` and the greater ``y``.

    Sorted by ``x``, then ``y``, these are the inversions of ``y``.  Each is
    counted at the highest bit in which the ranks of its two values differ.
    """
    order = np.lexsort((y, x))
    rank = np.unique(y[order], return_inverse=True)[1]
    weight = n[order].astype(np.float64)
    total = 0.0
    for bit in range(int(rank.max(initial=0)).bit_length()):
        together = np.argsort(rank >> (bit + 1), kind="stable")
        group, upper, w = rank[together] >> (bit + 1), (rank[together] >> bit) & 1, weight[together]
        before = np.append(0.0, np.cumsum(w * upper))
        before = before[:-1] - before[np.searchsorted(group, group)]
        total += float((before * w * (1 - upper)).sum())
    return total


def _interval(column: str, bounds: Sequence[float]) -> Column:
    """Odd for a boundary itself, even for the values between two boundaries."""
    edges = np.unique(np.array(bounds, dtype=np.float64))

    @F.pandas_udf("int")
    def place(values: pd.Series) -> pd.Series:
        found = np.searchsorted(edges, values)
        return pd.Series(2 * found + (edges[np.minimum(found, len(edges) - 1)] == values), dtype="int32")

    return place(column)


def _count_in(x: str, y: str):
    def count(part: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [discordant(part[x].to_numpy(), part[y].to_numpy(), part["n"].to_numpy())]})

    return count


def kendall_tau(df: DataFrame, a: str, b: str, times: str | None = None, bounds: int = BOUNDS) -> tuple[int, float | None]:
    """Number of rows with both values, and Kendall's tau-b of ``a`` and ``b`` over them.

    ``times`` names a column that says how often each row counts (default: once).

    Equal rows are counted once with their number.  Both columns are then cut
    at values that share the distinct points out evenly.  Two points in the
    same interval of ``a`` meet there, others in the same interval of ``b``
    meet in that, and all others are compared by the counts of whole intervals.
    A value that is frequent enough to fill an interval is a boundary, and as
    equal values are never discordant, its points need not meet at all.
    Nulls and NaN are left out; tau is null if either column is constant.
    """
    n = F.col(times) if times else F.lit(1)
    both = df.select(F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"), n.cast("long").alias("n"))
    both = both.filter("x is not null and y is not null and not isnan(x) and not isnan(y)")
    points = checkpointed(both.groupBy("x", "y").agg(F.sum("n").alias("n")))
    shares = [k / bounds for k in range(bounds + 1)]
    edges = points.agg(*[F.percentile_approx(c, shares, 20 * bounds).alias(c) for c in ("x", "y")]).first()
    if edges["x"] is None:
        return 0, None

    def tied(rows: DataFrame) -> tuple[int, float]:
        n = F.col("n").cast("double")
        return tuple(rows.agg(F.sum("n"), F.sum(n * (n - 1) / 2)).first())

    n_rows, same_both = tied(points)
    same_x, same_y = (tied(points.groupBy(c).agg(F.sum("n").alias("n")))[1] for c in ("x", "y"))
    pairs = n_rows * (n_rows - 1) / 2
    if same_x == pairs or same_y == pairs:
        return n_rows, None
    placed = points.select("x", "y", "n", _interval("x", edges["x"]).alias("x_part"), _interval("y", edges["y"]).alias("y_part"))
    near_x = placed.filter("x_part % 2 = 0").groupBy("x_part").applyInPandas(_count_in("x", "y"), "n double")
    near_y = placed.filter("y_part % 2 = 0").groupBy("y_part").applyInPandas(_count_in("x_part", "y"), "n double")
    near = near_x.union(near_y).agg(F.coalesce(F.sum("n"), F.lit(0.0))).first()[0]
    far = placed.groupBy("x_part", "y_part").agg(F.sum("n").alias("n")).toPandas()
    against = near + discordant(far["x_part"].to_numpy(), far["y_part"].to_numpy(), far["n"].to_numpy())
    agreeing = pairs - same_x - same_y + same_both - against
    return n_rows, (agreeing - against) / ((pairs - same_x) ** 0.5 * (pairs - same_y) ** 0.5)


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Kendall's tau-b of every two of ``columns``: ``var_a``, ``var_b``, ``n_rows``, ``tau``."""
    rows_of = checkpointed(df.groupBy(*columns).count())
    pairs = list(combinations(columns, 2))
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = [(*pair, *found) for pair, found in zip(pairs, pool.map(lambda pair: kendall_tau(rows_of, *pair, "count"), pairs))]
    return df.sparkSession.createDataFrame(rows, "var_a string, var_b string, n_rows long, tau double")
