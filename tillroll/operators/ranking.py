"""Top-k tables with a deterministic order and a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (which must break every tie), with a
    1-based ``rank``.

    Each partition keeps only its own first ``n`` rows before the single
    final sort, so the work after the shuffle is bounded by ``n`` per task.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return ranked.filter(F.col(rank_col) <= n)


def top_n_with_others(
    df: DataFrame,
    key: str,
    value: str,
    n: int = 5,
    other: str = "Others",
    rank_col: str = "rank",
) -> DataFrame:
    """The top ``n`` rows by ``value`` (ties by ``key``) and one row ``other``
    at rank ``n + 1`` summing ``value`` over every remaining row (0 if none)."""
    top = top_n(df, [F.col(value).desc(), F.col(key).asc()], n, rank_col).select(rank_col, key, value)
    rest = (
        df.join(F.broadcast(top.select(key)), key, "left_anti")
        .agg(F.coalesce(F.sum(value), F.lit(0)).cast(df.schema[value].dataType).alias(value))
        .select(F.lit(n + 1).cast(T.IntegerType()).alias(rank_col), F.lit(other).alias(key), value)
    )
    return top.unionByName(rest)
