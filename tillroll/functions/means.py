"""Means of exact amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(amount: Column | str) -> Column:
    """The mean of a decimal column as a double.

    Spark's ``avg`` of decimals keeps four more places and rounds there, which
    can tie means that differ.  Here the exact sum is divided by the count.
    """
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount).cast("double"))
