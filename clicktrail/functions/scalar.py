"""Attaching a one-row aggregate (a total, a count) to every row of a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of ``one_row``, a global aggregate with exactly one row.

    The aggregate is broadcast: its size is one row whatever the input size.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(1))
        .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
        .drop(key)
    )
