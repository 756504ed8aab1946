"""Exact money sums.

Doubles summed in different orders can differ in the last bits, so a report
would change with partitioning. Amounts are summed as decimals and the total
is returned as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktrail.config import TUNING


def money_sum(col: str | Column, scale: int = TUNING.money_scale) -> Column:
    """Sum of a double money column, NULLs skipped, NULL when all are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(f"decimal(38,{scale})")).cast("double")
