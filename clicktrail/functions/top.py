"""Arg-max of a count, deterministic on ties.

The winner of a group is the row with the largest count; on a tie the
smallest key wins, and a NULL key loses to every non-NULL one. ``min_by``
over a sort key of (-count, key is NULL, key) is a built-in aggregate with
partial aggregation, so a hot group is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_by_count(key: str, count: str) -> Column:
    """struct(key, count) of the winning row of the group."""
    k, n = F.col(key), F.col(count)
    return F.min_by(F.struct(k.alias(key), n.alias(count)), F.struct(-n, k.isNull(), k))


TOP_BY_COUNT_SQL = (
    "min_by(named_struct('{key}', {key}, '{count}', {count}), "
    "named_struct('n', -{count}, 'isnull', {key} IS NULL, 'k', {key}))"
)
