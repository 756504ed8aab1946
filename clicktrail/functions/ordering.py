"""The total order of one user's events.

Events are ordered by eventTime, then by the length of eventId (so ``e9``
comes before ``e10``), eventId, eventType and the raw attributes text, with
NULLs first at every level. Only exact duplicate rows tie, and for them the
order does not change any result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_order() -> list[Column]:
    return [
        F.col("eventTime").asc_nulls_first(),
        F.length("eventId").asc_nulls_first(),
        F.col("eventId").asc_nulls_first(),
        F.col("eventType").asc_nulls_first(),
        F.col("attributes").asc_nulls_first(),
    ]


def event_order_key() -> Column:
    """The event order as one comparable struct with no NULL fields.

    Each level is a (present, value) pair, so comparing two keys with ``<``
    follows ``event_order`` exactly, NULLs first included.
    """

    def level(c: Column, default: Column) -> list[Column]:
        return [c.isNotNull(), F.coalesce(c, default)]

    parts = (
        level(F.col("eventTime"), F.lit(0).cast("timestamp"))
        + level(F.length("eventId"), F.lit(0))
        + level(F.col("eventId"), F.lit(""))
        + level(F.col("eventType"), F.lit(""))
        + level(F.col("attributes"), F.lit(""))
    )
    return F.struct(*[p.alias(f"k{i}") for i, p in enumerate(parts)])
