"""Purchase attribution: which session, campaign and channel produced each billing record.

The purchase events of emitted sessions are joined to the billing table on
``purchaseId`` alone, compared exactly. There is no time condition: a
purchase billed days before or after the click still matches. Repeated ids
on either side multiply rows; NULL ids and ids without a billing record
give nothing; unconfirmed records stay.

Both sides of the join grow with the data, so no side is broadcast by
hand; adaptive execution switches to a broadcast join at run time only when
a side's measured size is under the session's broadcast threshold, and
splits a skewed join key into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.operators.sessions import labelled_session_events, session_purchase_events

ATTRIBUTION_COLUMNS = [
    "purchaseId",
    "purchaseTime",
    "billingCost",
    "isConfirmed",
    "sessionId",
    "campaignId",
    "channelId",
]


def attribution_order() -> list:
    """purchaseTime ascending with NULL first, then ties broken deterministically."""
    return [
        F.col("purchaseTime").asc_nulls_first(),
        F.col("purchaseId").asc_nulls_first(),
        F.col("sessionId").asc_nulls_first(),
        F.col("billingCost").asc_nulls_first(),
        F.col("isConfirmed").asc_nulls_first(),
    ]


def attribution_with_clicks(
    clicks: DataFrame,
    purchases: DataFrame,
    vocab: Vocabulary = DEFAULT,
    tuning: Tuning = TUNING,
) -> DataFrame:
    """Attribution rows plus the click's user, segment, place and time (unordered)."""
    events = session_purchase_events(labelled_session_events(clicks, vocab, tuning), vocab)
    billing = purchases.select("purchaseId", "purchaseTime", "billingCost", "isConfirmed")
    return events.join(billing, "purchaseId").withColumnRenamed("eventTime", "clickTime")


def attribute_purchases(
    clicks: DataFrame,
    purchases: DataFrame,
    vocab: Vocabulary = DEFAULT,
    tuning: Tuning = TUNING,
    ordered: bool = True,
) -> DataFrame:
    """The attribution table: one row per (session purchase event, billing row) pair.

    ``ordered=False`` skips the final sort; reports that aggregate the
    attribution should use it, since a global sort is a full range shuffle.
    """
    out = attribution_with_clicks(clicks, purchases, vocab, tuning).select(*ATTRIBUTION_COLUMNS)
    return out.orderBy(*attribution_order()) if ordered else out
