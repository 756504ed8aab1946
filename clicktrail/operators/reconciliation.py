"""Reconciling billing with sessions: what the attribution leaves out, and why.

All jobs here start from the purchase events with their segment status
(no per-session arrays) and aggregate per purchase id or per user with
built-in aggregates, so a hot id or user is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.money import money_sum
from clicktrail.operators import sessions as S
from clicktrail.operators.events import confirmed_purchases, session_starts, with_session_labels


def purchase_event_status(labelled: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Every purchase event with the status of its segment (internal keys kept)."""
    seg = S.segment_table(labelled, vocab, with_purchase_ids=False).select(
        *S.SEGMENT_KEYS, "status", "campaignId", "channelId"
    )
    events = labelled.where(F.col("eventType") == vocab.purchase_event).select(
        *S.SEGMENT_KEYS, "pos", "purchaseId"
    )
    return events.join(seg, S.SEGMENT_KEYS)


def _id_flags(status_events: DataFrame) -> DataFrame:
    """Per purchase id, which segment statuses it occurs in."""
    def has(status: str) -> F.Column:
        return F.bool_or(F.col("status") == status)

    return (
        status_events.where(F.col("purchaseId").isNotNull())
        .groupBy("purchaseId")
        .agg(
            has(S.ATTRIBUTED).alias("_attributed"),
            has(S.ORPHAN).alias("_orphan"),
            has(S.LEADING).alias("_leading"),
            has(S.UNCLOSED).alias("_unclosed"),
        )
    )


def _bucket() -> F.Column:
    def flag(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(False))

    return (
        F.when(flag("_attributed"), S.ATTRIBUTED)
        .when(flag("_orphan"), S.ORPHAN)
        .when(flag("_leading"), S.LEADING)
        .when(flag("_unclosed"), S.UNCLOSED)
        .otherwise("no_click")
    )


def billing_with_bucket(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every billing row with the bucket its id falls in.

    attributed or orphan when an emitted session of that status names it
    (attributed wins), else leading, else unclosed, else no_click.
    """
    flags = _id_flags(purchase_event_status(S.labelled_session_events(clicks, vocab, tuning), vocab))
    return purchases.join(flags, "purchaseId", "left").withColumn("bucket", _bucket())


def unattributed_purchases(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Billing rows no emitted session claims, with the reason."""
    rows = billing_with_bucket(clicks, purchases, vocab, tuning)
    return rows.where(~F.col("bucket").isin(*S.EMITTED)).select(
        "purchaseId", "purchaseTime", "billingCost", "isConfirmed", F.col("bucket").alias("reason")
    )


def revenue_by_status(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Confirmed billing rows and revenue per bucket."""
    rows = billing_with_bucket(clicks, confirmed_purchases(purchases), vocab, tuning)
    return rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("purchases"), money_sum("billingCost").alias("revenue")
    )


def unmatched_purchase_events(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Entries of emitted sessions whose purchase id has no billing record."""
    labelled = S.labelled_session_events(clicks, vocab, tuning)
    entries = S.session_purchase_events(labelled, vocab)
    billed = purchases.select("purchaseId").distinct()
    return entries.join(billed, "purchaseId", "left_anti").select(
        "userId", "segment", "idx", "purchaseId", "campaignId", "channelId"
    )


def billing_delay(attribution_clicks: DataFrame) -> DataFrame:
    """Seconds from the purchase click to its billing record, per attribution row."""
    delay = (F.unix_micros("purchaseTime") - F.unix_micros("clickTime")) / F.lit(1_000_000.0)
    return attribution_clicks.select(
        "purchaseId", "sessionId", "clickTime", "purchaseTime", delay.alias("delaySeconds")
    )


def user_purchase_summary(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Per user with an emitted session: sessions, attributed purchases, confirmed revenue."""
    labelled = S.labelled_session_events(clicks, vocab, tuning)
    seg = S.segment_table(labelled, vocab, with_purchase_ids=False)
    sessions = (
        seg.where(F.col("status").isin(*S.EMITTED))
        .groupBy(*S.USER_KEYS)
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    billing = purchases.select("purchaseId", "billingCost", "isConfirmed")
    attributed = (
        S.session_purchase_events(labelled, vocab)
        .join(billing, "purchaseId")
        .groupBy(*S.USER_KEYS)
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            money_sum(F.when(F.col("isConfirmed"), F.col("billingCost"))).alias("confirmedRevenue"),
        )
    )
    return sessions.join(attributed, S.USER_KEYS, "left").select(
        S.user_id_from_keys(),
        "sessions",
        F.coalesce(F.col("purchases"), F.lit(0)).alias("purchases"),
        "confirmedRevenue",
    )


def users_without_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Users of the clickstream with no emitted session, with their activity counts."""
    seg = S.segment_table(
        S.labelled_session_events(clicks, vocab, tuning), vocab, with_purchase_ids=False
    )
    with_sessions = seg.where(F.col("status").isin(*S.EMITTED)).select(*S.USER_KEYS).distinct()
    activity = (
        S.with_user_keys(clicks)
        .groupBy(*S.USER_KEYS)
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("eventType") == vocab.open_event, 1)).alias("opens"),
            F.count(F.when(F.col("eventType") == vocab.purchase_event, 1)).alias("purchases"),
        )
    )
    return activity.join(with_sessions, S.USER_KEYS, "left_anti").select(
        S.user_id_from_keys(), "events", "opens", "purchases"
    )


def campaign_conversion(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Per campaign: opens, attributed sessions, confirmed purchases and conversion."""
    labelled = S.labelled_session_events(clicks, vocab, tuning)
    opens = (
        with_session_labels(session_starts(clicks, vocab), vocab)
        .groupBy("campaignId")
        .agg(F.count(F.lit(1)).alias("opens"))
    )
    seg = S.segment_table(labelled, vocab, with_purchase_ids=False)
    sessions = (
        seg.where(F.col("status") == S.ATTRIBUTED)
        .groupBy("campaignId")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    billing = purchases.select("purchaseId", "isConfirmed")
    confirmed = (
        S.session_purchase_events(labelled, vocab)
        .join(billing, "purchaseId")
        .where(F.col("isConfirmed"))
        .groupBy("campaignId")
        .agg(F.count(F.lit(1)).alias("confirmedPurchases"))
    )
    o, s, c = opens.alias("o"), sessions.alias("s"), confirmed.alias("c")
    both = o.join(s, o["campaignId"].eqNullSafe(s["campaignId"]), "full")
    both = both.select(
        F.when(F.col("o.opens").isNotNull(), F.col("o.campaignId"))
        .otherwise(F.col("s.campaignId"))
        .alias("campaignId"),
        F.coalesce(F.col("o.opens"), F.lit(0)).alias("opens"),
        F.coalesce(F.col("s.sessions"), F.lit(0)).alias("sessions"),
    ).alias("b")
    out = both.join(c, F.col("b.campaignId").eqNullSafe(F.col("c.campaignId")), "left")
    return out.select(
        F.col("b.campaignId").alias("campaignId"),
        F.col("b.opens").alias("opens"),
        F.col("b.sessions").alias("sessions"),
        F.coalesce(F.col("c.confirmedPurchases"), F.lit(0)).alias("confirmedPurchases"),
        F.when(F.col("b.opens") > 0, F.col("b.sessions") / F.col("b.opens")).alias("conversion"),
    )

