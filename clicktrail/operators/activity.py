"""Traffic and engagement reports: activity per day and hour, reach, funnels and paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.attributes import attribute, parse_attributes
from clicktrail.functions.time import utc_day, utc_hour
from clicktrail.operators import sessions as S
from clicktrail.operators.events import session_starts, with_session_labels


def session_stats(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Duration and size of every closed segment, counting session events only."""
    seg = S.segment_table(
        S.labelled_session_events(clicks, vocab, tuning),
        vocab,
        with_purchase_ids=False,
        with_stats=True,
    )
    seconds = (F.unix_micros("lastTime") - F.unix_micros("firstTime")) / F.lit(1_000_000.0)
    return seg.where(F.col("closed")).select(
        "userId",
        "segment",
        "status",
        "events",
        F.col("_purchases").alias("purchases"),
        "firstTime",
        "lastTime",
        seconds.alias("seconds"),
    )


def campaign_reach(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct users and opens per campaign (NULL campaign is a group).

    The distinct count is planned by Spark as a two-level aggregation on
    (campaign, user) then campaign, so a campaign with many users is not
    gathered into one task.
    """
    m = parse_attributes("attributes")
    opens = session_starts(clicks, vocab).select(
        "userId", attribute(m, vocab.campaign_key).alias("campaignId")
    )
    return opens.groupBy("campaignId").agg(
        F.count_distinct("userId").alias("users"), F.count(F.lit(1)).alias("opens")
    )


def campaign_reach_approx(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, relative_sd: float = 0.01
) -> DataFrame:
    """As ``campaign_reach`` with users estimated by HyperLogLog++.

    The sketch is merged map-side and needs a few kilobytes per campaign
    whatever the number of users; ``relative_sd`` is its standard error.
    """
    m = parse_attributes("attributes")
    opens = session_starts(clicks, vocab).select(
        "userId", attribute(m, vocab.campaign_key).alias("campaignId")
    )
    return opens.groupBy("campaignId").agg(
        F.approx_count_distinct("userId", relative_sd).alias("users"),
        F.count(F.lit(1)).alias("opens"),
    )


def daily_active_users(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Distinct users, events and opens per UTC day of event time."""
    return (
        clicks.where(F.col("eventTime").isNotNull())
        .groupBy(utc_day("eventTime").alias("day"))
        .agg(
            F.count_distinct("userId").alias("users"),
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("eventType") == vocab.open_event, 1)).alias("opens"),
        )
    )


def hourly_event_counts(clicks: DataFrame) -> DataFrame:
    """Events and distinct users per hour of event time and event type."""
    return (
        clicks.where(F.col("eventTime").isNotNull())
        .groupBy(utc_hour("eventTime").alias("windowStart"), "eventType")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users"))
    )


def campaign_funnel(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Per campaign, segments that reached an open, a product view, a cart and a purchase.

    Every event, browsing included, is placed in its segment; only segments
    with an open count, labelled by their last open.
    """
    numbered = with_session_labels(S.number_events(clicks, vocab, tuning), vocab)
    event = F.col("eventType")
    is_open = event == vocab.open_event
    seg = numbered.groupBy(*S.SEGMENT_KEYS).agg(
        F.max(F.when(is_open, F.struct("pos", "campaignId"))).alias("_open"),
        F.bool_or(event == vocab.view_event).alias("_view"),
        F.bool_or(event == vocab.cart_event).alias("_cart"),
        F.bool_or(event == vocab.purchase_event).alias("_purchase"),
    )

    def count_if(name: str) -> F.Column:
        return F.count(F.when(F.col(name), 1))

    return (
        seg.where(F.col("_open").isNotNull())
        .groupBy(F.col("_open.campaignId").alias("campaignId"))
        .agg(
            F.count(F.lit(1)).alias("segments"),
            count_if("_view").alias("withView"),
            count_if("_cart").alias("withCart"),
            count_if("_purchase").alias("withPurchase"),
        )
    )


def channel_paths(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Channel sequences of users' opens up to their first attributed session.

    Per user with an attributed session: the channels of its opens, in
    event order, up to and including the last open of its first attributed
    segment, with consecutive repeats collapsed, joined by `` > ``. Only the
    opens before that cut-off are gathered per user.
    """
    labelled = S.labelled_session_events(clicks, vocab, tuning)
    seg = S.segment_table(labelled, vocab, with_purchase_ids=False)
    cutoff = (
        seg.where(F.col("status") == S.ATTRIBUTED)
        .groupBy(*S.USER_KEYS)
        .agg(F.min_by("openPos", "segment").alias("_cutoff"))
    )
    opens = labelled.where(F.col("eventType") == vocab.open_event).select(
        *S.USER_KEYS, "pos", F.coalesce(F.col("channelId"), F.lit("null")).alias("_channel")
    )
    before = opens.join(cutoff, S.USER_KEYS).where(F.col("pos") <= F.col("_cutoff"))
    in_user = Window.partitionBy(*S.USER_KEYS).orderBy("pos")
    changes = before.withColumn("_prev", F.lag("_channel").over(in_user)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("_channel"))
    )
    paths = changes.groupBy(*S.USER_KEYS).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("pos", "_channel"))), lambda x: x["_channel"]
        ).alias("_steps")
    )
    return paths.groupBy(
        F.array_join("_steps", " > ").alias("path"), F.size("_steps").cast("int").alias("steps")
    ).agg(F.count(F.lit(1)).alias("users"))
