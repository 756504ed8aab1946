"""Campaign and channel reports over the attribution and the raw clickstream.

Two meanings of "session" meet here. Revenue reports count emitted sessions
through the attribution. Channel reports count every app open of the raw
clickstream, with NULL (not sentinel) labels for anything missing.
All aggregates are built-ins with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, Vocabulary
from clicktrail.functions.attributes import attribute, parse_attributes
from clicktrail.functions.money import money_sum
from clicktrail.functions.time import utc_day
from clicktrail.functions.top import top_by_count
from clicktrail.operators.events import confirmed_purchases, session_starts, with_session_labels


def campaign_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue of every campaign in the attribution."""
    return (
        confirmed_purchases(attribution)
        .groupBy("campaignId")
        .agg(money_sum("billingCost").alias("sumBillingCost"))
    )


def revenue_order() -> list:
    return [F.col("sumBillingCost").desc_nulls_last(), F.col("campaignId").asc_nulls_first()]


def top_campaigns(attribution: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` campaigns with the most confirmed revenue; ties to the smaller id."""
    return campaign_revenue(attribution).orderBy(*revenue_order()).limit(k)


def channel_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tagged_only: bool = False
) -> DataFrame:
    """App opens per (campaignId, channelId), NULL labels forming their own groups.

    ``tagged_only`` counts only opens whose attributes parse to a map; the
    groups stay the same, so the (NULL, NULL) group may count 0.
    """
    m = parse_attributes("attributes")
    opens = session_starts(clicks, vocab).select(
        attribute(m, vocab.campaign_key).alias("campaignId"),
        attribute(m, vocab.channel_key).alias("channelId"),
        m.isNotNull().alias("_tagged"),
    )
    counted = F.count(F.when(F.col("_tagged"), F.lit(1))) if tagged_only else F.count(F.lit(1))
    return opens.groupBy("campaignId", "channelId").agg(counted.alias("uniqueSessionsCount"))


def top_channel(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tagged_only: bool = False
) -> DataFrame:
    """Per campaign, the channel with the most opens; ties to the smaller channelId, NULL last."""
    pairs = channel_sessions(clicks, vocab, tagged_only)
    best = pairs.groupBy("campaignId").agg(
        top_by_count("channelId", "uniqueSessionsCount").alias("best")
    )
    return best.select("campaignId", "best.channelId", "best.uniqueSessionsCount").orderBy(
        F.col("campaignId").asc_nulls_first()
    )


def preview(ordered: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of an ordered result, values untruncated."""
    return ordered.limit(n)


def campaign_revenue_daily(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue per campaign per UTC billing day."""
    return (
        confirmed_purchases(attribution)
        .withColumn("day", utc_day("purchaseTime"))
        .groupBy("campaignId", "day")
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum("billingCost").alias("revenue"))
    )


def top_campaigns_per_day(attribution: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` campaigns with the most confirmed revenue on each billing day."""
    daily = campaign_revenue_daily(attribution)
    w = Window.partitionBy("day").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("campaignId").asc_nulls_first()
    )
    return (
        daily.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("day", "rank", "campaignId", "revenue")
    )


def campaign_revenue_rank(attribution: DataFrame) -> DataFrame:
    """Every campaign ranked by confirmed revenue, with its share of the total.

    The ranking is a single ordered window over one row per campaign; the
    campaign count is small next to the data, so one task holding it is fine.
    """
    revenue = campaign_revenue(attribution)
    everything = Window.partitionBy()
    exact_total = F.sum(F.col("sumBillingCost").cast("decimal(38,6)")).over(everything)
    return revenue.select(
        "campaignId",
        "sumBillingCost",
        F.dense_rank()
        .over(Window.orderBy(F.col("sumBillingCost").desc_nulls_last()))
        .cast("int")
        .alias("rank"),
        F.when(exact_total != 0, F.col("sumBillingCost") / exact_total.cast("double")).alias(
            "share"
        ),
    )


def channel_revenue(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue, purchases and distinct sessions per channel."""
    return (
        confirmed_purchases(attribution)
        .groupBy("channelId")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.countDistinct("sessionId").alias("sessions"),
            money_sum("billingCost").alias("revenue"),
        )
    )


def campaign_channel_rollup(attribution: DataFrame) -> DataFrame:
    """Confirmed revenue per (campaign, channel), per campaign and in total."""
    rolled = (
        confirmed_purchases(attribution)
        .rollup("campaignId", "channelId")
        .agg(
            F.grouping_id().alias("_g"),
            F.count(F.lit(1)).alias("purchases"),
            money_sum("billingCost").alias("revenue"),
        )
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "campaign").otherwise("total")
    return rolled.select(level.alias("level"), "campaignId", "channelId", "purchases", "revenue")


def campaign_summary(clicks: DataFrame, attribution: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per campaign its opens, its most used channel, and its confirmed sessions, purchases and revenue."""
    opens = with_session_labels(session_starts(clicks, vocab), vocab)
    opened = (
        opens.groupBy("campaignId", "channelId")
        .agg(F.count("*").alias("opens"))
        .groupBy("campaignId")
        .agg(F.sum("opens").alias("opens"), top_by_count("channelId", "opens")["channelId"].alias("topChannelId"))
    )
    paid = confirmed_purchases(attribution).groupBy("campaignId").agg(
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct("purchaseId").alias("purchases"),
        money_sum("billingCost").alias("revenue"),
    )
    both = opened.unionByName(paid, allowMissingColumns=True).groupBy("campaignId")
    return both.agg(
        F.coalesce(F.max("opens"), F.lit(0)).alias("opens"),
        F.max("topChannelId").alias("topChannelId"),
        F.coalesce(F.max("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.max("purchases"), F.lit(0)).alias("purchases"),
        F.coalesce(F.max("revenue"), F.lit(0.0)).alias("revenue"),
    )
