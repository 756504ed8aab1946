"""Row filters and attribute extraction over the raw clickstream.

Event names are compared exactly: ``App_Open`` or ``purchase `` are not
session events. These are narrow transformations with no shuffle; filters on
``eventType`` are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, Vocabulary
from clicktrail.functions.attributes import (
    attribute,
    attribute_or,
    first_key_wins,
    parse_attributes as parse_json,
)

CLICKSTREAM_COLUMNS = ["userId", "eventId", "eventTime", "eventType", "attributes"]


def session_events(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Only the events that move sessions: opens, purchases and closes."""
    return clicks.where(F.col("eventType").isin(*vocab.session_events))


def session_starts(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Only app opens, the events counted as session starts by channel reports."""
    return clicks.where(F.col("eventType") == vocab.open_event)


def parse_attributes(clicks: DataFrame) -> DataFrame:
    """Clickstream columns plus ``attributesMap``, one entry per distinct key."""
    return clicks.select(
        *CLICKSTREAM_COLUMNS, first_key_wins(parse_json("attributes")).alias("attributesMap")
    )


def campaign_tags(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Campaign and channel of every app open; NULL for anything missing."""
    m = parse_json("attributes")
    return session_starts(clicks, vocab).select(
        "userId",
        "eventTime",
        attribute(m, vocab.campaign_key).alias("campaignId"),
        attribute(m, vocab.channel_key).alias("channelId"),
    )


def with_session_labels(events: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Adds campaignId and channelId (opens) and purchaseId (purchases) with sentinels.

    A missing map or key gives the sentinel label; a key present with JSON
    null stays NULL. Other events get NULL in all three columns.
    """
    is_open = F.col("eventType") == vocab.open_event
    is_purchase = F.col("eventType") == vocab.purchase_event
    # Parse once per event in its own projection; the labels below read the
    # map three times, and inside CASE branches a repeated parse would run
    # once per branch.
    parsed = events.withColumn("_attrs", F.when(is_open | is_purchase, parse_json("attributes")))
    m = F.col("_attrs")
    kept = [c for c in events.columns if c not in ("campaignId", "channelId", "purchaseId")]
    return parsed.select(
        *kept,
        F.when(is_open, attribute_or(m, vocab.campaign_key, vocab.unknown_campaign)).alias(
            "campaignId"
        ),
        F.when(is_open, attribute_or(m, vocab.channel_key, vocab.unknown_channel)).alias(
            "channelId"
        ),
        F.when(is_purchase, attribute_or(m, vocab.purchase_key, vocab.unknown_purchase)).alias(
            "purchaseId"
        ),
    )


def attribute_defaults(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Session labels of every open and purchase event, resolved with sentinels."""
    labelled = with_session_labels(
        clicks.where(F.col("eventType").isin(vocab.open_event, vocab.purchase_event)), vocab
    )
    return labelled.select(
        "userId", "eventTime", "eventType", "campaignId", "channelId", "purchaseId"
    )


def confirmed_purchases(purchases: DataFrame) -> DataFrame:
    """Billing records whose payment is confirmed (false and NULL dropped)."""
    return purchases.where(F.col("isConfirmed"))
