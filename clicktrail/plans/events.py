"""Jobs over the raw clickstream and billing tables: filters, labels and channel reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import events as ev
from clicktrail.operators import reports
from clicktrail.sources.tables import load_click_events, load_purchases


def parse_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click event with its attributes parsed to a map."""
    return ev.parse_attributes(load_click_events(spark, data_dir))


def campaign_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign and channel of every app open, NULL when missing."""
    return ev.campaign_tags(load_click_events(spark, data_dir))


def attribute_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session labels of opens and purchases with the unknown sentinels."""
    return ev.attribute_defaults(load_click_events(spark, data_dir))


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only opens, purchases and closes."""
    return ev.session_events(load_click_events(spark, data_dir))


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only app opens."""
    return ev.session_starts(load_click_events(spark, data_dir))


def confirmed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing records with a confirmed payment."""
    return ev.confirmed_purchases(load_purchases(spark, data_dir))


def channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """App opens per campaign and channel, every open counted."""
    return reports.channel_sessions(load_click_events(spark, data_dir))


def channel_sessions_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """App opens per campaign and channel, counting only opens with parseable attributes."""
    return reports.channel_sessions(load_click_events(spark, data_dir), tagged_only=True)


def top_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, the channel that started the most sessions."""
    return reports.top_channel(load_click_events(spark, data_dir))


def top_channel_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """As top_channel, counting only opens with parseable attributes."""
    return reports.top_channel(load_click_events(spark, data_dir), tagged_only=True)
