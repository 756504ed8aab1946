"""Traffic, reach, funnel and path reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import activity as a
from clicktrail.sources.tables import load_click_events


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration and size of every closed segment."""
    return a.session_stats(load_click_events(spark, data_dir))


def campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users reached by each campaign through app opens."""
    return a.campaign_reach(load_click_events(spark, data_dir))


def campaign_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per campaign, for very large clickstreams."""
    return a.campaign_reach_approx(load_click_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, events and opens per UTC day."""
    return a.daily_active_users(load_click_events(spark, data_dir))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per hour and event type."""
    return a.hourly_event_counts(load_click_events(spark, data_dir))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, segments reaching open, view, cart and purchase."""
    return a.campaign_funnel(load_click_events(spark, data_dir))


def channel_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel sequences users passed through before their first attributed session."""
    return a.channel_paths(load_click_events(spark, data_dir))
