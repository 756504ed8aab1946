"""Reports on how users come to buy, and on which campaigns share or keep them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import journeys
from clicktrail.operators.attribution import attribution_with_clicks
from clicktrail.sources.tables import load_click_events, load_purchases


def _touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.touches(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def multi_touch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and channel under first-touch, linear and last-touch credit."""
    return journeys.multi_touch_revenue(_touches(spark, data_dir))


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per channel, by what would be lost without it."""
    return journeys.markov_revenue(_touches(spark, data_dir))


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per channel, by the Shapley values of channel sets."""
    return journeys.shapley_revenue(_touches(spark, data_dir))


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users that each pair of campaigns has in common."""
    return journeys.campaign_overlap(load_click_events(spark, data_dir))


def campaign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users each campaign first brought in, followed week by week."""
    clicks = load_click_events(spark, data_dir)
    return journeys.campaign_cohorts(clicks, attribution_with_clicks(clicks, load_purchases(spark, data_dir)))
