"""Sampling and approximate-distribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import sampling
from clicktrail.operators.attribution import attribute_purchases
from clicktrail.sources.tables import load_click_events, load_purchases


def event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About one percent of the clickstream, the same rows for the same seed."""
    return sampling.event_sample(load_click_events(spark, data_dir))


def session_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile session length per campaign."""
    return sampling.session_duration_quantiles(load_click_events(spark, data_dir))


def billing_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of confirmed purchase amounts per campaign."""
    attribution = attribute_purchases(
        load_click_events(spark, data_dir), load_purchases(spark, data_dir), ordered=False
    )
    return sampling.billing_cost_quantiles(attribution)
