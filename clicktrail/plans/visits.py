"""Reports on visits, searches and repeated purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import visits
from clicktrail.sources.tables import load_click_events, load_purchases


def visit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit with what the user had done and paid before it."""
    return visits.visit_history(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def search_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the sessions behind each search phrase bought."""
    return visits.search_revenue(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def revenue_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported revenue of each campaign against revenue with every purchase counted once."""
    return visits.revenue_overcount(load_click_events(spark, data_dir), load_purchases(spark, data_dir))
