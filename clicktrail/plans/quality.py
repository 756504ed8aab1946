"""Data-quality jobs: repeated deliveries, late rows, bad rows and heavy ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.operators import quality as q
from clicktrail.sources.storage import stored
from clicktrail.sources.tables import load_click_events, load_purchases


def dedup_events(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The clickstream with exact repeated deliveries collapsed, written to ``out`` or a new state folder."""
    return stored(q.dedup_events(load_click_events(spark, data_dir)), "dedup-events", out)


def purchases_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows with exact repeats collapsed; conflicting versions stay."""
    return q.purchases_dedup(load_purchases(spark, data_dir))


def billing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids billed more than once and whether the copies disagree."""
    return q.billing_conflicts(load_purchases(spark, data_dir))


def event_validation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every click event labelled ok or with the reason it is unfit.

    Rows that are ok go to the table ``table=clean`` and all others to
    ``table=quarantine``, both under ``out`` or a new state folder.
    """
    labelled = q.event_validation(load_click_events(spark, data_dir))
    table = F.when(F.col("reason") == "ok", "clean").otherwise("quarantine")
    return stored(labelled.withColumn("table", table), "event-validation", out, "table").drop("table")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events more than an hour late, or dated after their arrival."""
    return q.late_events(load_click_events(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred user ids with the most events."""
    return q.heavy_users(load_click_events(spark, data_dir))
