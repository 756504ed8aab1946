"""Jobs that reconcile billing with sessions and summarise users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import reconciliation as r
from clicktrail.operators.attribution import attribution_with_clicks
from clicktrail.sources.tables import load_click_events, load_purchases


def unattributed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billing rows that no emitted session claims, with the reason."""
    return r.unattributed_purchases(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def unmatched_purchase_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase ids of emitted sessions without a billing record."""
    return r.unmatched_purchase_events(
        load_click_events(spark, data_dir), load_purchases(spark, data_dir)
    )


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue split into attributed, orphan, leading, unclosed and unclicked."""
    return r.revenue_by_status(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def billing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between each attributed purchase click and its billing record."""
    return r.billing_delay(
        attribution_with_clicks(load_click_events(spark, data_dir), load_purchases(spark, data_dir))
    )


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: emitted sessions, attributed purchases and confirmed revenue."""
    return r.user_purchase_summary(load_click_events(spark, data_dir), load_purchases(spark, data_dir))


def users_without_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users who never produced an emitted session."""
    return r.users_without_sessions(load_click_events(spark, data_dir))


def campaign_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign: opens, attributed sessions, confirmed purchases and conversion."""
    return r.campaign_conversion(load_click_events(spark, data_dir), load_purchases(spark, data_dir))
