"""Jobs that learn from past sessions and payments.

What a model reads several times is written first, to a new folder under the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import forecast, models
from clicktrail.operators.attribution import attribute_purchases
from clicktrail.operators.reports import campaign_revenue_daily
from clicktrail.sources.storage import stored
from clicktrail.sources.tables import load_click_events, load_purchases


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each opened session ends in a purchase."""
    return models.purchase_propensity(stored(models.opened_sessions(load_click_events(spark, data_dir)), "purchase-propensity"))


def confirmation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each billing record is confirmed."""
    rows = models.billing_features(load_click_events(spark, data_dir), load_purchases(spark, data_dir))
    return models.confirmation_scores(stored(rows, "confirmation-model"))


def campaign_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaigns grouped by channel mix, conversion and revenue."""
    clicks = load_click_events(spark, data_dir)
    attribution = attribute_purchases(clicks, load_purchases(spark, data_dir), ordered=False)
    return models.campaign_clusters(stored(models.campaign_profiles(clicks, attribution), "campaign-clustering"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's confirmed revenue on the next seven days."""
    attribution = attribute_purchases(load_click_events(spark, data_dir), load_purchases(spark, data_dir), ordered=False)
    return forecast.revenue_forecast(stored(campaign_revenue_daily(attribution), "revenue-forecast"))
