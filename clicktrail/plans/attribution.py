"""The flagship attribution job and the revenue reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import attribution as attr
from clicktrail.operators import reports
from clicktrail.sources.storage import stored
from clicktrail.sources.tables import load_click_events, load_purchases


def _attribution(spark: SparkSession, data_dir: str, ordered: bool) -> DataFrame:
    return attr.attribute_purchases(
        load_click_events(spark, data_dir), load_purchases(spark, data_dir), ordered=ordered
    )


def purchase_attribution(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every billing record matched to the session, campaign and channel that produced it.

    The attribution table is written to ``out``, or to a new state folder, and
    the result is read from it, in order of billing time.
    """
    table = stored(_attribution(spark, data_dir, ordered=False), "purchase-attribution", out)
    return table.orderBy(*attr.attribution_order())


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty attribution rows in billing-time order."""
    return reports.preview(_attribution(spark, data_dir, ordered=True), 20)


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten campaigns with the most confirmed attributed revenue."""
    return reports.top_campaigns(_attribution(spark, data_dir, ordered=False), 10)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed attributed revenue of every campaign."""
    return reports.campaign_revenue(_attribution(spark, data_dir, ordered=False))


def campaign_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed attributed revenue per campaign and UTC billing day."""
    return reports.campaign_revenue_daily(_attribution(spark, data_dir, ordered=False))


def top_campaigns_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best campaigns of each billing day."""
    return reports.top_campaigns_per_day(_attribution(spark, data_dir, ordered=False), 3)


def campaign_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All campaigns ranked by confirmed revenue with their share of the total."""
    return reports.campaign_revenue_rank(_attribution(spark, data_dir, ordered=False))


def channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed attributed revenue per channel."""
    return reports.channel_revenue(_attribution(spark, data_dir, ordered=False))


def campaign_channel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirmed revenue per campaign and channel with subtotals and a grand total."""
    return reports.campaign_channel_rollup(_attribution(spark, data_dir, ordered=False))
