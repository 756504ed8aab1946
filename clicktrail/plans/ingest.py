"""Daily ingestion jobs over the raw export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import reports
from clicktrail.operators.attribution import attribute_purchases
from clicktrail.sources import ingest
from clicktrail.sources.storage import new_state_folder
from clicktrail.sources.tables import load_export_lines


def clickstream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream table after loading every delivery day once."""
    root = new_state_folder(spark, "clickstream-ingest")
    ingest.ingest_clickstream(spark, load_export_lines(spark, data_dir), root)
    return ingest.read_clickstream_table(spark, root)


def purchases_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The billing table after merging every delivery day, later days overriding earlier."""
    root = new_state_folder(spark, "purchases-upsert")
    latest = ingest.upsert_purchases(spark, load_export_lines(spark, data_dir), root)
    return ingest.read_billing_table(spark, latest)


def purchases_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each billing record, so that a report of any past day can be made again."""
    root = new_state_folder(spark, "purchases-history")
    ingest.record_purchase_history(spark, load_export_lines(spark, data_dir), root)
    return ingest.read_purchase_history(spark, root)


def nightly_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw export files to the campaign report in one run, with every repeat counted once.

    The clickstream, quarantine and billing tables stay in a state folder, the
    attribution and the report in another.
    """
    root = new_state_folder(spark, "nightly-report")
    return nightly_run(spark, load_export_lines(spark, data_dir), root)


def nightly_run(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Loads what was delivered since the last run on ``root``, and writes the attribution and the report.

    Each run writes its two result tables to a folder of its own, so that readers of an earlier run's keep theirs.
    """
    ingest.ingest_clickstream(spark, lines, root)
    billing = ingest.read_billing_table(spark, ingest.upsert_purchases(spark, lines, root))
    events = ingest.read_clickstream_table(spark, root).drop("fileName", "lineNumber").distinct()
    version = new_state_folder(spark, "nightly-tables")
    attribute_purchases(events, billing, ordered=False).write.parquet(f"{version}/attribution")
    attribution = spark.read.parquet(f"{version}/attribution")
    reports.campaign_summary(events, attribution).write.parquet(f"{version}/campaign_report")
    return spark.read.parquet(f"{version}/campaign_report")
