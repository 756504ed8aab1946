"""Jobs over the raw tab-separated export files held in ``export_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators.attribution import attribute_purchases, attribution_order
from clicktrail.sources import exports as x
from clicktrail.sources.storage import new_state_folder, stored
from clicktrail.sources.tables import load_export_lines


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every data line of every export file, split into fields."""
    return x.tsv_scan(load_export_lines(spark, data_dir))


def clickstream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clickstream exports read into the five declared columns."""
    return x.clickstream_source(load_export_lines(spark, data_dir))


def purchases_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase exports read into the four declared billing columns."""
    return x.purchases_source(load_export_lines(spark, data_dir))


def export_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export lines that do not fit their schema, with the reason.

    Writes them to the table ``quarantine``, and the typed rows of all other lines
    to ``clickstream`` and ``purchases``, under ``out`` or a new state folder.
    """
    lines = load_export_lines(spark, data_dir)
    out = out or new_state_folder(spark, "export-quarantine")
    for name, schema in (("clickstream", x.CLICKSTREAM_EXPORT), ("purchases", x.PURCHASES_EXPORT)):
        stored(x.good_rows(lines, schema), "export-quarantine", f"{out}/{name}")
    return stored(x.quarantine(lines), "export-quarantine", f"{out}/quarantine")


def export_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files delivered more than once."""
    return x.export_redelivery(load_export_lines(spark, data_dir))


def attribution_from_exports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The whole attribution computed from the export files instead of the tables.

    Every data line counts: a field that doesn't fit its type is NULL, so a
    bad field never loses an event that ends or labels a session. Every
    delivered file counts too, re-delivered copies included. Writes the tables
    ``attribution`` and ``quarantine``, which lists the lines with such fields,
    under ``out`` or a new state folder.
    """
    lines = load_export_lines(spark, data_dir)
    clicks = x.clickstream_source(lines)
    purchases = x.purchases_source(lines)
    out = out or new_state_folder(spark, "attribution-from-exports")
    stored(x.quarantine(lines), "attribution-from-exports", f"{out}/quarantine")
    table = stored(attribute_purchases(clicks, purchases, ordered=False), "attribution-from-exports", f"{out}/attribution")
    return table.orderBy(*attribution_order())
