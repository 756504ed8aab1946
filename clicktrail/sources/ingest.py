"""Daily loads of the export files into tables, safe to re-run.

Each delivery day is written into its own folder (``deliveryDay=<date>``)
with overwrite, so running a day again replaces exactly what it wrote
before and never adds rows; a day cut short is simply run again.

Clickstream files: of each group of identical re-delivered files only the
smallest fileName is loaded; every line of a loaded file becomes a typed
row, and lines that do not fit the schema are also kept in a quarantine
table. The files loaded are recorded per day.

Purchase files are merged into a billing table keyed by purchase id: rows
are applied in order of delivery day, fileName and line number, and for
each id the last applied row replaces every column. Of identical
re-delivered files only the first in this order is applied, so a late copy
never undoes a correction. The merge of a day is
a grouped ``max_by`` over the previous table and the day's rows, so
applying the same day again gives the same table.

Files whose path has no readable date come after all dated ones, as the day
``UNDATED``. More of them may arrive at any time, so every run loads them anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail.sources import exports as x
from clicktrail.sources.storage import committed_batches, is_committed, new_state_folder, path_exists, stored


UNDATED = dt.date(9999, 12, 31)


def delivery_day(file_name: Column) -> Column:
    """The folder date of an export file, or ``UNDATED``."""
    return F.coalesce(x.folder_date(file_name), F.lit(UNDATED))


def delivery_days(lines: DataFrame, schema: x.ExportSchema) -> list[dt.date]:
    """The delivery days of the files under the schema's folder, in order.

    Only the list of dates reaches the driver.
    """
    days = (
        lines.where(F.col("fileName").startswith(schema.prefix))
        .select(delivery_day(F.col("fileName")).alias("day"))
        .distinct()
        .orderBy("day")
        .collect()
    )
    return [r.day for r in days]


def _day_lines(lines: DataFrame, schema: x.ExportSchema, day: dt.date) -> DataFrame:
    return lines.where(
        F.col("fileName").startswith(schema.prefix)
        & (delivery_day(F.col("fileName")) == F.lit(day))
    )


def later_copies(lines: DataFrame, order: Column) -> DataFrame:
    """The fileName of every re-delivered copy except the first in ``order``.

    There are few names next to the lines of the files, so a join with them
    sends the names to every task and leaves the lines where they are.
    """
    copies = x.export_redelivery(lines)
    firsts = copies.groupBy("group").agg(F.min_by("fileName", order).alias("_first"))
    return F.broadcast(copies.join(firsts, "group").where(F.col("fileName") != F.col("_first")).select("fileName"))


def _later_clickstream_copies(lines: DataFrame) -> DataFrame:
    undated = delivery_day(F.col("fileName")) == F.lit(UNDATED)
    return later_copies(lines, F.struct(undated, "fileName"))


def load_clickstream_day(lines: DataFrame, day: dt.date, root: str) -> None:
    """Loads one delivery day of clickstream files into ``root`` (idempotent)."""
    schema = x.CLICKSTREAM_EXPORT
    delivered = lines.where(
        F.col("fileName").startswith(schema.prefix)
        & (delivery_day(F.col("fileName")) <= F.lit(day))
    )
    skipped = _later_clickstream_copies(delivered)
    _write_clickstream_day(_day_lines(lines, schema, day).join(skipped, "fileName", "left_anti"), day, root)


def _write_clickstream_day(todays: DataFrame, day: dt.date, root: str) -> None:
    """Writes the tables of one delivery day from the lines of the files to load."""
    schema = x.CLICKSTREAM_EXPORT
    rows = x.validated(todays, schema)
    part = f"deliveryDay={day.isoformat()}"
    rows.where(F.col("problem").isNotNull()).select(
        "fileName", "lineNumber", "line", F.col("problem").alias("reason")
    ).write.mode("overwrite").parquet(f"{root}/quarantine/{part}")
    todays.groupBy("fileName").agg(F.count(F.lit(1)).alias("lines")).write.mode(
        "overwrite"
    ).parquet(f"{root}/loaded_files/{part}")
    rows.select("fileName", "lineNumber", *schema.names).write.mode("overwrite").parquet(
        f"{root}/clickstream/{part}"
    )


def ingest_clickstream(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Loads every delivery day not loaded yet, in date order, and then all undated files.

    Copies are looked for once, and the lines to load are dealt out to a folder
    for each day in one pass. So a day reads its own lines only, however many days there are.
    """
    days = [
        day
        for day in delivery_days(lines, x.CLICKSTREAM_EXPORT)
        if day == UNDATED or not is_committed(spark, f"{root}/clickstream/deliveryDay={day.isoformat()}")
    ]
    if not days:
        return
    delivered = lines.where(F.col("fileName").startswith(x.CLICKSTREAM_EXPORT.prefix))
    day_of = delivery_day(F.col("fileName"))
    todo = delivered.where(day_of.isin(days)).join(_later_clickstream_copies(delivered), "fileName", "left_anti")
    by_day = new_state_folder(spark, "clickstream-days")
    stored(todo.withColumn("day", day_of.cast("string")), "clickstream-days", by_day, "day")
    for day in days:
        folder = f"{by_day}/day={day.isoformat()}"
        # A day has no folder when all its files are copies of others.
        todays = spark.read.schema(lines.schema).parquet(folder) if path_exists(spark, folder) else lines.limit(0)
        _write_clickstream_day(todays, day, root)


def read_clickstream_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/clickstream").select(
        "fileName", "lineNumber", *x.CLICKSTREAM_EXPORT.names
    )


BILLING_COLUMNS = ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]


def _ordered_rows(rows: DataFrame) -> DataFrame:
    """Billing rows with the key that decides which of them is applied last."""
    return rows.select(
        *BILLING_COLUMNS,
        F.col("fileName").alias("sourceFile"),
        F.col("lineNumber").alias("sourceLine"),
        F.struct(
            delivery_day(F.col("fileName")).alias("d"),
            F.col("fileName").alias("f"),
            F.col("lineNumber").alias("l"),
        ).alias("_order"),
    )


def merge_purchases(previous: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """The billing table after applying ``day_rows`` on top of ``previous``."""
    fresh = _ordered_rows(day_rows.where(F.col("purchaseId").isNotNull()))
    if previous is not None:
        kept = previous.select(
            *BILLING_COLUMNS,
            "sourceFile",
            "sourceLine",
            F.struct(
                delivery_day(F.col("sourceFile")).alias("d"),
                F.col("sourceFile").alias("f"),
                F.col("sourceLine").alias("l"),
            ).alias("_order"),
        )
        fresh = kept.unionByName(fresh)
    row = F.struct(*BILLING_COLUMNS, "sourceFile", "sourceLine")
    return (
        fresh.groupBy("purchaseId")
        .agg(F.max_by(row, "_order").alias("_row"))
        .select("_row.*")
    )


def upsert_purchases(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Merges every delivery day not merged yet; returns the latest table version folder."""
    folder = f"{root}/billing"
    days = delivery_days(lines, x.PURCHASES_EXPORT)
    done = set(committed_batches(spark, folder))
    # Written once, because every day reads it.
    copies = new_state_folder(spark, "purchase-copies")
    purchases = lines.where(F.col("fileName").startswith(x.PURCHASES_EXPORT.prefix))
    later_copies(purchases, F.struct(delivery_day(F.col("fileName")), "fileName")).write.parquet(copies)
    applied = lines.join(spark.read.schema("fileName string").parquet(copies), "fileName", "left_anti")
    latest = None
    for day in days:
        version = int(day.strftime("%Y%m%d"))
        path = f"{folder}/undated-{uuid.uuid4().hex}" if day == UNDATED else f"{folder}/batch={version}"
        if version not in done:
            previous = spark.read.parquet(latest) if latest else None
            rows = x.read_export(_day_lines(applied, x.PURCHASES_EXPORT, day), x.PURCHASES_EXPORT)
            merge_purchases(previous, rows).write.mode("overwrite").parquet(path)
        latest = path
    return latest


def read_billing_table(spark: SparkSession, version_folder: str) -> DataFrame:
    return spark.read.parquet(version_folder).select(*BILLING_COLUMNS, "sourceFile")


# --- billing history -------------------------------------------------------------------

_VERSION = "purchaseId string, purchaseTime timestamp, billingCost double, isConfirmed boolean, validFrom date"


def _read_versions(spark: SparkSession, folder: str, batches: list[int]) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], _VERSION)
    return spark.read.schema(_VERSION).parquet(*[f"{folder}/batch={b}" for b in batches])


def record_purchase_history(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Appends the versions that billing records took on the delivery days not recorded yet.

    A version begins on a day after which the record's values differ from those
    of the day before. Any number of days may be recorded in one run, and the
    table is the same as with a run for each day. Finished versions are never
    rewritten: a version ends where the record's next one begins. The last
    folder is that of undated files, which every run writes anew.
    """
    folder = f"{root}/versions"
    undated = int(UNDATED.strftime("%Y%m%d"))
    done = [b for b in committed_batches(spark, folder) if b != undated]
    days = [d for d in delivery_days(lines, x.PURCHASES_EXPORT) if int(d.strftime("%Y%m%d")) > max(done, default=0)]
    purchases = lines.where(F.col("fileName").startswith(x.PURCHASES_EXPORT.prefix))
    copies = later_copies(purchases, F.struct(delivery_day(F.col("fileName")), "fileName"))
    rows = x.read_export(purchases.join(copies, "fileName", "left_anti"), x.PURCHASES_EXPORT).where("purchaseId is not null")
    by_day = (
        rows.withColumn("validFrom", delivery_day(F.col("fileName")))
        .groupBy("purchaseId", "validFrom")
        .agg(F.max_by(F.struct(*BILLING_COLUMNS[1:]), F.struct("fileName", "lineNumber")).alias("_values"))
    )
    for part in ([d for d in days if d != UNDATED], [d for d in days if d == UNDATED]):
        if not part:
            continue
        known = _read_versions(spark, folder, done)
        latest = known.groupBy("purchaseId").agg(
            F.max("validFrom").alias("validFrom"), F.max_by(F.struct(*BILLING_COLUMNS[1:]), "validFrom").alias("_values")
        )
        fresh = by_day.where(F.col("validFrom").between(F.lit(part[0]), F.lit(part[-1])))
        # A record has at most one row for each delivery day.
        previous = F.lag("_values").over(Window.partitionBy("purchaseId").orderBy("validFrom"))
        states = latest.withColumn("_new", F.lit(False)).unionByName(fresh.withColumn("_new", F.lit(True)))
        versions = states.withColumn("_previous", previous).where(F.col("_new") & ~F.col("_values").eqNullSafe(F.col("_previous")))
        batch = int(part[-1].strftime("%Y%m%d"))
        versions.select("purchaseId", "_values.*", "validFrom").write.mode("overwrite").parquet(f"{folder}/batch={batch}")
        done.append(batch)


def read_purchase_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each billing record with the days it was valid; ``validTo`` is NULL for the current one."""
    folder = f"{root}/versions"
    following = F.lead("validFrom").over(Window.partitionBy("purchaseId").orderBy("validFrom"))
    return _read_versions(spark, folder, committed_batches(spark, folder)).withColumn("validTo", following)
