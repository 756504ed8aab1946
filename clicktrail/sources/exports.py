"""Reading the legacy tab-separated export files.

The files are held as one row per line (``fileName``, ``lineNumber``,
``line``), so reading them is a narrow, fully parallel projection: every
line is split and typed on its own, with no shuffle and no per-file task.
A file's first line is its header and gives no row; a trailing carriage
return is dropped; empty lines give no row; a line's fields are its text
split at every tab, so a missing last field gives a shorter list and a
trailing tab an empty last field.

Typed sources apply ``clicktrail.functions.typed``: fields beyond the
schema are ignored, missing ones are NULL, and text failing its type is
NULL. ``quarantine`` lists the lines that do not fit their schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.typed import fails_type, typed


@dataclass(frozen=True)
class ExportSchema:
    prefix: str
    columns: tuple[tuple[str, str], ...]
    last_field_optional: bool = False

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


CLICKSTREAM_EXPORT = ExportSchema(
    prefix="exports/clickstream/",
    columns=(
        ("userId", "string"),
        ("eventId", "string"),
        ("eventTime", "timestamp"),
        ("eventType", "string"),
        ("attributes", "string"),
    ),
    last_field_optional=True,
)

PURCHASES_EXPORT = ExportSchema(
    prefix="exports/purchases/",
    columns=(
        ("purchaseId", "string"),
        ("purchaseTime", "timestamp"),
        ("billingCost", "double"),
        ("isConfirmed", "boolean"),
    ),
)

EXPORT_SCHEMAS = (CLICKSTREAM_EXPORT, PURCHASES_EXPORT)


def tsv_scan(lines: DataFrame, prefix: str = "exports/") -> DataFrame:
    """Data lines of the files under ``prefix`` split into fields."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return (
        lines.where(F.col("fileName").startswith(prefix) & (F.col("lineNumber") != 1))
        .select("fileName", "lineNumber", text.alias("_text"))
        .where(F.col("_text") != "")
        .select("fileName", "lineNumber", F.split("_text", "\t", -1).alias("fields"))
    )


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def typed_columns(schema: ExportSchema) -> list[Column]:
    return [typed(_field(i), t).alias(name) for i, (name, t) in enumerate(schema.columns)]


def read_export(lines: DataFrame, schema: ExportSchema) -> DataFrame:
    """Typed rows of every data line under the schema's folder, copies included."""
    return tsv_scan(lines, schema.prefix).select(
        "fileName", "lineNumber", *typed_columns(schema)
    )


def clickstream_source(lines: DataFrame) -> DataFrame:
    """The five declared clickstream columns from the clickstream exports."""
    return read_export(lines, CLICKSTREAM_EXPORT)


def purchases_source(lines: DataFrame) -> DataFrame:
    """The four declared billing columns from the purchase exports."""
    return read_export(lines, PURCHASES_EXPORT)


def problem(schema: ExportSchema) -> Column:
    """The first reason a split line does not fit ``schema``, or NULL when it fits."""
    n = F.size("fields")
    expected = len(schema.columns)
    count_ok = n == expected
    if schema.last_field_optional:
        count_ok = count_ok | (n == expected - 1)
    reason = F.when(~count_ok, F.lit("field_count"))
    for i, (name, type_name) in enumerate(schema.columns):
        reason = reason.when(fails_type(_field(i), type_name), F.lit(f"bad_{name}"))
    return reason


def validated(lines: DataFrame, schema: ExportSchema) -> DataFrame:
    """Typed rows of every data line with ``problem`` (NULL when the line fits)."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    split = (
        lines.where(F.col("fileName").startswith(schema.prefix) & (F.col("lineNumber") != 1))
        .withColumn("_text", text)
        .where(F.col("_text") != "")
        .withColumn("fields", F.split("_text", "\t", -1))
    )
    return split.select(
        "fileName",
        "lineNumber",
        "line",
        *typed_columns(schema),
        problem(schema).alias("problem"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Data lines of all export files that do not fit their schema, with the reason."""
    parts = [
        validated(lines, schema)
        .where(F.col("problem").isNotNull())
        .select("fileName", "lineNumber", "line", F.col("problem").alias("reason"))
        for schema in EXPORT_SCHEMAS
    ]
    return parts[0].unionByName(parts[1])


def good_rows(lines: DataFrame, schema: ExportSchema) -> DataFrame:
    """Typed rows of the lines that fit ``schema``."""
    return (
        validated(lines, schema)
        .where(F.col("problem").isNull())
        .select("fileName", "lineNumber", *schema.names)
    )


def read_tsv(spark, path: str, schema: ExportSchema) -> DataFrame:
    """Reads tab-separated files with a header straight from storage.

    Spark's CSV reader splits the files in parallel; quoting is turned off
    because raw JSON fields contain quote characters. Every field is read as
    text and then typed with the same lenient rules as ``read_export``, so
    both readers give the same rows. Empty lines are skipped, and carriage
    returns before line ends are dropped.
    """
    from pyspark.sql.types import StringType, StructField, StructType

    text_schema = StructType([StructField(name, StringType()) for name in schema.names])
    raw = (
        spark.read.schema(text_schema)
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .csv(path)
    )
    last = schema.names[-1]
    raw = raw.withColumn(last, F.regexp_replace(F.col(last), r"\r\z", ""))
    return raw.select(
        F.input_file_name().alias("fileName"),
        *[typed(F.col(name), t).alias(name) for name, t in schema.columns],
    )


def folder_date(file_name: Column) -> Column:
    """The delivery day encoded in an export path (``exports/<kind>/<yyyy-MM-dd>/...``)."""
    day = F.regexp_extract(file_name, r"/(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(day, "yyyy-MM-dd")


def export_redelivery(lines: DataFrame) -> DataFrame:
    """Files delivered more than once: each copy with its group and line count.

    Files are first grouped by a fingerprint of their content (line count
    and two order-independent sums of line hashes), computed with a
    map-side combined aggregate. Each candidate is then checked line by
    line against the group's smallest fileName with an equi-join, so no
    pairs of files are ever built and a hash collision cannot merge files
    that differ. The candidates, a row for each file, go to every task, so
    that only their lines are shuffled.
    """
    line_hash = F.xxhash64("lineNumber", "line").cast("decimal(38,0)")
    line_hash2 = F.hash("line", "lineNumber").cast("decimal(38,0)")
    files = lines.groupBy("fileName").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(line_hash).alias("_h1"),
        F.sum(line_hash2).alias("_h2"),
    )
    fingerprint = ["lines", "_h1", "_h2"]
    groups = files.groupBy(*fingerprint).agg(
        F.min("fileName").alias("group"), F.count(F.lit(1)).alias("_copies")
    )
    candidates = files.join(groups.where(F.col("_copies") > 1), fingerprint).select(
        "fileName", "group", "lines"
    )
    mine = lines.join(F.broadcast(candidates.select("fileName", "group")), "fileName").select(
        "fileName", "group", "lineNumber", "line"
    )
    leaders = groups.where(F.col("_copies") > 1).select(F.col("group").alias("fileName"))
    leader_lines = lines.join(F.broadcast(leaders), "fileName", "left_semi").select(
        F.col("fileName").alias("group"), "lineNumber", F.col("line").alias("_leader")
    )
    same = (
        mine.join(leader_lines, ["group", "lineNumber"])
        .where(F.col("line") == F.col("_leader"))
        .groupBy("fileName")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    confirmed = candidates.join(same, "fileName").where(F.col("_same") == F.col("lines"))
    # A file is reported only when its group has a confirmed copy besides the leader.
    members = confirmed.groupBy("group").agg(F.count(F.lit(1)).alias("_members"))
    return (
        confirmed.join(members.where(F.col("_members") > 1), "group")
        .select("fileName", "group", "lines")
    )
