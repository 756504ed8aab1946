"""Jobs that leave tables behind: what they write is whole, and it is what they return."""

from __future__ import annotations

from pyspark.sql import functions as F

from clicktrail.plans import attribution, exports, quality
from clicktrail.sources.tables import load_click_events, load_export_lines
from tests.oracle import normalized


def rows_of(df):
    return sorted(normalized(map(tuple, df.collect())), key=repr)


def test_attribution_table(spark, odd, scratch_dir):
    result = attribution.purchase_attribution(spark, odd, f"{scratch_dir}/attribution")
    written = spark.read.parquet(f"{scratch_dir}/attribution")
    assert written.columns == result.columns and written.count() > 0
    assert rows_of(written) == rows_of(result)


def test_deduplicated_table(spark, odd, scratch_dir):
    result = quality.dedup_events(spark, odd, f"{scratch_dir}/events")
    written = spark.read.parquet(f"{scratch_dir}/events")
    assert written.agg(F.sum("copies")).first()[0] == load_click_events(spark, odd).count()
    assert rows_of(written) == rows_of(result)


def test_clean_and_quarantined_events_add_up(spark, odd, scratch_dir):
    result = quality.event_validation(spark, odd, f"{scratch_dir}/checked")
    clean, bad = (spark.read.parquet(f"{scratch_dir}/checked/table={name}") for name in ("clean", "quarantine"))
    assert {r.reason for r in clean.select("reason").distinct().collect()} == {"ok"}
    assert bad.where("reason = 'ok'").count() == 0 and bad.count() > 0
    assert rows_of(clean.unionByName(bad).drop("reason")) == rows_of(load_click_events(spark, odd))
    assert rows_of(clean.unionByName(bad)) == rows_of(result)


def test_typed_and_quarantined_lines_add_up(spark, odd, scratch_dir):
    result = exports.export_quarantine(spark, odd, f"{scratch_dir}/exports")
    tables = {name: spark.read.parquet(f"{scratch_dir}/exports/{name}") for name in ("clickstream", "purchases", "quarantine")}
    lines = load_export_lines(spark, odd).where("lineNumber > 1").where(~F.col("line").isin("", "\r"))
    places = [table.select("fileName", "lineNumber") for table in tables.values()]
    assert all(table.count() > 0 for table in tables.values())
    assert rows_of(places[0].union(places[1]).union(places[2])) == rows_of(lines.select("fileName", "lineNumber"))
    assert rows_of(tables["quarantine"]) == rows_of(result)


def test_attribution_from_exports_leaves_its_tables(spark, odd, scratch_dir):
    result = exports.attribution_from_exports(spark, odd, f"{scratch_dir}/run")
    assert rows_of(spark.read.parquet(f"{scratch_dir}/run/attribution")) == rows_of(result)
    assert rows_of(spark.read.parquet(f"{scratch_dir}/run/quarantine")) == rows_of(exports.export_quarantine(spark, odd))
