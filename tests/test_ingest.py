"""Daily ingestion against DuckDB statements of the final tables, and re-runs."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.plans import ingest, ingest_sql
from clicktrail.sources import ingest as loader
from clicktrail.sources.tables import load_export_lines
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clickstream_ingest_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(ingest.clickstream_ingest(spark, data_dir), data_dir, ingest_sql.CLICKSTREAM_INGEST)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchases_upsert_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(ingest.purchases_upsert(spark, data_dir), data_dir, ingest_sql.PURCHASES_UPSERT)


def test_rerunning_a_day_adds_nothing(spark, sf0001, scratch_dir):
    lines = load_export_lines(spark, sf0001)
    root = f"{scratch_dir}/ingest"
    loader.ingest_clickstream(spark, lines, root)
    before = sorted(normalized(map(tuple, loader.read_clickstream_table(spark, root).collect())), key=repr)
    days = loader.delivery_days(lines, loader.x.CLICKSTREAM_EXPORT)
    loader.load_clickstream_day(lines, days[len(days) // 2], root)
    after = sorted(normalized(map(tuple, loader.read_clickstream_table(spark, root).collect())), key=repr)
    assert before == after


def test_applying_purchases_again_changes_nothing(spark, sf0001, scratch_dir):
    lines = load_export_lines(spark, sf0001)
    root = f"{scratch_dir}/upsert"
    latest = loader.upsert_purchases(spark, lines, root)
    table = spark.read.parquet(latest)
    rows = loader.x.read_export(lines, loader.x.PURCHASES_EXPORT)
    again = loader.merge_purchases(table, rows)
    key = lambda df: sorted(normalized(map(tuple, df.select(*loader.BILLING_COLUMNS, "sourceFile").collect())), key=repr)
    assert key(table) == key(again)


def _export(spark, folder, files):
    """A folder whose ``export_lines`` table holds ``files``, by name; their rows are made up."""
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "fileName string, lineNumber int, line string").toPandas().to_parquet(f"{folder}/export_lines.parquet")
    return folder


PURCHASE_HEADER = "purchaseId\tpurchaseTime\tbillingCost\tisConfirmed"


def test_a_late_copy_does_not_undo_a_correction(spark, scratch_dir):
    first = [PURCHASE_HEADER, "p1\t2020-01-01 10:00:00\t10.0\tFALSE", "p2\t2020-01-01 11:00:00\t5.0\tTRUE"]
    data_dir = _export(spark, scratch_dir, {
        "exports/purchases/2020-01-01/a.tsv": first,
        "exports/purchases/2020-01-02/a.tsv": [PURCHASE_HEADER, "p1\t2020-01-01 10:00:00\t12.5\tTRUE"],
        "exports/purchases/2020-01-03/a.tsv": first,
    })
    table = ingest.purchases_upsert(spark, data_dir)
    assert {r["purchaseId"]: (r["billingCost"], r["isConfirmed"]) for r in table.collect()} == {"p1": (12.5, True), "p2": (5.0, True)}
    assert_same_rows(table, data_dir, ingest_sql.PURCHASES_UPSERT)


def test_undated_files_are_loaded_last(spark, scratch_dir):
    event = "userId\teventId\teventTime\teventType\tattributes", "u1\t1\t2020-01-01 10:00:00\tapp_open\t"
    data_dir = _export(spark, scratch_dir, {
        "exports/clickstream/2020-01-01/a.tsv": event,
        "exports/clickstream/0-copy.tsv": event,
        "exports/clickstream/2020-13-01/a.tsv": [event[0], "u2\t1\t2020-01-01 10:00:00\tapp_open\t"],
        "exports/purchases/2020-01-01/a.tsv": [PURCHASE_HEADER, "p1\t2020-01-01 10:00:00\t10.0\tFALSE"],
        "exports/purchases/a.tsv": [PURCHASE_HEADER, "p1\t2020-01-01 10:00:00\t12.5\tTRUE"],
    })
    events, billing = ingest.clickstream_ingest(spark, data_dir), ingest.purchases_upsert(spark, data_dir)
    assert sorted(r["fileName"] for r in events.collect()) == ["exports/clickstream/2020-01-01/a.tsv", "exports/clickstream/2020-13-01/a.tsv"]
    assert [r["billingCost"] for r in billing.collect()] == [12.5]
    assert_same_rows(events, data_dir, ingest_sql.CLICKSTREAM_INGEST)
    assert_same_rows(billing, data_dir, ingest_sql.PURCHASES_UPSERT)


def test_copies_are_looked_for_once_for_all_days(spark, scratch_dir, monkeypatch):
    event = "userId\teventId\teventTime\teventType\tattributes", "u1\t1\t2020-01-01 10:00:00\tapp_open\t"
    files = {f"exports/clickstream/2020-01-0{day}/a.tsv": [*event, f"u{day % 3}\t2\t\tapp_close\t"] for day in range(1, 5)}
    data_dir = _export(spark, scratch_dir, files)
    searches, search = [], loader.x.export_redelivery
    monkeypatch.setattr(loader.x, "export_redelivery", lambda lines: searches.append(1) or search(lines))
    events = ingest.clickstream_ingest(spark, data_dir)
    assert len(searches) == 1
    assert {r["fileName"] for r in events.collect()} == set(sorted(files)[:3])
    assert_same_rows(events, data_dir, ingest_sql.CLICKSTREAM_INGEST)


def test_lines_are_not_moved_to_leave_out_copies(spark, sf0001):
    lines = load_export_lines(spark, sf0001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables above it
    try:
        plan = lines.join(loader.later_copies(lines, lines.fileName), "fileName", "left_anti")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [line for line in plan.splitlines() if "Join [fileName" in line and ("LeftAnti" in line or "LeftSemi" in line)]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_purchases_history_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(ingest.purchases_history(spark, data_dir), data_dir, ingest_sql.PURCHASES_HISTORY)


def test_nightly_report_matches_sql(spark, sf0001):
    assert_same_rows(ingest.nightly_campaign_report(spark, sf0001), sf0001, ingest_sql.NIGHTLY_CAMPAIGN_REPORT)


def test_versions_of_a_purchase(spark, scratch_dir):
    """Made-up corrections: p1 changes and changes back, p2 is only repeated; recorded at once, and as the days arrive."""
    paid, open_ = "p1\t2020-01-01 10:00:00\t10.0\tTRUE", "p1\t2020-01-01 10:00:00\t10.0\tFALSE"
    other = "p2\t2020-01-01 11:00:00\t\tTRUE"
    files = {
        "exports/purchases/2020-01-01/a.tsv": [PURCHASE_HEADER, paid, open_, other],
        "exports/purchases/2020-01-02/b.tsv": [PURCHASE_HEADER, other, paid],
        "exports/purchases/2020-01-03/a (1).tsv": [PURCHASE_HEADER, paid, open_, other],
        "exports/purchases/2020-01-04/c.tsv": [PURCHASE_HEADER, open_],
        "exports/purchases/c.tsv": [PURCHASE_HEADER, open_, paid],
    }
    lines = load_export_lines(spark, _export(spark, scratch_dir, files))
    day = lambda n: dt.date(2020, 1, n)
    expected = {
        ("p1", False, day(1), day(2)), ("p1", True, day(2), day(4)), ("p1", False, day(4), loader.UNDATED),
        ("p1", True, loader.UNDATED, None), ("p2", True, day(1), None),
    }
    for name, ends in (("once", [4]), ("daily", [1, 2, 2, 3, 4, 4])):
        for end in ends:
            loader.record_purchase_history(spark, lines.where(loader.delivery_day(lines.fileName) <= day(end)), f"{scratch_dir}/{name}")
        loader.record_purchase_history(spark, lines, f"{scratch_dir}/{name}")
        rows = loader.read_purchase_history(spark, f"{scratch_dir}/{name}").collect()
        assert {(r.purchaseId, r.isConfirmed, r.validFrom, r.validTo) for r in rows} == expected and len(rows) == len(expected)
