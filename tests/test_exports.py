"""Export-file readers against DuckDB statements and hand-made lines."""

from __future__ import annotations

import pytest

from clicktrail.plans import exports, exports_sql
from clicktrail.sources import exports as x
from tests.oracle import assert_same_rows, normalized

CASES = [
    ("tsv_scan", exports.tsv_scan, exports_sql.TSV_SCAN, False),
    ("clickstream_source", exports.clickstream_source, exports_sql.CLICKSTREAM_SOURCE, False),
    ("purchases_source", exports.purchases_source, exports_sql.PURCHASES_SOURCE, False),
    ("export_quarantine", exports.export_quarantine, exports_sql.EXPORT_QUARANTINE, False),
    ("export_redelivery", exports.export_redelivery, exports_sql.EXPORT_REDELIVERY, False),
    ("attribution_from_exports", exports.attribution_from_exports, exports_sql.ATTRIBUTION_FROM_EXPORTS, True),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_export_job_matches_sql(spark, data_root, folder, name, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "fileName string, lineNumber int, line string")


def test_split_and_typing_rules(spark):
    f = "exports/purchases/2026-03-01/a.tsv"
    lines = lines_df(
        spark,
        [
            (f, 1, "﻿purchaseId\tpurchaseTime\tbillingCost\tisConfirmed\r"),
            (f, 2, "p1\t2026-03-01 8:44:29\t200\tTRUE\r"),
            (f, 3, "p2\t2026-03-01T08:44:29.5\t50.2\tfalse"),
            (f, 4, "p3\t01/03/2026 08:44\t1,200.50\tyes"),
            (f, 5, ""),
            (f, 6, "\r"),
            (f, 7, "p4\t\t\t"),
            (f, 8, "p5\t2026-03-01 8:44:29"),
        ],
    )
    got = normalized([tuple(r) for r in x.purchases_source(lines).orderBy("lineNumber").collect()])
    assert got == [
        (f, 2, "p1", "2026-03-01T08:44:29", 200.0, True),
        (f, 3, "p2", "2026-03-01T08:44:29.500000", 50.2, False),
        (f, 4, "p3", None, None, None),
        (f, 7, "p4", None, None, None),
        (f, 8, "p5", "2026-03-01T08:44:29", None, None),
    ]
    reasons = {r.lineNumber: r.reason for r in x.quarantine(lines).collect()}
    assert reasons == {4: "bad_purchaseTime", 8: "field_count"}


def test_trailing_tab_gives_empty_field(spark):
    f = "exports/clickstream/2026-03-01/a.tsv"
    lines = lines_df(spark, [(f, 1, "h"), (f, 2, "u\te\t2026-03-01 1:00:00\tapp_open\t")])
    (row,) = x.tsv_scan(lines).collect()
    assert row.fields == ["u", "e", "2026-03-01 1:00:00", "app_open", ""]
    (typed,) = x.clickstream_source(lines).collect()
    assert typed.attributes is None


def test_redelivered_copy_is_found(spark):
    a = "exports/clickstream/2026-03-01/a.tsv"
    b = "exports/clickstream/2026-03-01/a (1).tsv"
    c = "exports/clickstream/2026-03-01/c.tsv"
    rows = []
    for name in (a, b):
        rows += [(name, 1, "h"), (name, 2, "x\ty"), (name, 3, "z")]
    rows += [(c, 1, "h"), (c, 2, "z"), (c, 3, "x\ty")]
    got = sorted(tuple(r) for r in x.export_redelivery(lines_df(spark, rows)).collect())
    assert got == [(b, b, 3), (a, b, 3)]


def test_reading_files_gives_the_same_rows_as_the_line_table(spark, sf001, scratch_dir):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    files = [r.fileName for r in lines.select("fileName").distinct().collect()]
    for prefix, schema in (("exports/clickstream/", x.CLICKSTREAM_EXPORT), ("exports/purchases/", x.PURCHASES_EXPORT)):
        name = sorted(f for f in files if f.startswith(prefix))[3]
        body = [r.line for r in lines.where(lines.fileName == name).orderBy("lineNumber").collect()]
        path = f"{scratch_dir}/{prefix.strip('/').replace('/', '_')}.tsv"
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(body))
        got = x.read_tsv(spark, path, schema).drop("fileName")
        want = x.read_export(lines.where(lines.fileName == name), schema).drop("fileName", "lineNumber")
        assert sorted(normalized(map(tuple, got.collect())), key=repr) == sorted(
            normalized(map(tuple, want.collect())), key=repr
        )
