"""Streaming jobs fed file by file: results equal the batch jobs, and restarts resume."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from clicktrail.operators import sessions as S
from clicktrail.operators.activity import hourly_event_counts
from clicktrail.operators.attribution import attribute_purchases
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA
from clicktrail.streaming import jobs
from tests.oracle import normalized
from tests.test_sessions import T0, event


def _rows():
    """Two users over three arrival files; user b's open arrives last and late."""
    day = dt.timedelta(days=1)
    first = [event("a", i, t) for i, t in enumerate("Oa P1 C P2".split())]
    second = [event("a", 10 + i, t, T0 + day + dt.timedelta(seconds=i)) for i, t in enumerate("C Ob".split())]
    second += [event("b", 2, "P5", T0 + dt.timedelta(seconds=2)), event("b", 3, "C", T0 + dt.timedelta(seconds=3))]
    third = [event("b", 1, "Oc", T0 + dt.timedelta(seconds=1))]
    third += [event("a", 1, "P1")]  # an exact repeat of an earlier row
    return [first, second, third]


def _sorted(df):
    return sorted(normalized(map(tuple, df.collect())), key=repr)


def _feed(spark, folder, parts, query_of, stop_after=None):
    os.makedirs(folder, exist_ok=True)
    stream = spark.readStream.schema(CLICK_EVENTS_SCHEMA).parquet(folder)
    query = query_of(stream)
    for n, rows in enumerate(parts):
        staging = f"{folder}-staging-{uuid.uuid4().hex}"
        spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA).write.parquet(staging)
        for name in os.listdir(staging):
            if name.endswith(".parquet"):
                os.rename(f"{staging}/{name}", f"{folder}/part-{uuid.uuid4().hex}.parquet")
        if stop_after is not None and n + 1 >= stop_after:
            break
        query.processAllAvailable()
    query.processAllAvailable()
    query.stop()


def test_sessions_stream_equals_batch_and_survives_restart(spark, scratch_dir):
    parts = _rows()
    all_rows = spark.createDataFrame([r for p in parts for r in p], CLICK_EVENTS_SCHEMA)
    out, ck, src = (os.path.join(scratch_dir, n) for n in ("out", "ck", "src"))
    _feed(spark, src, parts[:2], lambda s: jobs.start_sessions(s, out, ck))
    _feed(spark, src, parts[2:], lambda s: jobs.start_sessions(s, out, ck))
    got = jobs.read_sessions(spark, out)
    want = S.purchase_sessions(all_rows)
    assert _sorted(got) == _sorted(want)


def test_event_counts_keep_odd_rows_and_no_table_of_the_users_seen(spark, scratch_dir):
    later = T0 + dt.timedelta(hours=30)
    odd = [
        (None, "1", T0, "app_open", None, T0),
        (None, "2", T0, None, None, T0),
        ("a", "3", T0, None, None, T0),
        ("a", "4", None, "app_open", None, T0),
        ("", "5", T0, "app_open", None, T0),
    ]
    parts = [odd, [("a", "6", later, "app_open", None, later), *odd[:1]], odd + [("b", "7", T0, None, None, later)]]
    all_rows = spark.createDataFrame([r for p in parts for r in p], CLICK_EVENTS_SCHEMA)
    out, ck, src = (os.path.join(scratch_dir, n) for n in ("out", "ck", "src"))
    _feed(spark, src, parts[:2], lambda s: jobs.start_event_counts(s, out, ck))
    _feed(spark, src, parts[2:], lambda s: jobs.start_event_counts(s, out, ck))
    assert _sorted(jobs.read_event_counts(spark, out)) == _sorted(hourly_event_counts(all_rows))
    assert os.listdir(out) == ["counts"]


def test_attribution_keeps_only_session_events_of_a_micro_batch(spark, scratch_dir, monkeypatch):
    kept, step = set(), jobs.inc.attribution_step

    def seen(spark, root, batch, clicks, billing, *more):
        kept.update(r.eventType for r in clicks.collect())
        step(spark, root, batch, clicks, billing, *more)

    monkeypatch.setattr(jobs.inc, "attribution_step", seen)
    browsing = [("a", "b1", T0, "search_product", None, T0), ("a", "b2", T0, None, None, T0)]
    rows = [event("a", i, t) for i, t in enumerate("Oa P1 C".split())] + browsing
    billing = spark.createDataFrame([("p1", T0, 1.0, True), ("p9", T0, 2.0, True)], PURCHASES_SCHEMA)
    out, ck, src, bills = (os.path.join(scratch_dir, n) for n in ("out", "ck", "src", "bills"))
    billing.write.parquet(bills)
    purchases = spark.readStream.schema(PURCHASES_SCHEMA).parquet(bills)
    _feed(spark, src, [rows], lambda s: jobs.start_attribution(s, purchases, out, ck))
    assert kept == {"app_open", "purchase", "app_close"}
    want = attribute_purchases(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA), billing, ordered=False)
    assert want.count() == 1 and _sorted(jobs.read_attribution(spark, out)) == _sorted(want)
