"""Reports on visits, searches and repeated purchases: small made-up histories, and their SQL statements."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json

import pytest

from clicktrail.config import TUNING
from clicktrail.operators import visits as V
from clicktrail.plans import visits, visits_sql
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA
from tests.oracle import assert_same_rows
from tests.test_sessions import T0, clicks_of, event


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def shown(time):
    """A time as collected rows show it, in the machine's own zone."""
    return time.astimezone().replace(tzinfo=None)


def billing_of(spark, rows):
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


@pytest.mark.parametrize("chunk_seconds", [900, 2, 0])
def test_history_before_each_visit(spark, chunk_seconds):
    # Seconds:                  0  1  2 3  4  5 6  7 8  9
    clicks = clicks_of(spark, {"u": "Oa P1 C Ob P2 C P3 C Oc Oa"})
    # p1 is billed at once and again after the second visit opened; p2 isn't confirmed; p3 has no cost.
    billing = billing_of(spark, [("p1", at(1), 5.0, True), ("p1", at(3), 7.0, True), ("p2", at(4), 9.0, False), ("p3", at(6), None, True), ("p3", None, 4.0, True)])
    rows = V.visit_history(clicks, billing, tuning=dataclasses.replace(TUNING, chunk_seconds=chunk_seconds)).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [
        (0, shown(T0), "cmp-a", "ch-a", 0, None, 0, 0.0, True),
        (1, shown(at(3)), "cmp-b", "ch-b", 1, 1.0, 1, 5.0, True),
        (3, shown(at(8)), "cmp-c", "ch-c", 2, 1.0, 3, 12.0, False),
    ]


def test_a_visit_without_a_time_has_no_earlier_purchases(spark):
    rows = [event("u", 1, "Oa"), event("u", 2, "C")]
    rows = [(*r[:2], None, *r[3:]) for r in rows] + [event("u", 3, "P1"), event("u", 4, "C")]
    out = V.visit_history(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA), billing_of(spark, [("p1", T0, 1.0, True)])).collect()
    assert [(r.segment, r.openTime, r.secondsAway, r.earlierPurchases, r.earlierRevenue) for r in out] == [(0, None, None, 0, 0.0)]


def search(user, i, phrase):
    return (user, str(i), at(i), "search_product", json.dumps({"query": phrase}), at(i))


def test_what_searches_sell(spark):
    rows = [event("u", 0, "Oa"), search("u", 1, " Yoga "), search("u", 2, "yoga"), search("u", 3, "red shoe"), event("u", 4, "P1"), event("u", 5, "C")]
    rows += [search("u", 6, "YOGA"), search(None, 1, "yoga"), search(None, 2, "  "), search(None, 3, None), event(None, 4, "X")]
    billing = billing_of(spark, [("p1", T0, 5.0, True), ("p1", T0, 5.0, True), ("p1", T0, 90.0, False)])
    out = V.search_revenue(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA), billing).collect()
    assert {tuple(r) for r in out} == {("yoga", 4, 3, 1, 10.0), ("red shoe", 1, 1, 1, 10.0)}


def test_repeats_count_once_in_net_revenue(spark):
    clicks = clicks_of(spark, {"u": "Oa P1 P1 C Ob P1 P2 C", "v": "X X X X Oc P3 C"})
    billing = billing_of(spark, [("p1", at(0), 5.0, True), ("p1", at(1), 6.0, True), ("p2", at(0), 3.0, True), ("p2", at(1), 3.0, False), ("p3", None, None, True)])
    out = {r.campaignId: tuple(r)[1:] for r in V.revenue_overcount(clicks, billing).collect()}
    assert out == {"cmp-a": (4, 22.0, 1, 6.0), "cmp-b": (3, 14.0, 0, 0.0), "cmp-c": (1, 0.0, 1, 0.0)}


CASES = {
    "visit_history": (visits.visit_history, visits_sql.VISIT_HISTORY),
    "search_revenue": (visits.search_revenue, visits_sql.SEARCH_REVENUE),
    "revenue_overcount": (visits.revenue_overcount, visits_sql.REVENUE_OVERCOUNT),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql)
