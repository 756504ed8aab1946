"""Journey reports on small hand-built histories, and against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.functions.attributes import parse_attributes
from clicktrail.operators import journeys as J
from clicktrail.operators.attribution import attribution_with_clicks
from clicktrail.plans import journeys, journeys_sql
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA
from tests.oracle import assert_same_rows
from tests.test_sessions import T0, clicks_of, event

# Two conversions of u: a, b, a (30) and b (10); v buys through c after a; w never buys; x is only billed, unconfirmed.
HISTORY = {
    "u": "Oa C Ob C Oa P1 C Ob P2 C",
    "v": "Oa C Oc P3 C Oc C",
    "w": "Ob C",
    "x": "Ob P4 C",
}
BILLING = [("p1", T0, 30.0, True), ("p2", T0, 10.0, True), ("p3", T0, 8.0, True), ("p4", T0, 99.0, False)]


@pytest.fixture(scope="module")
def touched(spark):
    return J.touches(clicks_of(spark, HISTORY), spark.createDataFrame(BILLING, PURCHASES_SCHEMA)).cache()


def test_credit_by_touch(touched):
    rows = {r.campaignId: (r.firstRevenue, round(r.linearRevenue, 9), r.lastRevenue) for r in J.multi_touch_revenue(touched).collect()}
    assert rows == {"cmp-a": (38.0, 24.0, 30.0), "cmp-b": (10.0, 20.0, 10.0), "cmp-c": (0.0, 4.0, 8.0)}


def test_paths_of_a_busy_user_go_on_from_chunk_to_chunk(spark, touched, monkeypatch):
    monkeypatch.setattr(J, "CHUNK", 2)
    again = J.touches(clicks_of(spark, HISTORY), spark.createDataFrame(BILLING, PURCHASES_SCHEMA))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, touched.collect()))


def test_shapley_values_match_all_orders_of_the_channels(touched):
    # Worth of sets: {b} 10, {a, b} 40, {a, c} 8, {a, b, c} 48. Means of what each adds over all six orders:
    rows = {r.channelId: (r.paths, r.revenue, r.aloneRevenue) for r in J.shapley_revenue(touched).collect()}
    assert rows == {"ch-a": (2, 19.0, 0.0), "ch-b": (2, 25.0, 10.0), "ch-c": (1, 4.0, 0.0)}


def test_removal_effects_of_a_small_chain():
    # Half of the visits start with a and convert by half; the others go through b to a.
    steps = [("start", None, "channel", "a", 2), ("start", None, "channel", "b", 2), ("channel", "b", "channel", "a", 2)]
    steps += [("channel", "a", "conversion", None, 2), ("channel", "a", "end", None, 2)]
    assert J.removal_effects(steps) == pytest.approx({"a": 1.0, "b": 0.5})


def test_markov_credit_adds_up_to_the_revenue(touched):
    rows = {r.channelId: r for r in J.markov_revenue(touched).collect()}
    assert set(rows) == {"ch-a", "ch-b", "ch-c"}
    assert sum(r.revenue for r in rows.values()) == pytest.approx(48.0)
    assert all(0 < r.removalEffect <= 1 for r in rows.values())


def test_nobody_bought(spark):
    none = J.touches(clicks_of(spark, {"u": "Oa C"}), spark.createDataFrame([], PURCHASES_SCHEMA))
    assert J.multi_touch_revenue(none).count() == J.shapley_revenue(none).count() == 0
    assert [tuple(r) for r in J.markov_revenue(none).collect()] == [("ch-a", 0.0, 0.0)]


def test_campaigns_that_share_users(spark):
    clicks = clicks_of(spark, {"u": "Oa Ob Oa C", "v": "Oa Ob Oc", "w": "Oa", None: "Oa Oc", "x": "C"})
    rows = {(r.campaignA, r.campaignB): (r.sharedUsers, r.shareOfSmaller) for r in J.campaign_overlap(clicks).collect()}
    assert rows == {("cmp-a", "cmp-b"): (2, 1.0), ("cmp-a", "cmp-c"): (1, 1.0), ("cmp-b", "cmp-c"): (1, 1.0)}


def test_cohorts_by_week(spark):
    week = dt.timedelta(days=7)
    rows = [event("u", i, t) for i, t in enumerate("Oa P1 C".split())]
    rows += [event("u", 10 + i, t, T0 + week + dt.timedelta(minutes=i)) for i, t in enumerate("Ob P2 C".split())]
    rows += [event("v", 1, "Oa"), event("v", 2, "X", T0 + week)]
    clicks = spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)
    billing = spark.createDataFrame([("p1", T0, 5.0, True), ("p2", T0 + week, 7.0, True), ("p2", None, None, True)], PURCHASES_SCHEMA)
    out = J.campaign_cohorts(clicks, attribution_with_clicks(clicks, billing)).collect()
    first = dt.date(2026, 2, 23)  # T0 is a Sunday
    assert {tuple(r) for r in out} == {
        ("cmp-a", first, first, 2, 2, 5.0),
        ("cmp-a", first, first + week, 2, 2, 7.0),
        ("cmp-a", first, None, 2, 0, 0.0),
    }


CASES = {
    "multi_touch_revenue": (journeys.multi_touch_revenue, journeys_sql.MULTI_TOUCH_REVENUE),
    "campaign_overlap": (journeys.campaign_overlap, journeys_sql.CAMPAIGN_OVERLAP),
    "campaign_cohorts": (journeys.campaign_cohorts, journeys_sql.CAMPAIGN_COHORTS),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, data_root, folder, name):
    job, sql = CASES[name]
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=False)


def test_only_whole_json_objects_are_parsed(spark):
    texts = {
        '{"a": "b"}': {"a": "b"},
        ' {"a": null, "b": [1, {"c": 2}]} ': {"a": None, "b": '[1,{"c":2}]'},
        "{}": {},
        '{"a": "b"} xyz': None,
        '{"a": "b"}] xyz': None,
        '{"a": "b"}, {"c": "d"}': None,
        "{'a': 'b'}": None,
        '{"a": "b"': None,
        '[{"a": "b"}]': None,
        "": None,
        "null": None,
        "5": None,
    }
    rows = spark.createDataFrame([(t,) for t in [*texts, None]], "attributes string")
    assert {r.attributes: r.m for r in rows.select("attributes", parse_attributes().alias("m")).collect()} == texts | {None: None}
