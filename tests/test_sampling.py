"""Approximate jobs checked against exact answers computed by brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from clicktrail.plans import activity, attribution, sampling
from clicktrail.sources.tables import load_click_events


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    want_rank = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    assert ranks, f"{got} is not one of the values"
    assert any(abs(r - want_rank) <= slack for r in ranks), (got, want_rank, n)


def test_billing_cost_quantiles_within_rank_bounds(spark, sf001):
    rows = attribution.purchase_attribution(spark, sf001).collect()
    groups = defaultdict(list)
    for r in rows:
        if r.isConfirmed and r.billingCost is not None:
            groups[r.campaignId].append(r.billingCost)
    got = sampling.billing_cost_quantiles(spark, sf001).collect()
    assert {r.campaignId for r in got} == set(groups)
    for r in got:
        assert r.purchases == len(groups[r.campaignId])
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _rank_ok(groups[r.campaignId], q, v)


def test_session_duration_quantiles_within_rank_bounds(spark, sf001):
    stats = {(r.userId, r.segment): r for r in activity.session_stats(spark, sf001).collect()}
    from clicktrail.plans import sessions

    groups = defaultdict(list)
    for s in sessions.session_segments(spark, sf001).collect():
        st = stats.get((s.userId, s.segment))
        if s.status == "attributed" and st is not None and st.seconds is not None:
            groups[s.campaignId].append(st.seconds)
    got = sampling.session_duration_quantiles(spark, sf001).collect()
    assert {r.campaignId for r in got} == set(groups)
    for r in got:
        assert r.sessions == len(groups[r.campaignId])
        _rank_ok(groups[r.campaignId], 0.5, r.p50)
        _rank_ok(groups[r.campaignId], 0.9, r.p90)


def test_campaign_reach_approx_close_to_exact(spark, sf001):
    exact = {r.campaignId: r for r in activity.campaign_reach(spark, sf001).collect()}
    approx = {r.campaignId: r for r in activity.campaign_reach_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a.opens == e.opens
        bound = 2 if e.users < 40 else 0.05 * e.users
        assert abs(a.users - e.users) <= bound


def test_event_sample_is_reproducible_and_within_bounds(spark, sf001):
    clicks = load_click_events(spark, sf001)
    first = sampling.event_sample(spark, sf001)
    again = sampling.event_sample(spark, sf001)
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(
        map(tuple, again.collect()), key=repr
    )
    totals = {r.eventType: r["count"] for r in clicks.groupBy("eventType").count().collect()}
    kept = {r.eventType: r["count"] for r in first.groupBy("eventType").count().collect()}
    f = 0.01
    for t, n in totals.items():
        k = kept.get(t, 0)
        assert abs(k - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1, (t, k, n)


def test_event_sample_does_not_depend_on_how_files_are_split(spark, sf001):
    setting, samples = "spark.sql.files.maxPartitionBytes", []
    before = spark.conf.get(setting)
    try:
        for size in ("128m", "100k"):
            spark.conf.set(setting, size)
            samples.append(sorted(map(repr, sampling.event_sample(spark, sf001).collect())))
    finally:
        spark.conf.set(setting, before)
    assert samples[0] == samples[1]
    total = load_click_events(spark, sf001).count()
    assert abs(len(samples[0]) - 0.01 * total) <= 4 * math.sqrt(0.0099 * total) + 1
