"""Physical plans stay in the JVM, read only what they need and use top-k for limits."""

from __future__ import annotations

import re

from clicktrail.operators.attribution import attribute_purchases
from clicktrail.plans import attribution, events, sessions
from clicktrail.sources.tables import load_click_events, load_purchases


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_attribution_has_no_python_and_prunes_the_scan(spark, sf0001):
    rows = attribute_purchases(load_click_events(spark, sf0001), load_purchases(spark, sf0001))
    plan = plan_of(rows)
    assert "Python" not in plan and "ArrowEval" not in plan
    text = rows._jdf.queryExecution().toString()
    assert "PushedFilters: [In(eventType" in plan or "In(eventType" in text
    assert "ingestTime" not in plan


def test_events_are_shuffled_by_user_and_time_chunk(spark, sf0001):
    plan = plan_of(sessions.session_segments(spark, sf0001))
    assert re.search(r"hashpartitioning\(_uk#\d+, _un#\d+, _chunk#\d+L", plan)
    assert re.search(r"hashpartitioning\(_uk#\d+, _un#\d+, segment#\d+L", plan)


def test_top_campaigns_uses_top_k(spark, sf0001):
    plan = plan_of(attribution.top_campaigns(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_channel_report_filters_at_the_scan(spark, sf0001):
    plan = plan_of(events.top_channel(spark, sf0001))
    assert "PushedFilters: [IsNotNull(eventType), EqualTo(eventType,app_open)]" in plan
