"""Each job against its DuckDB statement, over the sf0.01 tables and the odd tables.

The odd tables repeat rows and keys and add NULLs; sf0.01 exercises every
segment status, the top-ten limit and both channel counting modes.
"""

from __future__ import annotations

import pytest

from clicktrail.plans import (
    activity,
    activity_sql,
    attribution,
    attribution_sql,
    events,
    events_sql,
    quality,
    quality_sql,
    reconciliation,
    reconciliation_sql,
    sessions,
    sessions_sql,
)
from tests.oracle import assert_same_rows

CASES = [
    ("purchase_attribution", attribution.purchase_attribution, attribution_sql.PURCHASE_ATTRIBUTION, True),
    ("top_campaigns", attribution.top_campaigns, attribution_sql.TOP_CAMPAIGNS, True),
    ("campaign_revenue", attribution.campaign_revenue, attribution_sql.CAMPAIGN_REVENUE, False),
    ("campaign_revenue_daily", attribution.campaign_revenue_daily, attribution_sql.CAMPAIGN_REVENUE_DAILY, False),
    ("top_campaigns_per_day", attribution.top_campaigns_per_day, attribution_sql.TOP_CAMPAIGNS_PER_DAY, False),
    ("campaign_revenue_rank", attribution.campaign_revenue_rank, attribution_sql.CAMPAIGN_REVENUE_RANK, False),
    ("channel_revenue", attribution.channel_revenue, attribution_sql.CHANNEL_REVENUE, False),
    ("campaign_channel_rollup", attribution.campaign_channel_rollup, attribution_sql.CAMPAIGN_CHANNEL_ROLLUP, False),
    ("session_segments", sessions.session_segments, sessions_sql.SESSION_SEGMENTS, False),
    ("session_campaign", sessions.session_campaign, sessions_sql.SESSION_CAMPAIGN, False),
    ("purchase_sessions", sessions.purchase_sessions, sessions_sql.PURCHASE_SESSIONS, False),
    ("orphan_sessions", sessions.orphan_sessions, sessions_sql.ORPHAN_SESSIONS, False),
    ("leading_purchases", sessions.leading_purchases, sessions_sql.LEADING_PURCHASES, False),
    ("unclosed_sessions", sessions.unclosed_sessions, sessions_sql.UNCLOSED_SESSIONS, False),
    ("session_purchases", sessions.session_purchases, sessions_sql.SESSION_PURCHASES, False),
    ("session_ids", sessions.session_ids, sessions_sql.SESSION_IDS, False),
    ("inline_sessions", sessions.inline_sessions, sessions_sql.INLINE_SESSIONS, False),
    ("session_events", events.session_events, events_sql.SESSION_EVENTS, False),
    ("session_starts", events.session_starts, events_sql.SESSION_STARTS, False),
    ("confirmed_purchases", events.confirmed_purchases, events_sql.CONFIRMED_PURCHASES, False),
    ("campaign_tags", events.campaign_tags, events_sql.CAMPAIGN_TAGS, False),
    ("attribute_defaults", events.attribute_defaults, events_sql.ATTRIBUTE_DEFAULTS, False),
    ("channel_sessions", events.channel_sessions, events_sql.CHANNEL_SESSIONS, False),
    ("channel_sessions_tagged", events.channel_sessions_tagged, events_sql.CHANNEL_SESSIONS_TAGGED, False),
    ("top_channel", events.top_channel, events_sql.TOP_CHANNEL, True),
    ("top_channel_tagged", events.top_channel_tagged, events_sql.TOP_CHANNEL_TAGGED, True),
    ("dedup_events", quality.dedup_events, quality_sql.DEDUP_EVENTS, False),
    ("purchases_dedup", quality.purchases_dedup, quality_sql.PURCHASES_DEDUP, False),
    ("billing_conflicts", quality.billing_conflicts, quality_sql.BILLING_CONFLICTS, False),
    ("event_validation", quality.event_validation, quality_sql.EVENT_VALIDATION, False),
    ("late_events", quality.late_events, quality_sql.LATE_EVENTS, False),
    ("heavy_users", quality.heavy_users, quality_sql.HEAVY_USERS, False),
    ("unattributed_purchases", reconciliation.unattributed_purchases, reconciliation_sql.UNATTRIBUTED_PURCHASES, False),
    ("revenue_by_status", reconciliation.revenue_by_status, reconciliation_sql.REVENUE_BY_STATUS, False),
    ("unmatched_purchase_events", reconciliation.unmatched_purchase_events, reconciliation_sql.UNMATCHED_PURCHASE_EVENTS, False),
    ("billing_delay", reconciliation.billing_delay, reconciliation_sql.BILLING_DELAY, False),
    ("user_purchase_summary", reconciliation.user_purchase_summary, reconciliation_sql.USER_PURCHASE_SUMMARY, False),
    ("users_without_sessions", reconciliation.users_without_sessions, reconciliation_sql.USERS_WITHOUT_SESSIONS, False),
    ("campaign_conversion", reconciliation.campaign_conversion, reconciliation_sql.CAMPAIGN_CONVERSION, False),
    ("session_stats", activity.session_stats, activity_sql.SESSION_STATS, False),
    ("campaign_reach", activity.campaign_reach, activity_sql.CAMPAIGN_REACH, False),
    ("daily_active_users", activity.daily_active_users, activity_sql.DAILY_ACTIVE_USERS, False),
    ("hourly_event_counts", activity.hourly_event_counts, activity_sql.HOURLY_EVENT_COUNTS, False),
    ("campaign_funnel", activity.campaign_funnel, activity_sql.CAMPAIGN_FUNNEL, False),
    ("channel_paths", activity.channel_paths, activity_sql.CHANNEL_PATHS, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, job, sql, ordered):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_sessionize_events_matches_sql(spark, sf001):
    # Exact duplicate rows may swap places, so pos is compared per distinct row.
    df = sessions.sessionize_events(spark, sf001)
    assert_same_rows(df, sf001, sessions_sql.SESSIONIZE_EVENTS, ignore=("pos",))
