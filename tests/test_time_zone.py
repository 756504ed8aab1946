"""Reports bucket times by UTC whatever the session's time zone."""

from __future__ import annotations

from clicktrail.plans import activity, attribution
from tests.oracle import normalized


def _rows(df):
    return sorted(normalized(map(tuple, df.collect())), key=repr)


def test_day_and_hour_buckets_ignore_session_time_zone(spark, sf0001):
    jobs = [activity.daily_active_users, activity.hourly_event_counts, attribution.campaign_revenue_daily]
    utc = [_rows(job(spark, sf0001)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = [_rows(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
