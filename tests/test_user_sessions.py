"""Per-user session lists checked against the emitted sessions, by brute force."""

from __future__ import annotations

from collections import defaultdict

from clicktrail.plans import events, sessions
from clicktrail.sources.tables import load_click_events


def test_user_sessions_lists_every_emitted_session_in_order(spark, odd):
    lists = {r.userId: r.sessions for r in sessions.user_sessions(spark, odd).collect()}
    users = {r.userId for r in load_click_events(spark, odd).select("userId").distinct().collect()}
    assert set(lists) == users
    expected = defaultdict(list)
    for r in sessions.purchase_sessions(spark, odd).collect():
        expected[r.userId].append((r.segment, list(r.purchaseIds), r.campaignId, r.channelId))
    for user, got in lists.items():
        want = [tuple(x[1:]) for x in sorted(expected.get(user, []), key=lambda x: x[0])]
        assert [(list(s.purchaseIds), s.campaignId, s.channelId) for s in got] == [
            (w[0], w[1], w[2]) for w in want
        ], user


def test_parse_attributes_keeps_first_of_repeated_keys(spark, odd):
    rows = events.parse_attributes(spark, odd).where(
        "attributes LIKE '%campaign_id%campaign_id%'"
    ).collect()
    assert rows
    for r in rows:
        first = r.attributes.split('"campaign_id"', 2)[1].split('"')[1]
        assert r.attributesMap["campaign_id"] == first
        assert len(r.attributesMap) == len(set(r.attributesMap))
