"""Session rules on small hand-built clickstreams.

Each case is one user's events in time order: ``Oa`` is an open for
campaign a (channel ``ch-a``), ``P1`` a purchase of id p1, ``C`` a close and
``X`` a browsing event. The expected statuses follow the segment rules.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json

import pytest

from clicktrail.operators import attribution as A
from clicktrail.operators import reports as R
from clicktrail.operators import sessions as S
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def event(user, i, token, time=None):
    kind = token[0]
    if kind == "O":
        etype = "app_open"
        attrs = json.dumps({"campaign_id": f"cmp-{token[1:]}", "channel_id": f"ch-{token[1:]}"})
    elif kind == "P":
        etype, attrs = "purchase", json.dumps({"purchase_id": f"p{token[1:]}"})
    elif kind == "C":
        etype, attrs = "app_close", None
    else:
        etype, attrs = "search_product", None
    when = time if time is not None else T0 + dt.timedelta(seconds=i)
    return (user, str(i), when, etype, attrs, when)


def clicks_of(spark, cases):
    rows = []
    for user, tokens in cases.items():
        rows += [event(user, i, t) for i, t in enumerate(tokens.split())]
    return spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)


def summary(segments_df):
    out = {}
    for r in segments_df.collect():
        out.setdefault(r.userId, []).append(
            (r.segment, r.status, r.campaignId, r.channelId, list(r.purchaseIds))
        )
    return {k: sorted(v) for k, v in out.items()}


CASES = {
    "Oa P1 C": [(0, "attributed", "cmp-a", "ch-a", ["p1"])],
    "P1 P2 C Oa P3 C": [
        (0, "leading", None, None, ["p1", "p2"]),
        (1, "attributed", "cmp-a", "ch-a", ["p3"]),
    ],
    "Oa P1 C Ob": [(0, "attributed", "cmp-a", "ch-a", ["p1"]), (1, "unclosed", "cmp-b", "ch-b", [])],
    "Oa P1 C Ob P2": [
        (0, "attributed", "cmp-a", "ch-a", ["p1"]),
        (1, "unclosed", "cmp-b", "ch-b", ["p2"]),
    ],
    "Oa P1 P2 C": [(0, "attributed", "cmp-a", "ch-a", ["p1", "p2"])],
    "Oa P1 C Ob P2 C": [
        (0, "attributed", "cmp-a", "ch-a", ["p1"]),
        (1, "attributed", "cmp-b", "ch-b", ["p2"]),
    ],
    "Oa C": [(0, "empty", "cmp-a", "ch-a", [])],
    "Oa P1 P1 C": [(0, "attributed", "cmp-a", "ch-a", ["p1", "p1"])],
    "P1 Oa C": [(0, "attributed", "cmp-a", "ch-a", ["p1"])],
    "Oa P1 Ob P2 C": [(0, "attributed", "cmp-b", "ch-b", ["p1", "p2"])],
    "Oa P1 C P2 Ob C": [
        (0, "attributed", "cmp-a", "ch-a", ["p1"]),
        (1, "attributed", "cmp-b", "ch-b", ["p2"]),
    ],
    "Oa P1 C P2 C": [(0, "attributed", "cmp-a", "ch-a", ["p1"]), (1, "orphan", None, None, ["p2"])],
    "Oa C P1 C": [(0, "empty", "cmp-a", "ch-a", []), (1, "leading", None, None, ["p1"])],
    "P1 C P2 C": [(0, "leading", None, None, ["p1"]), (1, "leading", None, None, ["p2"])],
    "Oa P1 C C": [(0, "attributed", "cmp-a", "ch-a", ["p1"]), (1, "empty", None, None, [])],
    "X X": [],
    "Oa X P1 X C X": [(0, "attributed", "cmp-a", "ch-a", ["p1"])],
}


def test_segment_rules(spark):
    users = {f"u{i}": tokens for i, tokens in enumerate(CASES)}
    got = summary(S.session_segments(clicks_of(spark, users)))
    for user, tokens in users.items():
        assert got.get(user, []) == CASES[tokens], tokens


def test_emitted_sessions_use_sentinels_for_orphans(spark):
    got = S.purchase_sessions(clicks_of(spark, {"u": "Oa P1 C P2 C"})).collect()
    labels = sorted((r.segment, r.campaignId, r.channelId, r.status) for r in got)
    assert labels == [
        (0, "cmp-a", "ch-a", "attributed"),
        (1, "unknownCampaignId", "unknownChannelId", "orphan"),
    ]


def test_missing_maps_and_keys_give_sentinels_and_json_null_stays_null(spark):
    rows = [
        ("u", "1", T0, "app_open", None, T0),
        ("u", "2", T0 + dt.timedelta(seconds=1), "purchase", "{}", T0),
        ("u", "3", T0 + dt.timedelta(seconds=2), "app_close", None, T0),
        ("v", "1", T0, "app_open", '{"campaign_id": null, "channel_id": "x"}', T0),
        ("v", "2", T0 + dt.timedelta(seconds=1), "purchase", "{bad", T0),
        ("v", "3", T0 + dt.timedelta(seconds=2), "app_close", None, T0),
    ]
    got = {
        r.userId: r
        for r in S.purchase_sessions(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)).collect()
    }
    assert (got["u"].campaignId, got["u"].channelId) == ("unknownCampaignId", "unknownChannelId")
    assert list(got["u"].purchaseIds) == ["unknownPurchaseId"]
    assert (got["v"].campaignId, got["v"].channelId) == (None, "x")
    assert list(got["v"].purchaseIds) == ["unknownPurchaseId"]


def test_null_user_is_one_user_and_variants_are_ignored(spark):
    rows = [
        (None, "1", T0, "app_open", '{"campaign_id": "c", "channel_id": "h"}', T0),
        (None, "2", T0 + dt.timedelta(seconds=1), "purchase", '{"purchase_id": "p"}', T0),
        (None, "3", T0 + dt.timedelta(seconds=2), "APP_CLOSE", None, T0),
        (None, "4", T0 + dt.timedelta(seconds=3), "app_close", None, T0),
    ]
    (row,) = S.purchase_sessions(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)).collect()
    assert row.userId is None and list(row.purchaseIds) == ["p"] and row.campaignId == "c"


def test_tied_times_are_ordered_by_event_id_length_then_text(spark):
    rows = [
        ("u", "10", T0, "app_close", None, T0),
        ("u", "9", T0, "purchase", '{"purchase_id": "p"}', T0),
        ("u", "8", T0, "app_open", '{"campaign_id": "c", "channel_id": "h"}', T0),
    ]
    (row,) = S.purchase_sessions(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)).collect()
    assert list(row.purchaseIds) == ["p"] and row.campaignId == "c"


@pytest.mark.parametrize("chunk_seconds", [1, 2, 5, 900])
def test_time_chunks_do_not_change_segments(spark, chunk_seconds):
    from clicktrail.config import Tuning

    users = {f"u{i}": tokens for i, tokens in enumerate(CASES)}
    clicks = clicks_of(spark, users)
    want = summary(S.session_segments(clicks))
    got = summary(S.session_segments(clicks, tuning=Tuning(chunk_seconds=chunk_seconds)))
    assert got == want


def _walk(tokens):
    """The session rules walked event by event, as the app's sessions behave."""
    emitted, labels, pending, leading, attributed_before = [], None, [], [], False
    for t in tokens:
        if t.startswith("O"):
            labels = t[1:]
        elif t.startswith("P"):
            pending.append(t[1:])
        elif t == "C":
            if pending:
                if labels is not None:
                    emitted.append((labels, pending))
                    attributed_before = True
                elif attributed_before:
                    emitted.append(("?", pending))
                else:
                    leading.append(pending)
            labels, pending = None, []
    return emitted


def test_window_form_agrees_with_event_walk_on_all_short_sequences(spark):
    alphabet = ["Oa", "Ob", "P1", "P2", "C", "X"]
    users, expected = {}, {}
    n = 0
    for length in range(1, 6):
        for seq in itertools.product(alphabet, repeat=length):
            user = f"w{n}"
            n += 1
            users[user] = " ".join(seq)
            expected[user] = _walk(seq)
    got = {}
    for r in S.purchase_sessions(clicks_of(spark, users)).collect():
        label = "?" if r.status == "orphan" else r.campaignId.split("-")[1]
        got.setdefault(r.userId, []).append((r.segment, label, [p[1:] for p in r.purchaseIds]))
    for user in users:
        mine = [(label, ids) for _, label, ids in sorted(got.get(user, []))]
        assert mine == expected[user], users[user]


def test_attribution_joins_every_copy_and_ignores_time(spark):
    clicks = clicks_of(spark, {"u": "Oa P1 P1 C", "v": "Ob P2 C P9 C"})
    purchases = spark.createDataFrame(
        [
            ("p1", T0 + dt.timedelta(days=9), 10.0, True),
            ("p1", T0 - dt.timedelta(days=1), 5.0, None),
            ("p2", None, None, False),
            ("P2 ", T0, 1.0, True),
            ("p9", T0, 7.0, True),
        ],
        PURCHASES_SCHEMA,
    )
    rows = A.attribute_purchases(clicks, purchases).collect()
    assert [r.purchaseTime for r in rows][0] is None
    assert sorted((r.purchaseId, r.billingCost or 0.0, r.campaignId) for r in rows) == [
        ("p1", 5.0, "cmp-a"),
        ("p1", 5.0, "cmp-a"),
        ("p1", 10.0, "cmp-a"),
        ("p1", 10.0, "cmp-a"),
        ("p2", 0.0, "cmp-b"),
        ("p9", 7.0, "unknownCampaignId"),
    ]
    ids = {(r.purchaseId, r.sessionId) for r in rows}
    assert len({s for _, s in ids}) == 3


def test_top_campaigns_keeps_ten_with_ties_to_smaller_id(spark):
    rows = [(f"c{i:02d}", float(100 - i if i < 9 else 50), True) for i in range(14)]
    attribution = spark.createDataFrame(rows, "campaignId string, billingCost double, isConfirmed boolean")
    got = [r.campaignId for r in R.top_campaigns(attribution).collect()]
    assert got == ["c00", "c01", "c02", "c03", "c04", "c05", "c06", "c07", "c08", "c09"]


def test_top_channel_ties_go_to_smaller_channel_and_null_last(spark):
    opens = [
        ("a", "y"), ("a", "x"), ("a", None), ("b", None), ("b", None), ("b", "z"),
    ]
    rows = [
        ("u", str(i), T0, "app_open", json.dumps({"campaign_id": c, "channel_id": h}), T0)
        for i, (c, h) in enumerate(opens)
    ]
    got = [tuple(r) for r in R.top_channel(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)).collect()]
    assert got == [("a", "x", 1), ("b", None, 2)]
