"""One made-up day in the shop, and what each report says about it, worked out by hand.

    u      buys p1 after an open for campaign a, then p2 (tapped twice) after one for b
    v      only looks around, then buys p3 without an open: withheld
    w      buys p4 and hasn't closed the app
    x      buys p5 after an open for b, then p6 without an open: an orphan
    y      opens for a, b, and a again before buying p8, which was never billed
    NULL   buys p7 after an open for campaign a whose channel is a JSON null

p1 is billed twice, p5 a second time without confirmation, and one purchase came from the web.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail.operators import activity, reconciliation, reports
from clicktrail.operators.attribution import attribute_purchases
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA
from tests.test_sessions import T0, event

DAY = {
    "u": "Oa P1 C Ob P2 P2 C",
    "v": "Oa C P3 C",
    "w": "Oa P4",
    "x": "Ob P5 C P6 C",
    "y": "Oa Ob C Oa Oa P8 C",
}


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [event(user, i, token) for user, tokens in DAY.items() for i, token in enumerate(tokens.split())]
    rows += [(None, "0", T0, "app_open", '{"campaign_id": "cmp-a", "channel_id": null}', T0), event(None, 1, "P7"), event(None, 2, "C")]
    soon = T0 + dt.timedelta(milliseconds=500)
    rows += [("u", "90", soon, "view_product_details", None, soon), ("x", "90", soon, "add_to_cart", None, soon)]
    return spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def billing(spark):
    paid = [("p1", 10.0), ("p1", 10.0), ("p2", 3.0), ("p3", 7.0), ("p4", 8.0), ("p5", 20.0), ("p6", 1.0), ("p7", 4.0), ("web", 50.0)]
    rows = [(name, T0, cost, True) for name, cost in paid] + [("p5", T0, 99.0, False)]
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


@pytest.fixture(scope="module")
def attribution(clicks, billing):
    return attribute_purchases(clicks, billing, ordered=False)


def same(report, expected):
    assert sorted(map(tuple, report.collect()), key=repr) == sorted(expected, key=repr)


def test_channel_revenue(attribution):
    same(
        reports.channel_revenue(attribution),
        [("ch-a", 2, 1, 20.0), ("ch-b", 3, 2, 26.0), ("unknownChannelId", 1, 1, 1.0), (None, 1, 1, 4.0)],
    )


def test_rollup_tells_a_null_channel_from_a_subtotal(attribution):
    same(
        reports.campaign_channel_rollup(attribution),
        [
            ("pair", "cmp-a", "ch-a", 2, 20.0),
            ("pair", "cmp-a", None, 1, 4.0),
            ("pair", "cmp-b", "ch-b", 3, 26.0),
            ("pair", "unknownCampaignId", "unknownChannelId", 1, 1.0),
            ("campaign", "cmp-a", None, 3, 24.0),
            ("campaign", "cmp-b", None, 3, 26.0),
            ("campaign", "unknownCampaignId", None, 1, 1.0),
            ("total", None, None, 7, 51.0),
        ],
    )


def test_revenue_by_status(clicks, billing):
    same(
        reconciliation.revenue_by_status(clicks, billing),
        [("attributed", 5, 47.0), ("orphan", 1, 1.0), ("leading", 1, 7.0), ("unclosed", 1, 8.0), ("no_click", 1, 50.0)],
    )


def test_user_purchase_summary(clicks, billing):
    same(
        reconciliation.user_purchase_summary(clicks, billing),
        [("u", 2, 4, 26.0), ("x", 2, 3, 21.0), ("y", 1, 0, None), (None, 1, 1, 4.0)],
    )


def test_campaign_conversion(clicks, billing):
    same(reconciliation.campaign_conversion(clicks, billing), [("cmp-a", 7, 3, 3, 3 / 7), ("cmp-b", 3, 2, 3, 2 / 3)])


def test_campaign_funnel(clicks):
    same(activity.campaign_funnel(clicks), [("cmp-a", 5, 1, 0, 4), ("cmp-b", 3, 0, 1, 2)])


def test_channel_paths(clicks):
    same(activity.channel_paths(clicks), [("ch-a", 1, 1), ("ch-b", 1, 1), ("null", 1, 1), ("ch-a > ch-b > ch-a", 3, 1)])
