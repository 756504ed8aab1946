"""From tab-separated files to the reports, with results worked out by hand.

The two shoppers and their invoices are made up for the test. Ana opens the
app twice and buys once. Bo first buys without ever having opened the app (the
purchase is withheld), then buys twice in one session, then once more without
an open (an orphan). One invoice was paid on the web and has no click.
"""

from __future__ import annotations

import json
import os

from clicktrail.operators.attribution import attribute_purchases
from clicktrail.operators.reports import top_campaigns, top_channel
from clicktrail.sources import exports as x


def _open(campaign, channel):
    return "app_open", json.dumps({"campaign_id": campaign, "channel_id": channel})


def _buy(invoice):
    return "purchase", json.dumps({"purchase_id": invoice})


CLOSE = ("app_close", "")

CLICKS = [
    ("bo", "8:00:00", _buy("inv1")),
    ("bo", "8:01:00", CLOSE),
    ("ana", "9:00:00", _open("spring", "radio")),
    ("ana", "9:05:00", CLOSE),
    ("ana", "10:00:00", _open("spring", "mail")),
    ("ana", "10:02:00", _buy("inv7")),
    ("ana", "10:03:00", CLOSE),
    ("bo", "11:00:00", _open("autumn", "poster")),
    ("bo", "11:10:00", _buy("inv2")),
    ("bo", "11:11:00", _buy("inv3")),
    ("bo", "11:12:00", CLOSE),
    ("bo", "12:00:00", _buy("inv4")),
    ("bo", "12:02:00", CLOSE),
    ("bo", "13:00:00", _open("autumn", "poster")),
]

INVOICES = [
    ("inv1", "8:00:10", "99", "TRUE"),
    ("inv7", "10:02:10.123456789", "20", "TRUE"),
    ("inv2", "11:10:10", "5.5", "true"),
    ("inv3", "11:11:10", "4", "FALSE"),
    ("inv4", "12:00:10", "7", "TRUE"),
    ("inv9", "14:00:00", "50", "TRUE"),
]


def _file(folder, name, header, rows, end="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(end.join("\t".join(row) for row in [header, *rows]))
    return path


def test_reports_from_tsv_files(spark, scratch_dir):
    clicks = [(user, str(n), f"2026-05-04 {time}", *event) for n, (user, time, event) in enumerate(CLICKS)]
    invoices = [(name, f"2026-05-04 {time}", *rest) for name, time, *rest in INVOICES]
    clicks = x.read_tsv(spark, _file(scratch_dir, "c.tsv", x.CLICKSTREAM_EXPORT.names, clicks), x.CLICKSTREAM_EXPORT)
    billing = x.read_tsv(spark, _file(scratch_dir, "p.tsv", x.PURCHASES_EXPORT.names, invoices, "\r\n"), x.PURCHASES_EXPORT)

    attribution = attribute_purchases(clicks, billing)
    assert [(r.purchaseId, r.campaignId, r.channelId) for r in attribution.collect()] == [
        ("inv7", "spring", "mail"),
        ("inv2", "autumn", "poster"),
        ("inv3", "autumn", "poster"),
        ("inv4", "unknownCampaignId", "unknownChannelId"),
    ]
    assert [tuple(r) for r in top_campaigns(attribution).collect()] == [
        ("spring", 20.0),
        ("unknownCampaignId", 7.0),
        ("autumn", 5.5),
    ]
    assert [tuple(r) for r in top_channel(clicks).collect()] == [("autumn", "poster", 2), ("spring", "mail", 1)]


def test_only_one_carriage_return_is_removed(spark):
    lines = spark.createDataFrame(
        [("exports/purchases/2026-05-04/a.tsv", n, text) for n, text in enumerate(["header", "a\r\r", "b\r", "c"], 1)],
        "fileName string, lineNumber int, line string",
    )
    assert [r.fields for r in x.tsv_scan(lines).orderBy("lineNumber").collect()] == [["a\r"], ["b"], ["c"]]
