"""Scores, clusters and forecasts over small made-up tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from clicktrail.operators import forecast, models
from clicktrail.sources.tables import CLICK_EVENTS_SCHEMA, PURCHASES_SCHEMA
from tests.test_sessions import T0, clicks_of, event

CART = "add_to_cart"


def browse(user, i, kind=CART):
    return (user, f"{i:03}", T0 + dt.timedelta(seconds=i), kind, None, T0)


def test_sessions_know_only_what_came_before_the_purchase(spark):
    rows = [event("u", 0, "Oa"), browse("u", 1), event("u", 2, "P1"), browse("u", 3), event("u", 4, "Ob"), event("u", 5, "C")]
    rows += [event("u", 6, "P2"), event("u", 7, "Oa"), event("u", 8, "C")]  # bought before it was opened
    rows += [event("u", 9, "Ob"), event("u", 10, "C"), event("u", 11, "Oa"), browse("u", 12), browse("u", 13)]
    out = models.opened_sessions(spark.createDataFrame(rows, CLICK_EVENTS_SCHEMA)).orderBy("segment").collect()
    assert [(r.segment, r.campaignId, r.channelId, round(math.expm1(r[CART])), r.label) for r in out] == [
        (0, "cmp-a", "ch-a", 1, 1.0),
        (2, "cmp-b", "ch-b", 0, 0.0),
        (3, "cmp-a", "ch-a", 2, None),
    ]


def test_every_billing_row_has_features(spark):
    clicks = clicks_of(spark, {"u": "Oa P1 P1 C"})
    rows = [("p1", T0 + dt.timedelta(seconds=11), 9.0, True), ("p1", None, None, None), ("web", T0, math.nan, False)]
    out = models.billing_features(clicks, spark.createDataFrame(rows, PURCHASES_SCHEMA)).collect()
    found = {(r.purchaseId, r.campaignId, r.amount and round(r.amount, 3), r.delay and round(r.delay, 3), r.clicked, r.label) for r in out}
    assert found == {
        ("p1", "cmp-a", round(math.log1p(9), 3), round(math.log1p(10), 3), "true", 1.0),
        ("p1", "cmp-a", None, None, "true", None),
        ("web", None, None, None, "false", 0.0),
    }


def labelled_rows(spark, n=4000):
    """Made-up rows: kind ``a`` has label 1 in nine of ten rows, kind ``b`` in one of ten."""
    luck = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(10))
    kind = F.when(F.col("id") % 2 == 0, "a").otherwise("b")
    label = F.when(kind == "a", luck < 9).otherwise(luck < 1).cast("double")
    return spark.range(n).select("id", kind.alias("kind"), label.alias("label"), F.pmod(F.xxhash64("id"), F.lit(10)).alias("fold"))


def test_held_out_scores_are_calibrated_and_beat_the_base_rate(spark):
    scored = models.with_scores(labelled_rows(spark), ["kind"]).where("heldOut")
    rates = {r.kind: r for r in scored.groupBy("kind").agg(F.avg("score").alias("score"), F.avg("label").alias("label")).collect()}
    assert all(abs(r.score - r.label) < 0.06 for r in rates.values())
    error = scored.agg(F.avg(F.pow(F.col("score") - F.col("label"), F.lit(2)))).first()[0]
    assert error < 0.12  # guessing the base rate gives 0.25


@pytest.mark.parametrize("label, score", [(1.0, 1.0), (0.0, 0.0), (None, None)])
def test_scores_without_two_labels_are_the_rate(spark, label, score):
    rows = labelled_rows(spark, 50).withColumn("label", F.lit(label).cast("double"))
    assert {r.score for r in models.with_scores(rows, ["kind"]).collect()} == {score}
    assert models.with_scores(rows.limit(0), ["kind"]).count() == 0


def test_planted_campaign_groups_are_found_on_every_run(spark):
    mixes = {"search": Vectors.dense(1, 0, 0), "social": Vectors.dense(0, 1, 0), "mail": Vectors.dense(0, 0, 1)}
    rows = [
        (f"{group}-{i}", 10 * (at + 1), 0.1 * at + i / 1000, 5.0 * at, mix)
        for at, (group, mix) in enumerate(mixes.items())
        for i in range(6)
    ] + [(None, 1, 0.2, None, mixes["mail"])]
    schema = "campaignId string, opens long, conversion double, revenuePerOpen double"
    profiles = spark.createDataFrame([r[:4] for r in rows], schema)
    vectors = spark.createDataFrame([(r[0], r[4]) for r in rows], ["name", "channelMix"])
    profiles = profiles.join(vectors, F.col("campaignId").eqNullSafe(F.col("name"))).drop("name")
    runs = [{r.campaignId: r.cluster for r in models.campaign_clusters(profiles.repartition(n), k=3).collect()} for n in (1, 5)]
    assert runs[0] == runs[1]
    assert {(name or "mail-none").split("-")[0]: c for name, c in runs[0].items()} == {"mail": 0, "social": 1, "search": 2}
    assert len(runs[0]) == 19
    assert models.campaign_clusters(profiles.limit(0)).count() == 0


MONDAY = dt.date(2026, 3, 2)
DAILY = "campaignId string, day date, purchases long, revenue double"


def day(n):
    return MONDAY + dt.timedelta(n)


def test_forecast_of_a_steady_campaign(spark):
    # Every week a campaign sells for 30 on Monday and, in three purchases, 90 on Sunday; one without a name sold once.
    rows = [("a", day(7 * week), 1, 30.0) for week in range(3)] + [("a", day(7 * week + 6), 3, 90.0) for week in range(3)]
    rows += [(None, day(0), 1, 61.0), (None, day(6), 3, 0.0)]
    # A purchase with a wrong clock and one without a time don't stretch the calendar.
    daily = spark.createDataFrame(rows, DAILY)
    stray = spark.createDataFrame([("a", dt.date(1970, 1, 1), 1, 5.0), ("a", None, 1, 5.0)], DAILY)
    assert forecast.covered_days(daily.unionByName(stray), least=0.2) == (day(0), day(20))
    out = {(r.campaignId, r.day): r for r in forecast.revenue_forecast(daily, decay=0.5).collect()}
    assert len(out) == 14
    assert [round(out["a", day(21 + n)].forecast, 6) for n in range(7)] == [30, 0, 0, 0, 0, 0, 90]
    assert round(out["a", day(21)].error, 6) == 0 and out["a", day(21)].lastWeekError == 0
    # Two weeks back, 61 weighs a quarter against one and a half and one: 61 / 7, a quarter of it on Monday.
    assert round(out[None, day(21)].forecast, 6) == round(61 / 7 / 4, 6)


def test_forecast_beats_the_week_before_where_sales_vary(spark):
    # Made-up sales that jump up and down from week to week around the same mean.
    rows = [("a", day(n), 2, 50.0 + 40.0 * (-1) ** n) for n in range(28)]
    row = forecast.revenue_forecast(spark.createDataFrame(rows, DAILY)).first()
    assert row.error < 0.8 * row.lastWeekError


def test_forecast_needs_a_whole_week(spark):
    empty = spark.createDataFrame([], DAILY)
    assert forecast.revenue_forecast(empty).count() == 0
    short = spark.createDataFrame([("a", day(n), 1, 1.0) for n in range(6)], DAILY)
    assert forecast.revenue_forecast(short).count() == 0
    week = spark.createDataFrame([("a", day(n), 1, 1.0) for n in range(7)], DAILY)
    assert {(round(r.forecast, 6), r.error) for r in forecast.revenue_forecast(week).collect()} == {(1.0, None)}
