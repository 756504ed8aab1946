"""Users' journeys: the touches that lead to a purchase, and how revenue is divided over them.

A touch is a segment of a user that has an app open, labelled by its last one,
or an orphan session with its unknown labels. A session converts if it has a
confirmed billing record. Each user's touches are cut after every converting
session into paths; what is left at the end is a path that didn't convert.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.attributes import attribute, parse_attributes
from clicktrail.functions.money import money_sum
from clicktrail.functions.ordering import event_order_key
from clicktrail.functions.time import utc_day
from clicktrail.operators import sessions as S
from clicktrail.operators.events import confirmed_purchases, session_starts, with_session_labels

#: Segments of a user that one task puts in order.
CHUNK = 4096


def touches(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every touch with its path, its place in the user's touches, and the revenue if it converts.

    Places and paths are running counts. A user's segments are counted in
    chunks, and small sums for each chunk carry the counts on, so that no task
    sorts all segments of a very busy user.
    """
    segments = S.emitted_labels(S.segment_table(S.labelled_session_events(clicks, vocab, tuning), vocab), vocab)
    segments = segments.where(F.col("hasOpen") | (F.col("status") == S.ORPHAN))
    bought = segments.where(F.col("status").isin(*S.EMITTED)).select(*S.SEGMENT_KEYS, F.explode("purchaseIds").alias("purchaseId"))
    revenue = (
        bought.join(confirmed_purchases(purchases).select("purchaseId", "billingCost"), "purchaseId")
        .groupBy(*S.SEGMENT_KEYS)
        .agg(F.coalesce(money_sum("billingCost", tuning.money_scale), F.lit(0.0)).alias("revenue"))
    )
    converts = F.col("revenue").isNotNull().cast("long")
    rows = segments.select(*S.SEGMENT_KEYS, "campaignId", "channelId").join(revenue, S.SEGMENT_KEYS, "left")
    rows = rows.withColumn("_chunk", F.floor(F.col("segment") / CHUNK))
    keys = [*S.USER_KEYS, "_chunk"]
    before = Window.partitionBy(*keys).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    chunks_before = Window.partitionBy(*S.USER_KEYS).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_touches"), F.sum(converts).alias("_paths"))
        .select(
            *keys,
            F.coalesce(F.sum("_touches").over(chunks_before), F.lit(0)).alias("_touches0"),
            F.coalesce(F.sum("_paths").over(chunks_before), F.lit(0)).alias("_paths0"),
        )
    )
    numbered = rows.withColumns(
        {"_place": F.count(F.lit(1)).over(before), "_path": F.coalesce(F.sum(converts).over(before), F.lit(0))}
    )
    return numbered.join(carried, keys).select(
        *S.SEGMENT_KEYS,
        "campaignId",
        "channelId",
        "revenue",
        (F.col("_touches0") + F.col("_place")).alias("place"),
        (F.col("_paths0") + F.col("_path")).alias("path"),
    )


PATH_KEYS = [*S.USER_KEYS, "path"]


def multi_touch_revenue(journeys: DataFrame) -> DataFrame:
    """Confirmed revenue for each campaign and channel by first touch, last touch and evenly over all touches."""
    paths = journeys.groupBy(*PATH_KEYS).agg(
        F.max("revenue").alias("_revenue"),
        F.count("*").alias("_touches"),
        F.min("place").alias("_first"),
        F.max("place").alias("_last"),
    )
    credited = journeys.join(paths.where("_revenue is not null"), PATH_KEYS)
    return credited.groupBy("campaignId", "channelId").agg(
        *[
            F.coalesce(money_sum(F.when(F.col("place") == F.col(place), F.col("_revenue"))), F.lit(0.0)).alias(name)
            for name, place in (("firstRevenue", "_first"), ("lastRevenue", "_last"))
        ],
        F.sum(F.col("_revenue") / F.col("_touches")).alias("linearRevenue"),
    ).select("campaignId", "channelId", "firstRevenue", "linearRevenue", "lastRevenue")


def shapley_revenue(journeys: DataFrame) -> DataFrame:
    """Each channel's Shapley value, where a set of channels is worth the revenue of the paths that need no other.

    That worth is a sum over paths, each of which pays only when all of its
    channels are in the set. The value of such a game is an equal share for each
    of them, so no set of channels needs to be tried out.
    """
    channels = journeys.groupBy(*PATH_KEYS).agg(
        F.max("revenue").alias("revenue"), F.collect_set(F.struct("channelId")).alias("channels")
    )
    shares = channels.where("revenue is not null").select(
        F.inline("channels"), "revenue", F.size("channels").alias("members")
    )
    return shares.groupBy("channelId").agg(
        F.count("*").alias("paths"),
        F.sum(F.col("revenue") / F.col("members")).alias("revenue"),
        F.coalesce(money_sum(F.when(F.col("members") == 1, F.col("revenue"))), F.lit(0.0)).alias("aloneRevenue"),
    )


def channel_steps(journeys: DataFrame) -> DataFrame:
    """How often users go from one state to the next: ``start``, a channel, ``conversion`` or ``end``.

    Columns: fromKind, fromChannel, toKind, toChannel, times; the channel is NULL for the other kinds.
    """
    here = journeys.select(*PATH_KEYS, "place", F.col("channelId").alias("fromChannel"), "revenue")
    following = journeys.select(*PATH_KEYS, (F.col("place") - 1).alias("place"), F.col("channelId").alias("toChannel"), F.lit("channel").alias("_next"))
    onward = here.join(following, [*PATH_KEYS, "place"], "left").select(
        F.lit("channel").alias("fromKind"),
        "fromChannel",
        F.when(F.col("revenue").isNotNull(), F.lit("conversion")).otherwise(F.coalesce("_next", F.lit("end"))).alias("toKind"),
        "toChannel",
    )
    first = journeys.groupBy(*PATH_KEYS).agg(F.min_by(F.struct("channelId"), "place").alias("_first")).select(
        F.lit("start").alias("fromKind"), F.lit(None).cast("string").alias("fromChannel"), F.lit("channel").alias("toKind"), F.col("_first.channelId").alias("toChannel")
    )
    return onward.unionByName(first).groupBy("fromKind", "fromChannel", "toKind", "toChannel").agg(F.count("*").alias("times"))


def removal_effects(steps: list[tuple]) -> dict:
    """For each channel the share of conversions lost if all visits to it ended there.

    ``steps`` has the rows of ``channel_steps``. The chance of a conversion from
    each state solves a system of linear equations with a row for each channel.
    """
    states = {("start", None): 0}
    for kind, channel, next_kind, next_channel, _ in steps:
        states.setdefault((kind, channel), len(states))
        if next_kind == "channel":
            states.setdefault((next_kind, next_channel), len(states))
    moves, converts = np.zeros((len(states), len(states))), np.zeros(len(states))
    for kind, channel, next_kind, next_channel, times in steps:
        if next_kind == "channel":
            moves[states[kind, channel], states[next_kind, next_channel]] += times
        elif next_kind == "conversion":
            converts[states[kind, channel]] += times
    visits = np.zeros(len(states))
    for kind, channel, _, _, times in steps:
        visits[states[kind, channel]] += times
    moves, converts = moves / np.maximum(visits, 1)[:, None], converts / np.maximum(visits, 1)

    def chance(without: int | None = None) -> float:
        left, direct = moves.copy(), converts.copy()
        if without is not None:
            left[without], direct[without] = 0, 0
        return float(np.linalg.solve(np.eye(len(states)) - left, direct)[0])

    whole = chance()
    return {channel: 1 - chance(i) / whole if whole else 0.0 for (kind, channel), i in states.items() if kind == "channel"}


def markov_revenue(journeys: DataFrame) -> DataFrame:
    """Confirmed revenue divided over channels by their removal effects.

    Only the counted steps between channels reach the driver: at most the square
    of the number of channels, of which a shop has a few dozen.
    """
    effects = removal_effects([tuple(r) for r in channel_steps(journeys).collect()])
    total = sum(effects.values())
    revenue = journeys.agg(F.coalesce(money_sum("revenue"), F.lit(0.0)).alias("r")).first()["r"]
    rows = [(channel, effect, revenue * effect / total if total else 0.0) for channel, effect in effects.items()]
    return journeys.sparkSession.createDataFrame(rows, "channelId string, removalEffect double, revenue double")


def campaign_overlap(clicks: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Users shared by each pair of campaigns, and their share of the smaller audience.

    Users with the same set of campaigns are counted first; pairs are made once
    for each distinct set, not for each user.
    """
    campaign = attribute(parse_attributes("attributes"), vocab.campaign_key).alias("campaignId")
    opens = session_starts(clicks, vocab).select("userId", campaign).where("userId is not null and campaignId is not null")
    sets = opens.groupBy("userId").agg(F.array_sort(F.collect_set("campaignId")).alias("campaigns"))
    sets = sets.groupBy("campaigns").agg(F.count("*").alias("users"))
    audiences = sets.select(F.explode("campaigns").alias("campaign"), "users").groupBy("campaign").agg(F.sum("users").alias("audience"))
    first = sets.select("users", "campaigns", F.posexplode("campaigns").alias("_at", "campaignA"))
    pairs = first.select("users", "campaignA", F.explode(F.expr("slice(campaigns, _at + 2, size(campaigns))")).alias("campaignB"))
    shared = pairs.groupBy("campaignA", "campaignB").agg(F.sum("users").alias("sharedUsers"))
    for side in ("A", "B"):
        shared = shared.join(audiences.select(F.col("campaign").alias(f"campaign{side}"), F.col("audience").alias(f"_{side}")), f"campaign{side}")
    share = F.col("sharedUsers") / F.least("_A", "_B")
    return shared.select("campaignA", "campaignB", "sharedUsers", share.alias("shareOfSmaller"))


def campaign_cohorts(
    clicks: DataFrame, attribution: DataFrame, vocab: Vocabulary = DEFAULT
) -> DataFrame:
    """Week by week, how many users that a campaign first brought in are active, and what they pay.

    ``attribution`` has the user keys of each session beside its billing columns.
    Weeks are UTC and named by their Monday.
    """
    def week(column: str):
        return F.date_trunc("week", utc_day(column).cast("timestamp_ntz")).cast("date")

    opens = with_session_labels(session_starts(clicks, vocab).where("userId is not null and eventTime is not null"), vocab)
    first = opens.groupBy("userId").agg(F.min_by(F.struct("campaignId", "eventTime"), event_order_key()).alias("_first"))
    cohorts = first.select("userId", "_first.campaignId", week("_first.eventTime").alias("cohortWeek"))
    sizes = cohorts.groupBy("campaignId", "cohortWeek").agg(F.count("*").alias("cohortUsers"))

    active = clicks.where("userId is not null").select("userId", week("eventTime").alias("week")).distinct()
    active = active.withColumns({"_active": F.lit(1), "_paid": F.lit(None).cast("double")})
    paid = confirmed_purchases(attribution).where("userId is not null")
    paid = paid.select("userId", week("purchaseTime").alias("week"), F.lit(0).alias("_active"), F.col("billingCost").alias("_paid"))
    keys = ["campaignId", "cohortWeek"]
    weekly = (
        active.unionByName(paid)
        .join(cohorts, "userId")
        .groupBy(*keys, "week")
        .agg(F.sum("_active").alias("activeUsers"), F.coalesce(money_sum("_paid"), F.lit(0.0)).alias("revenue"))
    )
    same = [F.col(f"w.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    return weekly.alias("w").join(sizes.alias("s"), same).select(
        "w.campaignId", "w.cohortWeek", "week", "cohortUsers", "activeUsers", "revenue"
    )
