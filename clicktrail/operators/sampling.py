"""Samples and approximate distributions for exploring very large tables.

Quantiles use ``percentile_approx``, a mergeable sketch aggregated
map-side, so a campaign with billions of values needs a bounded buffer per
task; each returned quantile is one of the group's own values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.operators import sessions as S
from clicktrail.operators.events import confirmed_purchases

# Sketch accuracy: the rank error of a quantile is at most n / ACCURACY.
ACCURACY = 10_000


def event_sample(clicks: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``.

    Every event type (NULL included) is a stratum sampled at the same rate,
    so each type keeps about ``fraction`` of its rows. ``clicks`` must be read
    from files: the choice hashes the seed with a row's file and place in it,
    so the same files give the same sample however they are split.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    return clicks.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))


def session_duration_quantiles(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Median and 90th percentile length of attributed sessions per campaign."""
    values = _with_campaign(clicks, vocab, tuning)
    q = F.percentile_approx("seconds", [0.5, 0.9], ACCURACY)
    return values.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("sessions"), q.alias("_q")
    ).select("campaignId", "sessions", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def _with_campaign(clicks: DataFrame, vocab: Vocabulary, tuning: Tuning) -> DataFrame:
    """Seconds of every attributed session with a time, with its campaign."""
    seg = S.segment_table(
        S.labelled_session_events(clicks, vocab, tuning),
        vocab,
        with_purchase_ids=False,
        with_stats=True,
    )
    seconds = (F.unix_micros("lastTime") - F.unix_micros("firstTime")) / F.lit(1_000_000.0)
    return seg.where(F.col("status") == S.ATTRIBUTED).select(
        "campaignId", seconds.alias("seconds")
    ).where(F.col("seconds").isNotNull())


def billing_cost_quantiles(attribution: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of confirmed attributed amounts per campaign."""
    values = confirmed_purchases(attribution).where(F.col("billingCost").isNotNull())
    q = F.percentile_approx("billingCost", [0.5, 0.9, 0.99], ACCURACY)
    return values.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("purchases"), q.alias("_q")
    ).select(
        "campaignId",
        "purchases",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )
