"""Learned scores: which sessions buy, which payments are confirmed, which campaigns are alike.

Models are fitted with Spark's own distributed learners. Categories such as
campaign names are hashed into a vector of fixed width, so no list of them is
kept, however many there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.operators import sessions as S
from clicktrail.operators.events import session_starts, with_session_labels
from clicktrail.operators.reports import campaign_summary

#: Of ten folds, the first six teach the classifier, two calibrate it, and two are held out.
FOLDS, TAUGHT, CALIBRATED = 10, 6, 8

#: Width of the hashed feature vectors.
WIDTH = 1 << 12


def _fold(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(FOLDS)).cast("int")


def _channel() -> Column:
    return F.lower(F.trim("channelId"))


def _size(amount: Column) -> Column:
    """An amount on a logarithmic scale that keeps its sign; NULL for NaN and infinite ones."""
    return F.when(F.abs(amount) < 1e300, F.signum(amount) * F.log1p(F.abs(amount)))


def opened_sessions(clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING) -> DataFrame:
    """Segments that were opened before anything was bought, with what happened up to the first purchase.

    ``label`` tells whether a closed segment has a purchase; it is NULL for open
    ones. Later events are left out, as they would give the answer away. All of a
    user's segments are in the same ``fold``.
    """
    event = F.col("eventType")
    so_far = Window.partitionBy(*S.SEGMENT_KEYS).orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = with_session_labels(S.number_events(clicks, vocab, tuning), vocab)
    numbered = numbered.withColumn("_early", F.count(F.when(event == vocab.purchase_event, 1)).over(so_far) == 0)

    def early(kind: str) -> Column:
        return F.log1p(F.count(F.when(F.col("_early") & (event == kind), 1)))

    browsing = [e for e in vocab.known_events if e not in vocab.session_events]
    opened = F.when(F.col("_early") & (event == vocab.open_event), F.struct("pos", "campaignId", _channel().alias("channelId"), "eventTime"))
    rows = numbered.groupBy(*S.SEGMENT_KEYS).agg(
        F.max(opened).alias("_open"),
        F.bool_or(event == vocab.close_event).alias("_closed"),
        F.bool_or(event == vocab.purchase_event).alias("_bought"),
        *[early(kind).alias(kind) for kind in browsing],
    )
    return rows.where("_open is not null").select(
        S.user_id_from_keys(),
        "segment",
        "_open.campaignId",
        "_open.channelId",
        F.date_format("_open.eventTime", "H").alias("hour"),
        *browsing,
        F.when(F.col("_closed"), F.coalesce("_bought", F.lit(False)).cast("double")).alias("label"),
        _fold(*S.USER_KEYS).alias("fold"),
    )


def billing_features(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every billing row with its amount, the delay since its first click, and that click's session labels.

    Rows without a session have NULL labels and no delay. ``label`` is whether
    the payment is confirmed, where known. Repeats of a purchase share a ``fold``.
    """
    events = S.session_purchase_events(S.labelled_session_events(clicks, vocab, tuning), vocab)
    first = events.groupBy("purchaseId").agg(F.min(F.struct("eventTime", "campaignId", _channel().alias("channelId"))).alias("_click"))
    delay = (F.unix_micros("purchaseTime") - F.unix_micros("_click.eventTime")) / 1e6
    return purchases.join(first, "purchaseId", "left").select(
        "purchaseId",
        "purchaseTime",
        "billingCost",
        "_click.campaignId",
        "_click.channelId",
        _size(F.col("billingCost")).alias("amount"),
        (F.col("billingCost") > 0).cast("string").alias("charged"),
        _size(delay).alias("delay"),
        F.col("_click").isNotNull().cast("string").alias("clicked"),
        F.col("isConfirmed").cast("double").alias("label"),
        _fold("purchaseId").alias("fold"),
    )


def with_scores(rows: DataFrame, features: list[str], strength: float = 0.01) -> DataFrame:
    """Adds ``heldOut`` and ``score``, the calibrated chance that ``label`` is 1.

    ``rows`` are read several times. A logistic regression learns from the taught
    folds; a second one, over its margin alone, turns that into a probability on
    the calibration folds. Where either part lacks one of the two labels, every
    score is the rate of label 1 in the taught folds (NULL without labels there).
    """
    held_out = (F.col("fold") >= CALIBRATED).alias("heldOut")
    taught, calibrated = F.col("fold") < TAUGHT, F.col("fold").between(TAUGHT, CALIBRATED - 1)
    rates = rows.agg(*[F.avg(F.when(part, F.col("label"))) for part in (taught, calibrated)]).first()
    if any(rate in (None, 0.0, 1.0) for rate in rates):
        return rows.select("*", held_out, F.lit(rates[0]).cast("double").alias("score"))

    vectors = FeatureHasher(inputCols=features, outputCol="_features", numFeatures=WIDTH).transform(rows)
    known = vectors.where("label is not null")
    model = LogisticRegression(featuresCol="_features", regParam=strength, rawPredictionCol="_raw", probabilityCol="_p", predictionCol="_class")
    margins = model.fit(known.where(taught))
    margin = VectorAssembler(inputCols=["_margin"], outputCol="_margins")

    def with_margin(part: DataFrame) -> DataFrame:
        raw = margins.transform(part).withColumn("_margin", vector_to_array("_raw")[1])
        return margin.transform(raw.drop("_raw", "_p", "_class"))

    calibration = model.copy({model.featuresCol: "_margins", model.regParam: 0.0}).fit(with_margin(known.where(calibrated)))
    return calibration.transform(with_margin(vectors)).select(*rows.columns, held_out, vector_to_array("_p")[1].alias("score"))


def purchase_propensity(sessions: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """The chance that each of ``opened_sessions`` ends in a purchase."""
    browsing = [e for e in vocab.known_events if e not in vocab.session_events]
    scored = with_scores(sessions, ["campaignId", "channelId", "hour", *browsing])
    return scored.select("userId", "segment", "campaignId", "channelId", "heldOut", F.col("label").cast("boolean").alias("bought"), "score")


def confirmation_scores(billing: DataFrame) -> DataFrame:
    """The chance that the payment of each of ``billing_features`` is confirmed."""
    scored = with_scores(billing, ["campaignId", "channelId", "amount", "charged", "delay", "clicked"])
    return scored.select("purchaseId", "purchaseTime", "billingCost", "heldOut", F.col("label").cast("boolean").alias("isConfirmed"), "score")


def campaign_profiles(clicks: DataFrame, attribution: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Per campaign its opens, the share of opens with a confirmed session, revenue per open, and channel mix.

    ``channelMix`` is a vector of the shares that the hashed channels have in the opens.
    """
    opens = with_session_labels(session_starts(clicks, vocab), vocab)
    opens = opens.groupBy("campaignId", F.coalesce(_channel(), F.lit("")).alias("channel")).agg(F.count("*").cast("double").alias("n"))
    channels = FeatureHasher(inputCols=["channel"], outputCol="_v", numFeatures=256).transform(opens)
    mix = channels.groupBy("campaignId").agg(Summarizer.mean(F.col("_v"), F.col("n")).alias("channelMix")).alias("m")
    known = campaign_summary(clicks, attribution, vocab).where("opens > 0").alias("s")
    return known.join(mix, F.col("s.campaignId").eqNullSafe(F.col("m.campaignId"))).select(
        "s.campaignId",
        "opens",
        (F.col("sessions") / F.col("opens")).alias("conversion"),
        (F.col("revenue") / F.col("opens")).alias("revenuePerOpen"),
        "channelMix",
    )


def campaign_clusters(profiles: DataFrame, k: int = 4, starts: int = 5) -> DataFrame:
    """Campaigns in up to ``k`` groups of similar ``campaign_profiles``; group 0 has the most opens.

    The tightest grouping of several ``starts`` counts. Rows are put in a fixed
    order first, so every run finds the same groups. ``profiles`` are read several times.
    """
    columns = ["campaignId", "opens", "conversion", "revenuePerOpen"]
    if profiles.isEmpty():
        return profiles.select(*columns, F.lit(0).alias("cluster"))
    rows = profiles.repartition(8, "campaignId").sortWithinPartitions("campaignId")
    rows = rows.withColumn("_revenue", F.coalesce(_size(F.col("revenuePerOpen")), F.lit(0.0)))
    rows = VectorAssembler(inputCols=["conversion", "_revenue"], outputCol="_amounts").transform(rows)
    rows = MinMaxScaler(inputCol="_amounts", outputCol="_scaled").fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=["_scaled", "channelMix"], outputCol="features").transform(rows)
    models = [KMeans(k=k, seed=seed, predictionCol="_group").fit(rows) for seed in range(starts)]
    best = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    grouped = best.transform(rows)
    largest = Window.orderBy(F.desc("_opens"), "_first")
    numbers = grouped.groupBy("_group").agg(F.sum("opens").alias("_opens"), F.min("campaignId").alias("_first"))
    numbers = numbers.select("_group", (F.row_number().over(largest) - 1).alias("cluster"))
    return grouped.join(numbers, "_group").select(*columns, "cluster")
