"""What users did and paid before each visit, what their searches sold, and what repeats add to revenue.

A visit is a segment of a user, of any status, that has an app open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.attributes import attribute, parse_attributes
from clicktrail.functions.money import money_sum
from clicktrail.operators import sessions as S
from clicktrail.operators.events import confirmed_purchases

#: Sorts after every segment number.
_LAST_SEGMENT = 2**62


def confirmed_by_segment(segments: DataFrame, purchases: DataFrame) -> DataFrame:
    """A row for each confirmed billing record of a purchase event in an emitted session.

    ``segments`` is a segment table with purchase ids; its other columns stay.
    """
    bought = segments.where(F.col("status").isin(*S.EMITTED)).withColumn("purchaseId", F.explode("purchaseIds"))
    billing = confirmed_purchases(purchases).select("purchaseId", "purchaseTime", "billingCost")
    return bought.drop("purchaseIds").join(billing, "purchaseId")


def visit_history(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every visit with the user's earlier visits and what it had bought and been billed for by then.

    A visit is described by its first open. A billing record counts for the
    visits in later segments that open after its ``purchaseTime``. A user's
    segments are in time order, so these are all visits from one point on. Each
    record is put at that point among the user's visits, and running sums do
    the rest. They are taken within time chunks and carried on by a small table,
    so no task sorts all visits of a very busy user.
    """
    event = F.col("eventType")
    is_open, is_purchase, is_close = (event == e for e in (vocab.open_event, vocab.purchase_event, vocab.close_event))
    segments = S.segment_table(
        S.labelled_session_events(clicks, vocab, tuning),
        vocab,
        extra={
            "first": F.min(F.when(is_open, F.struct("pos", "eventTime", "campaignId", "channelId"))),
            "lastPurchase": F.max(F.when(is_purchase, F.col("pos"))),
            "closeTime": F.max(F.when(is_close, F.col("eventTime"))),
        },
    )
    visits = segments.where("hasOpen").select(
        *S.SEGMENT_KEYS,
        F.col("first.eventTime").alias("time"),
        F.lit(0).alias("isPayment"),
        F.lit(None).cast("double").alias("cost"),
        F.col("first.campaignId").alias("campaignId"),
        F.col("first.channelId").alias("channelId"),
        F.coalesce(F.col("lastPurchase") > F.col("first.pos"), F.lit(False)).alias("purchased"),
    )
    # The later of the billing time and the end of the record's own segment.
    known = F.greatest(
        F.struct(F.col("purchaseTime").alias("time"), F.lit(_LAST_SEGMENT).alias("segment")),
        F.struct(F.col("closeTime").alias("time"), F.col("segment").alias("segment")),
    )
    payments = (
        confirmed_by_segment(segments, purchases)
        .where("purchaseTime is not null")
        .select(*S.USER_KEYS, known.alias("known"), F.lit(1).alias("isPayment"), F.col("billingCost").alias("cost"))
        .select(*S.USER_KEYS, "known.*", "isPayment", "cost")
    )
    line = visits.unionByName(payments, allowMissingColumns=True)
    counted = _sums_before(line, {"visits": 1 - F.col("isPayment"), "payments": F.col("isPayment")}, "cost", tuning)

    closes = segments.where("closed").select(*S.USER_KEYS, (F.col("segment") + 1).alias("segment"), "closeTime")
    timed = F.col("time").isNotNull()
    return (
        counted.where("isPayment = 0")
        .join(closes, S.SEGMENT_KEYS, "left")
        .select(
            S.user_id_from_keys(),
            "segment",
            F.col("time").alias("openTime"),
            "campaignId",
            "channelId",
            F.col("visits").alias("earlierVisits"),
            ((F.unix_micros("time") - F.unix_micros("closeTime")) / 1e6).alias("secondsAway"),
            F.when(timed, F.col("payments")).otherwise(0).alias("earlierPurchases"),
            F.when(timed, F.col("paid").cast("double")).otherwise(0.0).alias("earlierRevenue"),
            "purchased",
        )
    )


def _sums_before(line: DataFrame, counts: dict[str, Column], cost: str, tuning: Tuning) -> DataFrame:
    """Adds sums over the user's rows before each one, by time and segment: ``counts`` and, of ``cost``, ``paid``."""
    width = (tuning.chunk_seconds or 86_400) * 1_000_000
    amount = F.coalesce(F.col(cost).cast(f"decimal(28,{tuning.money_scale})"), F.lit(0))
    values = {**counts, "paid": amount}
    rows = line.withColumn("_chunk", F.coalesce(F.floor(F.unix_micros("time") / width), F.lit(-(2**62))))
    keys = [*S.USER_KEYS, "_chunk"]
    inside = Window.partitionBy(*keys).orderBy("time", "segment", "isPayment").rowsBetween(Window.unboundedPreceding, -1)
    chunks = Window.partitionBy(*S.USER_KEYS).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(*[F.sum(v).alias(f"_{n}") for n, v in values.items()])
    carried = sums.select(*keys, *[F.coalesce(F.sum(f"_{n}").over(chunks), F.lit(0)).alias(f"_{n}") for n in values])
    here = rows.withColumns({n: F.coalesce(F.sum(v).over(inside), F.lit(0)) for n, v in values.items()})
    return here.join(carried, keys).withColumns({n: F.col(n) + F.col(f"_{n}") for n in values})


def search_revenue(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Per search phrase: its searches, the sessions they lie in, and what those sessions bought.

    Case and outer spaces don't matter. A session counts in full for every phrase it has.
    """
    # Only closes move the segment number, so other events needn't be numbered to place a search.
    placed = S.number_events(clicks.where(F.col("eventType").isin(vocab.search_event, vocab.close_event)), vocab, tuning)
    phrase = F.lower(F.trim(attribute(parse_attributes("attributes"), vocab.query_key)))
    searches = (
        placed.where(F.col("eventType") == vocab.search_event)
        .select(*S.SEGMENT_KEYS, phrase.alias("phrase"))
        .where("phrase != ''")
        .groupBy("phrase", *S.SEGMENT_KEYS)
        .agg(F.count("*").alias("searches"))
    )
    segments = S.segment_table(S.labelled_session_events(clicks, vocab, tuning), vocab)
    revenue = (
        confirmed_by_segment(segments, purchases)
        .groupBy(*S.SEGMENT_KEYS)
        .agg(F.lit(1).alias("bought"), money_sum("billingCost", tuning.money_scale).alias("revenue"))
    )
    return (
        searches.join(revenue, S.SEGMENT_KEYS, "left")
        .groupBy("phrase")
        .agg(
            F.sum("searches").alias("searches"),
            F.count("*").alias("sessions"),
            F.count("bought").alias("buyingSessions"),
            F.coalesce(money_sum("revenue", tuning.money_scale), F.lit(0.0)).alias("revenue"),
        )
    )


def revenue_overcount(
    clicks: DataFrame, purchases: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Per campaign, confirmed revenue as reported, and with every purchase id counted once.

    Once means: by its latest billing record (then the larger cost, then the
    confirmed one), for the campaign of its earliest click. Clicks and billing
    rows are summed up by purchase id before they meet, so an id with many of
    both doesn't multiply.
    """
    events = S.session_purchase_events(S.labelled_session_events(clicks, vocab, tuning), vocab)
    click = F.struct(F.col("eventTime").isNull().alias("untimed"), "eventTime", "userId", "segment")
    clicked = events.groupBy("purchaseId", "campaignId").agg(F.count("*").alias("clicks"), F.min(click).alias("_click"))
    clicked = clicked.withColumn("isFirst", F.col("_click") == F.min("_click").over(Window.partitionBy("purchaseId")))

    amount = F.col("billingCost").cast(f"decimal(24,{tuning.money_scale})")
    billed = purchases.groupBy("purchaseId").agg(
        F.count_if("isConfirmed").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("isConfirmed"), amount)), F.lit(0)).cast(f"decimal(24,{tuning.money_scale})").alias("cost"),
        F.max(F.struct("purchaseTime", "billingCost", "isConfirmed")).alias("_record"),
    )
    counted = F.col("isFirst") & F.col("_record.isConfirmed")
    return (
        clicked.join(billed.where("rows > 0"), "purchaseId")
        .groupBy("campaignId")
        .agg(
            F.sum(F.col("clicks") * F.col("rows")).alias("reportedRows"),
            F.sum(F.col("cost") * F.col("clicks").cast("decimal(13,0)")).cast("double").alias("reportedRevenue"),
            F.count_if(counted).alias("purchases"),
            F.coalesce(money_sum(F.when(counted, F.col("_record.billingCost")), tuning.money_scale), F.lit(0.0)).alias("netRevenue"),
        )
    )
