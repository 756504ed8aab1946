"""Sessionization: splitting each user's events at app closes.

A user's events are read in the order of ``clicktrail.functions.ordering``.
An app_close ends a segment; ``segment`` is the number of the user's closes
strictly before an event, so a close belongs to the segment it ends. There
is no inactivity timeout and an open does not start a new segment. Each
(user, segment) gets one status:

    unclosed    no close yet: the user's open tail
    empty       closed, no purchase
    attributed  closed, has a purchase and an open; the LAST open labels it,
                even if that open follows the purchase
    orphan      closed, has a purchase, no open, and an earlier segment of
                the user is attributed; labelled with the unknown sentinels
    leading     closed, has a purchase, no open, nothing attributed before

Attributed and orphan segments are the emitted sessions. A NULL userId is
one user.

How the work is split. Numbering events needs a running count per user,
and one user (a shared advertising id, or the NULL user) may hold a large
share of all rows. Instead of sorting a whole user in one task, events are
cut into fixed time chunks per user: a window numbers events within each
(user, chunk), a small per-chunk table carries event and close counts
forward across chunks with a second window, and a join adds the offsets
back. Every later step groups by (user, segment), which spreads even a hot
user over many tasks. Only the few closed purchase segments without an open
need the user's history (has anything been attributed before?), and they
get it from a per-user minimum that is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.ordering import event_order
from clicktrail.operators.events import session_events, with_session_labels

# Non-NULL stand-ins for userId used as grouping and join keys. A NULL
# userId is one user; keeping the keys non-NULL lets joins use plain
# equality, so they reuse the hash partitioning of the step before.
USER_KEYS = ["_uk", "_un"]
SEGMENT_KEYS = USER_KEYS + ["segment"]

ATTRIBUTED = "attributed"
ORPHAN = "orphan"
LEADING = "leading"
UNCLOSED = "unclosed"
EMPTY = "empty"
EMITTED = (ATTRIBUTED, ORPHAN)

_MIN_LONG = -(2**63)


def with_user_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_uk": F.coalesce(F.col("userId"), F.lit("")), "_un": F.col("userId").isNull()}
    )


def user_id_from_keys() -> Column:
    return F.when(F.col("_un"), F.lit(None).cast("string")).otherwise(F.col("_uk")).alias(
        "userId"
    )


def session_id() -> Column:
    """Id of the session that an app_close event ends, from the user and that event.

    Rows that arrive late may renumber a user's segments, but never change the
    event that ends a session, so the id stays with its session. Repeats of a
    close end empty segments, which are not emitted. Texts follow their
    lengths, so different events never give the same hashed text.
    """
    none = F.lit("n")
    return F.md5(
        F.concat_ws(
            "/",
            F.coalesce(F.unix_micros("eventTime").cast("string"), none),
            F.coalesce(F.length("eventId").cast("string"), none),
            F.coalesce(F.length("attributes").cast("string"), none),
            F.coalesce("eventId", F.lit("")),
            F.coalesce("attributes", F.lit("")),
            F.when(F.col("_un"), none).otherwise(F.concat(F.lit("u:"), F.col("_uk"))),
        )
    )


def number_events(
    events: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Adds ``pos`` (1-based place in the user's order) and ``segment``.

    ``events`` may be the session events or the whole clickstream; only
    app_close rows advance the segment. Keeps the internal user keys.
    """
    if not tuning.chunk_seconds:
        return _number_whole_users(events, vocab)
    width = float(tuning.chunk_seconds) * 1_000_000.0
    ev = events.withColumns(
        {
            "_uk": F.coalesce(F.col("userId"), F.lit("")),
            "_un": F.col("userId").isNull(),
            "_chunk": F.coalesce(
                F.floor(F.unix_micros("eventTime") / F.lit(width)).cast("long"),
                F.lit(_MIN_LONG),
            ),
            "_close": F.coalesce(
                (F.col("eventType") == vocab.close_event).cast("long"), F.lit(0)
            ),
        }
    )
    chunk_keys = USER_KEYS + ["_chunk"]
    in_chunk = Window.partitionBy(*chunk_keys).orderBy(*event_order())
    numbered = ev.withColumns(
        {
            "_rank": F.row_number().over(in_chunk),
            "_closes_in": F.sum("_close").over(
                in_chunk.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    before = (
        Window.partitionBy(*USER_KEYS)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ev.groupBy(*chunk_keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("_close").alias("_c"))
        .select(
            *chunk_keys,
            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_pos0"),
            F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_seg0"),
        )
    )
    kept = [c for c in events.columns if c not in USER_KEYS]
    return numbered.join(offsets, chunk_keys).select(
        *kept,
        *USER_KEYS,
        (F.col("_pos0") + F.col("_rank")).alias("pos"),
        (F.col("_seg0") + F.coalesce(F.col("_closes_in"), F.lit(0))).alias("segment"),
    )


def _number_whole_users(events: DataFrame, vocab: Vocabulary) -> DataFrame:
    """``number_events`` with one window per user, for inputs known to be small."""
    is_close = F.coalesce((F.col("eventType") == vocab.close_event).cast("long"), F.lit(0))
    in_user = Window.partitionBy(*USER_KEYS).orderBy(*event_order())
    # Keys that are there already keep the rows where a join by user put them.
    keyed = events if set(USER_KEYS) <= set(events.columns) else with_user_keys(events)
    return keyed.select(
        "*",
        F.row_number().over(in_user).alias("pos"),
        F.coalesce(
            F.sum(is_close).over(in_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("segment"),
    )


def labelled_session_events(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Numbered session events with their sentinel-resolved labels."""
    return with_session_labels(number_events(session_events(clicks, vocab), vocab, tuning), vocab)


def sessionize_events(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every session event with its place in the user's order and its segment."""
    numbered = number_events(session_events(clicks, vocab), vocab, tuning)
    return numbered.select(
        "userId", "eventId", "eventTime", "eventType", "attributes", "pos", "segment"
    )


def _purchase_ids(vocab: Vocabulary) -> Column:
    is_purchase = F.col("eventType") == vocab.purchase_event
    ordered = F.sort_array(F.collect_list(F.when(is_purchase, F.struct("pos", "purchaseId"))))
    return F.transform(ordered, lambda x: x["purchaseId"])


def segment_table(
    labelled: DataFrame,
    vocab: Vocabulary = DEFAULT,
    with_purchase_ids: bool = True,
    with_stats: bool = False,
    extra: dict[str, Column] | None = None,
    whole_users: bool = False,
) -> DataFrame:
    """One row per (user, segment) with closed, last-open labels and status.

    ``labelled`` is the output of ``labelled_session_events``. Every
    aggregate here has a map-side partial form, so the shuffle carries one
    small row per segment and task. ``purchaseIds`` is collected only when
    asked for: the attribution path never needs the arrays. ``with_stats``
    adds the event count and the first and last event time. ``extra`` are
    further named aggregates kept in the output. ``whole_users`` looks up a
    user's history in one window per user, as ``number_events`` does without
    chunks, so that the rows stay where that put them.
    """
    is_open = F.col("eventType") == vocab.open_event
    is_purchase = F.col("eventType") == vocab.purchase_event
    is_close = F.col("eventType") == vocab.close_event
    aggs = [
        F.bool_or(is_close).alias("closed"),
        F.max(F.when(is_close, session_id())).alias("sessionId"),
        F.max(F.when(is_open, F.struct("pos", "campaignId", "channelId"))).alias("_open"),
        F.count(F.when(is_purchase, F.lit(1))).alias("_purchases"),
    ]
    if with_purchase_ids:
        aggs.append(_purchase_ids(vocab).alias("purchaseIds"))
    stats = ["events", "firstTime", "lastTime"] if with_stats else []
    if with_stats:
        aggs += [
            F.count(F.lit(1)).alias("events"),
            F.min("eventTime").alias("firstTime"),
            F.max("eventTime").alias("lastTime"),
        ]
    extra = extra or {}
    aggs += [agg.alias(name) for name, agg in extra.items()]
    seg = labelled.groupBy(*SEGMENT_KEYS).agg(*aggs)
    local = (
        F.when(~F.col("closed"), F.lit(UNCLOSED))
        .when(F.col("_purchases") == 0, F.lit(EMPTY))
        .when(F.col("_open").isNotNull(), F.lit(ATTRIBUTED))
    )
    seg = seg.withColumn("status", local)
    earlier = F.coalesce(F.col("_first") < F.col("segment"), F.lit(False))
    by_history = F.when(earlier, F.lit(ORPHAN)).otherwise(F.lit(LEADING))
    if whole_users:
        attributed = F.when(F.col("status") == ATTRIBUTED, F.col("segment"))
        seg = seg.withColumn("_first", F.min(attributed).over(Window.partitionBy(*USER_KEYS)))
        rows = seg.withColumn("status", F.coalesce("status", by_history))
    else:
        first_attributed = (
            seg.where(F.col("status") == ATTRIBUTED)
            .groupBy(*USER_KEYS)
            .agg(F.min("segment").alias("_first"))
        )
        undecided = seg.where(F.col("status").isNull()).join(first_attributed, USER_KEYS, "left")
        undecided = undecided.withColumn("status", by_history).drop("_first")
        rows = seg.where(F.col("status").isNotNull()).unionByName(undecided)
    return rows.select(
        *SEGMENT_KEYS,
        user_id_from_keys(),
        "closed",
        "sessionId",
        F.col("_open").isNotNull().alias("hasOpen"),
        F.col("_open.pos").alias("openPos"),
        F.col("_open.campaignId").alias("campaignId"),
        F.col("_open.channelId").alias("channelId"),
        "_purchases",
        *(["purchaseIds"] if with_purchase_ids else []),
        *stats,
        *extra.keys(),
        "status",
    )


def session_segments(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Every (user, segment) with its labels, purchases and status."""
    seg = segment_table(labelled_session_events(clicks, vocab, tuning), vocab)
    return seg.select(
        "userId",
        "segment",
        "closed",
        "campaignId",
        "channelId",
        "purchaseIds",
        "status",
    )


def emitted_labels(segments: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Segments with the unknown sentinels as labels of orphans."""
    orphan = F.col("status") == ORPHAN
    return segments.withColumns(
        {
            "campaignId": F.when(orphan, F.lit(vocab.unknown_campaign)).otherwise(
                F.col("campaignId")
            ),
            "channelId": F.when(orphan, F.lit(vocab.unknown_channel)).otherwise(
                F.col("channelId")
            ),
        }
    )


def emitted_sessions(
    segments: DataFrame, vocab: Vocabulary = DEFAULT
) -> DataFrame:
    """Attributed and orphan segments with their session labels. Keeps the internal user keys."""
    return emitted_labels(segments.where(F.col("status").isin(*EMITTED)), vocab)


def purchase_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """The emitted sessions with their purchase ids in event order."""
    seg = segment_table(labelled_session_events(clicks, vocab, tuning), vocab)
    return emitted_sessions(seg, vocab).select(
        "userId",
        "segment",
        "sessionId",
        "campaignId",
        "channelId",
        "purchaseIds",
        "status",
    )


def session_ids(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """(userId, segment, sessionId) of every emitted session."""
    seg = segment_table(
        labelled_session_events(clicks, vocab, tuning), vocab, with_purchase_ids=False
    )
    return emitted_sessions(seg, vocab).select("userId", "segment", "sessionId")


def session_campaign(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Labels of the last open of every closed segment that has an open."""
    seg = segment_table(
        labelled_session_events(clicks, vocab, tuning), vocab, with_purchase_ids=False
    )
    opened = seg.where(F.col("closed") & F.col("hasOpen"))
    return opened.select("userId", "segment", "campaignId", "channelId")


def orphan_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Closed purchase segments without an open after an attributed session."""
    seg = segment_table(labelled_session_events(clicks, vocab, tuning), vocab)
    return seg.where(F.col("status") == ORPHAN).select(
        "userId",
        "segment",
        F.lit(vocab.unknown_campaign).alias("campaignId"),
        F.lit(vocab.unknown_channel).alias("channelId"),
        "purchaseIds",
    )


def leading_purchases(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Purchase events withheld because no session had been attributed yet."""
    labelled = labelled_session_events(clicks, vocab, tuning)
    seg = segment_table(labelled, vocab, with_purchase_ids=False)
    leading = seg.where(F.col("status") == LEADING).select(*SEGMENT_KEYS)
    return _purchase_entries(labelled, vocab).join(leading, SEGMENT_KEYS).select(
        "userId", "segment", "idx", "purchaseId"
    )


def _purchase_entries(labelled: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Purchase events with ``idx``, their 1-based place within the segment."""
    purchases = labelled.where(F.col("eventType") == vocab.purchase_event)
    in_segment = Window.partitionBy(*SEGMENT_KEYS).orderBy("pos")
    return purchases.select(
        *SEGMENT_KEYS,
        "userId",
        "pos",
        "eventTime",
        "purchaseId",
        F.row_number().over(in_segment).cast("int").alias("idx"),
    )


def unclosed_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """Each user's open tail after the last close, with its labels so far."""
    seg = segment_table(labelled_session_events(clicks, vocab, tuning), vocab)
    return seg.where(F.col("status") == UNCLOSED).select(
        "userId", "segment", "campaignId", "channelId", "purchaseIds"
    )


def user_sessions(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """One row per user of the clickstream with the ordered list of its sessions.

    Users with only ignored events get an empty list. This is the one report
    that gathers a whole user into one row; the attribution never uses it.
    """
    sessions = emitted_sessions(
        segment_table(labelled_session_events(clicks, vocab, tuning), vocab), vocab
    )
    element = F.struct("purchaseIds", "campaignId", "channelId")
    per_user = sessions.groupBy(*USER_KEYS).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("segment", element.alias("s")))),
            lambda x: x["s"],
        ).alias("sessions")
    )
    users = with_user_keys(clicks).select(*USER_KEYS).distinct()
    empty = F.array().cast(
        "array<struct<purchaseIds:array<string>,campaignId:string,channelId:string>>"
    )
    return users.join(per_user, USER_KEYS, "left").select(
        user_id_from_keys(), F.coalesce(F.col("sessions"), empty).alias("sessions")
    )


def inline_sessions(user_lists: DataFrame) -> DataFrame:
    """Flattens ``user_sessions`` output to one row per session."""
    return user_lists.select(F.inline("sessions"))


def session_purchases(
    clicks: DataFrame, vocab: Vocabulary = DEFAULT, tuning: Tuning = TUNING
) -> DataFrame:
    """One row per purchase event of an emitted session, with the session's labels."""
    return session_purchase_events(labelled_session_events(clicks, vocab, tuning), vocab).select(
        "sessionId", "campaignId", "channelId", "purchaseId"
    )


def session_purchase_events(labelled: DataFrame, vocab: Vocabulary = DEFAULT) -> DataFrame:
    """Purchase events of emitted sessions, one row per event (internal keys kept).

    The events travel inside the segment aggregate as a small sorted array
    per segment, so the numbering of events runs once and no second shuffle
    of purchase events is needed; ``idx`` is the event's 1-based place among
    the session's purchases.
    """
    is_purchase = F.col("eventType") == vocab.purchase_event
    events = F.sort_array(
        F.collect_list(F.when(is_purchase, F.struct("pos", "eventTime", "purchaseId")))
    )
    seg = segment_table(
        labelled, vocab, with_purchase_ids=False, extra={"_purchaseEvents": events}
    )
    sessions = emitted_sessions(seg, vocab)
    return sessions.select(
        *SEGMENT_KEYS,
        "userId",
        "sessionId",
        "campaignId",
        "channelId",
        "status",
        F.posexplode("_purchaseEvents").alias("_i", "_e"),
    ).select(
        *SEGMENT_KEYS,
        "userId",
        F.col("_e.pos").alias("pos"),
        F.col("_e.eventTime").alias("eventTime"),
        F.col("_e.purchaseId").alias("purchaseId"),
        (F.col("_i") + 1).cast("int").alias("idx"),
        "sessionId",
        "campaignId",
        "channelId",
        "status",
    )
