"""Streaming sessionization, attribution, deduplication and counts.

Each ``start_*`` function takes streaming DataFrames (from ``readStream``),
a folder for the job's tables and a checkpoint folder, and returns the
running ``StreamingQuery``. Each ``read_*`` function returns the job's
current result table from its folder.

Micro-batch ``n`` reads what earlier micro-batches wrote (ids below ``n``)
and writes its own subfolders ``batch=n``; the query's checkpoint records
which micro-batches finished, so after a restart Spark replays the first
unfinished one with the same id and its writes replace the partial ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary
from clicktrail.functions.time import utc_hour
from clicktrail.functions.top import top_by_count
from clicktrail.operators import incremental as inc
from clicktrail.operators import reports
from clicktrail.operators.events import session_events
from clicktrail.operators.quality import CLICK_KEY
from clicktrail.sources.storage import committed_batches
from clicktrail.sources.tables import CLICKSTREAM_SCHEMA, PURCHASES_SCHEMA

BILLING = ["purchaseId", "purchaseTime", "billingCost", "isConfirmed"]

STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def _latest(spark: SparkSession, folder: str, batch_id: int) -> str | None:
    done = [b for b in committed_batches(spark, folder) if b < batch_id]
    return f"{folder}/batch={done[-1]}" if done else None


def _start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession, checkpoint: str) -> StreamingQuery:
    """Starts a query whose state may outgrow the executors' memory.

    A query copies the session's settings when it starts, so they are put back at once.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            spark.conf.set(key, value)
        return writer.option("checkpointLocation", checkpoint).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def start_sessions(
    clicks: DataFrame,
    root: str,
    checkpoint: str,
    vocab: Vocabulary = DEFAULT,
    tuning: Tuning = TUNING,
) -> StreamingQuery:
    """Sessionizes a clickstream stream; each closed session is emitted once.

    Late rows that change closed segments recompute their user and the new
    sessions replace the old ones; ids of unchanged sessions stay the same.
    """
    spark = clicks.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        inc.session_step(spark, root, batch_id, batch, vocab, tuning)

    return (
        clicks.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current emitted sessions of a sessions or attribution stream."""
    return inc.sessions_table(spark, root, with_status=True)


def attribution_feed(clicks: DataFrame, purchases: DataFrame) -> DataFrame:
    """One stream carrying both inputs, told apart by ``kind``."""
    none = F.lit(None)
    click_rows = clicks.select(
        F.lit("click").alias("kind"),
        *inc.RAW,
        *[none.cast(f.dataType).alias(f.name) for f in PURCHASES_SCHEMA.fields],
    )
    billing_rows = purchases.select(
        F.lit("billing").alias("kind"),
        *[none.cast(f.dataType).alias(f.name) for f in CLICKSTREAM_SCHEMA.fields],
        *BILLING,
    )
    return click_rows.unionByName(billing_rows)


def start_attribution(
    clicks: DataFrame,
    purchases: DataFrame,
    root: str,
    checkpoint: str,
    vocab: Vocabulary = DEFAULT,
    tuning: Tuning = TUNING,
) -> StreamingQuery:
    """Attributes billing rows to sessions as both streams arrive, with no time bound.

    Per micro-batch: the sessions it closes are joined with every billing
    row received so far, and sessions closed earlier with the billing rows
    of this micro-batch. Users recomputed for late rows get fresh rows that
    supersede their earlier ones. After each micro-batch the confirmed
    revenue per campaign is rewritten from the current attribution.
    """
    spark = clicks.sparkSession
    feed = attribution_feed(session_events(clicks, vocab), purchases)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        inc.attribution_step(
            spark,
            root,
            batch_id,
            batch.where(F.col("kind") == "click"),
            batch.where(F.col("kind") == "billing"),
            vocab,
            tuning,
        )
        reports.campaign_revenue(read_attribution(spark, root)).write.mode("overwrite").parquet(
            f"{root}/campaign_revenue"
        )
        batch.unpersist()

    return feed.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).start()


def read_attribution(spark: SparkSession, root: str) -> DataFrame:
    """The current attribution rows of an attribution stream."""
    return inc.read_attribution(spark, root)


def read_campaign_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed revenue per campaign as of the last finished micro-batch."""
    return spark.read.parquet(f"{root}/campaign_revenue")


def start_top_channel(
    clicks: DataFrame, root: str, checkpoint: str, vocab: Vocabulary = DEFAULT
) -> StreamingQuery:
    """Keeps open counts per (campaign, channel) in the state store and the top channel.

    The counting is Spark's own streaming aggregation; each micro-batch
    receives the full count table (one row per campaign and channel pair)
    and rewrites the per-campaign winner.
    """
    counts = reports.channel_sessions(clicks, vocab)

    def process(batch: DataFrame, batch_id: int) -> None:
        winners = batch.groupBy("campaignId").agg(
            top_by_count("channelId", "uniqueSessionsCount").alias("best")
        )
        winners.select("campaignId", "best.channelId", "best.uniqueSessionsCount").write.mode(
            "overwrite"
        ).parquet(f"{root}/top_channel")

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_top_channel(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/top_channel").orderBy(F.col("campaignId").asc_nulls_first())


COUNT_KEYS = ["windowStart", "eventType"]
COUNTS_SCHEMA = StructType(
    [
        StructField("windowStart", CLICKSTREAM_SCHEMA["eventTime"].dataType),
        StructField("eventType", CLICKSTREAM_SCHEMA["eventType"].dataType),
        StructField("events", LongType()),
        StructField("users", LongType()),
    ]
)


def start_event_counts(clicks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Hourly event and distinct-user counts per event type, late rows included.

    Spark's state store keeps the events of each (hour, type) and which users it
    has had, so a micro-batch moves its own rows only. All rows of a micro-batch
    carry the same processing time: a user is new to an hour and type when its
    first and its last one are equal. No watermark drops anything, so rows days
    late still update their hour.
    """
    spark = clicks.sparkSession
    rows = clicks.where(F.col("eventTime").isNotNull()).select(
        utc_hour("eventTime").alias("windowStart"), "eventType", "userId", F.current_timestamp().alias("_now")
    )
    seen = rows.groupingSets([COUNT_KEYS, [*COUNT_KEYS, "userId"]], *COUNT_KEYS, "userId").agg(
        (F.grouping("userId") == 1).alias("_all_users"),
        F.count(F.lit(1)).alias("events"),
        F.min("_now").alias("_first"),
        F.max("_now").alias("_last"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        new_user = F.expr("not _all_users and userId is not null and _first = _last")
        changed = batch.groupBy(*COUNT_KEYS).agg(
            F.max(F.when(F.col("_all_users"), F.col("events"))).alias("events"), F.count_if(new_user).alias("users")
        )
        previous = _latest(spark, f"{root}/counts", batch_id)
        before = (
            spark.read.schema(COUNTS_SCHEMA).parquet(previous)
            if previous
            else spark.createDataFrame([], COUNTS_SCHEMA)
        )
        merged = (
            before.unionByName(changed)
            .groupBy(*COUNT_KEYS)
            .agg(F.max("events").alias("events"), F.sum("users").alias("users"))
        )
        merged.write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")

    return _start_with_state_on_disk(seen.writeStream.outputMode("update").foreachBatch(process), spark, checkpoint)


def read_event_counts(spark: SparkSession, root: str) -> DataFrame:
    done = committed_batches(spark, f"{root}/counts")
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/counts/batch={done[-1]}")


def start_dedup(clicks: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Passes each distinct clickstream row on once, with its first arrival time.

    The rows passed so far are kept in Spark's state store, so a micro-batch
    moves its own rows only. All rows of a micro-batch carry the same processing
    time: a row is new when its first and its last one are equal.
    """
    now = F.current_timestamp()
    seen = clicks.withColumn("_now", now).groupBy(*CLICK_KEY).agg(
        F.min("ingestTime").alias("ingestTime"), F.min("_now").alias("_first"), F.max("_now").alias("_last")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("_first = _last").select(*CLICK_KEY, "ingestTime")
        fresh.write.mode("overwrite").parquet(f"{root}/passed/batch={batch_id}")

    return _start_with_state_on_disk(seen.writeStream.outputMode("update").foreachBatch(process), clicks.sparkSession, checkpoint)


def read_dedup(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/passed").select(*CLICK_KEY, "ingestTime")
