"""Jobs that expose sessionization: segments, emitted sessions and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import sessions as ops
from clicktrail.sources.tables import load_click_events


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's session events split at closes, with labels, purchases and status."""
    return ops.session_segments(load_click_events(spark, data_dir))


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session event tagged with its place in the user's order and its segment."""
    return ops.sessionize_events(load_click_events(spark, data_dir))


def session_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed segments with an open, labelled by their last open."""
    return ops.session_campaign(load_click_events(spark, data_dir))


def purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The emitted sessions: attributed and orphan segments with their purchase ids."""
    return ops.purchase_sessions(load_click_events(spark, data_dir))


def orphan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase segments without an open that follow an attributed session."""
    return ops.orphan_sessions(load_click_events(spark, data_dir))


def leading_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events withheld because they precede the user's first attributed session."""
    return ops.leading_purchases(load_click_events(spark, data_dir))


def unclosed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's open tail after the last close."""
    return ops.unclosed_sessions(load_click_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the ordered list of its emitted sessions."""
    return ops.user_sessions(load_click_events(spark, data_dir))


def inline_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-user session lists flattened back to one row per session."""
    return ops.inline_sessions(ops.user_sessions(load_click_events(spark, data_dir)))


def session_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per purchase event of an emitted session, with the session's labels and id."""
    return ops.session_purchases(load_click_events(spark, data_dir))


def session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of every emitted session."""
    return ops.session_ids(load_click_events(spark, data_dir))
