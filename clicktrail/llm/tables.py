"""Reading the corpus tables, and writing what a job needs more than once."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.storage import new_state_folder, remove_folder
from clicktrail.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_on_the_way: ContextVar[list[str] | None] = ContextVar("_on_the_way", default=None)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder and read back.

    It cuts the lineage: whoever reads the result never computes it again, also
    when executors are lost. The files stay until the folder is cleaned, as
    those of ``checkpoint()`` do. Spark deletes the shuffle files of the write
    when it ends, so that jobs of many steps don't pile them up.
    """
    spark = df.sparkSession
    path = new_state_folder(spark, name)
    if (made := _on_the_way.get()) is not None:
        made.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP) if before is None else spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def written_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, ``written``; the tables that ``make`` itself has written on the way are deleted then."""
    made: list[str] = []
    token = _on_the_way.set(made)
    try:
        df = make()
    finally:
        _on_the_way.reset(token)
    result = written(df, name)
    for path in made:
        remove_folder(df.sparkSession, path)
    return result


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(column.cast("string").cast("binary")) % folds
