"""Where stateful jobs keep their tables, and how they tell a finished write.

State lives under the folder the cluster names in ``spark.checkpoint.dir``,
a shared file system every executor can reach. When a session has none,
a folder under the SQL warehouse is registered as the checkpoint folder.
A step's output counts as written only once Spark's ``_SUCCESS`` marker is
there; a step interrupted mid-write is simply written again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering one under the warehouse if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_state_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a stateful job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, job: str, path: str | None = None, table_column: str | None = None) -> DataFrame:
    """The rows, written as a Parquet table and read back.

    The table goes to ``path``, where none may exist yet, or else to a fresh
    state folder of the job. ``table_column`` names a text column that deals the
    rows out to subfolders ``<column>=<value>``, each a table by itself, in one pass.
    """
    path = path or new_state_folder(rows.sparkSession, job)
    rows.write.partitionBy(*[table_column] * bool(table_column)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a DataFrame write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the ``batch=<id>`` subfolders of ``folder`` whose write finished, ascending."""
    fs, p = _fs_path(spark, folder.rstrip("/") + "/batch=*/_SUCCESS")
    paths = [status.getPath().toString() for status in fs.globStatus(p) or []]
    return sorted(int(path.rsplit("batch=", 1)[1].split("/", 1)[0]) for path in paths)


def any_path(spark: SparkSession, pattern: str) -> bool:
    """True when a path matches the Hadoop glob ``pattern``."""
    fs, p = _fs_path(spark, pattern)
    return len(fs.globStatus(p) or []) > 0


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in a folder and its subfolders."""
    fs, p = _fs_path(spark, folder)
    return fs.getContentSummary(p).getLength()


def partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """The values of a whole-number partition column that ``folder`` has subfolders for, ascending; none if it doesn't exist."""
    fs, p = _fs_path(spark, f"{folder}/{column}=*")
    names = [status.getPath().getName() for status in fs.globStatus(p) or []]
    return sorted(int(n.split("=", 1)[1]) for n in names)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a scratch folder that the calling job created in this run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
