"""clicktrail: clickstream sessionization and purchase attribution on Spark.

The library is a set of lazy functions from DataFrames to DataFrames. The
caller owns the SparkSession; nothing here starts or stops one.

Subpackages:
    sources    readers for the clickstream, billing and raw export files
    functions  Column expressions (attribute parsing, event order, arg-max)
    operators  table-level building blocks: sessions, attribution, reports
    plans      named jobs that read tables from a folder and run end to end
    streaming  Structured Streaming versions of the continuous jobs
"""

from clicktrail.config import DEFAULT, TUNING, Tuning, Vocabulary

__all__ = ["DEFAULT", "TUNING", "Tuning", "Vocabulary"]
