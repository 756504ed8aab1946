"""Structured Streaming versions of the continuous jobs.

Every job here is a ``foreachBatch`` query: a micro-batch is processed with
the same DataFrame operators as the batch jobs, and writes its output under
the job's folder in subfolders named by the micro-batch id. A micro-batch
replayed after a failure overwrites exactly what its first attempt wrote,
so together with the query's checkpoint the sinks are exactly-once. State
that must outlive a micro-batch (open session tails, rows seen, counts) is
kept in those folders or in Spark's state store, never on the driver.
"""
