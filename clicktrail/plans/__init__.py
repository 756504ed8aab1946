"""Named jobs: each reads the tables it needs from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and reads
``click_events``, ``purchases`` or ``export_lines`` as Parquet from
``data_dir``. Jobs are lazy; the caller decides how to write or collect.
Some jobs have a ``.sql`` file beside their module: the same result written
as DuckDB SQL over the raw tables, used by the tests as an independent
statement of what the job returns.
"""
