"""Named queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Queries that write tables accept an ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Equivalent plain SQL statements, where they exist, are in ``sql/``.
"""
