"""End-to-end jobs over a folder of stored tables.

Every job takes ``(spark, root)`` where ``root`` holds the stored tables as
``{name}.parquet`` and returns a DataFrame.  Jobs that write tables take the
destination as an argument; without one they write under the session's
checkpoint folder (``spark.checkpoint.dir``), never into ``root``.
"""
