"""Predefined queries and jobs over a directory of Parquet exports.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also
accept an ``output_dir``, which defaults to a new directory in shared storage. The files in ``sql``
are independent reference implementations that the tests compare against.
"""
