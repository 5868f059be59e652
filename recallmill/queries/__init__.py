"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables also
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
