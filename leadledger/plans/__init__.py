"""Spark jobs. Each takes a SparkSession and a table source, and returns a DataFrame.

The source is a directory or a ``Tables`` instance. Jobs that write output also take ``out_dir``,
which defaults to a new working directory under ``spark.checkpoint.dir``.
"""
