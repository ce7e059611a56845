"""Batch jobs. Each takes a SparkSession and the ledger path and returns its result as a DataFrame.

Jobs that write output also take ``out``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file named after each job is an independent specification of its result.
"""
