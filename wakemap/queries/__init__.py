"""Predefined queries. Each takes ``(spark, folder)``, reads the input tables in that folder and returns a DataFrame.

Queries only connect sources to operators and stages. Those that write data use a new folder under
``spark.checkpoint.dir``. The ``sql`` folder contains plain SQL equivalents of many of them, used by the tests.
"""
