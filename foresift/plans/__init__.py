"""Batch jobs, organized by domain.

A job is a function that takes a Spark session and the directory containing its input tables. Jobs that write output
accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. If a job can be expressed in
plain SQL, a ``.sql`` file of the same name next to its code holds a DuckDB reference query, and the tests compare the
two results.
"""
