"""Plans: the staging, modelling and reporting jobs and the reports on them.

Each module has DataFrame-level builders (frames in, frame out) and, for
every published query, a function of ``(spark, source_dir)`` that reads the
named Parquet tables from ``source_dir`` and returns the lazy result.
"""
