"""Jobs: each binds one analysis to the tables of a dataset folder.

Every job is a function ``(spark, base_dir) -> DataFrame`` that reads the
named Parquet tables below ``base_dir`` and returns the lazy result.
"""
