"""Whole jobs over a folder of tables, each ``f(spark, data_dir) -> DataFrame``."""
