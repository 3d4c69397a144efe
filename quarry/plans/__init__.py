"""Whole jobs taking ``(spark, base_dir)``: read the stored tables, run operators, return a DataFrame."""
