"""End-to-end jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame."""
