"""End-to-end jobs. Each ``*_job(spark, tables_dir)`` reads the stored tables and returns a DataFrame."""
