"""End-to-end jobs.  Each ``*_job(spark, data_dir)`` reads the landed tables under
``data_dir`` and returns one result table as a DataFrame."""
