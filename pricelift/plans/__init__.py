"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, where
``tables_dir`` holds ``sales_data``, ``product_info`` and ``customer_info``
as Parquet, and returns a DataFrame; jobs that store results write them
under a fresh folder in the session's shared checkpoint folder."""
