"""Ready-made jobs over the raw feeds.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the feeds
``account_txns``, ``accounts``, ``account_extracts`` and ``load_calendar``
as Parquet, and returns a DataFrame. Jobs that write tables create them
under fresh names, except where the table's name is part of the job.
"""
