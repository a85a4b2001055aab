"""End-to-end jobs.  ``jobs`` holds the pipelines over DataFrames and a lake;
``batch`` and ``analytics`` hold the runnable queries taking ``(spark, data_dir)``."""
