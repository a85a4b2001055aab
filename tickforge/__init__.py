"""tickforge: market-tick ingest, cleansing and bar analytics on Apache Spark.

The package is a set of ``DataFrame -> DataFrame`` operators built from Spark's
built-in expressions, plus jobs that wire them to Parquet layers:

* ``sources``   reading raw tables, creating and writing the bronze, silver and
                gold layers;
* ``functions`` column expressions: text trimming, number and time parsing,
                JSON payload decoding, order keys for open/close prices;
* ``operators`` row tagging with reject reasons, OHLC bars, time-series
                windows, sketches, de-duplication and statistics;
* ``plans``     end-to-end batch jobs taking ``(spark, data_dir)``;
* ``streaming`` Structured Streaming jobs over the message feed.
"""

__version__ = "0.1.0"
