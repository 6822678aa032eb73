"""tillroll: retail sales analytics on Spark DataFrames.

The package is organised by layer:

* ``functions``  column expressions (revenue, dates, region rule, text rules)
* ``sources``    reading and writing tables: Parquet inputs, catalog tables,
                 delimited text, partitioned and bucketed layouts, exports
* ``operators``  DataFrame -> DataFrame building blocks (star joins, ranking,
                 sales summaries, reconciliation, data checks, sketches)
* ``plans``      end-to-end jobs; every job takes ``(spark, data_dir, ...)``
* ``streaming``  Structured Streaming and incremental versions of the jobs

Callers own the ``SparkSession``; nothing here stops it or changes its
global settings.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
