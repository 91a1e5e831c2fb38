"""tidemark: scoring, evaluation and monitoring of tabular binary classifiers on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions:

* ``tidemark.sources``   read and extract inputs (date windows, holdout JSON Lines, snapshots)
* ``tidemark.functions`` column expressions shared by every job (scores, keys, bins, metrics)
* ``tidemark.operators`` the building blocks (dedup, matching, metrics, stores, monitoring)
* ``tidemark.streaming`` Structured Streaming jobs over serving requests
* ``tidemark.plans``     whole jobs with their default parameters, each taking
  ``(spark, tables_dir)`` and returning a DataFrame
"""

__version__ = "0.1.0"
