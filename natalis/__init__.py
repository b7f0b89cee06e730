"""natalis: survey integration and rare-event risk modelling on Apache Spark.

The package turns multi-table household survey recodes (households, members,
women, births, pregnancies, child health, ...) into analysis tables, and trains,
compares and applies classifiers for an imbalanced outcome (low birth weight).

Layout:

* ``sources``   -- reading survey tables (Parquet or coded CSV) and writing results.
* ``functions`` -- column expressions: id cleaning, code decoding, flags, geography.
* ``operators`` -- generic DataFrame -> DataFrame operators (dedupe, ranking,
  evaluation, sampling, neighbours, profiling, encoding).
* ``plans``     -- the survey jobs that compose the operators; each job takes
  ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
