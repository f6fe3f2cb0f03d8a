"""metrolens: regional economic indicators on Apache Spark.

Turns workforce extracts, population estimates, labor-statistics and
regional-accounts API responses and published ranking tables into
metro-area indicators.  Every job is a lazy Spark DataFrame plan:

* ``sources``   - declared-schema readers, response flatteners and sinks
* ``functions`` - Column -> Column helpers (codes, size classes, similarity)
* ``operators`` - DataFrame -> DataFrame building blocks (latest delivery,
  pivots, lags, trend projection, z-scores, record linkage)
* ``plans``     - the published tables and data-quality reports
* ``streaming`` - incremental versions of the panel, share and labor jobs

Every table has a ``<name>_job(spark, source_dir)`` function in ``plans`` or
``streaming``; ``python -m metrolens JOB SOURCE_DIR`` runs one from the
command line.
"""

__version__ = "0.1.0"
