"""giftlens: point-in-time donor analytics on Spark.

Raw payment, subscription, email, web-session and sharing records become
per-donor features and future-outcome labels as of any date; cohort models
are trained, calibrated, evaluated and explained with Spark DataFrames and
MLlib.

Subpackages:

* ``sources``   -- declared table schemas, readers and validated ingest.
* ``functions`` -- column-level building blocks (time zones, geography,
  text normalisation, ratios).
* ``operators`` -- DataFrame -> DataFrame operators: warehouse extracts,
  feature groups, labels, cohorts, evaluation and feature statistics.
* ``plans``     -- composed jobs: snapshots, scored sets and the jobs that
  read a directory of tables.
* ``models``    -- MLlib pipelines, tuning, calibration, ensembles and
  explanations.
* ``streaming`` -- Structured Streaming versions of the monthly extracts.
"""

__version__ = "0.1.0"
