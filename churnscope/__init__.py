"""churnscope: event-log analytics and churn prediction on Apache Spark.

The library turns a music-streaming service's activity log into profiles,
churn labels, per-user behaviour features and trained churn classifiers.
Every operator takes and returns Spark DataFrames; nothing is collected to
the driver except small model metadata.

Sub-packages:

* ``functions``  – column expressions (blank test, UTC calendar parts,
  hash split, exact rounding).
* ``sources``    – table and file readers/writers, raw JSON log-line parsing.
* ``operators``  – profiling, exploration, labelling, features, cohorts.
* ``modeling``   – MLlib preprocessing, classifiers, AUC and model selection.
* ``plans``      – multi-step batch jobs that write tables (dataset build,
  restartable ingest, history merge, feature refresh, modelling job).
* ``streaming``  – Structured Streaming jobs with checkpointed progress.
"""

__all__ = ["schema"]
