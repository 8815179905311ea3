"""csvlake: turn raw CSV objects into typed, compressed, catalogued tables with Spark.

The library is a set of plain functions over Spark DataFrames:

* ``csvlake.sources`` reads stored tables, landed CSV objects, CSV folders and
  packed record files.
* ``csvlake.functions`` holds column expressions (missing-value tokens, type
  rules, header naming, partition values) and the small per-row helpers that
  run inside Arrow-batched tasks.
* ``csvlake.operators`` are the DataFrame transformations: normalization, type
  inference, typing with quarantine, record packing, version resolution,
  object validation and lake listing analysis.
* ``csvlake.sinks`` writes gzip CSV, gzip Parquet and gzip packed records and
  registers catalog tables.
* ``csvlake.plans`` composes those into end-to-end jobs.
* ``csvlake.streaming`` runs the incremental loads as Structured Streaming
  queries that survive restarts.
"""

__version__ = "0.1.0"
