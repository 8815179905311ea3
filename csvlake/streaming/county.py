"""Incremental county load: raw records in, typed table and quarantine out.

Records arrive as Parquet files in a landing folder. A Structured Streaming
query normalizes and types each micro-batch exactly as the batch job does and
appends to two Parquet file sinks: the typed table and the quarantine. Each
sink has its own checkpoint; Spark's file sink commits a batch's files in its
metadata log only once, so a restart after any stop resumes from the last
committed offsets and never adds or loses a row. Readers go through the sink's
log, so files of an interrupted batch are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from csvlake.operators.columns import normalize_missing, type_columns
from csvlake.plans.county import DECLARED_TYPES, RAW_SCHEMA, TEXT_COLUMNS

def start_county_load(
    spark: SparkSession,
    source: str,
    out_dir: str,
    *,
    max_files_per_trigger: int = 8,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the typed-table and quarantine streams over the files at ``source``."""
    raw = (
        spark.readStream.format("parquet")
        .schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source)
    )
    typed, quarantine = type_columns(normalize_missing(raw, TEXT_COLUMNS), DECLARED_TYPES)
    queries = []
    for name, df in (("typed", typed), ("quarantine", quarantine)):
        w = (
            df.writeStream.format("parquet")
            .option("compression", "gzip")
            .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}")
            .outputMode("append")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        queries.append(w.start(f"{out_dir}/{name}"))
    return queries


def run_county_load(spark: SparkSession, source: str, out_dir: str, **kw) -> None:
    """Process everything available now, then stop (a resumable run)."""
    for q in start_county_load(spark, source, out_dir, **kw):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def typed_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The loaded rows; none, with their schema, before any have arrived."""
    typed, _ = type_columns(spark.createDataFrame([], RAW_SCHEMA), DECLARED_TYPES)
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/typed")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
