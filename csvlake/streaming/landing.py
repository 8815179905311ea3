"""Incremental landing ingest: newly landed CSV objects into dataset tables.

Object versions arrive as Parquet files in a landing folder. A Structured
Streaming query hands each micro-batch to :func:`process_batch`, which parses
the batch's objects and writes, each into a folder named by the batch id:

* ``_versions/batch=<id>``: one row per object version (key, upload time,
  status, record count, column names);
* ``_quarantine/batch=<id>``: rejected versions with their status, among them those of
  datasets that were not configured when the stream started;
* ``<target_folder>/batch=<id>``: the accepted rows of each dataset, by header
  name in lower case (``Fips`` and ``fips`` are one column), as gzip Parquet, with their
  ``object_id``.

A replayed batch overwrites its own folders, so the sink is idempotent and the
streaming checkpoint makes the load exactly-once across restarts. Replacement
of a re-uploaded key is resolved on read: the current version of each key is
the latest ``last_modified`` (ties to the greater ``object_id``) over all
batches, and only its rows are current. A rejected newest version leaves the
key with no rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from csvlake.functions.missing import DEFAULT_NA, null_if_token
from csvlake.functions.types import typed_value
from csvlake.session import path_exists, run_jobs
from csvlake.sources.landing import parse_records, parse_summaries

LANDED_SCHEMA = (
    "object_id bigint, dataset_id bigint, bucket string, object_key string, "
    "last_modified timestamp, size_bytes bigint, etag string, content_type string, body binary"
)


#: Columns that the ingest adds to each dataset; a header of the same name gets a suffix.
OWN_COLUMNS = ("object_id", "record_no", "batch")


def _target(out_root: str, folder: str) -> str:
    return f"{out_root.rstrip('/')}/{folder.strip('/')}"


def process_batch(
    batch: DataFrame,
    batch_id: int,
    out_root: str,
    targets: Mapping[int, str],
    declared: Mapping[tuple[int, str], str],
) -> None:
    """Parse one micro-batch of object versions and write its idempotent outputs."""
    spark = batch.sparkSession
    # Every dataset's write reads all parts of the batch, so there are no more than the cores need.
    parts = 2 * spark.sparkContext.defaultParallelism
    objs = batch.select(
        "object_id", "dataset_id", "bucket", "object_key", "last_modified", "body"
    ).repartition(parts, "object_id").dropDuplicates(["object_id"]).persist()
    try:
        summaries = parse_summaries(objs)
        status = (
            F.when(~F.col("dataset_id").isin(list(targets)) | F.col("dataset_id").isNull(), F.lit("unknown_dataset"))
            .when(F.col("is_empty"), F.lit("empty"))
            .when(F.col("n_long") > 0, F.lit("too_many_fields"))
            .otherwise(F.lit("ok"))
        )
        versions = (
            objs.drop("body")
            .join(summaries, "object_id")
            .select(
                "object_id", "dataset_id", "bucket", "object_key", "last_modified",
                status.alias("status"), "n_records", "columns",
            )
        )
        stored = f"{out_root}/_versions/batch={batch_id}"
        versions.write.mode("overwrite").parquet(stored)
        versions = spark.read.schema(versions.schema).parquet(stored)
        versions.filter(F.col("status") != "ok").drop("columns").write.mode("overwrite").parquet(
            f"{out_root}/_quarantine/batch={batch_id}"
        )
        accepted = versions.filter(F.col("status") == "ok").select("object_id", "columns")
        records = parse_records(objs.join(accepted.select("object_id"), "object_id", "left_semi"))
        named = records.join(accepted, "object_id").select(
            "object_id",
            "dataset_id",
            "record_no",
            F.map_from_entries(
                F.filter(
                    F.arrays_zip(F.col("columns").alias("k"), F.col("fields").alias("v")),
                    lambda e: e["k"].isNotNull(),
                )
            ).alias("row"),
        ).persist()
        # Column names per dataset in this batch: one row per dataset and name.
        names = (
            versions.filter(F.col("status") == "ok")
            .select("dataset_id", F.explode("columns").alias("name"))
            .distinct()
            .collect()
        )
        by_ds: dict[int, list[str]] = {}
        for r in names:
            by_ds.setdefault(r["dataset_id"], []).append(r["name"])
        writes = []
        for did, cols in sorted(by_ds.items()):
            spellings: dict[str, list[str]] = {}
            for c in sorted(cols):
                spellings.setdefault(c.lower(), []).append(c)
            rows = named.filter(F.col("dataset_id") == did).select(
                "object_id",
                "record_no",
                *[
                    F.coalesce(*[
                        typed_value(
                            null_if_token(F.try_element_at(F.col("row"), F.lit(c)), DEFAULT_NA),
                            next((declared[did, c] for c in same if (did, c) in declared), "string"),
                        )
                        for c in same
                    ]).alias(f"{name}_in_file" if name in OWN_COLUMNS else name)
                    for name, same in spellings.items()
                ],
            )
            writes.append(
                partial(
                    rows.write.mode("overwrite").option("compression", "gzip").parquet,
                    f"{targets[did]}/batch={batch_id}",
                )
            )
        # Each dataset's folder is its own job; submitted together they share the cluster.
        run_jobs(writes)
        named.unpersist()
    finally:
        objs.unpersist()


def start_landing_ingest(
    spark: SparkSession,
    source: str,
    out_root: str,
    datasets: DataFrame,
    overrides: DataFrame,
    *,
    max_files_per_trigger: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the incremental ingest over the object files at ``source``.

    Dataset targets and declared ``bigint``/``double`` types are read once at
    start (both are small configuration tables).
    """
    targets = {
        r["dataset_id"]: _target(out_root, r["target_folder"])
        for r in datasets.select("dataset_id", "target_folder").collect()
    }
    declared = {
        (r["dataset_id"], r["column_name"]): r["data_type"]
        for r in overrides.filter(F.col("data_type").isin("bigint", "double"))
        .select("dataset_id", "column_name", "data_type")
        .collect()
    }
    stream = (
        spark.readStream.format("parquet")
        .schema(LANDED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(source)
    )
    w = (
        stream.writeStream.foreachBatch(
            lambda df, bid: process_batch(df, bid, out_root, targets, declared)
        )
        .option("checkpointLocation", f"{out_root}/_checkpoints/ingest")
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_landing_ingest(spark: SparkSession, source: str, out_root: str, datasets, overrides, **kw) -> None:
    q = start_landing_ingest(spark, source, out_root, datasets, overrides, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def current_versions(spark: SparkSession, out_root: str) -> DataFrame:
    """The current version of every key seen so far, accepted or not."""
    v = spark.read.parquet(f"{out_root}/_versions").drop("batch").dropDuplicates(["object_id"])
    newest = Window.partitionBy("bucket", "object_key").orderBy(
        F.col("last_modified").desc(), F.col("object_id").desc()
    )
    return v.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank")


def current_rows(spark: SparkSession, out_root: str, target: str) -> DataFrame:
    """A dataset's current rows: those of the accepted current version of each key."""
    live = current_versions(spark, out_root).filter(F.col("status") == "ok").select("object_id")
    rows = spark.read.option("mergeSchema", "true").parquet(target)
    return rows.join(live, "object_id", "left_semi").dropDuplicates(["object_id", "record_no"])


def ingest_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per dataset with an accepted current version: keys and their data records."""
    if not path_exists(spark, f"{out_root}/_versions"):
        return spark.createDataFrame([], "dataset_id bigint, n_objects bigint, n_rows bigint")
    return (
        current_versions(spark, out_root)
        .filter(F.col("status") == "ok")
        .groupBy("dataset_id")
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.sum("n_records").cast("bigint").alias("n_rows"),
        )
    )
