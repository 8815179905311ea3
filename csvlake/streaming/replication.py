"""Apply a change log to its target table, so that plain readers see only current rows.

The target is divided into buckets by key. A batch of changes rewrites only the buckets
whose keys it touches, each into a new folder, and then lists them in a manifest. The catalog
table's partitions point at the listed folders, so a reader never meets a replaced row: a
key lies in one bucket, and a bucket changes at once. Deleted keys are remembered beside the
table, so that a late change doesn't revive them.

A batch that is run again after a stop writes the same folders from the same earlier state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.session import path_exists

BUCKETS = 64


def _latest(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The row of each key that is greatest in ``order``; the rest of the columns break ties."""
    others = [c for c in rows.columns if c != key and c not in order]
    newest = F.max(F.struct(*order, *others)).alias("_row")
    return rows.groupBy(key).agg(newest).select(key, "_row.*")


def _versions(spark: SparkSession, out: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket; at most ``BUCKETS`` rows."""
    if not path_exists(spark, f"{out}/_manifests"):
        return {}
    listed = spark.read.schema("bucket int, batch long").option("recursiveFileLookup", "true").parquet(f"{out}/_manifests")
    if before is not None:
        listed = listed.where(F.col("batch") < before)
    return {r.bucket: r.batch for r in listed.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()}


def _folder(out: str, batch: int, bucket: int, deleted: bool) -> str:
    return f"{out}/versions/batch={batch}/_deleted={str(deleted).lower()}/bucket={bucket}"


def apply_batch(changes: DataFrame, batch_id: int, out: str, key: str, order: Sequence[str], deleted: Column) -> None:
    """Merge one batch of ``changes`` into the buckets under ``out`` and list them in the manifest."""
    spark = changes.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")
    latest = _latest(changes.where(F.col(key).isNotNull()).withColumn("_deleted", deleted), key, [*order, "_deleted"]).persist()
    try:
        touched = [r.bucket for r in latest.select(bucket.alias("bucket")).distinct().collect()]
        if not touched:
            return
        earlier = _versions(spark, out, before=batch_id)
        rows = latest
        for gone in (False, True):
            paths = [p for b in touched if b in earlier and path_exists(spark, p := _folder(out, earlier[b], b, gone))]
            if paths:
                own = spark.read.schema(latest.drop("_deleted").schema).parquet(*paths)
                rows = rows.unionByName(own.withColumn("_deleted", F.lit(gone)))
        merged = _latest(rows, key, [*order, "_deleted"]).withColumn("bucket", bucket)
        place = f"{out}/versions/batch={batch_id}"
        merged.repartition("bucket").write.mode("overwrite").option("compression", "gzip").partitionBy("_deleted", "bucket").parquet(place)
        listed = spark.createDataFrame([(b, batch_id) for b in touched], "bucket int, batch long")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{out}/_manifests/{batch_id}")
    finally:
        latest.unpersist()


def publish(spark: SparkSession, out: str, table: str, schema: str) -> None:
    """Point catalog table ``table`` at the current folder of every bucket."""
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE `{table}` ({schema}, bucket int) USING parquet PARTITIONED BY (bucket) LOCATION '{out}/table'")
    for bucket, batch in _versions(spark, out).items():
        place = f"PARTITION (bucket={bucket})"
        spark.sql(f"ALTER TABLE `{table}` ADD IF NOT EXISTS {place}")
        spark.sql(f"ALTER TABLE `{table}` {place} SET LOCATION '{_folder(out, batch, bucket, False)}'")
    spark.catalog.refreshTable(table)


def run_replication(
    changes: DataFrame, out: str, table: str, key: str, order: Sequence[str], deleted: Column
) -> None:
    """Apply all changes that the stream ``changes`` has now, then stop; a later run resumes.

    The change of a key that is greatest in ``order`` counts, whatever the order of arrival;
    between equal ones a delete wins, then the greatest other values. ``deleted`` tells which
    changes delete their key. Changes without a key are left out.
    """
    spark = changes.sparkSession
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changes.schema)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, out, key, order, deleted)
        publish(spark, out, table, schema)

    query = changes.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    # Also after a restart that finds nothing new, or a stop before the last batch was published.
    publish(spark, out, table, schema)
