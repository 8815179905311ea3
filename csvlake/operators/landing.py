"""Checks and reports over landed CSV objects.

Everything here works on the per-object summaries of
:mod:`csvlake.sources.landing` (one small row per object) or on parsed records,
so object bodies are read once and never shuffled.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from csvlake.sources.landing import effective_objects, object_bodies, object_rows


def latest_versions(landed: DataFrame) -> DataFrame:
    """The current version of each stored key, with the key's version count."""
    eff = effective_objects(landed)
    return eff.select(
        "bucket", "object_key", "object_id", "last_modified", "size_bytes", "etag", "n_versions"
    )


def reference_headers(summaries: DataFrame) -> DataFrame:
    """Each dataset's usual header: ``(dataset_id, reference array<string>)``.

    The column-name list shared by the most non-empty effective objects of the
    dataset; ties go to the list of the object with the earliest
    ``last_modified``, then the smaller ``object_id``.
    """
    votes = (
        summaries.filter(~F.col("is_empty"))
        .groupBy("dataset_id", "columns")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(F.struct("last_modified", "object_id")).alias("_first"),
        )
    )
    best = Window.partitionBy("dataset_id").orderBy(F.col("_n").desc(), F.col("_first").asc())
    return (
        votes.withColumn("_rank", F.row_number().over(best))
        .filter(F.col("_rank") == 1)
        .select("dataset_id", F.col("columns").alias("reference"))
    )


def with_status(summaries: DataFrame, references: DataFrame) -> DataFrame:
    """Summaries with the dataset reference header and a load ``status``.

    Status is the first that applies: ``empty`` (zero-byte body),
    ``too_many_fields`` (a record longer than the header), ``header_mismatch``
    (header differs from the dataset reference, case and order mattering),
    else ``ok``.
    """
    s = summaries.join(references, "dataset_id", "left")
    status = (
        F.when(F.col("is_empty"), F.lit("empty"))
        .when(F.col("n_long") > 0, F.lit("too_many_fields"))
        .when(
            F.col("reference").isNull() | (F.col("columns") != F.col("reference")),
            F.lit("header_mismatch"),
        )
        .otherwise(F.lit("ok"))
    )
    return s.withColumn("status", status)


def validation_report(checked: DataFrame) -> DataFrame:
    return checked.select(
        "object_id",
        "dataset_id",
        "status",
        "n_records",
        "n_short",
        "n_long",
        "n_blank",
        "bad_utf8",
    )


def shape_report(summaries: DataFrame) -> DataFrame:
    """Row and column count of each object, with ``empty``/``too_many_fields``/``ok``."""
    empty = F.col("is_empty")
    return summaries.select(
        "bucket",
        "object_key",
        "object_id",
        F.when(~empty, F.col("n_records")).alias("n_rows"),
        F.when(~empty, F.col("n_cols").cast("bigint")).alias("n_cols"),
        F.when(empty, F.lit("empty"))
        .when(F.col("n_long") > 0, F.lit("too_many_fields"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def header_fields(summaries: DataFrame) -> DataFrame:
    """One row per header field: position, raw text and the unique column name."""
    return summaries.filter(~F.col("is_empty")).select(
        "object_id",
        F.posexplode(F.arrays_zip(F.col("header").alias("raw_name"), F.col("columns").alias("column_name"))),
    ).select(
        "object_id",
        F.col("pos").cast("int").alias("position"),
        F.col("col.raw_name").alias("raw_name"),
        F.col("col.column_name").alias("column_name"),
    )


def long_records(summaries: DataFrame) -> DataFrame:
    """Records with more fields than their object's header."""
    return summaries.select(
        "object_id", F.col("n_cols").alias("n_header"), F.explode("long_records").alias("r")
    ).select(
        "object_id",
        F.col("r.record_no").alias("record_no"),
        F.col("r.n_fields").alias("n_fields"),
        "n_header",
    )


def header_drift(checked: DataFrame) -> DataFrame:
    """Non-empty objects whose header differs from the dataset reference.

    ``same_names`` is true when both lists hold the same names the same number
    of times, only in another order.
    """
    return checked.filter(
        ~F.col("is_empty") & (F.col("columns") != F.col("reference"))
    ).select(
        "object_id",
        "dataset_id",
        F.col("columns").alias("header"),
        "reference",
        (F.array_sort("columns") == F.array_sort("reference")).alias("same_names"),
    )


def unmatched_overrides(overrides: DataFrame, references: DataFrame) -> DataFrame:
    """Declared type overrides whose column name is not in the dataset reference header.

    ``near_match`` is the reference name equal to it ignoring case, if any.
    """
    o = overrides.select("dataset_id", "column_name", "data_type").distinct()
    joined = o.join(references, "dataset_id", "left")
    near = F.filter(
        F.col("reference"), lambda x: F.lower(x) == F.lower(F.col("column_name"))
    )
    return joined.filter(
        F.col("reference").isNull() | ~F.array_contains(F.col("reference"), F.col("column_name"))
    ).select(
        "dataset_id",
        "column_name",
        "data_type",
        F.try_element_at(near, F.lit(1)).alias("near_match"),
    )


def body_sizes(landed: DataFrame) -> DataFrame:
    """``(object_id, body_bytes)`` of every version; bodies are measured in the scan."""
    sizes = landed.select("object_id", F.octet_length("body").cast("bigint").alias("body_bytes"))
    return sizes.dropDuplicates(["object_id"])


def landing_inventory(landed: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset: keys, versions, bytes and empties of current objects, upload range."""
    eff = effective_objects(landed)
    sizes = body_sizes(landed)
    current = (
        eff.join(sizes, "object_id")
        .groupBy("dataset_id")
        .agg(
            F.count(F.lit(1)).alias("n_keys"),
            F.sum("size_bytes").alias("n_bytes"),
            F.count_if(F.col("body_bytes") == 0).alias("n_empty"),
        )
    )
    history = object_rows(landed).groupBy("dataset_id").agg(
        F.count_distinct("object_id").alias("n_versions"),
        F.min("last_modified").alias("first_upload"),
        F.max("last_modified").alias("last_upload"),
    )
    return (
        datasets.select("dataset_id")
        .join(current, "dataset_id", "left")
        .join(history, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
            F.coalesce("n_versions", F.lit(0)).cast("bigint").alias("n_versions"),
            F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
            F.coalesce("n_empty", F.lit(0)).cast("bigint").alias("n_empty"),
            "first_upload",
            "last_upload",
        )
    )


def _gzip_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("object_id").to_pylist()
        datasets = batch.column("dataset_id").to_pylist()
        bodies = batch.column("body").to_pylist()
        raw, packed = [], []
        for body in bodies:
            raw.append(len(body))
            packed.append(len(gzip.compress(body, compresslevel=9, mtime=0)))
        yield pa.RecordBatch.from_pydict(
            {"object_id": ids, "dataset_id": datasets, "raw_bytes": raw, "gzip_bytes": packed},
            schema=_GZIP_ARROW,
        )


_GZIP_ARROW = pa.schema([
    ("object_id", pa.int64()),
    ("dataset_id", pa.int64()),
    ("raw_bytes", pa.int64()),
    ("gzip_bytes", pa.int64()),
])


def compression_ratios(landed: DataFrame) -> DataFrame:
    """Gzip level-9 size over raw size for each current non-empty object."""
    eff = effective_objects(landed)
    bodies = object_bodies(landed, eff).filter(F.octet_length("body") > 0)
    sized = bodies.mapInArrow(
        _gzip_sizes, "object_id long, dataset_id long, raw_bytes long, gzip_bytes long"
    )
    return sized.select(
        "object_id",
        "dataset_id",
        "raw_bytes",
        (F.col("gzip_bytes") / F.col("raw_bytes")).alias("ratio"),
    )
