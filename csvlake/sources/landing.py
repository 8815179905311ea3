"""Landed CSV objects: versions, effective objects, bodies and their parse.

``landed_objects`` lists every stored object version with its whole body. The
same key may be uploaded again (a newer version replaces the older) and a
listing may repeat a row identically. This module resolves both and parses
bodies into per-object summaries or per-record rows.

Scale notes:

* Version resolution reads only metadata columns; the Parquet scan never
  touches ``body`` there.
* Listed copies are collapsed by their physical position (file, row index) in
  the same window that picks each key's newest version, so the bodies are
  fetched with a semi-join on a small key set that the planner broadcasts when
  its measured size allows, and otherwise sort-merges. Bodies are never
  grouped or sorted.
* Parsing runs in Arrow-batched Python tasks, one body at a time; output
  batches are flushed in bounded chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from csvlake.functions.csvtext import decode_body, split_records, unique_names

VERSION_COLUMNS = [
    "object_id",
    "dataset_id",
    "bucket",
    "object_key",
    "last_modified",
    "size_bytes",
    "etag",
]

SUMMARY_SCHEMA = (
    "object_id long, is_empty boolean, bad_utf8 boolean, n_blank long, n_records long, "
    "n_cols int, n_short long, n_long long, header array<string>, columns array<string>, "
    "long_records array<struct<record_no:long,n_fields:int>>"
)

RECORD_SCHEMA = "object_id long, dataset_id long, record_no long, n_fields int, fields array<string>"

_MAX_OUT_ROWS = 20_000

#: Bytes of bodies that a parsing task receives at a time; a longer body comes alone.
_BATCH_BYTES = 4 << 20

#: Unwanted listed rows (about 150 bytes each) that may be sent to every task.
BROADCAST_ROWS = 500_000


def _with_source_ref(landed: DataFrame) -> tuple[DataFrame, bool]:
    """Add the physical position of each row when the input is a file scan."""
    try:
        ref = landed.select(
            "*",
            F.col("_metadata.file_path").alias("_src_file"),
            F.col("_metadata.row_index").alias("_src_row"),
        )
        return ref, True
    except AnalysisException:
        return landed, False


def object_rows(landed: DataFrame) -> DataFrame:
    """Metadata of every listed row (copies included), without the body."""
    ref, has_ref = _with_source_ref(landed)
    return ref.select(*VERSION_COLUMNS, *(["_src_file", "_src_row"] if has_ref else []))


def object_versions(landed: DataFrame) -> DataFrame:
    """One row per distinct ``object_id``: identical listed copies collapse to one."""
    return landed.select(*VERSION_COLUMNS).distinct()


def effective_objects(landed: DataFrame) -> DataFrame:
    """The current version of each ``(bucket, object_key)`` with its version count.

    The current version has the latest ``last_modified``; ties go to the
    greatest ``object_id``. Keys compare exactly (case, spaces, Unicode form).
    Copies of a version share its key, so the same window also picks one
    physical copy (the first by file and row): one shuffle of metadata only.
    """
    rows = object_rows(landed)
    key = Window.partitionBy("bucket", "object_key")
    order = [F.col("last_modified").desc(), F.col("object_id").desc()]
    if "_src_file" in rows.columns:
        order += [F.col("_src_file"), F.col("_src_row")]
    return (
        rows.withColumn("n_versions", F.size(F.collect_set("object_id").over(key)).cast("bigint"))
        .withColumn("_rank", F.row_number().over(key.orderBy(*order)))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def object_bodies(landed: DataFrame, objects: DataFrame) -> DataFrame:
    """``(object_id, dataset_id, body)`` of each version listed in ``objects``, once each.

    Most listed rows are wanted, so the few others are what is sent to the scan: up to
    :data:`BROADCAST_ROWS` of them go to every task, and no body is shuffled.
    """
    ref, has_ref = _with_source_ref(landed)
    if has_ref and "_src_file" in objects.columns:
        at = ["_src_file", "_src_row"]
        others = ref.select(*at).join(objects.select(*at), at, "left_anti")
        if others.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
            others = F.broadcast(others)
        bodies = ref.select("object_id", "dataset_id", "body", *at)
        return bodies.join(others, at, "left_anti").select("object_id", "dataset_id", "body")
    return (
        landed.select("object_id", "dataset_id", "body")
        .join(objects.select("object_id"), "object_id", "left_semi")
        .dropDuplicates(["object_id"])
    )


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {k: [] for k in _SUMMARY_FIELDS}

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_SUMMARY_ARROW)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        for oid, body in zip(batch.column("object_id").to_pylist(), batch.column("body")):
            body = body.as_py() or b""
            if len(body) == 0:
                row = (oid, True, False, 0, 0, None, 0, 0, None, None, [])
            else:
                text, bad = decode_body(body)
                records, n_blank = split_records(text)
                if records:
                    header = records[0]
                    width = len(header)
                    n_short = n_long = 0
                    longs = []
                    for i, rec in enumerate(records[1:], start=1):
                        if len(rec) < width:
                            n_short += 1
                        elif len(rec) > width:
                            n_long += 1
                            longs.append({"record_no": i, "n_fields": len(rec)})
                    row = (oid, False, bad, n_blank, len(records) - 1, width, n_short, n_long,
                           header, unique_names(header), longs)
                else:  # only blank records: no header
                    row = (oid, False, bad, n_blank, 0, 0, 0, 0, [], [], [])
            for k, v in zip(_SUMMARY_FIELDS, row):
                out[k].append(v)
            if len(out["object_id"]) >= _MAX_OUT_ROWS:
                yield flush()
    if out["object_id"]:
        yield flush()


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {
        "object_id": [], "dataset_id": [], "record_no": [], "n_fields": [], "fields": [],
    }

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=_RECORD_ARROW)
        for v in out.values():
            v.clear()
        return batch

    for batch in batches:
        ids = batch.column("object_id").to_pylist()
        datasets = batch.column("dataset_id").to_pylist()
        for oid, did, body in zip(ids, datasets, batch.column("body")):
            body = body.as_py()
            if not body:
                continue
            text, _ = decode_body(body)
            records, _ = split_records(text)
            for i, rec in enumerate(records[1:], start=1):
                out["object_id"].append(oid)
                out["dataset_id"].append(did)
                out["record_no"].append(i)
                out["n_fields"].append(len(rec))
                out["fields"].append(rec)
                if len(out["object_id"]) >= _MAX_OUT_ROWS:
                    yield flush()
    if out["object_id"]:
        yield flush()


_SUMMARY_FIELDS = [
    "object_id", "is_empty", "bad_utf8", "n_blank", "n_records", "n_cols", "n_short",
    "n_long", "header", "columns", "long_records",
]
_SUMMARY_ARROW = pa.schema([
    ("object_id", pa.int64()),
    ("is_empty", pa.bool_()),
    ("bad_utf8", pa.bool_()),
    ("n_blank", pa.int64()),
    ("n_records", pa.int64()),
    ("n_cols", pa.int32()),
    ("n_short", pa.int64()),
    ("n_long", pa.int64()),
    ("header", pa.list_(pa.string())),
    ("columns", pa.list_(pa.string())),
    ("long_records", pa.list_(pa.struct([("record_no", pa.int64()), ("n_fields", pa.int32())]))),
])
_RECORD_ARROW = pa.schema([
    ("object_id", pa.int64()),
    ("dataset_id", pa.int64()),
    ("record_no", pa.int64()),
    ("n_fields", pa.int32()),
    ("fields", pa.list_(pa.string())),
])


def _in_small_batches(bodies: DataFrame) -> DataFrame:
    """``bodies`` for a Python task, whose memory would otherwise grow with the number of bodies."""
    bodies.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return bodies


def parse_summaries(bodies: DataFrame) -> DataFrame:
    """One row per object body: header, column names and record counts.

    ``n_records`` counts data records (the header excluded), ``n_short`` and
    ``n_long`` those with fewer or more fields than the header, ``n_blank`` the
    skipped records with no characters, ``long_records`` the record numbers and
    field counts of the long ones. Zero-byte bodies have ``is_empty`` set.
    """
    return _in_small_batches(bodies).select("object_id", "body").mapInArrow(_summarize_batches, SUMMARY_SCHEMA)


def parse_records(bodies: DataFrame) -> DataFrame:
    """One row per data record: ``record_no`` from 1 in body order and its fields."""
    return _in_small_batches(bodies).select("object_id", "dataset_id", "body").mapInArrow(
        _record_batches, RECORD_SCHEMA
    )


def effective_summaries(landed: DataFrame) -> DataFrame:
    """Summaries of the effective objects joined with their metadata."""
    # Every listed body is parsed where it is scanned; only the small summaries are joined.
    summaries = parse_summaries(landed).dropDuplicates(["object_id"])
    return effective_objects(landed).join(summaries, "object_id")
