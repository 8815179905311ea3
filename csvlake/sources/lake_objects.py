"""Stored lake files with their contents: current versions, and their rows as text.

``lake_objects`` holds whole Parquet and CSV files as bytes. A path may be written again; only
its latest version counts. Each file is decoded in one task into rows of ``column: text``,
so that files with other columns, types or spellings fit into one table. Files that can't be
read are listed with their reason.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from csvlake.functions.csvtext import decode_body, split_records, unique_names
from csvlake.session import new_run_dir

#: A ``file`` row has its columns and no values, a ``row`` its values, an ``unreadable`` one its problem.
SCHEMA = (
    "file_id long, path string, kind string, file_format string, problem string, "
    "columns array<struct<name:string,type:string>>, values map<string,string>"
)
_ARROW = pa.schema(
    [
        ("file_id", pa.int64()),
        ("path", pa.string()),
        ("kind", pa.string()),
        ("file_format", pa.string()),
        ("problem", pa.string()),
        ("columns", pa.list_(pa.struct([("name", pa.string()), ("type", pa.string())]))),
        ("values", pa.map_(pa.string(), pa.string())),
    ]
)
_TYPES = {"int64": "bigint", "int32": "bigint", "double": "double", "float": "double", "bool": "boolean"}
_MAX_OUT_ROWS = 20_000


def current_files(objects: DataFrame) -> DataFrame:
    """``(lake_object_id, path, body)`` of the latest version of each data path, once each.

    ``objects`` must be a plain file scan: superseded versions and listed copies are told
    apart by their place in the stored table, so that no body is shuffled while they are few.
    Paths with a segment that starts with ``_`` or ``.`` hold no data.
    """
    at = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    hidden = F.exists(F.split("path", "/"), lambda s: s.startswith("_") | s.startswith("."))
    latest = Window.partitionBy("path").orderBy(F.desc("modified"), F.desc("lake_object_id"), "_file", "_row")
    listed = objects.where(~hidden).select("path", "modified", "lake_object_id", *at)
    others = listed.withColumn("_rank", F.row_number().over(latest)).where("_rank > 1").select("_file", "_row")
    # Stored, so that the planner knows their size when it chooses how to join them.
    place = new_run_dir(objects.sparkSession, "superseded_files")
    others.write.parquet(place)
    others = objects.sparkSession.read.schema(others.schema).parquet(place)
    return objects.where(~hidden).select("lake_object_id", "path", "body", *at).join(others, ["_file", "_row"], "left_anti").drop("_file", "_row")


def _text(column: pa.ChunkedArray) -> pa.Array:
    column = column.combine_chunks()
    if pa.types.is_floating(column.type):
        # Whole numbers keep their point, so that they still read as decimals in a text column.
        text = pc.cast(column, pa.string())
        whole = pc.match_substring_regex(text, "^-?[0-9]+$")
        return pc.if_else(whole, pc.binary_join_element_wise(text, ".0", ""), text)
    return pc.cast(column, pa.string())


def _rows(names: list[str], columns: list[pa.Array], n: int) -> Iterator[pa.Array]:
    """Maps of name to value, for up to ``_MAX_OUT_ROWS`` rows at a time."""
    width = len(names)
    for start in range(0, n, _MAX_OUT_ROWS):
        part = [c.slice(start, _MAX_OUT_ROWS) for c in columns]
        size = min(_MAX_OUT_ROWS, n - start)
        row_major = pa.array([k * size + i for i in range(size) for k in range(width)], pa.int64())
        keys = pa.array(names * size, pa.string())
        items = pa.concat_arrays(part).take(row_major) if width else pa.array([], pa.string())
        yield pa.MapArray.from_arrays(pa.array(range(0, width * size + 1, width) if width else [0] * (size + 1), pa.int32()), keys, items)


def _decoded(path: str, body: bytes) -> tuple[str, list[tuple[str, str | None]], list[pa.Array], int]:
    """Format, columns with types, text columns and number of rows of a stored file."""
    if path.endswith(".parquet"):
        table = pq.read_table(pa.BufferReader(body))
        columns = [(f.name.lower(), _TYPES.get(str(f.type), "string")) for f in table.schema]
        return "parquet", columns, [_text(c) for c in table.columns], table.num_rows
    if not path.endswith((".csv", ".csv.gz")):
        raise ValueError("neither Parquet nor CSV")
    records, _ = split_records(decode_body(gzip.decompress(body) if path.endswith(".gz") else body)[0])
    header = [name.lower() for name in unique_names(records[0])] if records else []
    rows = records[1:]
    columns = [pa.array([r[i] if i < len(r) else None for r in rows], pa.string()) for i in range(len(header))]
    return "csv", [(name, None) for name in header], columns, len(rows)


def parse_files(files: DataFrame) -> DataFrame:
    """Rows of ``files(lake_object_id, path, body)`` as described by :data:`SCHEMA`."""

    def one(file_id: int, path: str, **given) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"file_id": file_id, "path": path, **given}], schema=_ARROW)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file_id, path, body = (batch.column(k)[i].as_py() for k in range(3))
                try:
                    if not body:
                        raise ValueError("empty")
                    kind, columns, texts, n = _decoded(path, body)
                except (ValueError, OSError, EOFError, zlib.error, pa.ArrowException) as error:
                    yield one(file_id, path, kind="unreadable", problem=str(error)[:200])
                    continue
                yield one(file_id, path, kind="file", file_format=kind, columns=[{"name": c, "type": t} for c, t in columns])
                for values in _rows([c for c, _ in columns], texts, n):
                    size = len(values)
                    constant = [pa.array([x] * size, f.type) for x, f in zip((file_id, path, "row", kind, None, None), _ARROW, strict=False)]
                    yield pa.RecordBatch.from_arrays([*constant, values], schema=_ARROW)

    return files.select("lake_object_id", "path", "body").mapInArrow(run, SCHEMA)
