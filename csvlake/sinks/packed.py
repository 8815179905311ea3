"""Gzip files of packed binary records, with a committed layout manifest.

Spark has no raw-bytes file sink, so this is a Python data source writer:

* each task streams its ``record`` bytes through a level-9 gzip compressor into
  files named for its attempt, rolling to a new part after ``max_part_bytes`` of
  raw records, so a part stays bounded;
* job commit writes ``_layout.json``: fields, offsets, widths, byte order, the parts
  of the successful attempts, and the least and greatest value of each integer field
  in each part. No file is moved. Parts of attempts that failed are not in the list,
  and the commit (or abort) removes them;
* gzip members concatenate into one valid gzip stream, so the parts read as
  one stream in any order.

Readers take the parts from the manifest, so a rewrite with
``mode='overwrite'`` replaces the published set without deleting files.
:func:`lookup_packed` reads only the parts that can hold the values it looks for.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from csvlake.operators.packing import Layout, decode_batch, spark_schema

FORMAT_NAME = "csvlake_packed_gzip"
MANIFEST = "_layout.json"


def _filesystem(path: str):
    """The file system and plain path of a local path or a Hadoop-style URI."""
    from pyarrow import fs

    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), path.rstrip("/")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.strip("/")
    filesystem, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{quote(rest)}")
    return filesystem, root.rstrip("/")


@dataclass
class PartsCommit(WriterCommitMessage):
    #: Least and greatest value of each integer field, by part.
    ranges: dict[str, dict[str, list[int]]] = field(default_factory=dict)
    n_records: int = 0
    n_bytes: int = 0


class _PackedWriter(DataSourceArrowWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.path = options["path"]
        self.run_id = options["run_id"]
        self.layout_json = options["layout"]
        self.level = int(options.get("level", "9"))
        self.max_part_bytes = int(options.get("max_part_bytes", str(128 << 20)))
        self.overwrite = overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> PartsCommit:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId():05d}-{ctx.taskAttemptId()}" if ctx else "00000-0"
        layout = Layout.from_json(self.layout_json)
        integers = [(f"f{i}", f.name) for i, f in enumerate(layout.fields) if f.type == "bigint"]
        fs_, root = _filesystem(self.path)
        fs_.create_dir(root, recursive=True)
        msg = PartsCommit()
        out = None
        comp = None
        part_raw = 0

        def close():
            nonlocal out, comp
            if out is not None:
                out.write(comp.flush())
                out.close()
                out = None
                comp = None

        for batch in iterator:
            col = batch.column("record")
            if col.null_count:
                raise ValueError("NULL record cannot be written")
            if len(col) == 0:
                continue
            offsets = np.frombuffer(
                col.buffers()[1],
                dtype=np.int64 if pa.types.is_large_binary(col.type) else np.int32,
                count=len(col) + 1,
                offset=col.offset * (8 if pa.types.is_large_binary(col.type) else 4),
            )
            data = col.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0]))
            if np.any(np.diff(offsets) != layout.width):
                raise ValueError(f"records must be {layout.width} bytes each")
            if out is None:
                name = f"part-{attempt}-{len(msg.ranges):04d}-{self.run_id}.bin.gz"
                out = fs_.open_output_stream(f"{root}/{name}", compression=None)
                comp = zlib.compressobj(self.level, zlib.DEFLATED, 31)
                ranges = msg.ranges[name] = {}
                part_raw = 0
            out.write(comp.compress(data))
            rows = np.frombuffer(data, dtype=layout.numpy_dtype())
            for key, column in integers:
                least, greatest = int(rows[key].min()), int(rows[key].max())
                known = ranges.get(column, [least, greatest])
                ranges[column] = [min(known[0], least), max(known[1], greatest)]
            part_raw += data.size
            msg.n_records += len(col)
            msg.n_bytes += data.size
            if part_raw >= self.max_part_bytes:
                close()
        close()
        return msg

    def _remove_others(self, fs_, root: str, kept: Collection[str]) -> None:
        """Remove the parts that this run wrote, except those in ``kept``."""
        for info in fs_.get_file_info(FileSelector(root, allow_not_found=True)):
            if info.base_name.endswith(f"-{self.run_id}.bin.gz") and info.base_name not in kept:
                fs_.delete_file(info.path)

    def commit(self, messages: list[PartsCommit]) -> None:
        fs_, root = _filesystem(self.path)
        done = [m for m in messages if m is not None]
        ranges = {name: r for m in done for name, r in m.ranges.items()}
        manifest = json.loads(self.layout_json)
        manifest.update(
            {"compression": "gzip", "level": self.level, "parts": sorted(ranges), "ranges": ranges,
             "n_records": sum(m.n_records for m in done), "n_bytes": sum(m.n_bytes for m in done)}
        )
        self._remove_others(fs_, root, ranges)
        if not self.overwrite:
            old = _read_manifest_or_none(self.path)
            if old is not None:
                manifest["parts"] = sorted(old["parts"] + manifest["parts"])
                manifest["ranges"] = old.get("ranges", {}) | ranges
                manifest["n_records"] += old["n_records"]
                manifest["n_bytes"] += old["n_bytes"]
        fs_.create_dir(root, recursive=True)
        with fs_.open_output_stream(f"{root}/{MANIFEST}", compression=None) as f:
            f.write(json.dumps(manifest, indent=2).encode("utf-8"))
        with fs_.open_output_stream(f"{root}/_SUCCESS", compression=None):
            pass

    def abort(self, messages: list[PartsCommit]) -> None:
        fs_, root = _filesystem(self.path)
        self._remove_others(fs_, root, ())


class PackedGzipDataSource(DataSource):
    """Write-only data source for gzip-compressed packed records."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def writer(self, schema, overwrite: bool) -> _PackedWriter:
        return _PackedWriter(dict(self.options), overwrite)


def _read_manifest_or_none(path: str) -> dict | None:
    fs_, root = _filesystem(path)
    target = f"{root}/{MANIFEST}"
    if fs_.get_file_info(target).type == 0:
        return None
    with fs_.open_input_stream(target, compression=None) as f:
        return json.loads(f.read().decode("utf-8"))


def read_manifest(path: str) -> dict:
    m = _read_manifest_or_none(path)
    if m is None:
        raise FileNotFoundError(f"no {MANIFEST} under {path}")
    return m


def write_packed(
    df: DataFrame,
    path: str,
    layout: Layout,
    *,
    level: int = 9,
    mode: str = "errorifexists",
    max_part_bytes: int = 128 << 20,
) -> dict:
    """Store the ``record`` column of ``df`` as gzip parts plus a layout manifest.

    Returns the committed manifest (parts, record and byte counts).
    """
    spark = df.sparkSession
    if mode not in ("errorifexists", "error", "append", "overwrite", "ignore"):
        raise ValueError(f"unknown mode {mode!r}")
    existing = _read_manifest_or_none(path)
    if existing is not None and mode in ("errorifexists", "error"):
        raise FileExistsError(f"packed output already exists at {path}")
    if existing is not None and mode == "ignore":
        return existing
    spark.dataSource.register(PackedGzipDataSource)
    (
        df.select("record")
        .write.format(FORMAT_NAME)
        .mode("overwrite" if mode == "overwrite" else "append")
        .option("run_id", uuid.uuid4().hex[:12])
        .option("layout", layout.to_json())
        .option("level", str(level))
        .option("max_part_bytes", str(max_part_bytes))
        .save(path)
    )
    return read_manifest(path)


def clear_packed(path: str) -> None:
    """Publish an empty manifest over an earlier packed output, if there is one."""
    fs_, root = _filesystem(path)
    manifest = f"{root}/{MANIFEST}"
    if fs_.get_file_info(manifest).is_file:
        with fs_.open_input_stream(manifest) as f:
            known = json.loads(f.read())
        with fs_.open_output_stream(manifest) as f:
            f.write(json.dumps(known | {"parts": [], "ranges": {}, "n_records": 0, "n_bytes": 0}).encode())


def read_packed(spark: SparkSession, path: str, only: Collection[str] | None = None) -> DataFrame:
    """Decode the parts listed in a packed folder's manifest into typed rows.

    ``only`` names the parts to read; by default all are. Each part is decompressed whole inside one task (parts are bounded by the
    writer); a trailing partial record fails the job.
    """
    manifest = read_manifest(path)
    layout = Layout.from_json(json.dumps(manifest))
    base = path.rstrip("/")
    parts = [f"{base}/{p}" for p in manifest["parts"] if only is None or p in only]
    schema = spark_schema(layout)
    if not parts:
        return spark.createDataFrame([], schema)
    files = spark.read.format("binaryFile").load(parts).select("content")

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content").to_pylist():
                yield decode_batch(gzip.decompress(content), layout)

    return files.mapInArrow(fn, schema)


def parts_with(spark: SparkSession, path: str, column: str, wanted: DataFrame) -> list[str]:
    """The parts whose range of the integer field ``column`` holds a value of ``wanted``.

    ``wanted`` has one ``bigint`` column of any length. The ends of all ranges cut the number
    line into cells; tasks find the cells that hold values, at most two for each part.
    """
    manifest = read_manifest(path)
    ranges = {p: manifest.get("ranges", {}).get(p, {}).get(column) for p in manifest["parts"]}
    ends = np.unique(np.array([end for r in ranges.values() if r for end in r], dtype=np.int64))

    def cell(values: np.ndarray) -> np.ndarray:
        # Odd cells are the ends themselves, even ones lie between them.
        return np.searchsorted(ends, values, "left") + np.searchsorted(ends, values, "right")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(cell(values)), pa.int64())], ["cell"])

    hit = np.sort([r.cell for r in wanted.mapInArrow(work, "cell long").distinct().collect()])

    def holds(least: int, greatest: int) -> bool:
        first, last = cell(np.array([least, greatest]))
        return np.searchsorted(hit, first, "left") < np.searchsorted(hit, last, "right")

    # A part without a known range may hold anything.
    return [p for p, r in ranges.items() if r is None or holds(*r)]


def lookup_packed(spark: SparkSession, path: str, column: str, wanted: DataFrame) -> DataFrame:
    """The stored records whose ``column`` is among the values of ``wanted``.

    Opens only the parts that can hold one. Stored repeats are kept, and a value that is
    wanted several times finds its records once.
    """
    values = wanted.select(F.col(wanted.columns[0]).alias(column))
    found = read_packed(spark, path, set(parts_with(spark, path, column, values)))
    return found.join(values, column, "left_semi").select(*found.columns)


def packed_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row: records and decompressed bytes committed under ``path``."""
    m = read_manifest(path)
    return spark.range(1).select(
        F.lit(m["n_records"]).cast("bigint").alias("n_records"),
        F.lit(m["n_bytes"]).cast("bigint").alias("n_bytes"),
    )
