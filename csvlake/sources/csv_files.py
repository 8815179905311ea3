"""Read headed CSV files from any Spark-reachable path into a typed DataFrame.

Files are split into records with the library's dialect and checked: an empty
file, a record with more fields than the header, or files whose headers differ
raise. Header names are made unique (``a,a,,B,b`` gives ``a, a.1, Unnamed: 2,
B, b.1``), short records are padded with NULL, missing-value tokens become NULL
and each column gets the type the inference rules give over *all* its values
(no sampling), unless ``schema`` names its type.

Large files are read by many tasks, also where values hold line breaks inside quotes
(see :mod:`csvlake.sources.csv_splits`). That takes a first pass over the files, which
``multi_line=False`` saves for files known to have no such values. One task unpacks a gzip
file; many parse it, but with ``multi_line=False`` that one parses it too.

Each file is parsed once. The records are kept under the session's work folder,
where the checks, the type inference and the returned table read them. Only a
header and the checks' results reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.functions.csvtext import decode_body, split_records, unique_names
from csvlake.functions.missing import DEFAULT_NA, null_if_token
from csvlake.functions.types import typed_value
from csvlake.operators.columns import infer_schema, table_shape
from csvlake.session import new_run_dir
from csvlake.sources.csv_splits import read_records

# A row is a file's ``header``, a ``record``, or an ``open`` line that ends inside quotes.
_ROW_SCHEMA = "path string, kind string, fields array<string>"
_ROW_ARROW = pa.schema([("path", pa.string()), ("kind", pa.string()), ("fields", pa.list_(pa.string()))])
_MAX_OUT_ROWS = 20_000

Row = tuple[str, str, list[str]]


class CsvFileError(ValueError):
    """A CSV file that cannot be loaded as a table."""


def _in_batches(rows: Iterator[Row]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _MAX_OUT_ROWS)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*chunk), _ROW_ARROW)], schema=_ROW_ARROW
        )


def _rows_of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """Rows of file pieces, whose lines arrive in order; the piece at 0 has the header."""
    piece, headed = (None, None), True
    for batch in batches:
        for path, start, line in zip(*(c.to_pylist() for c in batch.columns)):
            if (path, start) != piece:
                if not headed:
                    yield piece[0], "header", []
                piece, headed = (path, start), start > 0
            text = line.decode("utf-8", "replace") if headed else decode_body(line)[0]
            for record in split_records(text + "\n")[0]:
                if record[-1].endswith("\n"):
                    yield path, "open", []
                elif headed:
                    yield path, "record", record
                else:
                    yield path, "header", record
                headed = True
    if not headed:
        yield piece[0], "header", []


def _parsed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(path, kind, fields)`` of files without line breaks inside quotes."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path"), F.col("_metadata.file_block_start"), F.col("value").cast("binary")
    )
    return lines.mapInArrow(lambda batches: _in_batches(_rows_of_lines(batches)), _ROW_SCHEMA)


def _parsed_pieces(spark: SparkSession, path: str, empty: str | None) -> DataFrame:
    """Rows ``(path, kind, fields, line_no)``; a file without records has an empty header."""
    stage = new_run_dir(spark, "csv_pieces")
    records = read_records(spark, path, stage, empty)
    files = spark.read.parquet(f"{stage}/pieces").select("path").distinct()
    heads = files.join(records.groupBy("path").agg(F.min("line_no").alias("head")), "path", "left")
    heads.write.parquet(f"{stage}/heads")
    heads = spark.read.parquet(f"{stage}/heads")
    kind = F.when(F.col("line_no") == F.col("head"), "header").otherwise("record").alias("kind")
    rows = records.join(heads, "path").select("path", kind, "fields", "line_no")
    none = F.array().cast("array<string>").alias("fields")
    return rows.union(heads.where("head is null").select("path", F.lit("header"), none, F.lit(None).cast("long")))


def _checked_header(rows: DataFrame, path: str) -> list[str]:
    """The column names that all files share; raises for files that can't be loaded."""
    header = F.when(F.col("kind") == "header", F.col("fields"))
    # One aggregate row, whatever the number of files. The least and greatest header
    # differ exactly when the files disagree.
    c = rows.where("kind <> 'record'").agg(
        F.count(header).alias("n_files"),
        F.min(F.when(F.size(header) == 0, F.col("path"))).alias("empty"),
        F.min(F.when(F.col("kind") == "open", F.col("path"))).alias("open"),
        F.min(header).alias("first"),
        F.max(header).alias("last"),
    ).first()
    if c["open"] is not None:
        raise CsvFileError(f"{c['open']} has a line break inside quotes; read it with multi_line=True")
    if not c["n_files"]:
        # File scans skip zero-byte files, so an empty file shows up here.
        raise CsvFileError(f"no non-empty files at {path}")
    if c["empty"] is not None:
        raise CsvFileError(f"{c['empty']} is empty")
    if c["first"] != c["last"]:
        raise CsvFileError(f"files under {path} have different headers: {[tuple(c['first']), tuple(c['last'])]}")
    long = rows.where((F.col("kind") == "record") & (F.size("fields") > len(c["first"])))
    worst = long.groupBy("path").count().agg(F.min(F.struct("path", "count")).alias("file")).first()["file"]
    if worst is not None:
        raise CsvFileError(f"{worst['path']} has {worst['count']} record(s) longer than its header")
    return unique_names(c["first"])


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    schema: Mapping[str, str] | None = None,
    infer: bool = True,
    tokens: Iterable[str] = DEFAULT_NA,
    multi_line: bool = True,
    quoted_empty: bool = False,
    line_numbers: str | None = None,
) -> DataFrame:
    """Load the CSV files at ``path`` (a file, folder or glob) as one table.

    With ``infer=False`` every column is returned as raw text (tokens kept).
    ``schema`` maps column names to ``bigint``, ``double``, ``boolean`` or
    ``string`` and overrides inference for those columns. ``multi_line=False``
    reads the files once instead of twice, and raises if a value holds a line break.

    With ``quoted_empty=True`` an empty field is null only where it has no quotes; leave ""
    out of ``tokens`` to keep the quoted ones as empty text. ``line_numbers`` names a further
    column for the line on which each record starts. Both need ``multi_line=True``.
    """
    if not multi_line and (quoted_empty or line_numbers):
        raise ValueError("quoted_empty and line_numbers need multi_line=True")
    tokens = list(tokens)
    if multi_line:
        rows = _parsed_pieces(spark, path, None if quoted_empty else "")
    else:
        stage = new_run_dir(spark, "csv_records")
        _parsed_lines(spark, path).write.parquet(stage)
        rows = spark.read.schema(_ROW_SCHEMA).parquet(stage)
    names = _checked_header(rows, path)
    own = [F.col("line_no").alias(line_numbers)] if line_numbers else []
    raw = rows.where("kind = 'record'").select(
        *[F.get(F.col("fields"), i).alias(name) for i, name in enumerate(names)], *own
    )
    if not infer:
        return raw
    own = [F.col(f"`{line_numbers}`")] if line_numbers else []
    clean = raw.select(*[null_if_token(F.col(f"`{n}`"), tokens).alias(n) for n in names], *own)
    types = dict(schema or {})
    unknown = [n for n in names if n not in types]
    if unknown:
        types |= {r["column_name"]: r["data_type"] for r in infer_schema(clean, unknown).collect()}
    return clean.select(*[typed_value(F.col(f"`{n}`"), types[n]).alias(n) for n in names], *own)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    *,
    schema: Mapping[str, str] | None = None,
    level: int = 9,
    mode: str = "errorifexists",
    partition_by: Iterable[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Convert the CSV files at ``src`` into a gzip Parquet dataset at ``dst``.

    Returns the table's shape ``(n_rows, n_cols)``, read back from ``dst``.
    """
    from csvlake.sinks.files import write_gzip_parquet

    table = read_csv(spark, src, schema=schema, multi_line=multi_line)
    write_gzip_parquet(table, dst, level=level, mode=mode, partition_by=list(partition_by))
    return table_shape(spark.read.parquet(dst))
