"""Read CSV files in many pieces at once, although quoted values may hold line breaks.

A task that gets the middle of a file can't tell whether it begins inside a quoted value. So
each piece is first scanned for how it changes that state: what it is at the end if the piece
begins outside a value, and if it begins inside one. Chaining these changes over a file gives
every piece its true state and its first line number, and then all pieces are parsed at
once. A record that runs over the end of a piece is put together from its parts.

A gzip file can't be divided. One task unpacks it into stored lines, and these are divided
like any other file. A quote that is never closed takes the rest of its file.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from csvlake.functions.csvtext import decode_body, ends_inside_quotes, split_records

SCHEMA = "path string, line_no long, fields array<string>, part binary, piece long, begins boolean"
_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("line_no", pa.int64()),
        ("fields", pa.list_(pa.string())),
        ("part", pa.binary()),
        ("piece", pa.int64()),
        ("begins", pa.bool_()),
    ]
)
_MAX_OUT_ROWS = 20_000
#: From so many lines without a quote in a row, they are split together.
_PLAIN_LINES = 64
#: Names of files that Spark can only read from their start.
_UNDIVIDED = r"(?i)\.(gz|deflate|snappy|lz4|zst)$"


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """The lines of a batch, the last column, by piece, with the other columns' values there."""
    for batch in batches:
        if not batch.num_rows:
            continue
        path, piece = batch.column(0).dictionary_encode().indices.to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero((path[1:] != path[:-1]) | (piece[1:] != piece[:-1])) + 1
        *keys, lines = batch.columns
        for start, end in pairwise([0, *starts.tolist(), batch.num_rows]):
            yield tuple(k[start].as_py() for k in keys), lines.slice(start, end - start)


def _piece_states(lines: DataFrame) -> DataFrame:
    """``(path, piece, inside, first_line)``: where each piece of a file begins."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path, piece), own in groupby(_stretches(batches), key=itemgetter(0)):
            n, outside, inside = 0, False, True
            for _, lines in own:
                n += len(lines)
                for line in lines.filter(pc.match_substring(lines, '"')).to_pylist():
                    outside, inside = ends_inside_quotes(line, outside), ends_inside_quotes(line, inside)
            yield pa.RecordBatch.from_pylist([{"path": path, "piece": piece, "n": n, "outside": outside, "inside": inside}])

    pieces = lines.mapInArrow(run, "path string, piece long, n long, outside boolean, inside boolean")
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    # A piece sets the state, keeps it or turns it round. What counts is the last piece that
    # set it and the number of turns since.
    fixed = F.col("outside") == F.col("inside")
    turns = F.count_if(F.col("outside") & ~F.col("inside")).over(before)
    chained = pieces.withColumn("turns", turns + (F.col("outside") & ~F.col("inside")).cast("int"))
    last = F.last(F.when(fixed, F.struct("outside", "turns")), ignorenulls=True).over(before)
    chained = chained.withColumns({"last": last, "first_line": F.coalesce(F.sum("n").over(before), F.lit(0)) + 1, "turned": turns})
    since = F.col("turned") - F.coalesce("last.turns", F.lit(0))
    inside = F.coalesce("last.outside", F.lit(False)) != (since % 2 == 1)
    return chained.select("path", "piece", inside.alias("inside"), "first_line")


def _plain_records(path: str, lines: pa.Array, line_no: int, empty: str | None) -> pa.RecordBatch | None:
    """The records of lines without quotes; None if their text is not valid UTF-8."""
    try:
        text = lines.cast(pa.string())
    except pa.ArrowInvalid:
        return None
    text = pc.replace_substring_regex(text, r"\r\z", "")
    filled = pc.not_equal(text, "")
    numbers = pa.array(np.arange(line_no, line_no + len(text))).filter(filled)
    fields = pc.split_pattern(text.filter(filled), ",")
    if empty != "":
        values = fields.flatten()
        values = pc.if_else(pc.equal(values, ""), pa.scalar(empty, pa.string()), values)
        fields = pa.ListArray.from_arrays(pc.subtract(fields.offsets, fields.offsets[0]), values)
    n = len(fields)
    columns = [pa.repeat(pa.scalar(path), n), numbers, fields, *(pa.nulls(n, f.type) for f in list(_ARROW)[3:])]
    return pa.RecordBatch.from_arrays(columns, schema=_ARROW)


def _parse_pieces(batches: Iterator[pa.RecordBatch], empty: str | None) -> Iterator[tuple | pa.RecordBatch]:
    """Whole records, one by one or many together, and the parts of those that lie in several pieces."""
    for (path, piece, inside, line_no), own in groupby(_stretches(batches), key=itemgetter(0)):
        carried, held, first = inside, [], line_no
        open_quote = inside
        for _, lines in own:
            quoted = [*np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)).tolist(), len(lines)]
            values, at, following = None, 0, 0
            while at < len(lines):
                while quoted[following] < at:
                    following += 1
                end = quoted[following]
                if end - at >= _PLAIN_LINES and line_no > 1 and not (open_quote or held or carried):
                    found = _plain_records(path, lines.slice(at, end - at), line_no, empty)
                    if found is not None:
                        yield found
                        line_no, at = line_no + end - at, end
                        continue
                values = values or lines.to_pylist()
                # Without valid text, or with a value open, the next lines are taken singly.
                stop = min(at + _PLAIN_LINES, len(lines))
                for line in values[at:stop]:
                    if not held:
                        first = line_no
                    line_no += 1
                    open_quote = ends_inside_quotes(line, open_quote)
                    if open_quote or held or carried:
                        held.append(line)
                        if open_quote:
                            continue
                        line, held = b"\n".join(held), []
                        if carried:
                            yield path, None, None, b"\n" + line, piece, False
                            carried = False
                            continue
                    for record in _records(line + b"\n", first, empty):
                        yield path, first, record, None, None, None
                at = stop
        if held:
            yield path, None if carried else first, None, (b"\n" if carried else b"") + b"\n".join(held), piece, not carried


def _in_batches(rows: Iterator[tuple | pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*chunk, strict=True), _ARROW, strict=True)], schema=_ARROW)

    for row in rows:
        if isinstance(row, pa.RecordBatch):
            yield row
            continue
        chunk.append(row)
        if len(chunk) == _MAX_OUT_ROWS:
            yield batch()
            chunk.clear()
    if chunk:
        yield batch()


def _records(line: bytes, line_no: int, empty: str | None) -> list[list[str | None]]:
    text = decode_body(line)[0] if line_no == 1 else line.decode("utf-8", "replace")
    return split_records(text, empty)[0]


def _joined_records(parts: DataFrame, empty: str | None) -> DataFrame:
    """Records whose parts lie in several pieces: the part that begins one and those up to the next."""
    so_far = Window.partitionBy("path").orderBy("piece", "begins").rowsBetween(Window.unboundedPreceding, 0)
    begun = parts.withColumn("line_no", F.last("line_no", ignorenulls=True).over(so_far))
    whole = begun.groupBy("path", "line_no").agg(F.array_sort(F.collect_list(F.struct("piece", "begins", "part"))).alias("parts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, line_no, found in _lines(batches):
            record = b"".join(p["part"] for p in found)
            end = b"" if ends_inside_quotes(record, False) else b"\n"
            rows = [{"path": path, "line_no": line_no, "fields": r} for r in _records(record + end, line_no, empty)]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(list(_ARROW)[:3]))

    return whole.mapInArrow(run, "path string, line_no long, fields array<string>")


def read_records(spark: SparkSession, path: str, stage: str, empty: str | None = "") -> DataFrame:
    """``(path, line_no, fields)`` of every record of the CSV files at ``path``, headers included.

    ``line_no`` is the line on which a record starts; line breaks inside quotes count as well.
    Fields that are empty and not quoted become ``empty``. The records are stored under
    ``stage``, so that each file is parsed once.
    """
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start").alias("piece")
    text = spark.read.text(path, lineSep="\n")
    lines = text.where(~file.rlike(_UNDIVIDED)).select(file.alias("path"), start, F.col("value").cast("binary").alias("line"))
    undivided = text.where(file.rlike(_UNDIVIDED)).select(file.alias("path"), F.col("value").cast("binary").alias("line"))
    if not undivided.isEmpty():
        # All lines of a file stay in one stored file and in order, so its parts are pieces as well.
        undivided.write.option("maxRecordsPerFile", 0).parquet(f"{stage}/lines")
        lines = lines.union(spark.read.parquet(f"{stage}/lines").select("path", start, "line"))
    _piece_states(lines).write.parquet(f"{stage}/pieces")
    # One row for each piece, about a millionth of the files' size.
    states = F.broadcast(spark.read.parquet(f"{stage}/pieces"))

    placed = lines.join(states, ["path", "piece"]).select("path", "piece", "inside", "first_line", "line")
    placed.mapInArrow(lambda batches: _in_batches(_parse_pieces(batches, empty)), SCHEMA).write.parquet(f"{stage}/records")
    found = spark.read.schema(SCHEMA).parquet(f"{stage}/records")
    whole = found.where("part is null").select("path", "line_no", "fields")
    _joined_records(found.where("part is not null").drop("fields"), empty).write.parquet(f"{stage}/joined")
    return whole.union(spark.read.schema("path string, line_no long, fields array<string>").parquet(f"{stage}/joined"))
