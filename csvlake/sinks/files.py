"""Gzip-compressed CSV and Parquet outputs that read back to the same rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Names the Hadoop zlib codec accepts for its level setting.
_ZLIB_LEVELS = {
    1: "BEST_SPEED",
    2: "TWO",
    3: "THREE",
    4: "FOUR",
    5: "FIVE",
    6: "SIX",
    7: "SEVEN",
    8: "EIGHT",
    9: "BEST_COMPRESSION",
}

# CSV dialect for files this library writes and reads back: RFC-style quoting
# with doubled quotes, no trimming, nulls as empty unquoted fields and empty
# strings as "", microsecond timestamps as plain text.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_TEXT,
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "encoding": "UTF-8",
}


#: Rows that one task of a partitioned write takes, and the rows that cost as much as a folder.
TASK_ROWS = 500_000
FOLDER_ROWS = 10_000


def _for_partitioned_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Deal rows to tasks by partition value before a partitioned write.

    Without it every task writes a file into every partition it meets (tasks x
    partitions small files, and one task writes them all when the input is one
    split). A count of rows by partition value comes first. Where folders are large, the
    ``rebalance`` hint lets adaptive execution size the tasks by their bytes. Many small
    folders would all end up in one such task, as a folder costs time however few bytes it
    gets; there the number of tasks follows from rows and folders together, and a value with
    more than :data:`TASK_ROWS` rows is split over several tasks.
    """
    keys = [F.col(f"`{c}`") for c in partition_by]
    folders = df.groupBy(*[k.alias(f"_p{i}") for i, k in enumerate(keys)]).agg(F.count(F.lit(1)).alias("_n"))
    size = folders.agg(F.count(F.lit(1)).alias("folders"), F.sum("_n").alias("rows"), F.max("_n").alias("most")).first()
    rows = size["rows"] or 0
    if FOLDER_ROWS * size["folders"] <= max(rows, TASK_ROWS):
        return df.hint("rebalance", *partition_by)
    tasks = -(-(rows + FOLDER_ROWS * size["folders"]) // TASK_ROWS)
    if size["most"] <= TASK_ROWS:
        return df.repartition(tasks, *keys)
    hot = folders.where(F.col("_n") > TASK_ROWS)
    same = [k.eqNullSafe(F.col(f"_p{i}")) for i, k in enumerate(keys)]
    pieces = F.coalesce(F.ceil(F.col("_n") / TASK_ROWS), F.lit(1))
    # From the row's values, so that a task that runs again deals its rows as before.
    piece = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c, t in df.dtypes if "map<" not in t]), pieces)
    return df.join(hot, same, "left").repartition(tasks, *keys, piece).select(*[F.col(f"`{c}`") for c in df.columns])


def gzip_options(level: int = 9) -> dict[str, str]:
    if level not in _ZLIB_LEVELS:
        raise ValueError(f"gzip level must be 1..9, got {level}")
    return {"compression": "gzip", "zlib.compress.level": _ZLIB_LEVELS[level]}


def write_gzip_csv(
    df: DataFrame,
    path: str,
    *,
    level: int = 9,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write headed CSV files compressed with gzip (``.csv.gz`` parts).

    Text keeps commas, quotes, line breaks and surrounding spaces. Existing
    output is replaced only with ``mode='overwrite'``.
    """
    if partition_by:
        df = _for_partitioned_write(df, partition_by)
    w = df.write.mode(mode).options(**CSV_OPTIONS).options(**gzip_options(level))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


# Spark's reader maps a quoted empty field to its ``emptyValue`` and then any
# value equal to ``nullValue`` (empty) to NULL, so NULL and "" would collapse.
# Quoted empty fields are read as this private-use marker and mapped back to "".
_EMPTY_MARK = "\ue000csvlake-empty\ue000"


def read_csv_folder(
    spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str
) -> DataFrame:
    """Read CSV files written with :data:`CSV_OPTIONS` (gzip parts included).

    Quoted line breaks stay inside values (``multiLine``); an unquoted empty
    field reads as NULL and a quoted empty field as the empty string. Without
    ``schema`` every column is read as text.
    """
    r = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .options(**options)
    )
    if schema is not None:
        r = r.schema(schema)
    df = r.csv(path)
    return df.select(
        *[
            F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_gzip_parquet(
    df: DataFrame,
    path: str,
    *,
    level: int = 9,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> None:
    """Write Parquet whose column chunks are gzip-compressed at ``level``."""
    if partition_by:
        df = _for_partitioned_write(df, partition_by)
    w = df.write.mode(mode).options(**gzip_options(level))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_gzip(
    df: DataFrame,
    path: str,
    *,
    format: str = "csv",
    level: int = 9,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    layout=None,
) -> None:
    """Write ``df`` gzip-compressed at ``level`` as ``csv``, ``parquet`` or ``packed``.

    ``packed`` takes a DataFrame with a binary ``record`` column and its
    :class:`~csvlake.operators.packing.Layout` (see ``pack_records``).
    """
    if format == "csv":
        write_gzip_csv(df, path, level=level, mode=mode, partition_by=partition_by)
    elif format == "parquet":
        write_gzip_parquet(df, path, level=level, mode=mode, partition_by=partition_by)
    elif format == "packed":
        from csvlake.sinks.packed import write_packed

        if layout is None:
            raise ValueError("packed output needs the record layout")
        if partition_by:
            raise ValueError("packed output is not partitioned")
        write_packed(df, path, layout, level=level, mode=mode)
    else:
        raise ValueError(f"unknown format {format!r}")
