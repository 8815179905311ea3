"""Register folders as external catalog tables, the way a crawler would.

A crawl discovers the folder's ``key=value`` partitions and its schema, creates
(or re-creates) an external table over the folder and recovers its partitions,
so queries through the table see every data file. The files are never moved,
rewritten or deleted: dropping an external table only forgets the metadata.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.functions.missing import DEFAULT_NA
from csvlake.sinks.files import CSV_OPTIONS


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _sql_options(options: dict[str, str]) -> str:
    def lit(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{lit(k)} {lit(v)}" for k, v in options.items())


def _columns_frame(spark: SparkSession, name: str) -> DataFrame:
    cols = spark.catalog.listColumns(name)
    return spark.createDataFrame(
        [(c.name, c.dataType, bool(c.isPartition)) for c in cols],
        "column_name string, data_type string, is_partition boolean",
    )


def crawl_table(
    spark: SparkSession,
    name: str,
    path: str,
    *,
    format: str = "parquet",
    csv_options: dict[str, str] | None = None,
    partition_types: Mapping[str, str] | None = None,
    if_empty: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Create or refresh external table ``name`` over ``path``.

    Parquet schemas merge across all files (``mergeSchema``); incompatible
    types such as ``bigint`` against ``double`` raise. CSV columns get types
    from the library's inference rules over *all* values read back (missing
    tokens normalized first); partition columns keep Spark's partition value
    inference, except CSV ones in ``partition_types``, where the text ``01`` can
    so stay apart from ``1``. A folder without data files has no schema to find:
    it is registered with the columns of ``if_empty`` and ``partition_types``, or
    raises without them. Returns ``(column_name, data_type, is_partition)``.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    known = dict(partition_types or {})
    if if_empty and not _has_data(spark, path, format):
        return create_table(spark, name, path, [*if_empty, *known.items()], list(known), source=format)
    if format == "parquet":
        spark.catalog.createTable(name, path=path, source="parquet", mergeSchema="true")
    elif format == "csv":
        options = dict(CSV_OPTIONS)
        options.update(csv_options or {})
        options["multiLine"] = "true"
        _create_typed_csv_table(spark, name, path, options, known)
    else:
        raise ValueError(f"unsupported format {format!r}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return _columns_frame(spark, name)


def _has_data(spark: SparkSession, path: str, source: str) -> bool:
    try:
        return bool(spark.read.format(source).load(path).columns)
    except AnalysisException as error:
        if error.getCondition() in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            return False
        raise


def _list_in_few_tasks(spark: SparkSession) -> None:
    """Let a task list many partition folders; by default each folder is a task of its own."""
    name, most = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(name)) > most:
        spark.conf.set(name, most)


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[tuple[str, str]],
    partition_by: Sequence[str] = (),
    source: str = "parquet",
) -> DataFrame:
    """Create or replace table ``name`` over ``path`` with known column types.

    Partition values keep their declared type: the text ``01`` stays apart from ``1``.
    Returns the same columns as :func:`crawl_table`.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    listed = ", ".join(f"{_q(c)} {t}" for c, t in columns)
    parts = f" PARTITIONED BY ({', '.join(map(_q, partition_by))})" if partition_by else ""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {_q(name)} ({listed}) USING {source}{parts} LOCATION '{location}'")
    if partition_by:
        _list_in_few_tasks(spark)
        spark.catalog.recoverPartitions(name)
    return _columns_frame(spark, name)


def _create_typed_csv_table(
    spark: SparkSession, name: str, path: str, options: dict[str, str], partition_types: Mapping[str, str]
) -> None:
    from csvlake.operators.columns import infer_schema, normalize_missing

    # A first registration lets Spark discover the partition columns.
    spark.catalog.createTable(name, path=path, source="csv", **options)
    discovered = spark.catalog.listColumns(name)
    partitions = [c for c in discovered if c.isPartition]
    data_cols = [c.name for c in discovered if not c.isPartition]
    raw = spark.read.options(**options).csv(path)
    inferred = {
        r["column_name"]: r["data_type"]
        for r in infer_schema(normalize_missing(raw, data_cols, DEFAULT_NA), data_cols).collect()
    }
    spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    schema = ", ".join(
        [f"{_q(c)} {inferred[c]}" for c in data_cols]
        + [f"{_q(c.name)} {partition_types.get(c.name, c.dataType)}" for c in partitions]
    )
    part_clause = (
        f" PARTITIONED BY ({', '.join(_q(c.name) for c in partitions)})" if partitions else ""
    )
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {_q(name)} ({schema}) USING csv OPTIONS ({_sql_options(options)})"
        f"{part_clause} LOCATION '{location}'"
    )


def partition_row_counts(spark: SparkSession, name: str) -> DataFrame:
    """Rows per partition value combination, read through the catalog table."""
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    return spark.table(name).groupBy(*parts).agg(F.count(F.lit(1)).alias("n_rows"))
