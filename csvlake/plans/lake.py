"""Jobs over the lake's file listing (``lake_files``), as a catalog crawler sees it.

They summarize tables and partitions, find schema conflicts that would make a
merge fail, derive each table's merged schema and partition columns, register
those tables in the catalog, and find partitions that are new since the
previous crawl.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.operators import lake as lk
from csvlake.session import new_run_dir
from csvlake.sources.tables import load_table

# Time of the previous crawl: partitions whose files all changed since then are new.
PREVIOUS_CRAWL = "2025-07-01T00:00:00Z"


def lake_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "lake_files")


def lake_table_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.table_inventory(lake_files(spark, base_dir))


def lake_partition_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.partition_inventory(lake_files(spark, base_dir))


def lake_schema_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.schema_conflicts(lake_files(spark, base_dir))


def recrawl_new_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lk.new_partitions(lake_files(spark, base_dir), PREVIOUS_CRAWL)


def _sql_text(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _drop(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        kind = "VIEW" if spark.catalog.getTable(name).tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} `{name}`")


# How files of each format are told apart inside one table folder, and read.
_FORMATS = {
    "parquet": "USING parquet OPTIONS (pathGlobFilter '*.parquet')",
    "csv": "USING csv OPTIONS (pathGlobFilter '*.csv*', header 'true', multiLine 'true', quote '\"', escape '\"')",
}


def change_partitions(
    spark: SparkSession,
    action: str,
    partitions: DataFrame,
    stored: Mapping[str, Sequence[str]],
    keys: Mapping[str, Sequence[str]],
    batch: int = 500,
) -> None:
    """Add or drop ``partitions(table_name, parts)`` in the catalog, ``batch`` in one statement.

    ``stored`` names the catalog tables of each lake table, ``keys`` its partition columns.
    The partitions are streamed to the driver, which talks to the catalog.
    """
    comma = ", " if action.startswith("DROP") else " "
    pending: dict[str, list[str]] = {}

    def flush(table: str) -> None:
        clauses = comma.join(pending.pop(table))
        for name in stored[table]:
            spark.sql(f"ALTER TABLE `{name}` {action} {clauses}")

    for r in partitions.select("table_name", "parts").toLocalIterator():
        table = r["table_name"]
        values = {kv["key"]: kv["value"] for kv in r["parts"]}
        texts = {k: _sql_text(values[k]) if values.get(k) else "NULL" for k in keys[table]}
        clause = ", ".join(f"`{k}`={text}" for k, text in texts.items())
        pending.setdefault(table, []).append(f"PARTITION ({clause})")
        if len(pending[table]) >= batch:
            flush(table)
    for table in list(pending):
        flush(table)


def register_lake_tables(
    spark: SparkSession,
    columns: DataFrame,
    lake_root: str,
    partitions: DataFrame | None = None,
    batch: int = 500,
) -> list[str]:
    """Register every lake table as an external table at ``<root>/lake/<table>``.

    ``columns`` is :func:`csvlake.operators.lake.table_columns`. A table whose folder holds
    both Parquet and CSV files becomes one catalog table for each format and a view
    ``lake_<table>`` over both, which find their partitions by listing. Otherwise the listed partitions (``table_name, parts``) are added to
    the catalog in batched ``ADD PARTITION`` statements, so a table knows every partition
    the listing holds even before its folders can be listed. Returns the names under which
    the tables can be queried. The column list (one row per table column) is collected; the
    partition list, which grows with the lake, is streamed to the driver, which holds at
    most ``batch`` pending clauses per table.
    """
    by_table: dict[str, list] = {}
    for r in columns.orderBy("table_name", "is_partition", "column_name").collect():
        by_table.setdefault(r["table_name"], []).append(r)
    stored: dict[str, list[str]] = {}
    keys: dict[str, list[str]] = {}
    for table, cols in by_table.items():
        name, formats = f"lake_{table}", [f for f in _FORMATS if f in cols[0]["formats"]]
        listed = ", ".join(f"`{c['column_name']}` {c['data_type']}" for c in cols)
        keys[table] = [c["column_name"] for c in cols if c["is_partition"]]
        # Partitions kept in the catalog are read whole, whatever the format of their files, so
        # the tables of a mixed folder find theirs by listing it.
        if len(formats) > 1:
            keys[table] = []
        by = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in keys[table])})" if keys[table] else ""
        stored[table] = [name] if len(formats) == 1 else [f"{name}_{f}" for f in formats]
        _drop(spark, name)
        for part, file_format in zip(stored[table], formats, strict=True):
            _drop(spark, part)
            spark.sql(f"CREATE TABLE `{part}` ({listed}) {_FORMATS[file_format]}{by} LOCATION '{lake_root.rstrip('/')}/lake/{table}'")
        if len(formats) > 1:
            spark.sql(f"CREATE VIEW `{name}` AS " + " UNION ALL ".join(f"SELECT * FROM `{part}`" for part in stored[table]))
    if partitions is not None:
        wanted = partitions.where(F.col("table_name").isin([t for t in keys if keys[t]]))
        change_partitions(spark, "ADD IF NOT EXISTS", wanted, stored, keys, batch)
    return [f"lake_{table}" for table in by_table]


def crawl_lake_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lake table's merged columns and partition keys, registered in the catalog."""
    files = lake_files(spark, base_dir)
    listed = lk.listed_partitions(files)
    register_lake_tables(spark, lk.table_columns(files), new_run_dir(spark, "lake_catalog"), listed)
    return lk.crawl_schema(files)


def lake_read_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a job over the crawled lake tables would read, from the listing alone.

    Per table: the files, bytes and rows of its data files, and its columns with types that
    hold every file's values (see :func:`csvlake.operators.lake.table_columns`).
    """
    files = lk.data_files(lake_files(spark, base_dir))
    cols = lk.table_columns(lake_files(spark, base_dir)).groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.struct("column_name", F.col("data_type").alias("target_type")))).alias("columns")
    )
    work = files.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        # Unknown when any file's row count is missing from the listing.
        F.when(F.count_if(F.col("num_rows").isNull()) == 0, F.sum("num_rows")).alias("n_rows"),
    )
    return work.join(cols, "table_name")
