"""Curated lake tables: the mixed files of each table rewritten as one clean table.

The files of a lake table differ in format, columns, types and spelling. Each table becomes
gzip Parquet with one widened schema, partitioned as before, and a catalog table over it.
Files that can't be read go to a quarantine with their path.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.functions.missing import null_if_token
from csvlake.functions.types import type_counts, type_from_counts
from csvlake.operators import lake as lk
from csvlake.session import new_run_dir, run_jobs
from csvlake.sinks.catalog import create_table
from csvlake.sinks.files import write_gzip_parquet
from csvlake.sources.lake_objects import current_files, parse_files
from csvlake.sources.tables import load_table

REPORT_SCHEMA = "table_name string, column_name string, data_type string, is_partition boolean, n_rows bigint, n_values bigint"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _csv_types(rows: DataFrame) -> DataFrame:
    """``(table_name, name, type)`` by the inference rules over all CSV values of a table."""
    values = rows.where("file_format = 'csv'").select("table_name", F.explode("values").alias("name", "value"))
    counts = values.groupBy("table_name", "name").agg(*type_counts(F.col("value"), "t_"))
    return counts.select("table_name", "name", type_from_counts("t_").alias("type"))


def curated_columns(files: DataFrame, rows: DataFrame) -> DataFrame:
    """``(table_name, column_name, data_type, is_partition)`` of the curated tables.

    ``files`` are the parsed files with their columns. A column's type holds the values of all
    files; CSV columns without any value count as ``double``.
    """
    listed = files.select("table_name", "file_format", F.explode("columns").alias("c")).select(
        "table_name", "file_format", F.col("c.name").alias("name"), F.col("c.type").alias("type")
    )
    text = listed.where("file_format = 'csv'").select("table_name", "name").distinct().join(_csv_types(rows), ["table_name", "name"], "left")
    own = listed.where("file_format = 'parquet'").select("table_name", "name", "type")
    data = own.union(text.select("table_name", "name", F.coalesce("type", F.lit("double")))).groupBy("table_name", "name")
    data = data.agg(lk.widened(F.collect_set("type")).alias("data_type")).select("table_name", F.col("name").alias("column_name"), "data_type", F.lit(False).alias("is_partition"))
    keys = lk.partition_types(files).select("table_name", F.col("key").alias("column_name"), "data_type", F.lit(True).alias("is_partition"))
    return data.join(keys, ["table_name", "column_name"], "left_anti").unionByName(keys)


def curate_lake_tables(spark: SparkSession, objects: DataFrame, out_root: str) -> DataFrame:
    """Write, register and report the curated table of every lake table in ``objects``.

    Tables are registered as ``curated_<table>``; an earlier one of that name is replaced.
    Unreadable files are listed in ``<out_root>/_quarantine``. Returns one row per table and
    column with the table's rows and the column's values, read through the catalog.
    """
    stage = f"{out_root}/_rows"
    parsed = lk.with_table_and_parts(parse_files(current_files(objects)))
    # CSV text may stand for a missing value; text in Parquet is kept as it is.
    values = F.when(F.col("file_format") == "csv", F.transform_values("values", lambda _, v: null_if_token(v))).otherwise(F.col("values"))
    parsed.withColumn("values", values).write.partitionBy("kind", "table_name").parquet(stage)
    schema = parsed.withColumn("values", values).schema
    parsed = spark.read.schema(schema).parquet(stage)
    parsed.where("kind = 'unreadable'").select("path", "problem").write.parquet(f"{out_root}/_quarantine")
    rows = parsed.where("kind = 'row'")
    tables: dict[str, list] = {}
    columns = curated_columns(parsed.where("kind = 'file'"), rows)
    # One row per table column, whatever the number of files.
    for r in columns.orderBy("table_name", "is_partition", "column_name").collect():
        tables.setdefault(r.table_name, []).append(r)

    writes = []
    for table, found in tables.items():
        own = rows.where(F.col("table_name") == table)
        parts = F.map_from_entries("parts")
        typed = [
            F.try_element_at(parts if c.is_partition else F.col("values"), F.lit(c.column_name)).try_cast(c.data_type).alias(c.column_name)
            for c in found
        ]
        keys = [c.column_name for c in found if c.is_partition]
        writes.append(partial(write_gzip_parquet, own.select(*typed), f"{out_root}/{table}", partition_by=keys))
    run_jobs(writes)

    reports = []
    for table, found in tables.items():
        name = f"curated_{table}"
        create_table(spark, name, f"{out_root}/{table}", [(c.column_name, c.data_type) for c in found], [c.column_name for c in found if c.is_partition])
        counts = spark.table(name).agg(F.count("*").alias("n_rows"), *[F.count(_q(c.column_name)).alias(f"n{i}") for i, c in enumerate(found)])
        lines = [
            F.struct(F.lit(table), F.lit(c.column_name), F.lit(c.data_type), F.lit(c.is_partition), F.col("n_rows"), F.col(f"n{i}").alias("n_values"))
            for i, c in enumerate(found)
        ]
        reports.append(counts.select(F.inline(F.array(*lines))))
    out = spark.createDataFrame([], REPORT_SCHEMA)
    for report in reports:
        out = out.union(report)
    return out


def curated_lake_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the stored ``lake_objects`` into fresh folders and report the tables' columns."""
    return curate_lake_tables(spark, load_table(spark, base_dir, "lake_objects"), new_run_dir(spark, "curated_lake"))
