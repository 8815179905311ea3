"""Keep the catalog's partitions in line with a lake that changes between crawls.

A crawl compares the partitions that the catalog holds with those of the lake's file
listing. It adds the new ones, drops those without data files and leaves the rest alone, so
its catalog requests grow with the changes and not with the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.operators import lake as lk
from csvlake.plans.lake import change_partitions
from csvlake.session import new_run_dir


def create_partition_tables(spark: SparkSession, lake_files: DataFrame, lake_root: str, prefix: str) -> dict[str, str]:
    """Create a catalog table ``<prefix>_<table>`` for each partitioned lake table that has none.

    Partition columns stand in the order of the paths. Returns the catalog name of every
    partitioned table in the listing. The catalog gives a partition one format, so the table
    of a folder with several formats tells which partitions there are, but its rows are read
    through the view that :func:`csvlake.plans.lake.register_lake_tables` makes.
    """
    order = lk.partition_keys(lk.data_files(lake_files)).withColumnRenamed("key", "column_name")
    columns = lk.table_columns(lake_files).join(order, ["table_name", "column_name"], "left")
    by_table: dict[str, list] = {}
    for c in columns.orderBy("table_name", "is_partition", "position", "column_name").collect():
        by_table.setdefault(c["table_name"], []).append(c)
    names = {}
    for table, cols in by_table.items():
        keys = ", ".join(f"`{c['column_name']}`" for c in cols if c["is_partition"])
        if keys:
            names[table] = f"{prefix}_{table}"
            listed = ", ".join(f"`{c['column_name']}` {c['data_type']}" for c in cols)
            source = "parquet" if "parquet" in cols[0]["formats"] else "csv"
            place = f"{lake_root.rstrip('/')}/lake/{table}"
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{names[table]}` ({listed}) USING {source} PARTITIONED BY ({keys}) LOCATION '{place}'")
    return names


def catalog_partitions(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """``table_name, partition_path, parts`` of every partition in the catalog tables ``names``.

    The catalog answers to the driver. Each table's answer is stored before the next is asked
    for, so the driver holds the partition names of one table.
    """
    out = new_run_dir(spark, "catalog_partitions")
    spark.createDataFrame([], "table_name string, partition string").write.parquet(f"{out}/none")
    for table, name in names.items():
        listed = spark.sql(f"SHOW PARTITIONS `{name}`").select(F.lit(table).alias("table_name"), "partition")
        listed.write.parquet(f"{out}/{table}")
    known = spark.read.schema("table_name string, partition string").parquet(f"{out}/*")
    paths = known.select(F.concat_ws("/", F.lit("lake"), "table_name", "partition", F.lit("-")).alias("path"))
    texts = F.transform("parts", lambda p: F.concat(p["key"], F.lit("="), F.coalesce(p["value"], F.lit(lk.DEFAULT_PARTITION))))
    return lk.with_table_and_parts(paths).select("table_name", F.array_join(texts, "/").alias("partition_path"), "parts")


def sync_partitions(spark: SparkSession, listed: DataFrame, names: dict[str, str]) -> DataFrame:
    """Make the catalog tables ``names`` hold exactly the partitions of ``listed``.

    ``listed`` has a row for each data file: ``table_name, partition_path, parts``, as from
    :func:`csvlake.operators.lake.with_canonical_parts`. Returns a row for each partition
    that was or is in the catalog: ``change`` is ``added``, ``dropped`` or ``kept``, and
    ``n_files`` its listed data files. A crawl that stopped halfway is finished by the next.
    """
    spec = lk.partition_spec(F.col("parts")).alias("spec")
    now = listed.groupBy("table_name", spec).agg(
        F.min(F.struct("partition_path", "parts")).alias("now"), F.count(F.lit(1)).alias("n_files")
    )
    before = catalog_partitions(spark, names).select("table_name", spec, F.struct("partition_path", "parts").alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "dropped").otherwise("kept")
    out = new_run_dir(spark, "partition_changes")
    either = F.coalesce("now", "before")
    now.join(before, ["table_name", "spec"], "full").select(
        "table_name", either["partition_path"].alias("partition_path"), either["parts"].alias("parts"),
        change.alias("change"), F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
    ).write.parquet(out)
    changes = spark.read.parquet(out)
    stored = {table: [name] for table, name in names.items()}
    keys = {t: [c.name for c in spark.catalog.listColumns(n) if c.isPartition] for t, n in names.items()}
    change_partitions(spark, "ADD IF NOT EXISTS", changes.where("change = 'added'"), stored, keys)
    change_partitions(spark, "DROP IF EXISTS", changes.where("change = 'dropped'"), stored, keys)
    return changes.drop("parts")
