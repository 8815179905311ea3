"""What a catalog crawler derives from a lake's file listing.

The listing has one entry per file under ``lake/<table>/<key>=<value>/.../<file>``
with the file's size, time, footer row count and column list. A *data file* is
an entry with a readable schema whose path has no segment starting with ``_``
or ``.`` (markers, checksums and ``_temporary`` leftovers are skipped).

Partition keys compare ignoring case; values are URL-decoded,
``__HIVE_DEFAULT_PARTITION__`` is NULL, and each key's type over all its
values is ``int``, ``bigint``, ``double``, ``date`` or ``string``. A partition
is written canonically (``p=01`` and ``p=1`` are one partition).

Everything is column expressions plus grouped aggregates keyed by table (and
partition or column), with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SCHEMA_JSON = "array<struct<name:string,type:string>>"


def _table_name(segments: Column) -> Column:
    return F.try_element_at(segments, F.lit(2))


def _part_segments(segments: Column) -> Column:
    return F.filter(F.slice(segments, 3, F.greatest(F.size(segments) - 3, F.lit(0))), lambda s: s.contains("="))


def entries(lake_files: DataFrame) -> DataFrame:
    """Distinct listing entries with table name, segments and a data-file flag."""
    # Rows equal in file_id are whole copies, so a keys-only distinct collapses them.
    e = lake_files.distinct()
    segs = F.split(F.col("path"), "/")
    hidden = F.exists(segs, lambda s: s.startswith("_") | s.startswith("."))
    return e.select(
        "*",
        _table_name(segs).alias("table_name"),
        (F.col("schema_json").isNotNull() & ~hidden).alias("is_data"),
        _part_segments(segs).alias("_part_segs"),
    )


def _decode(raw: Column) -> Column:
    """URL-decode a partition value; '+' is literal, bad escapes keep the raw text."""
    decoded = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    value = F.coalesce(decoded, raw)
    return F.when(value != DEFAULT_PARTITION, value)


def _parts(segments: Column) -> Column:
    return F.transform(
        segments,
        lambda s: F.struct(
            F.lower(F.substring_index(s, "=", 1)).alias("key"),
            _decode(F.regexp_extract(s, r"^[^=]*=(.*)$", 1)).alias("value"),
        ),
    )


def data_files(lake_files: DataFrame) -> DataFrame:
    """Data files with their partition segments parsed: ``parts`` is an ordered
    ``array<struct<key, value>>`` with lower-case keys and decoded values."""
    e = entries(lake_files).filter("is_data")
    return e.withColumn("parts", _parts(F.col("_part_segs"))).drop("_part_segs")


def with_table_and_parts(files: DataFrame) -> DataFrame:
    """``files(path, ...)`` with their ``table_name`` and ``parts``, as in :func:`data_files`."""
    return files.withColumns({"table_name": _table_name(F.split("path", "/")), "parts": _parts(_part_segments(F.split("path", "/")))})


def partition_types(files: DataFrame) -> DataFrame:
    """``(table_name, key, data_type)`` for every partition key of every table."""
    kv = files.select("table_name", F.explode("parts").alias("p")).select(
        "table_name", F.col("p.key").alias("key"), F.col("p.value").alias("v")
    )
    v = F.col("v")
    counts = kv.groupBy("table_name", "key").agg(
        F.count(v).alias("n"),
        F.count_if(v.rlike(_INT) & v.try_cast("int").isNotNull()).alias("n_int"),
        F.count_if(v.rlike(_INT) & v.try_cast("bigint").isNotNull()).alias("n_bigint"),
        F.count_if(v.rlike(_DECIMAL)).alias("n_double"),
        F.count_if(v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()).alias("n_date"),
    )
    n = F.col("n")
    dtype = (
        F.when(n == 0, F.lit("string"))
        .when(F.col("n_int") == n, F.lit("int"))
        .when(F.col("n_bigint") == n, F.lit("bigint"))
        .when(F.col("n_double") == n, F.lit("double"))
        .when(F.col("n_date") == n, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    return counts.select("table_name", "key", dtype.alias("data_type"))


def _canonical(value: Column, dtype: Column) -> Column:
    text = (
        F.when(dtype.isin("int", "bigint"), value.try_cast("bigint").cast("string"))
        .when(dtype == "double", value.try_cast("double").cast("string"))
        .when(dtype == "date", F.date_format(F.try_to_date(value, "yyyy-MM-dd"), "yyyy-MM-dd"))
        .otherwise(value)
    )
    return F.coalesce(text, F.lit(DEFAULT_PARTITION))


def with_partition_path(files: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``partition_path``: canonical ``key=value`` segments joined by '/'."""
    tmap = types.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "data_type"))).alias("_types")
    )
    # One row per table. Adaptive execution measures it after the aggregate and
    # broadcasts it only under spark.sql.autoBroadcastJoinThreshold; a lake
    # with more tables than that keeps a shuffle join.
    joined = files.join(tmap, "table_name", "left")
    path = F.array_join(
        F.transform(
            F.col("parts"),
            lambda p: F.concat(
                p["key"], F.lit("="), _canonical(p["value"], F.try_element_at(F.col("_types"), p["key"]))
            ),
        ),
        "/",
    )
    return joined.withColumn("partition_path", F.coalesce(path, F.lit(""))).drop("_types")


def partition_keys(files: DataFrame) -> DataFrame:
    """``(table_name, key, position)``: where each partition key first stands in a table's paths."""
    keys = files.select("table_name", F.posexplode("parts").alias("position", "part"))
    return keys.groupBy("table_name", F.col("part.key").alias("key")).agg(F.min("position").alias("position"))


def partition_spec(parts: Column) -> Column:
    """The values that tell a partition from others of its table, whatever the order of keys.

    Null, empty and absent values are one, as they are for a catalog.
    """
    known = F.filter(parts, lambda p: F.coalesce(p["value"], F.lit("")) != "")
    return F.array_sort(F.transform(known, lambda p: F.concat(p["key"], F.lit("="), p["value"])))


def partitioned_files(lake_files: DataFrame) -> DataFrame:
    files = data_files(lake_files)
    return with_partition_path(files, partition_types(files))


def partition_inventory(lake_files: DataFrame) -> DataFrame:
    """One row per table and partition with files, bytes, rows and time range."""
    f = partitioned_files(lake_files)
    return f.groupBy("table_name", "partition_path").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.when(F.count_if(F.col("num_rows").isNull()) == 0, F.sum("num_rows")).alias("n_rows"),
        F.min("modified").alias("first_modified"),
        F.max("modified").alias("last_modified"),
    )


def new_partitions(lake_files: DataFrame, cutoff: str) -> DataFrame:
    """Partitions whose data files all changed at or after ``cutoff``.

    ``cutoff`` is ISO-8601 text with its zone (``2025-07-01T00:00:00Z``), so the
    instant doesn't depend on the session time zone.
    """
    f = partitioned_files(lake_files).filter(F.size("parts") > 0)
    cut = F.lit(cutoff).cast("timestamp")
    return (
        f.groupBy("table_name", "partition_path")
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("modified").alias("_first"))
        .filter(F.col("_first") >= cut)
        .select("table_name", "partition_path", "n_files")
    )


def table_inventory(lake_files: DataFrame) -> DataFrame:
    """One row per table with any entry: entries, data files, bytes, rows, partitions."""
    e = entries(lake_files)
    all_entries = e.groupBy("table_name").agg(F.count(F.lit(1)).alias("n_entries"))
    f = partitioned_files(lake_files)
    data = f.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("n_data_files"),
        F.sum("size_bytes").alias("n_bytes"),
        F.when(F.count_if(F.col("num_rows").isNull()) == 0, F.sum("num_rows")).alias("n_rows"),
        F.count_distinct(F.when(F.size("parts") > 0, F.col("partition_path"))).alias("n_partitions"),
        F.max("modified").alias("last_modified"),
    )
    return all_entries.join(data, "table_name", "left").select(
        "table_name",
        "n_entries",
        F.coalesce("n_data_files", F.lit(0)).cast("bigint").alias("n_data_files"),
        F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_rows",
        F.coalesce("n_partitions", F.lit(0)).cast("bigint").alias("n_partitions"),
        "last_modified",
    )


def data_columns(files: DataFrame) -> DataFrame:
    """``(table_name, file_id, column_name, spelling, type)`` from each file's schema."""
    return files.select(
        "table_name", "file_id", F.explode(F.from_json("schema_json", SCHEMA_JSON)).alias("c")
    ).select(
        "table_name",
        "file_id",
        F.lower(F.col("c.name")).alias("column_name"),
        F.col("c.name").alias("spelling"),
        F.col("c.type").alias("type"),
    )


def schema_conflicts(lake_files: DataFrame) -> DataFrame:
    """Columns whose files disagree on type or on the spelling of the name."""
    cols = data_columns(data_files(lake_files))
    g = cols.groupBy("table_name", "column_name").agg(
        F.array_sort(F.collect_set("type")).alias("types"),
        F.array_sort(F.collect_set("spelling")).alias("spellings"),
        F.count_distinct("file_id").alias("n_files"),
    )
    return g.filter((F.size("types") > 1) | (F.size("spellings") > 1))


def crawl_schema(lake_files: DataFrame) -> DataFrame:
    """Merged schema per table: data columns (one type or ``conflict``) and partition keys."""
    files = data_files(lake_files)
    data = (
        data_columns(files)
        .groupBy("table_name", "column_name")
        .agg(F.count_distinct("type").alias("_n"), F.min("type").alias("_t"))
        .select(
            "table_name",
            "column_name",
            F.when(F.col("_n") == 1, F.col("_t")).otherwise(F.lit("conflict")).alias("data_type"),
            F.lit(False).alias("is_partition"),
        )
    )
    parts = partition_types(files).select(
        "table_name",
        F.col("key").alias("column_name"),
        "data_type",
        F.lit(True).alias("is_partition"),
    )
    # A partition key shadows a data column of the same name, as in Spark's
    # partition discovery.
    return data.join(parts, ["table_name", "column_name"], "left_anti").unionByName(parts)


def widened(types: Column) -> Column:
    """The type that holds values of all ``types``: numbers widen to ``double``, other mixes to text."""
    return (
        F.when(F.size(types) == 1, types[0])
        .when(F.forall(types, lambda t: t.isin("bigint", "double")), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def table_columns(lake_files: DataFrame) -> DataFrame:
    """Per table and column a type that holds the values of all its files, and the formats.

    ``bigint`` and ``double`` widen to ``double``; other mixed types become text. A partition
    key shadows a data column of the same name.
    """
    files = data_files(lake_files)
    types = F.collect_set("type")
    data = data_columns(files).groupBy("table_name", "column_name").agg(types.alias("types")).select(
        "table_name",
        "column_name",
        widened(F.col("types")).alias("data_type"),
        F.lit(False).alias("is_partition"),
    )
    keys = partition_types(files).select(
        "table_name", F.col("key").alias("column_name"), "data_type", F.lit(True).alias("is_partition")
    )
    formats = files.groupBy("table_name").agg(F.array_sort(F.collect_set("file_format")).alias("formats"))
    return data.join(keys, ["table_name", "column_name"], "left_anti").unionByName(keys).join(formats, "table_name")


def listed_partitions(lake_files: DataFrame) -> DataFrame:
    """Distinct partitions per table as ``parts`` with canonical typed values."""
    types = partition_types(data_files(lake_files))
    return with_canonical_parts(partitioned_files(lake_files), types).dropDuplicates(["table_name", "partition_path"])


def with_canonical_parts(files: DataFrame, types: DataFrame) -> DataFrame:
    """``table_name, partition_path, parts`` of partitioned files, with values typed by ``types``."""
    tmap = types.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "data_type"))).alias("_types")
    )
    canon = F.transform(
        F.col("parts"),
        lambda p: F.struct(
            p["key"].alias("key"),
            F.nullif(
                _canonical(p["value"], F.try_element_at(F.col("_types"), p["key"])),
                F.lit(DEFAULT_PARTITION),
            ).alias("value"),
        ),
    )
    partitioned = files.filter(F.size("parts") > 0).join(tmap, "table_name")
    return partitioned.select("table_name", "partition_path", canon.alias("parts"))
