"""Jobs over the raw county statistics feed (``county_records``).

The feed arrives with every field as text. These jobs normalize missing-value
tokens, infer and apply column types with a quarantine for rows that don't
fit, report on the raw columns, export the table as gzip CSV / gzip Parquet /
gzip packed records, and register partitioned copies as catalog tables.

Each job takes ``(spark, base_dir)`` where ``base_dir`` holds the input tables
as Parquet; outputs go to a fresh folder under the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.operators import columns as ops
from csvlake.operators.packing import pack_records
from csvlake.session import new_run_dir
from csvlake.sinks import catalog
from csvlake.sinks.files import (
    read_csv_folder,
    write_gzip_csv,
    write_gzip_parquet,
)
from csvlake.sinks.packed import lookup_packed, read_packed, write_packed
from csvlake.sources.tables import load_table

TEXT_COLUMNS = [
    "state",
    "county",
    "fips",
    "population",
    "area_sq_mi",
    "median_income",
    "reported",
    "is_metro",
    "note",
]
DECLARED_TYPES = {
    "population": "bigint",
    "area_sq_mi": "double",
    "median_income": "bigint",
    "is_metro": "boolean",
}
RAW_SCHEMA = (
    "record_id bigint, source_file string, line_no bigint, state string, county string, "
    "fips string, population string, area_sq_mi string, median_income string, "
    "reported string, is_metro string, note string, ingested_at timestamp"
)

# Start and end of the load times whose records are looked up in the packed store.
LOOKUP_MONTH = ("2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z")


def county_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "county_records")


def normalized_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """County records with the default missing-value tokens turned into NULL."""
    return ops.normalize_missing(county_records(spark, base_dir), TEXT_COLUMNS)


def normalize_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return normalized_records(spark, base_dir)


def infer_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred type and non-null count of each raw text column."""
    return ops.infer_schema(normalized_records(spark, base_dir), TEXT_COLUMNS)


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.table_shape(county_records(spark, base_dir))


def missing_value_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.missing_value_report(county_records(spark, base_dir), TEXT_COLUMNS)


def inference_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.inference_blockers(normalized_records(spark, base_dir), TEXT_COLUMNS)


def typed_and_quarantine(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return ops.type_columns(normalized_records(spark, base_dir), DECLARED_TYPES)


def typed_county_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed county records; rows that don't fit are written to a quarantine table.

    The quarantine (with the failing column names) is written under the work
    folder; the returned DataFrame is the typed table.
    """
    typed, quarantine = typed_and_quarantine(spark, base_dir)
    quarantine.write.mode("overwrite").parquet(new_run_dir(spark, "county_quarantine"))
    return typed


def current_county_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current, typed row for each county code, from all its records.

    A code is the record's ``fips`` without surrounding spaces and with its leading zeros.
    The record with the latest report counts, then the one loaded last; values that don't fit
    their type become NULL. Records without a usable code are written to a quarantine.
    """
    records = normalized_records(spark, base_dir)
    bare = F.trim("fips")
    coded = records.withColumn("code", F.when(F.char_length(bare) < 5, F.lpad(bare, 5, "0")).otherwise(bare))
    usable = F.coalesce(F.col("code").rlike(r"^[0-9]{5}\z"), F.lit(False))
    coded.where(~usable).drop("code").distinct().write.parquet(new_run_dir(spark, "county_code_quarantine"))
    newest = F.struct("reported", "ingested_at", "record_id", "state", "county", *DECLARED_TYPES)
    # Copies of a record share its id.
    current = coded.where(usable).groupBy("code").agg(F.max(newest).alias("r"), F.count_distinct("record_id").alias("n_records"))
    typed = {name: ops.typed_value(F.col(f"r.{name}"), data_type).alias(name) for name, data_type in DECLARED_TYPES.items()}
    return current.select(
        F.col("code").alias("fips"),
        F.upper(F.trim("r.state")).alias("state"),
        "r.county",
        typed["population"],
        typed["median_income"],
        typed["area_sq_mi"],
        typed["is_metro"],
        "r.reported",
        "n_records",
    )


def packed_county_records(spark: SparkSession, base_dir: str):
    """``(record_id, record)`` with the 24-byte ``record_id, line_no, area_sq_mi`` record."""
    src = normalized_records(spark, base_dir).select(
        "record_id",
        "line_no",
        ops.typed_value(F.col("area_sq_mi"), "double").alias("area_sq_mi"),
    )
    return pack_records(src, ["record_id", "line_no", "area_sq_mi"], keep=["record_id"])


def pack_records_hex(spark: SparkSession, base_dir: str) -> DataFrame:
    packed, _ = packed_county_records(spark, base_dir)
    return packed.select("record_id", F.hex("record").alias("record_hex"))


def write_gzip_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export county records as level-9 gzip CSV and return the rows read back."""
    out = new_run_dir(spark, "county_csv_gz")
    write_gzip_csv(county_records(spark, base_dir), out, level=9)
    return read_csv_folder(spark, out, RAW_SCHEMA)


def write_gzip_parquet_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export county records as level-9 gzip Parquet and return the rows read back."""
    out = new_run_dir(spark, "county_parquet_gz")
    write_gzip_parquet(county_records(spark, base_dir), out, level=9)
    return spark.read.parquet(out)


def store_packed_records(spark: SparkSession, base_dir: str) -> str:
    """Write the packed county records as level-9 gzip parts; return the folder."""
    packed, layout = packed_county_records(spark, base_dir)
    out = new_run_dir(spark, "county_packed")
    write_packed(packed, out, layout, level=9)
    return out


def write_gzip_packed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store packed records and count what the stored parts decode to."""
    out = store_packed_records(spark, base_dir)
    decoded = read_packed(spark, out)
    return decoded.agg(F.count(F.lit(1)).alias("n_records")).select(
        "n_records", (F.col("n_records") * 24).alias("n_bytes")
    )


def decode_packed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store packed records, then read them back through their layout."""
    return read_packed(spark, store_packed_records(spark, base_dir))


def packed_record_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetch the records loaded in :data:`LOOKUP_MONTH` from the packed store by their ids."""
    loaded = F.col("ingested_at")
    start, end = (F.lit(t).cast("timestamp") for t in LOOKUP_MONTH)
    wanted = county_records(spark, base_dir).where((loaded >= start) & (loaded < end)).select("record_id")
    return lookup_packed(spark, store_packed_records(spark, base_dir), "record_id", wanted)


def crawl_partitioned_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write normalized records as state-partitioned CSV, crawl and register them."""
    out = new_run_dir(spark, "county_by_state_csv")
    write_gzip_csv(normalized_records(spark, base_dir), out, partition_by=["state"])
    name = "county_by_state_" + out.rsplit("-", 1)[-1]
    # Columns without any value count as double.
    columns = [(f.split()[0], "double") for f in RAW_SCHEMA.split(", ") if f != "state string"]
    return catalog.crawl_table(spark, name, out, format="csv", partition_types={"state": "string"}, if_empty=columns)


def crawl_partitioned_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed records partitioned by year, crawl them and count rows per year."""
    typed, _ = typed_and_quarantine(spark, base_dir)
    year = F.when(F.length("reported") >= 4, F.substring("reported", 1, 4))
    out = new_run_dir(spark, "county_by_year")
    write_gzip_parquet(typed.withColumn("year", year), out, partition_by=["year"])
    name = "county_by_year_" + out.rsplit("-", 1)[-1]
    columns = [(f.name, f.dataType.simpleString()) for f in typed.schema]
    catalog.crawl_table(spark, name, out, format="parquet", partition_types={"year": "int"}, if_empty=columns)
    return (
        spark.table(name)
        .groupBy(F.col("year").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (registered as views under their
# names) that state what some of the jobs above return; tests compare them.

_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)


def _nullif_token(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"


NORMALIZED_RECORDS_SQL = (
    "SELECT record_id, source_file, line_no, "
    + ", ".join(_nullif_token(c) for c in TEXT_COLUMNS)
    + ", ingested_at FROM county_records"
)

_INT_RE = r"^\s*[+-]?[0-9]+\s*$"
_DOUBLE_RE = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?)\s*$"

COLUMN_TYPES_SQL = (
    "WITH n AS (" + NORMALIZED_RECORDS_SQL + "), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM n" for c in TEXT_COLUMNS)
    + "), c AS (SELECT column_name, count(v) AS n, "
    f"count(*) FILTER (WHERE regexp_matches(v, '{_INT_RE}')) AS i, "
    f"count(*) FILTER (WHERE regexp_matches(v, '{_INT_RE}') AND TRY_CAST(trim(v, ' \t\n\r\f') AS BIGINT) IS NOT NULL) AS io, "
    f"count(*) FILTER (WHERE regexp_matches(v, '{_DOUBLE_RE}')) AS d, "
    "count(*) FILTER (WHERE lower(v) IN ('true', 'false')) AS b FROM v GROUP BY column_name) "
    "SELECT column_name, CASE WHEN n = 0 THEN 'double' WHEN i = n THEN "
    "(CASE WHEN io = n THEN 'bigint' ELSE 'string' END) WHEN d = n THEN 'double' "
    "WHEN b = n THEN 'boolean' ELSE 'string' END AS data_type, n AS n_values FROM c"
)

TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, 13::BIGINT AS n_cols FROM county_records"

MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE {c} IN {_TOKENS_SQL}) AS n_token, "
    f"count(*) FILTER (WHERE {c} IS NULL OR {c} IN {_TOKENS_SQL}) AS n_missing FROM county_records"
    for c in TEXT_COLUMNS
)

INFERENCE_BLOCKERS_SQL = (
    "WITH n AS (" + NORMALIZED_RECORDS_SQL + "), v AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM n WHERE {c} IS NOT NULL" for c in TEXT_COLUMNS)
    + f"), t AS (SELECT column_name, v, regexp_matches(v, '{_INT_RE}') OR regexp_matches(v, '{_DOUBLE_RE}') AS num FROM v), "
    "q AS (SELECT column_name FROM t GROUP BY column_name "
    "HAVING 2 * count(*) FILTER (WHERE num) >= count(*) AND count(*) FILTER (WHERE num) < count(*)) "
    "SELECT column_name, v AS value, count(*) AS n FROM t WHERE NOT num "
    "AND column_name IN (SELECT column_name FROM q) GROUP BY column_name, v"
)


def _fits_sql(c: str, t: str) -> str:
    if t == "bigint":
        return f"({c} IS NULL OR (regexp_matches({c}, '{_INT_RE}') AND TRY_CAST(trim({c}, ' \t\n\r\f') AS BIGINT) IS NOT NULL))"
    if t == "double":
        return f"({c} IS NULL OR regexp_matches({c}, '{_DOUBLE_RE}'))"
    return f"({c} IS NULL OR lower({c}) IN ('true', 'false'))"


def _typed_sql(c: str, t: str) -> str:
    if t == "bigint":
        return f"TRY_CAST(trim({c}, ' \t\n\r\f') AS BIGINT) AS {c}"
    if t == "double":
        return f"CAST(trim({c}, ' \t\n\r\f') AS DOUBLE) AS {c}"
    return f"CASE lower({c}) WHEN 'true' THEN true WHEN 'false' THEN false END AS {c}"


TYPED_COUNTY_RECORDS_SQL = (
    "WITH n AS (" + NORMALIZED_RECORDS_SQL + ") SELECT record_id, source_file, line_no, state, county, fips, "
    + ", ".join(_typed_sql(c, DECLARED_TYPES[c]) for c in ("population", "area_sq_mi", "median_income"))
    + ", reported, " + _typed_sql("is_metro", "boolean") + ", note, ingested_at FROM n WHERE "
    + " AND ".join(_fits_sql(c, t) for c, t in DECLARED_TYPES.items())
)

COUNTY_RECORDS_SQL = "SELECT * FROM county_records"

DECODED_RECORDS_SQL = (
    "WITH n AS (" + NORMALIZED_RECORDS_SQL + ") SELECT record_id, line_no, "
    f"CASE WHEN regexp_matches(area_sq_mi, '{_DOUBLE_RE}') THEN CAST(trim(area_sq_mi, ' \t\n\r\f') AS DOUBLE) "
    "ELSE 'NaN'::DOUBLE END AS area_sq_mi FROM n"
)

PACKED_COUNTS_SQL = "SELECT count(*) AS n_records, 24 * count(*) AS n_bytes FROM county_records"
