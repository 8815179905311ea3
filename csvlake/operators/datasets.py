"""Dataset-level typing of landed CSV records.

The records of a dataset's accepted objects share the dataset's reference
header, so a record's field ``i`` belongs to reference column ``i``. Column
statistics are computed by one grouped aggregate over ``(dataset_id,
position)`` with map-side partial aggregation, so a dataset holding a large
share of all records does not concentrate work in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from csvlake.functions.missing import DEFAULT_NA, null_if_token
from csvlake.functions.types import type_counts, type_from_counts, typed_value
from csvlake.sources.landing import object_bodies, parse_records

LEADING_ZERO_PATTERN = r"^\s*[+-]?0[0-9]+\s*$"


def accepted_records(landed: DataFrame, checked: DataFrame) -> DataFrame:
    """Parsed records of the objects whose status is ``ok``."""
    return parse_records(object_bodies(landed, checked.filter(F.col("status") == "ok")))


def column_stats(records: DataFrame) -> DataFrame:
    """Per ``(dataset_id, position)``: type-rule counts, widest value, leading zeros.

    Values are normalized first: NULL or one of the default tokens is missing.
    """
    values = records.select(
        "dataset_id", F.posexplode("fields").alias("position", "raw")
    ).select(
        "dataset_id",
        F.col("position").cast("int").alias("position"),
        null_if_token(F.col("raw"), DEFAULT_NA).alias("value"),
    )
    v = F.col("value")
    return values.groupBy("dataset_id", "position").agg(
        *type_counts(v, "t_"),
        F.max(F.octet_length(v)).alias("max_bytes"),
        F.count_if(v.rlike(LEADING_ZERO_PATTERN)).alias("n_leading_zero"),
    )


def declared_types(overrides: DataFrame) -> DataFrame:
    """``(dataset_id, column_name, declared_type)``; one type per exact column name."""
    return overrides.groupBy("dataset_id", "column_name").agg(
        F.min("data_type").alias("declared_type")
    )


def dataset_schemas(
    references: DataFrame, stats: DataFrame, overrides: DataFrame, datasets_with_records: DataFrame
) -> DataFrame:
    """One row per dataset and reference column: inferred, declared and final type."""
    cols = references.join(datasets_with_records, "dataset_id", "left_semi").select(
        "dataset_id",
        F.posexplode("reference").alias("position", "column_name"),
    ).withColumn("position", F.col("position").cast("int"))
    s = cols.join(stats, ["dataset_id", "position"], "left").na.fill(
        0, ["t_n", "t_i", "t_io", "t_d", "t_b", "n_leading_zero"]
    )
    s = s.withColumn("inferred_type", type_from_counts("t_"))
    s = s.join(declared_types(overrides), ["dataset_id", "column_name"], "left")
    return s.withColumn("final_type", F.coalesce("declared_type", "inferred_type"))


@dataclass(frozen=True)
class DatasetSchema:
    dataset_id: int
    columns: tuple[tuple[str, str], ...]  # (name, final type) in header order
    widths: tuple[int, ...]  # widest UTF-8 value per column, at least 1
    typed_counts: tuple[int, ...]  # non-null values after typing per column


def collect_schemas(schemas: DataFrame) -> dict[int, DatasetSchema]:
    """Bring the per-dataset column plan to the driver (one row per column)."""
    rows = schemas.select(
        "dataset_id", "position", "column_name", "final_type", "max_bytes",
        "t_n", "t_io", "t_d", "t_b",
    ).collect()
    by_ds: dict[int, list] = {}
    for r in rows:
        by_ds.setdefault(r["dataset_id"], []).append(r)
    out = {}
    for ds, rs in by_ds.items():
        rs.sort(key=lambda r: r["position"])
        typed = []
        for r in rs:
            t = r["final_type"]
            typed.append({"bigint": r["t_io"], "double": r["t_d"], "boolean": r["t_b"]}.get(t, r["t_n"]))
        out[ds] = DatasetSchema(
            ds,
            tuple((r["column_name"], r["final_type"]) for r in rs),
            tuple(max(int(r["max_bytes"] or 0), 1) for r in rs),
            tuple(int(x) for x in typed),
        )
    return out


def typed_dataset(records: DataFrame, schema: DatasetSchema) -> DataFrame:
    """Typed rows of one dataset's records: tokens to NULL, short records padded."""
    fields = F.col("fields")
    return records.select(
        *[
            typed_value(null_if_token(F.get(fields, i), DEFAULT_NA), t).alias(name)
            for i, (name, t) in enumerate(schema.columns)
        ]
    )
