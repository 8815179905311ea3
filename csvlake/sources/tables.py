"""Stored input tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``base_dir``.

    The result is a plain file scan, so filters and projections reach the Parquet
    reader and the hidden ``_metadata`` columns stay available.
    """
    return spark.read.parquet(table_path(base_dir, name))
