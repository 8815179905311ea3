"""Column-wise operators over text tables: normalize, infer, type, report.

All of them are single projections or one global/grouped aggregate of plain
counts, so Spark runs them inside whole-stage codegen with map-side partial
aggregation; the shuffle carries one row per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from csvlake.functions.missing import DEFAULT_NA, is_token, null_if_token
from csvlake.functions.types import (
    fits,
    looks_double,
    looks_int,
    type_counts,
    type_from_counts,
    typed_value,
)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _c(name: str) -> Column:
    return F.col(_quote(name))


def normalize_missing(
    df: DataFrame, columns: Iterable[str] | None = None, tokens: Iterable[str] = DEFAULT_NA
) -> DataFrame:
    """Turn exact missing-value tokens into SQL NULL in the given string columns.

    Matching is case-sensitive and on the whole value, without trimming, so
    ``Null``, ``na`` or `` NA `` stay text. With ``columns=None`` every string
    column is normalized. Other columns pass through.
    """
    tokens = list(tokens)
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    targets = set(columns)
    return df.select(
        *[
            null_if_token(_c(f.name), tokens).alias(f.name) if f.name in targets else _c(f.name)
            for f in df.schema.fields
        ]
    )


def infer_schema(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Infer a type per text column from all its values (no sampling).

    Returns ``(column_name, data_type, n_values)``, one row per column, computed
    by a single aggregate over the whole table.
    """
    columns = list(columns)
    aggs = []
    for i, name in enumerate(columns):
        aggs.extend(type_counts(_c(name), f"c{i}_"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            type_from_counts(f"c{i}_").alias("data_type"),
            F.col(f"c{i}_n").alias("n_values"),
        )
        for i, name in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def table_shape(df: DataFrame) -> DataFrame:
    """``(n_rows, n_cols)`` of a table: every row counts, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("bigint").alias("n_cols")
    )


def missing_value_report(
    df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = DEFAULT_NA
) -> DataFrame:
    """Per column: rows, real nulls, missing-value tokens and their sum."""
    columns = list(columns)
    tokens = list(tokens)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, name in enumerate(columns):
        aggs.append(F.count_if(_c(name).isNull()).alias(f"c{i}_null"))
        aggs.append(F.count_if(is_token(_c(name), tokens)).alias(f"c{i}_token"))
    counts = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"c{i}_null").alias("n_null"),
            F.col(f"c{i}_token").alias("n_token"),
            (F.col(f"c{i}_null") + F.col(f"c{i}_token")).alias("n_missing"),
        )
        for i, name in enumerate(columns)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _numeric(v: Column) -> Column:
    return looks_int(v) | looks_double(v)


def inference_blockers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Non-numeric values of mostly numeric columns, with their counts.

    A column qualifies when at least half, but not all, of its non-null values
    match the integer or decimal pattern. The input should be normalized.

    Two passes: one global aggregate of counts decides which columns qualify
    (a row per input column reaches the driver), then only those columns'
    non-numeric values are grouped. Free-text columns that don't qualify are
    never grouped, and their values are not even read by the second pass.
    """
    columns = list(columns)
    aggs = []
    for i, name in enumerate(columns):
        v = _c(name)
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.count_if(_numeric(v)).alias(f"m{i}"))
    counts = df.agg(*aggs).first()
    qualifying = [
        name
        for i, name in enumerate(columns)
        if counts[f"m{i}"] * 2 >= counts[f"n{i}"] and counts[f"m{i}"] < counts[f"n{i}"]
    ]
    if not qualifying:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n bigint")
    long = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("column_name"), _c(name).alias("value"))
                    for name in qualifying
                ]
            )
        ).alias("r")
    ).select("r.column_name", "r.value")
    v = F.col("value")
    return (
        long.filter(v.isNotNull() & ~_numeric(v))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def type_columns(
    df: DataFrame, declared: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to declared types; split rows into typed and quarantined.

    A non-null value fits ``bigint`` when it matches the integer pattern and lies
    in 64 bits, ``double`` when it matches the decimal pattern, ``boolean`` when
    it is ``true``/``false`` in any case. Rows whose values all fit come out
    typed; the others go to the quarantine with the names of the failing
    columns in ``bad_columns``. Both outputs filter on the same per-row flag,
    a projection that stays inside whole-stage codegen.
    """
    checks = [
        F.when(~fits(_c(name), t), F.lit(name)) for name, t in declared.items()
    ]
    flagged = df.withColumn("_bad", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    typed = flagged.filter(F.size("_bad") == 0).select(
        *[
            typed_value(_c(f), declared[f]).alias(f) if f in declared else _c(f)
            for f in df.columns
        ]
    )
    quarantine = flagged.filter(F.size("_bad") > 0).select(
        *[_c(f) for f in df.columns], F.col("_bad").alias("bad_columns")
    )
    return typed, quarantine
