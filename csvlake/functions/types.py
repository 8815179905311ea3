"""Type rules for text values: what a value looks like and what type a column gets.

A column's type is the first rule that holds for *all* its non-null values:

1. there are none: ``double``;
2. all look like integers: ``bigint`` when all fit in 64 bits, else ``string``;
3. all look like decimal numbers (exponents and infinities allowed): ``double``;
4. all are ``true`` or ``false`` in any case: ``boolean``;
5. otherwise ``string``.

The patterns are regular expressions, evaluated JVM-side with ``rlike``; casts
use ``try_cast`` so a stray value never fails a job under ANSI mode. The
patterns matter: ``try_cast`` alone would accept ``1d`` as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that reads as an integer: optional padding and sign, ASCII digits.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Text that reads as a decimal number, case-insensitive: digits with an optional
# point and exponent, or an infinity.
DOUBLE_PATTERN = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)\s*$"

TYPE_NAMES = ("bigint", "double", "boolean", "string")


def looks_int(v: Column) -> Column:
    return v.rlike(INT_PATTERN)


def looks_double(v: Column) -> Column:
    return v.rlike(DOUBLE_PATTERN)


def looks_bool(v: Column) -> Column:
    # Length first, so long text is never lower-cased.
    return (F.octet_length(v) <= 5) & F.lower(v).isin("true", "false")


def as_bigint(v: Column) -> Column:
    """The integer value of text that matches the integer pattern and fits in 64 bits."""
    return F.when(looks_int(v), v.try_cast("bigint"))


def as_double(v: Column) -> Column:
    """The nearest double of text that matches the decimal pattern (infinities included)."""
    return F.when(looks_double(v), v.try_cast("double"))


def as_boolean(v: Column) -> Column:
    """``true``/``false`` in any case; anything else gives NULL."""
    lv = F.lower(v)
    return F.when(lv == "true", F.lit(True)).when(lv == "false", F.lit(False))


def typed_value(v: Column, data_type: str) -> Column:
    """Cast text to ``data_type`` by the rules above; values that don't fit become NULL."""
    if data_type == "bigint":
        return as_bigint(v)
    if data_type == "double":
        return as_double(v)
    if data_type == "boolean":
        return as_boolean(v)
    return v


def fits(v: Column, data_type: str) -> Column:
    """True when ``v`` is NULL or converts to ``data_type`` without loss of meaning."""
    return v.isNull() | typed_value(v, data_type).isNotNull()


def type_counts(v: Column, prefix: str) -> list[Column]:
    """Aggregates that decide the type of the column ``v``.

    All are plain counts, so the aggregate is partial (map-side) and the shuffle
    carries one small row per task and group.
    """
    return [
        F.count(v).alias(f"{prefix}n"),
        F.count_if(looks_int(v)).alias(f"{prefix}i"),
        F.count_if(looks_int(v) & v.try_cast("bigint").isNotNull()).alias(f"{prefix}io"),
        F.count_if(looks_double(v)).alias(f"{prefix}d"),
        F.count_if(looks_bool(v)).alias(f"{prefix}b"),
    ]


def type_from_counts(prefix: str) -> Column:
    """The inferred type name from the counts of :func:`type_counts`."""
    n, i, io, d, b = (F.col(f"{prefix}{s}") for s in ("n", "i", "io", "d", "b"))
    return (
        F.when(n == 0, F.lit("double"))
        .when(i == n, F.when(io == n, F.lit("bigint")).otherwise(F.lit("string")))
        .when(d == n, F.lit("double"))
        .when(b == n, F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def spark_type(data_type: str) -> str:
    """Spark SQL type name for one of the rule names."""
    return {"bigint": "bigint", "double": "double", "boolean": "boolean"}.get(data_type, "string")
