"""Missing-value tokens and their normalization to SQL NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value tokens of the common CSV readers, matched as
# exact, case-sensitive whole values (no trimming).
DEFAULT_NA: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_token(col: Column, tokens: Iterable[str] = DEFAULT_NA) -> Column:
    """True when a non-null value is exactly one of ``tokens``.

    The byte-length check (constant time) runs first, so long text values are
    never hashed for the set lookup.
    """
    tokens = list(tokens)
    longest = max((len(t.encode("utf-8")) for t in tokens), default=0)
    return (F.octet_length(col) <= longest) & col.isin(tokens)


def is_missing(col: Column, tokens: Iterable[str] = DEFAULT_NA) -> Column:
    """True for SQL NULL or a missing-value token (never null itself)."""
    return col.isNull() | F.coalesce(is_token(col, tokens), F.lit(False))


def null_if_token(col: Column, tokens: Iterable[str] = DEFAULT_NA) -> Column:
    """The value, or NULL when it is a missing-value token."""
    return F.when(~is_token(col, tokens), col)
