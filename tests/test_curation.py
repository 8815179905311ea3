"""Curated lake tables against a plain Python version over the same stored files."""

import gzip
import io
import os
from collections import Counter, defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from reference_parser import parse

from csvlake.functions.csvtext import decode_body
from csvlake.functions.missing import DEFAULT_NA
from csvlake.plans.curation import curate_lake_tables


def source_rows(base):
    """Rows of each table as ``{column: value}``, and the unreadable paths."""
    latest = {}
    for r in pq.read_table(f"{base}/lake_objects.parquet").to_pylist():
        if not any(s[:1] in "_." for s in r["path"].split("/") if s):
            latest[r["path"]] = max(latest.get(r["path"], (r["modified"], -1, b"")), (r["modified"], r["lake_object_id"], r["body"]))
    tables, columns, bad = defaultdict(list), defaultdict(set), set()
    for path, (_, _, body) in latest.items():
        _, table, *segments = path.split("/")
        parts = {k.lower(): unquote(v) for k, _, v in (s.partition("=") for s in segments[:-1])}
        parts = {k: None if v == "__HIVE_DEFAULT_PARTITION__" else v for k, v in parts.items()}
        try:
            if path.endswith(".parquet"):
                data = pq.read_table(io.BytesIO(body))
                names, rows = [n.lower() for n in data.column_names], list(zip(*(c.to_pylist() for c in data.columns), strict=True))
            else:
                (names, *rows), _ = parse(decode_body(gzip.decompress(body))[0])
                names = [n.lower() for n in names]
                rows = [[None if v in DEFAULT_NA else v for v in r] for r in rows]
        except Exception:
            bad.add(path)
            continue
        columns[table] |= {*names, *parts}
        tables[table] += [{**dict(zip(names, r)), **parts} for r in rows]
    return tables, columns, bad


def text(value):
    if value is None:
        return None
    try:
        return repr(float(value)) if not isinstance(value, bool) else str(value).lower()
    except (TypeError, ValueError):
        return str(value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_tables_equal_their_source_files(spark, data_dir, tmp, folder):
    base = os.path.join(data_dir, folder)
    report = curate_lake_tables(spark, spark.read.parquet(f"{base}/lake_objects.parquet"), f"{tmp}/out").collect()
    tables, columns, bad = source_rows(base)
    assert {(r.table_name, r.column_name) for r in report} == {(t, c) for t, names in columns.items() for c in names}
    for r in report:
        rows = tables[r.table_name]
        assert (r.n_rows, r.n_values) == (len(rows), sum(x.get(r.column_name) is not None for x in rows)), r
    for table, rows in tables.items():
        names = sorted(columns[table])
        found = spark.table(f"curated_{table}").select(*names).collect()
        assert Counter(tuple(map(text, r)) for r in found) == Counter(tuple(text(r.get(n)) for n in names) for r in rows)
    assert {r.path for r in spark.read.parquet(f"{tmp}/out/_quarantine").collect()} == bad and bad


def test_no_stored_files(spark, data_dir, tmp):
    empty = spark.read.parquet(os.path.join(data_dir, "sf0.001", "lake_objects.parquet")).where("path is null")
    assert curate_lake_tables(spark, empty, f"{tmp}/none").collect() == []
