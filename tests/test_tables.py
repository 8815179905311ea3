"""Jobs over the stored tables, checked against DuckDB SQL or a brute-force Python run."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from csvlake.functions.csvtext import decode_body, unique_names
from csvlake.plans import county, landing
from reference_parser import parse

SCALES = ["sf0.01"]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def duck(base, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["county_records", "landed_objects", "datasets"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


@pytest.fixture(params=SCALES)
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize(
    "job, sql",
    [
        (county.normalize_missing, county.NORMALIZED_RECORDS_SQL),
        (county.infer_schema, county.COLUMN_TYPES_SQL),
        (county.table_shape, county.TABLE_SHAPE_SQL),
        (county.missing_value_report, county.MISSING_VALUE_REPORT_SQL),
        (county.inference_blockers, county.INFERENCE_BLOCKERS_SQL),
        (county.typed_county_records, county.TYPED_COUNTY_RECORDS_SQL),
        (county.decode_packed_records, county.DECODED_RECORDS_SQL),
        (landing.latest_object_versions, landing.LATEST_OBJECT_VERSIONS_SQL),
        (landing.landing_inventory, landing.LANDING_INVENTORY_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_job_matches_sql(spark, base, job, sql):
    assert spark_rows(job(spark, base)) == duck(base, sql)


def _effective_objects(base):
    t = pq.read_table(os.path.join(base, "landed_objects.parquet")).to_pylist()
    by_id = {r["object_id"]: r for r in t}
    best = {}
    for r in by_id.values():
        k = (r["bucket"], r["object_key"])
        if k not in best or (r["last_modified"], r["object_id"]) > (best[k]["last_modified"], best[k]["object_id"]):
            best[k] = r
    return list(best.values())


def test_parse_jobs_match_brute_force(spark, base):
    objs = _effective_objects(base)
    shape, records, headers = Counter(), Counter(), Counter()
    for o in objs:
        body = o["body"]
        if not body:
            shape[(o["object_id"], None, None, "empty")] += 1
            continue
        text, _ = decode_body(body)
        recs, _ = parse(text)
        width = len(recs[0]) if recs else 0
        status = "too_many_fields" if any(len(r) > width for r in recs[1:]) else "ok"
        shape[(o["object_id"], len(recs) - 1 if recs else 0, width, status)] += 1
        for i, r in enumerate(recs[1:], start=1):
            records[(o["object_id"], i, tuple(r))] += 1
        if recs:
            for p, (raw, name) in enumerate(zip(recs[0], unique_names(recs[0]))):
                headers[(o["object_id"], p, raw, name)] += 1
    got_shape = Counter(
        (r["object_id"], r["n_rows"], r["n_cols"], r["status"])
        for r in landing.csv_shape_report(spark, base).collect()
    )
    assert got_shape == shape
    got_records = Counter(
        (r["object_id"], r["record_no"], tuple(r["fields"]))
        for r in landing.read_csv_records(spark, base).collect()
    )
    assert got_records == records
    got_headers = Counter(tuple(r) for r in landing.object_headers(spark, base).collect())
    assert got_headers == headers
