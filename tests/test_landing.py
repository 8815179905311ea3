import os

import pyarrow as pa
import pytest

from csvlake.plans import landing as L
from csvlake.sinks.packed import read_packed
from csvlake.sources.landing import parse_summaries
from landing_fixture import write_landing


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("landing"))
    write_landing(spark, d)
    return d


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_versions(spark, base):
    got = rows(L.latest_object_versions(spark, base), "object_key", "object_id", "n_versions")
    assert got == [
        ("landing/a/k1.csv", 11, 2), ("landing/a/k2.csv", 12, 1), ("landing/a/k3.csv", 13, 1),
        ("landing/a/k4.csv", 14, 1), ("landing/a/k5.csv", 15, 1), ("landing/b/x.CSV", 21, 1),
        ("landing/b/x.csv", 20, 1),
    ]


def test_shape_and_validation(spark, base):
    shape = rows(L.csv_shape_report(spark, base), "object_id", "n_rows", "n_cols", "status")
    assert shape == [
        (11, 3, 4, "ok"), (12, 2, 4, "ok"), (13, None, None, "empty"),
        (14, 2, 4, "too_many_fields"), (15, 1, 4, "ok"), (20, 1, 5, "ok"), (21, 1, 5, "ok"),
    ]
    v = rows(L.validate_landed_objects(spark, base), "object_id", "status", "n_records",
             "n_short", "n_long", "n_blank", "bad_utf8")
    assert v == [
        (11, "ok", 3, 1, 0, 0, False), (12, "ok", 2, 0, 0, 1, False),
        (13, "empty", 0, 0, 0, 0, False), (14, "too_many_fields", 2, 0, 1, 0, False),
        (15, "header_mismatch", 1, 0, 0, 0, False), (20, "ok", 1, 0, 0, 0, False),
        (21, "ok", 1, 0, 0, 0, True),
    ]


def test_records_and_headers(spark, base):
    recs = {(r["object_id"], r["record_no"]): r["fields"] for r in L.read_csv_records(spark, base).collect()}
    assert recs[(11, 2)] == ["NM", "Doña Sol", "35013", "NA"]
    assert recs[(11, 3)] == ["VA", "Birch, City of"]
    assert recs[(12, 1)] == ["TX", "Multi\r\nLine", "48001", "1"]
    assert recs[(21, 1)] == ["3", "4", "", "�", "c"]
    assert 10 not in {k[0] for k in recs}
    assert len(recs) == 10
    heads = rows(L.object_headers(spark, base).filter("object_id = 20"), "position", "raw_name", "column_name")
    assert heads == [(0, "id", "id"), (1, "id", "id.1"), (2, "", "Unnamed: 2"), (3, "Code", "Code"), (4, "code", "code.1")]
    assert rows(L.quarantine_long_rows(spark, base), "object_id", "record_no", "n_fields", "n_header") == [(14, 2, 5, 4)]


def test_drift_and_overrides(spark, base):
    drift = L.dataset_header_drift(spark, base).collect()
    assert [(r["object_id"], r["same_names"]) for r in drift] == [(15, True)]
    un = rows(L.unmatched_schema_overrides(spark, base), "dataset_id", "column_name", "near_match")
    assert un == [(1, "Population", "population"), (3, "x", None)]


def test_dataset_schemas(spark, base):
    s = rows(L.infer_dataset_schemas(spark, base), "dataset_id", "position", "column_name",
             "inferred_type", "declared_type", "final_type", "n_values")
    assert s == [
        (1, 0, "state", "string", None, "string", 4),
        (1, 1, "county", "string", None, "string", 5),
        (1, 2, "fips", "bigint", "string", "string", 4),
        (1, 3, "population", "bigint", None, "bigint", 3),
        (2, 0, "id", "bigint", None, "bigint", 2),
        (2, 1, "id.1", "bigint", None, "bigint", 2),
        (2, 2, "Unnamed: 2", "string", None, "string", 1),
        (2, 3, "Code", "string", None, "string", 2),
        (2, 4, "code.1", "string", None, "string", 2),
    ]
    lz = rows(L.leading_zero_columns(spark, base), "dataset_id", "column_name", "n_values", "n_leading_zero", "declared_type")
    assert lz == [(1, "fips", 4, 2, "string")]


def test_conversion_and_catalog(spark, base, tmp):
    lz = L.Landing.load(spark, base).checkpointed()
    root = os.path.join(tmp, "lake")
    report = L.ingest_and_catalog(spark, lz, root)
    got = rows(report, "dataset_id", "table_name", "n_rows", "n_cols", "n_partitions")
    assert got == [(1, "raw_a", 5, 4, 5), (2, "raw_b", 2, 5, 0), (3, "raw_c", 0, None, 0)]
    conv = rows(L.conversion_report(lz), "dataset_id", "n_objects", "n_rejected", "n_rows", "n_cols")
    assert conv == [(1, 2, 3, 5, 4), (2, 2, 0, 2, 5), (3, 0, 0, 0, None)]
    a = spark.read.parquet(os.path.join(root, "lake/a"))
    assert sorted(a.columns) == ["county", "fips", "population", "state"]
    assert sorted((str(r["fips"]), r["population"] or 0, str(r["state"])) for r in a.collect()) == [
        ("00002", 2, "None"), ("01001", 55000, "AL"), ("35013", 0, "NM"), ("48001", 1, "TX"), ("None", 0, "VA")
    ]
    # A rerun replaces the output and keeps each table holding its rows once.
    again = rows(L.ingest_and_catalog(spark, lz, root), "dataset_id", "n_rows")
    assert again == [(1, 5), (2, 2), (3, 0)]
    assert spark.table("raw_a").count() == 5


def test_packed_conversion(spark, base, tmp):
    lz = L.Landing.load(spark, base).checkpointed()
    root = os.path.join(tmp, "packed")
    got = rows(L.convert_to_packed(spark, lz, root), "dataset_id", "status", "n_records", "record_width", "raw_bytes")
    assert got == [(1, "not_packed", 5, None, None), (2, "ok", 2, 8 + 8 + 1 + 3 + 2, 44), (3, "not_packed", 0, None, None)]
    back = sorted(tuple(r) for r in read_packed(spark, os.path.join(root, "lake/b")).collect())
    assert back == [(1, 2, "x", "A", "bb"), (3, 4, "", "�", "c")]


def test_compression_ratios_match_a_separate_gzip(spark, base):
    import zlib

    from landing_fixture import OBJECTS

    def gzip_size(b):
        c = zlib.compressobj(9, zlib.DEFLATED, 31)
        return len(c.compress(b) + c.flush())

    bodies = {oid: body for oid, _, _, _, body in OBJECTS}
    got = {r["object_id"]: (r["dataset_id"], r["raw_bytes"], r["ratio"])
           for r in L.compression_ratio_report(spark, base).collect()}
    # Current versions only; the empty object 13 has no ratio.
    current = {11: 1, 12: 1, 14: 1, 15: 1, 20: 2, 21: 2}
    assert set(got) == set(current)
    for oid, did in current.items():
        raw = len(bodies[oid])
        assert got[oid][:2] == (did, raw)
        assert got[oid][2] == pytest.approx(gzip_size(bodies[oid]) / raw)


def test_parsing_tasks_receive_few_bytes_at_a_time(spark):
    bodies = spark.range(0, 60, 1, 1).selectExpr("id AS object_id", "cast(repeat('a,b\n', 100000) AS binary) AS body")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    parse_summaries(bodies)  # limits the session's batches
    found = [r.size for r in bodies.mapInArrow(sizes, "size long").collect()]
    assert len(found) > 3 and max(found) < 6 << 20
