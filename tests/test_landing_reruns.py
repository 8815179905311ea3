"""Reruns, odd partition values and new datasets of the landing jobs. All rows are made up."""

import datetime as dt
import os

import pytest

from csvlake.plans import landing as L
from csvlake.sinks.packed import read_packed
from csvlake.streaming import landing as ls

T = dt.datetime(2024, 1, 1)
LANDED = ls.LANDED_SCHEMA
DATASETS = (
    "dataset_id bigint, dataset_name string, source_prefix string, target_folder string, "
    "table_name string, partition_columns array<string>, multi_line boolean"
)


def write_tables(spark, base, bodies, parts=("fips",), dataset=1):
    rows = [(i, dataset, "b", f"k{i}.csv", T, len(b), f"e{i}", "text/csv", bytearray(b)) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, LANDED).coalesce(1).write.parquet(f"{base}/landed_objects.parquet")
    spark.createDataFrame([(1, "a", "a/", "lake/a", "rerun_a", list(parts), True)], DATASETS).write.parquet(f"{base}/datasets.parquet")
    spark.createDataFrame([(1, "fips", "string")], "dataset_id bigint, column_name string, data_type string").write.parquet(
        f"{base}/schema_overrides.parquet"
    )
    return base


def test_partition_values_keep_their_declared_type(spark, tmp):
    base = write_tables(spark, f"{tmp}/in", [b"n,fips\n1,01\n2,1\n3,02\n"])
    report = L.ingest_and_catalog(spark, L.Landing.load(spark, base).checkpointed(), f"{tmp}/out").collect()
    assert [(r.n_rows, r.n_partitions) for r in report] == [(3, 3)]
    assert sorted(map(tuple, spark.table("rerun_a").collect())) == [(1, "01"), (2, "1"), (3, "02")]


@pytest.mark.parametrize("later", [b"", b"n,fips\n1,2,3\n"])
def test_a_rerun_without_accepted_objects_empties_the_output(spark, tmp, later):
    good = L.Landing.load(spark, write_tables(spark, f"{tmp}/one", [b"n,fips\n1,01\n"])).checkpointed()
    bad = L.Landing.load(spark, write_tables(spark, f"{tmp}/two", [later])).checkpointed()
    L.convert_to_parquet(spark, good, f"{tmp}/out")
    L.convert_to_packed(spark, good, f"{tmp}/packed")
    assert read_packed(spark, f"{tmp}/packed/lake/a").count() == 1
    L.convert_to_parquet(spark, bad, f"{tmp}/out")
    L.convert_to_packed(spark, bad, f"{tmp}/packed")
    assert spark.read.parquet(f"{tmp}/out/lake/a").count() == 0
    assert read_packed(spark, f"{tmp}/packed/lake/a").count() == 0


def test_a_partition_column_missing_from_the_header_is_an_error(spark, tmp):
    lz = L.Landing.load(spark, write_tables(spark, f"{tmp}/in", [b"n,fips\n1,01\n"], ["state"])).checkpointed()
    with pytest.raises(ValueError, match="no column state"):
        L.convert_to_parquet(spark, lz, f"{tmp}/out")


def test_no_body_is_shuffled(spark, tmp):
    base = write_tables(spark, f"{tmp}/in", [b"n,fips\n1,01\n"] * 3)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for job in (L.csv_shape_report, L.read_csv_records, L.validate_landed_objects, L.landing_inventory, L.compression_ratio_report):
            plan = job(spark, base)._jdf.queryExecution().executedPlan()
            for line in plan.toString().split("\n"):
                assert "Exchange" not in line or "body#" not in line
            below = [part.split("Scan parquet")[0] for part in plan.toString().split("Exchange")[1:]]
            assert not any("Project [" in b and " body#" in b.split("MapInArrow")[0] for b in below), job
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_stream_folds_headers_and_quarantines_unknown_datasets(spark, tmp):
    base = write_tables(spark, f"{tmp}/in", [b"Fips,record_no\n01,7\n", b"fips,record_no\n02,8\n"])
    write_tables(spark, f"{tmp}/new", [b"", b"", b"a\n1\n"], dataset=9)
    datasets, overrides = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("datasets", "schema_overrides"))
    for name, part in (("in", "one"), ("new", "two")):
        spark.read.parquet(f"{tmp}/{name}/landed_objects.parquet").where("dataset_id = 1 or object_id = 2").write.parquet(f"{tmp}/objects/{part}")
    out = f"{tmp}/out"
    ls.run_landing_ingest(spark, f"{tmp}/objects/*/*", out, datasets, overrides)
    rows = ls.current_rows(spark, out, os.path.join(out, "lake/a")).select("fips", "record_no_in_file").collect()
    assert sorted(map(tuple, rows)) == [("01", "7"), ("02", "8")]
    held = spark.read.parquet(f"{out}/_quarantine").select("dataset_id", "status").collect()
    assert [tuple(r) for r in held] == [(9, "unknown_dataset")]
    assert [tuple(r) for r in ls.ingest_summary(spark, out).collect()] == [(1, 2, 2)]
