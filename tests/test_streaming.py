import datetime as dt
import os

from csvlake.operators.columns import normalize_missing, type_columns
from csvlake.streaming import county as cs
from csvlake.streaming import landing as ls
from landing_fixture import write_landing

T = dt.datetime(2024, 3, 1)


def county_rows(start, n):
    # Made-up county records, some with values that don't fit their types.
    out = []
    for i in range(start, start + n):
        pop = ["100", "NA", "1,234", " 7 ", ""][i % 5]
        area = ["1.5", "inf", "1d", None, "2e3"][i % 5]
        metro = ["True", "false", "yes", "FALSE", "NA"][i % 5]
        out.append((i, "f.csv", i, "TX", f"C{i}", "01001", pop, area, "5", "2024-01-01", metro, "", T + dt.timedelta(days=i)))
    return out


def _key(r):
    return tuple(str(x) for x in r)


def test_county_stream_survives_restart(spark, tmp):
    landing, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    first, second = county_rows(0, 20), county_rows(20, 15)
    second = second + second[:2]  # repeated rows stay repeated
    spark.createDataFrame(first, cs.RAW_SCHEMA).write.parquet(os.path.join(landing, "a"))
    cs.run_county_load(spark, f"{landing}/*/*", out)
    cs.run_county_load(spark, f"{landing}/*/*", out)  # nothing new: no repeats
    spark.createDataFrame(second, cs.RAW_SCHEMA).write.parquet(os.path.join(landing, "b"))
    cs.run_county_load(spark, f"{landing}/*/*", out)
    all_rows = spark.createDataFrame(first + second, cs.RAW_SCHEMA)
    typed, quarantine = type_columns(normalize_missing(all_rows, cs.TEXT_COLUMNS), cs.DECLARED_TYPES)
    # The streamed tables hold exactly the batch result, as multisets.
    got = sorted(cs.typed_table(spark, out).collect(), key=_key)
    assert [tuple(r) for r in got] == [tuple(r) for r in sorted(typed.collect(), key=_key)]
    got_q = sorted(cs.quarantine_table(spark, out).collect(), key=_key)
    assert [tuple(r) for r in got_q] == [tuple(r) for r in sorted(quarantine.collect(), key=_key)]
    assert len(got) + len(got_q) == 37


def test_landing_stream_replaces_reuploads(spark, tmp):
    base = os.path.join(tmp, "tables")
    write_landing(spark, base)
    landed = spark.read.parquet(os.path.join(base, "landed_objects.parquet"))
    datasets = spark.read.parquet(os.path.join(base, "datasets.parquet"))
    overrides = spark.read.parquet(os.path.join(base, "schema_overrides.parquet"))
    landing, out = os.path.join(tmp, "objects"), os.path.join(tmp, "out")
    cut = dt.datetime(2024, 1, 1, 0, 4)
    landed.filter(landed.last_modified < cut).write.parquet(os.path.join(landing, "a"))
    ls.run_landing_ingest(spark, f"{landing}/*/*", out, datasets, overrides)
    landed.filter(landed.last_modified >= cut).write.parquet(os.path.join(landing, "b"))
    ls.run_landing_ingest(spark, f"{landing}/*/*", out, datasets, overrides)
    got = sorted(tuple(r) for r in ls.ingest_summary(spark, out).collect())
    assert got == [(1, 3, 6), (2, 2, 2)]
    rows = ls.current_rows(spark, out, os.path.join(out, "lake/a"))
    assert 10 not in {r["object_id"] for r in rows.collect()}
    assert rows.count() == 6
    assert {r["object_id"] for r in spark.read.parquet(os.path.join(out, "_quarantine")).collect()} == {13, 14}


def test_landing_batch_has_no_more_parts_than_the_cores_need(spark, tmp):
    # Made-up objects of one dataset.
    objects = [(i, 1, "b", f"{i}.csv", T, 8, "e", "text/csv", b"a,b\n1,2\n") for i in range(300)]
    batch = spark.createDataFrame(objects, ls.LANDED_SCHEMA)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        ls.process_batch(batch, 0, tmp, {1: os.path.join(tmp, "lake")}, {})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    rows = spark.read.parquet(os.path.join(tmp, "lake"))
    assert rows.count() == 300
    assert len(rows.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism
