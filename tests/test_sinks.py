import datetime as dt
import glob
import gzip
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
import pytest

from csvlake.sinks import files
from csvlake.sinks.files import read_csv_folder, write_gzip_csv, write_gzip_parquet

SCHEMA = "id bigint, t string, ts timestamp"
# Made-up rows covering the hard cases of CSV text.
ROWS = [
    (1, 'say "hi", ok', dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, "line1\nline2\r\nline3\rend", dt.datetime(2024, 1, 2, 3, 4, 5)),
    (3, "  padded  ", None),
    (4, "", dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
    (5, None, dt.datetime(2024, 6, 1)),
    (6, "c:\\x,\\\"", dt.datetime(2024, 6, 1)),
    (7, "Dou\u0300a, \u00e9", dt.datetime(2024, 6, 1)),
]


def test_gzip_csv_round_trip(spark, tmp):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(tmp, "csv")
    write_gzip_csv(df.repartition(3), out, level=9)
    files = glob.glob(os.path.join(out, "*.csv.gz"))
    assert files
    for f in files:
        raw = open(f, "rb").read()
        assert raw[:2] == b"\x1f\x8b"
        text = gzip.decompress(raw)
        if text:
            assert text.startswith(b"id,t,ts")
            assert len(raw) <= len(gzip.compress(text, 9)) + 32
    back = read_csv_folder(spark, out, SCHEMA)
    assert sorted(back.collect(), key=lambda r: r["id"]) == sorted(df.collect(), key=lambda r: r["id"])
    with pytest.raises(Exception):
        write_gzip_csv(df, out)
    write_gzip_csv(df.limit(1), out, mode="overwrite")
    assert read_csv_folder(spark, out, SCHEMA).count() == 1


def test_gzip_parquet_codec_in_footer(spark, tmp):
    df = spark.createDataFrame(ROWS, SCHEMA)
    out = os.path.join(tmp, "pq")
    write_gzip_parquet(df, out, level=9)
    for f in glob.glob(os.path.join(out, "*.parquet")):
        meta = pq.ParquetFile(f).metadata
        for g in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                assert meta.row_group(g).column(c).compression == "GZIP"
    assert sorted(spark.read.parquet(out).collect()) == sorted(df.collect())


def test_concurrent_writes_keep_order_and_raise_after_all(spark, tmp):
    from functools import partial

    from csvlake.session import run_jobs

    frames = [spark.range(i * 10, i * 10 + 10).withColumn("k", F.col("id") % 3) for i in range(4)]
    paths = [os.path.join(tmp, f"out{i}") for i in range(4)]
    calls = [partial(write_gzip_parquet, f, p, partition_by=["k"]) for f, p in zip(frames, paths)]
    assert run_jobs(calls) == [None] * 4
    for i, p in enumerate(paths):
        got = sorted(r.id for r in spark.read.parquet(p).collect())
        assert got == list(range(i * 10, i * 10 + 10))

    finished = []

    def fail():
        raise RuntimeError("boom")

    def slow_ok():
        spark.range(1000).selectExpr("sum(id)").collect()
        finished.append(True)
        return 1

    with pytest.raises(RuntimeError, match="boom"):
        run_jobs([fail, slow_ok, slow_ok])
    assert finished == [True, True]


def test_many_small_folders_are_written_by_many_tasks(spark, tmp):
    rows = spark.range(3000).selectExpr("id % 300 AS `a.b`", "id", "CAST(NULL AS string) AS n")
    rows = rows.unionAll(spark.range(700).selectExpr("CAST(NULL AS bigint)", "id", "'hot'"))
    dealt = files._for_partitioned_write(rows, ["a.b"])
    assert dealt.rdd.getNumPartitions() == 7
    write_gzip_parquet(rows, f"{tmp}/folders", partition_by=["a.b"])
    back = spark.read.parquet(f"{tmp}/folders").select("`a.b`", "id", "n")
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))


def test_a_hot_folder_is_split_between_tasks(spark, tmp, monkeypatch):
    monkeypatch.setattr(files, "TASK_ROWS", 100)
    monkeypatch.setattr(files, "FOLDER_ROWS", 20)
    rows = spark.range(1000).selectExpr("IF(id < 500, NULL, id % 100) AS p", "id")
    dealt = files._for_partitioned_write(rows, ["p"])
    tasks = dealt.where("p IS NULL").select(F.spark_partition_id()).distinct().count()
    assert tasks > 2
    assert sorted(r.id for r in dealt.collect()) == list(range(1000))
