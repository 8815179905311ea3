import os

import pytest

from csvlake.sinks.catalog import create_table, crawl_table, partition_row_counts


def test_crawl_partitioned_parquet_and_rerun(spark, tmp):
    lake = os.path.join(tmp, "lake")
    spark.createDataFrame([(1,)], "a bigint").write.parquet(os.path.join(lake, "p=01"))
    spark.createDataFrame([(2, "x")], "a bigint, b string").write.parquet(os.path.join(lake, "p=02"))
    cols = {(r["column_name"], r["data_type"], r["is_partition"]) for r in crawl_table(spark, "f8", lake).collect()}
    assert cols == {("a", "bigint", False), ("b", "string", False), ("p", "int", True)}
    rows = sorted((r["a"], r["b"], r["p"]) for r in spark.table("f8").collect())
    assert rows == [(1, None, 1), (2, "x", 2)]
    spark.createDataFrame([(3, "y")], "a bigint, b string").write.parquet(os.path.join(lake, "p=03"))
    crawl_table(spark, "f8", lake)
    assert sorted(tuple(r) for r in partition_row_counts(spark, "f8").collect()) == [(1, 1), (2, 1), (3, 1)]


def test_crawl_conflicting_types_raises(spark, tmp):
    lake = os.path.join(tmp, "bad")
    spark.createDataFrame([(1,)], "a bigint").write.parquet(os.path.join(lake, "p=1"))
    spark.createDataFrame([(1.5,)], "a double").write.parquet(os.path.join(lake, "p=2"))
    with pytest.raises(Exception):
        crawl_table(spark, "bad_types", lake)
        spark.table("bad_types").collect()


def test_crawl_csv_infers_types(spark, tmp):
    from csvlake.sinks.files import write_gzip_csv

    df = spark.createDataFrame(
        [(1, "01", "2.5", "TX"), (2, "NA", "x", None), (3, "7", "3", "ok")],
        "id bigint, code string, v string, st string",
    )
    out = os.path.join(tmp, "csv")
    write_gzip_csv(df, out, partition_by=["st"])
    cols = {(r["column_name"], r["data_type"], r["is_partition"]) for r in crawl_table(spark, "csv_t", out, format="csv").collect()}
    assert cols == {("id", "bigint", False), ("code", "bigint", False), ("v", "string", False), ("st", "string", True)}
    assert spark.table("csv_t").count() == 3


def test_csv_partition_text_stays_text(spark, tmp):
    from csvlake.sinks.files import write_gzip_csv

    out = os.path.join(tmp, "text")
    write_gzip_csv(spark.createDataFrame([(1, "01"), (2, "1"), (3, None)], "id bigint, st string"), out, partition_by=["st"])
    crawl_table(spark, "csv_text", out, format="csv", partition_types={"st": "string"})
    assert {tuple(r) for r in spark.table("csv_text").collect()} == {(1, "01"), (2, "1"), (3, None)}


def test_a_task_lists_many_partition_folders(spark, tmp):
    name, most = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4 * spark.sparkContext.defaultParallelism
    spark.conf.unset(name)
    spark.range(50).selectExpr("id", "id as part").write.partitionBy("part").parquet(f"{tmp}/t")
    create_table(spark, "many_folders", f"{tmp}/t", [("id", "bigint"), ("part", "bigint")], ["part"])
    spark.sparkContext.setJobGroup("listing", "")
    try:
        assert spark.table("many_folders").count() == 50
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert max(s.numTasks for s in stages if s) <= most
