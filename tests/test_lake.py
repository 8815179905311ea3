import datetime as dt
import glob
import os

from csvlake.operators import lake as lk

T = dt.datetime(2025, 1, 1)
LATE = dt.datetime(2025, 8, 1)
S = '[{"name":"a","type":"bigint"},{"name":"b","type":"string"}]'
S2 = '[{"name":"A","type":"double"},{"name":"b","type":"string"},{"name":"c","type":"boolean"}]'

# Made-up listing entries: data files, markers, checksums, temporary leftovers.
ENTRIES = [
    (1, "lake/t1/p=01/part-0.parquet", "parquet", 10, T, 5, S),
    (2, "lake/t1/p=1/part-1.parquet", "parquet", 20, T, 7, S),
    (3, "lake/t1/p=__HIVE_DEFAULT_PARTITION__/part-2.parquet", "parquet", 30, LATE, 1, S2),
    (4, "lake/t1/p=2/part-3.parquet", "parquet", 40, LATE, None, S),
    (5, "lake/t1/p=2/_SUCCESS", None, 0, LATE, None, None),
    (6, "lake/t1/p=2/.part-3.crc", None, 1, LATE, None, None),
    (7, "lake/t1/_temporary/0/part-9.parquet", "parquet", 99, LATE, 3, S),
    (8, "lake/t2/State=TX/d=2024-01-02/part-0.csv.gz", "csv", 50, T, None, S),
    (9, "lake/t2/state=TX/d=2024-01-02/part-1.parquet", "parquet", 60, LATE, 2, S),
    (10, "lake/t2/state=New%20York/d=2024-01-03/part-2.parquet", "parquet", 70, LATE, 3, S),
    (11, "lake/t3/part-0.parquet", "parquet", 80, T, 4, S),
    (12, "lake/t4/_SUCCESS", None, 0, T, None, None),
]


def listing(spark):
    rows = ENTRIES + [ENTRIES[0]]  # one entry listed twice
    return spark.createDataFrame(
        rows,
        "file_id bigint, path string, file_format string, size_bytes bigint, modified timestamp, "
        "num_rows bigint, schema_json string",
    )


def test_table_inventory(spark):
    got = {r["table_name"]: tuple(r)[1:6] for r in lk.table_inventory(listing(spark)).collect()}
    assert got == {
        "t1": (7, 4, 100, None, 3),
        "t2": (3, 3, 180, None, 2),
        "t3": (1, 1, 80, 4, 0),
        "t4": (1, 0, 0, None, 0),
    }


def test_partition_inventory(spark):
    got = {(r["table_name"], r["partition_path"]): (r["n_files"], r["n_bytes"], r["n_rows"])
           for r in lk.partition_inventory(listing(spark)).collect()}
    assert got == {
        ("t1", "p=1"): (2, 30, 12),
        ("t1", "p=__HIVE_DEFAULT_PARTITION__"): (1, 30, 1),
        ("t1", "p=2"): (1, 40, None),
        ("t2", "state=TX/d=2024-01-02"): (2, 110, None),
        ("t2", "state=New York/d=2024-01-03"): (1, 70, 3),
        ("t3", ""): (1, 80, 4),
    }


def test_new_partitions(spark):
    got = sorted(tuple(r) for r in lk.new_partitions(listing(spark), "2025-07-01T00:00:00Z").collect())
    assert got == [
        ("t1", "p=2", 1), ("t1", "p=__HIVE_DEFAULT_PARTITION__", 1),
        ("t2", "state=New York/d=2024-01-03", 1),
    ]


def test_conflicts_and_crawl_schema(spark):
    c = sorted((r["table_name"], r["column_name"], tuple(r["types"]), tuple(r["spellings"]), r["n_files"])
               for r in lk.schema_conflicts(listing(spark)).collect())
    assert c == [("t1", "a", ("bigint", "double"), ("A", "a"), 4)]
    s = sorted(tuple(r) for r in lk.crawl_schema(listing(spark)).collect())
    assert s == [
        ("t1", "a", "conflict", False), ("t1", "b", "string", False), ("t1", "c", "boolean", False),
        ("t1", "p", "int", True),
        ("t2", "a", "bigint", False), ("t2", "b", "string", False), ("t2", "d", "date", True),
        ("t2", "state", "string", True),
        ("t3", "a", "bigint", False), ("t3", "b", "string", False),
    ]


def test_register_adds_every_listed_partition(spark, tmp):
    from csvlake.plans.lake import register_lake_tables

    files = listing(spark)
    listed = lk.listed_partitions(files)
    names = register_lake_tables(spark, lk.table_columns(files), tmp, listed, batch=1)
    want = {}
    for r in listed.collect():
        want.setdefault(f"lake_{r['table_name']}", set()).add(r["partition_path"])
    # t4 lists only a marker file and has no columns.
    assert sorted(names) == ["lake_t1", "lake_t2", "lake_t3"]
    # t1 types a column as bigint and as double, which widens.
    assert dict(spark.table("lake_t1").dtypes)["a"] == "double"
    assert want["lake_t2"] == {"state=TX/d=2024-01-02", "state=New York/d=2024-01-03"}
    for name in names:
        if name not in want:
            continue
        if name == "lake_t2":  # a view over a table for each format, which list their partitions
            continue
        shown = {r[0] for r in spark.sql(f"SHOW PARTITIONS `{name}`").collect()}
        assert len(shown) == len(want[name])


def test_a_table_of_both_formats_reads_every_file(spark, tmp):
    root = f"{tmp}/lake/t9/p=1"
    spark.sql("SELECT 1L AS a, 'x' AS b").write.parquet(f"{root}/one")
    spark.sql("SELECT 2L AS a, 'y' AS b").write.option("header", "true").csv(f"{root}/two")
    for folder, kind in (("one", "parquet"), ("two", "csv")):
        (part,) = glob.glob(f"{root}/{folder}/part-*")
        os.rename(part, f"{root}/part-{folder}.{kind}")
    files = [(i, f"lake/t9/p=1/part-{n}.{k}", k, 9, T, 1, S) for i, (n, k) in enumerate([("one", "parquet"), ("two", "csv")])]
    listed = spark.createDataFrame(files, listing(spark).schema)
    from csvlake.plans.lake import register_lake_tables

    for _ in range(2):  # a rerun registers the same tables anew
        register_lake_tables(spark, lk.table_columns(listed), tmp, lk.listed_partitions(listed))
        assert sorted(map(tuple, spark.table("lake_t9").collect())) == [(1, "x", 1), (2, "y", 1)]


def test_etl_read_plan(spark, tmp):
    from csvlake.plans import lake as plans

    path = os.path.join(tmp, "lake_files.parquet")
    listing(spark).write.parquet(path)
    got = {r["table_name"]: (r["n_files"], r["n_bytes"], r["n_rows"], [tuple(c) for c in r["columns"]])
           for r in plans.lake_read_plan(spark, tmp).collect()}
    # t1 spells a as bigint and A as double: one widened column. One t1 file
    # and the csv file of t2 have no row count, so their totals are unknown.
    # Partition keys are columns, with their inferred types.
    assert got["t1"] == (4, 100, None, [("a", "double"), ("b", "string"), ("c", "boolean"), ("p", "int")])
    assert got["t2"] == (3, 180, None, [("a", "bigint"), ("b", "string"), ("d", "date"), ("state", "string")])
    assert got["t3"] == (1, 80, 4, [("a", "bigint"), ("b", "string")])
    assert "t4" not in got
