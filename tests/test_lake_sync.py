"""Bringing the catalog in line with a changing lake. The listings are made up for the tests."""

import datetime as dt

from csvlake.operators import lake as lk
from csvlake.plans.lake_sync import create_partition_tables, sync_partitions

SCHEMA = '[{"name":"a","type":"bigint"}]'
FIRST = ["t/y=2024/s=01/a", "t/y=2024/s=01/b", "t/y=2024/s=1/c", "t/y=2025/s=A%2FB c/d", "t/y=__HIVE_DEFAULT_PARTITION__/s=x/e", "u/f"]
SECOND = ["t/Y=2024/s=1/c", "t/y=2026/s=it's/g", "t/y=2025/s=A%2FB c/d", "u/f"]


def test_only_changes_reach_the_catalog(spark, tmp):
    schema = "file_id long, path string, file_format string, size_bytes long, modified timestamp, num_rows long, schema_json string"

    def files(paths):
        rows = [(i, f"lake/{p}.parquet", "parquet", 1, dt.datetime(2024, 1, 1), 1, SCHEMA) for i, p in enumerate(paths)]
        return spark.createDataFrame(rows, schema)

    everything = files(FIRST + SECOND)
    names = create_partition_tables(spark, everything, tmp, "synced")
    assert names == {"t": "synced_t"}
    types = lk.partition_types(lk.data_files(everything))

    def crawl(paths):
        listed = lk.with_canonical_parts(lk.with_partition_path(lk.data_files(files(paths)), types), types)
        return {r["partition_path"]: (r["change"], r["n_files"]) for r in sync_partitions(spark, listed, names).collect()}

    null = "y=__HIVE_DEFAULT_PARTITION__/s=x"
    assert crawl(FIRST) == {
        "y=2024/s=01": ("added", 2), "y=2024/s=1": ("added", 1), "y=2025/s=A/B c": ("added", 1), null: ("added", 1)
    }
    assert crawl(SECOND) == {
        "y=2024/s=01": ("dropped", 0), "y=2024/s=1": ("kept", 1), "y=2025/s=A/B c": ("kept", 1), null: ("dropped", 0),
        "y=2026/s=it's": ("added", 1),
    }
    assert {change for change, _ in crawl(SECOND).values()} == {"kept"}
    assert spark.sql("SHOW PARTITIONS synced_t").count() == 3
    assert {change for change, _ in crawl([]).values()} == {"dropped"}
    assert crawl([]) == {}
