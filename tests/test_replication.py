"""A small change log made up for the test."""

from pyspark.sql import functions as F

from csvlake.streaming import replication

SCHEMA = "id long, at int, seq int, kind string, value double"


def test_readers_see_current_rows_after_each_run_and_replay(spark, tmp):
    out, log = f"{tmp}/target", f"{tmp}/log"
    batches = [
        [(1, 1, 1, "put", 1.0), (2, 1, 2, "put", 2.0), (3, 5, 3, "drop", None), (None, 9, 9, "put", 0.0)],
        [(1, 2, 4, "put", 10.0), (3, 4, 5, "put", 3.0), (2, 1, 2, "put", 2.0)],  # a late change of a dropped key
        [(2, 3, 6, "drop", None), (1, 1, 9, "put", -1.0), (4, None, 1, None, None)],
    ]
    expected = [{(1, 1.0), (2, 2.0)}, {(1, 10.0), (2, 2.0)}, {(1, 10.0), (4, None)}]
    deleted = F.coalesce(F.col("kind") == "drop", F.lit(False))
    for i, (rows, current) in enumerate(zip(batches, expected, strict=True)):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{log}/{i}")
        changes = spark.readStream.schema(SCHEMA).parquet(f"{log}/*")
        replication.run_replication(changes, out, "replicated_test", "id", ["at", "seq"], deleted)
        read = lambda: {(r.id, r.value) for r in spark.table("replicated_test").collect()}
        assert read() == current
    # The last batch runs again, as after a stop before its progress was recorded.
    replication.apply_batch(spark.createDataFrame(batches[2], SCHEMA), 2, out, "id", ["at", "seq"], deleted)
    replication.publish(spark, out, "replicated_test", SCHEMA)
    assert read() == expected[2]
