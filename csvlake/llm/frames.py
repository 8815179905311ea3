"""Small helpers shared by the corpus operators: Arrow tasks, stored steps, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from csvlake.session import new_run_dir

BATCH_ROWS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared work folder and read it back.

    This cuts lineage: an executor lost later costs only the tasks after this table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to each Arrow batch of ``df``.

    Texts are long, so the session's batches are held to ``BATCH_ROWS`` rows: memory outside
    the heap would otherwise hold several copies of tens of megabytes for each task.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = work(batch) if batch.num_rows else None
            if out is not None:
                yield out

    return df.mapInArrow(run, schema)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)`` (long ids) as ``(node, component)``.

    Randomised contraction: in each pass every node moves to the neighbour, or itself,
    with the least hash of that pass, so a constant share of the nodes goes away whatever
    the graph's shape. Links and labels stay in Spark tables throughout.
    """
    moves = []
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    while not edges.isEmpty():
        salt = F.lit(len(moves))
        both = edges.union(edges.select("b", "a"))
        order = F.xxhash64("b", salt)
        own = F.xxhash64("a", salt)
        near = both.groupBy("a").agg(F.min(order).alias("h"), F.min_by("b", order).alias("b"))
        move = stored(near.select(F.col("a").alias("node"), F.when(F.col("h") < own, F.col("b")).otherwise(F.col("a")).alias("to")), "moves")
        moves.append(move)
        left = move.select(F.col("node").alias("a"), F.col("to").alias("x"))
        right = move.select(F.col("node").alias("b"), F.col("to").alias("y"))
        moved = edges.join(left, "a").join(right, "b").where("x <> y")
        edges = stored(moved.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not moves:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[-1].select("node", F.col("to").alias("component"))
    for move in reversed(moves[:-1]):
        later = found.select(F.col("node").alias("to"), "component")
        found = move.join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component"))
    return stored(found, "components")


def with_text_columns(docs: DataFrame, work: Callable[[pa.Array], list[pa.Array]], fields: str) -> DataFrame:
    """``docs`` with columns that ``work`` makes from its ``text``.

    ``fields`` is their schema. Own columns of these names are replaced; all others pass
    through unchanged.
    """
    new = docs.sparkSession.createDataFrame([], fields).schema
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in new.names])
    rows = kept if "text" in kept.columns else docs
    at = rows.columns.index("text")

    schema = type(new)([*rows.schema.fields, *new.fields])
    names = schema.names

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, *work(batch.column(at))], names)

    # Spark can't send columns with a dot in their name to Python.
    return map_batches(rows.toDF(*(f"c{i}" for i in range(len(rows.columns)))), run, schema)
