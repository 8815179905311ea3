"""When each dataset's columns appeared and changed their type, kept while CSV objects land.

A column's type follows from six facts about its values so far: whether there is one, and
whether all are integers, fit in 64 bits, are decimals or are booleans. Each fact changes at
most once in the order of the object versions, so a column's whole history follows from the
first version at which each did. Those versions are plain minimums. They add up over batches
in any order, also when a batch or a version comes twice, and a later run reads only objects
that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.functions.missing import DEFAULT_NA, null_if_token
from csvlake.functions.types import type_counts, type_from_counts
from csvlake.session import path_exists
from csvlake.sources.landing import parse_records, parse_summaries

#: What may first happen to a column in a version, as conditions on the counts of its values there.
EVENTS = {
    "seen": "true",
    "valued": "t_n > 0",
    "not_integer": "t_i < t_n",
    "too_long": "t_io < t_i",
    "not_decimal": "t_d < t_n",
    "not_boolean": "t_b < t_n",
}
_VERSION = "struct<changed_at:timestamp,object_id:bigint>"
_EVENT_SCHEMA = "dataset_id bigint, column_name string, " + ", ".join(f"{e} {_VERSION}" for e in EVENTS)
HISTORY_SCHEMA = (
    "dataset_id bigint, column_name string, object_id bigint, changed_at timestamp, previous_type string, data_type string"
)


def _first_versions(rows: DataFrame, firsts: dict) -> DataFrame:
    return rows.groupBy("dataset_id", "column_name").agg(*[F.min(first).alias(event) for event, first in firsts.items()])


def column_events(landed: DataFrame) -> DataFrame:
    """The first version of each event, for every dataset and column in ``landed``.

    Empty objects and those with a record longer than the header are left out. Values are
    counted by object and position first, so no dataset's values meet in one task.
    """
    columns = parse_summaries(landed).where("not is_empty and n_long = 0").select("object_id", F.posexplode("columns").alias("position", "column_name"))
    value = null_if_token(F.col("raw"), DEFAULT_NA)
    values = parse_records(landed).select("object_id", F.posexplode("fields").alias("position", "raw"))
    counts = values.groupBy("object_id", "position").agg(*type_counts(value, "t_"))
    versions = landed.select("object_id", "dataset_id", "last_modified").distinct()
    found = columns.distinct().join(versions, "object_id").join(counts, ["object_id", "position"], "left").na.fill(0, ["t_n", "t_i", "t_io", "t_d", "t_b"])
    version = F.struct(F.col("last_modified").alias("changed_at"), "object_id")
    return _first_versions(found, {event: F.when(F.expr(happens), version) for event, happens in EVENTS.items()})


def type_changes(events: DataFrame) -> DataFrame:
    """A row for each version at which a column appeared or changed its type."""
    merged = _first_versions(events, {event: F.col(event) for event in EVENTS})
    versions = merged.select("*", F.explode(F.array_distinct(F.array_compact(F.array(*EVENTS)))).alias("at"))

    def happened(event: str):
        return F.coalesce(F.col(event) <= F.col("at"), F.lit(False))

    # Counts of a single value that stands for all so far, for the rule that infers a type.
    so_far = versions.select(
        "dataset_id", "column_name", "at",
        happened("valued").cast("int").alias("t_n"),
        (happened("valued") & ~happened("not_integer")).cast("int").alias("t_i"),
        (happened("valued") & ~happened("not_integer") & ~happened("too_long")).cast("int").alias("t_io"),
        (happened("valued") & ~happened("not_decimal")).cast("int").alias("t_d"),
        (happened("valued") & ~happened("not_boolean")).cast("int").alias("t_b"),
    )
    step = F.struct("at", type_from_counts("t_").alias("data_type"))
    steps = so_far.groupBy("dataset_id", "column_name").agg(F.array_sort(F.collect_list(step)).alias("steps"))
    # At most one step for each event.
    before = F.transform("steps", lambda s, i: F.struct(s.alias("step"), F.get(F.col("steps"), i - 1)["data_type"].alias("previous_type")))
    rows = steps.select("dataset_id", "column_name", F.explode(before).alias("c"))
    changed = rows.where("c.previous_type is null or c.previous_type != c.step.data_type")
    return changed.select(
        "dataset_id", "column_name", "c.step.at.object_id", "c.step.at.changed_at", "c.previous_type", "c.step.data_type"
    )


def run_schema_history(landed: DataFrame, out: str) -> None:
    """Take in all objects that the stream ``landed`` has now, then stop; a later run resumes."""

    def add(batch: DataFrame, batch_id: int) -> None:
        column_events(batch).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")

    query = landed.writeStream.foreachBatch(add).option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def schema_history(spark: SparkSession, out: str) -> DataFrame:
    """The history of all objects taken in so far under ``out``."""
    if not path_exists(spark, f"{out}/events"):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return type_changes(spark.read.schema(_EVENT_SCHEMA).parquet(f"{out}/events"))
