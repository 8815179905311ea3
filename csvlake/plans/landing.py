"""Jobs over landed CSV objects: inventory, validation, parsing and conversion.

``landed_objects`` holds every uploaded object version with its CSV body;
``datasets`` says where each dataset's output goes and how it is partitioned;
``schema_overrides`` declares column types. The jobs resolve current versions,
parse and check each object, infer dataset schemas, and convert accepted
objects into gzip Parquet tables or gzip packed records, registering the
results in the catalog.

Each job takes ``(spark, base_dir)`` with the input tables as Parquet under
``base_dir``. Outputs are written under a fresh folder of the session's shared
work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from csvlake.operators import landing as lops
from csvlake.operators.datasets import (
    DatasetSchema,
    accepted_records,
    collect_schemas,
    column_stats,
    dataset_schemas,
    typed_dataset,
)
from csvlake.operators.packing import pack_records
from csvlake.session import new_run_dir, run_jobs, work_dir
from csvlake.sinks import catalog
from csvlake.sinks.files import write_gzip_parquet
from csvlake.sinks.packed import clear_packed, write_packed
from csvlake.sources.landing import (
    effective_objects,
    effective_summaries,
    object_bodies,
    parse_records,
)
from csvlake.sources.tables import load_table


@dataclass
class Landing:
    """The landing tables and the derived per-object checks of one job run."""

    landed: DataFrame
    datasets: DataFrame
    overrides: DataFrame
    summaries: DataFrame
    references: DataFrame
    checked: DataFrame

    @staticmethod
    def load(spark: SparkSession, base_dir: str) -> Landing:
        landed = load_table(spark, base_dir, "landed_objects")
        summaries = effective_summaries(landed)
        references = lops.reference_headers(summaries)
        return Landing(
            landed=landed,
            datasets=load_table(spark, base_dir, "datasets"),
            overrides=load_table(spark, base_dir, "schema_overrides"),
            summaries=summaries,
            references=references,
            checked=lops.with_status(summaries, references),
        )

    def checkpointed(self) -> Landing:
        """The same state with the per-object summaries saved to the checkpoint folder.

        Jobs that act on the checks several times parse each body once.
        """
        work_dir(self.summaries.sparkSession)  # makes sure a checkpoint folder is set
        summaries = self.summaries.checkpoint()
        references = lops.reference_headers(summaries)
        return Landing(
            self.landed, self.datasets, self.overrides, summaries, references,
            lops.with_status(summaries, references),
        )


def latest_object_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return lops.latest_versions(load_table(spark, base_dir, "landed_objects"))


def landing_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return lops.landing_inventory(
        load_table(spark, base_dir, "landed_objects"), load_table(spark, base_dir, "datasets")
    )


def csv_shape_report(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = load_table(spark, base_dir, "landed_objects")
    return lops.shape_report(effective_summaries(landed))


def read_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data record of every current object, field by field."""
    landed = load_table(spark, base_dir, "landed_objects")
    eff = effective_objects(landed)
    return parse_records(object_bodies(landed, eff)).select("object_id", "record_no", "fields")


def object_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = load_table(spark, base_dir, "landed_objects")
    return lops.header_fields(effective_summaries(landed))


def validate_landed_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classify each current object; objects that can't load go to a quarantine list."""
    lz = Landing.load(spark, base_dir)
    write_quarantine(lz.checked, new_run_dir(spark, "landing_quarantine"))
    return lops.validation_report(lz.checked)


def write_quarantine(checked: DataFrame, path: str) -> None:
    """Write the objects that can't load, with their status, as Parquet."""
    checked.filter(F.col("status") != "ok").select(
        "object_id", "dataset_id", "bucket", "object_key", "last_modified", "status"
    ).write.mode("errorifexists").parquet(path)


def quarantine_long_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    landed = load_table(spark, base_dir, "landed_objects")
    return lops.long_records(effective_summaries(landed))


def dataset_header_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return lops.header_drift(Landing.load(spark, base_dir).checked)


def unmatched_schema_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    lz = Landing.load(spark, base_dir)
    return lops.unmatched_overrides(lz.overrides, lz.references)


def compression_ratio_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return lops.compression_ratios(load_table(spark, base_dir, "landed_objects"))


def _schemas(lz: Landing, records: DataFrame) -> DataFrame:
    accepted = lz.checked.filter(F.col("status") == "ok").select("dataset_id").distinct()
    return dataset_schemas(lz.references, column_stats(records), lz.overrides, accepted)


def infer_dataset_schemas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inferred, declared and final type of each dataset column over accepted objects."""
    lz = Landing.load(spark, base_dir).checkpointed()
    s = _schemas(lz, accepted_records(lz.landed, lz.checked))
    return s.select(
        "dataset_id", "position", "column_name", "inferred_type", "declared_type",
        "final_type", F.col("t_n").alias("n_values"),
    )


def leading_zero_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer-inferred dataset columns whose codes carry leading zeros."""
    lz = Landing.load(spark, base_dir).checkpointed()
    s = _schemas(lz, accepted_records(lz.landed, lz.checked))
    return s.filter((F.col("inferred_type") == "bigint") & (F.col("n_leading_zero") > 0)).select(
        "dataset_id", "column_name", F.col("t_n").alias("n_values"), "n_leading_zero",
        "declared_type",
    )


# ---------------------------------------------------------------- conversion


@dataclass
class Conversion:
    """Accepted records staged once, with the per-dataset typing plan."""

    lz: Landing
    staged: DataFrame
    plans: dict[int, DatasetSchema]
    datasets: list  # rows of the datasets table

    def records(self, dataset_id: int) -> DataFrame:
        return self.staged.filter(F.col("dataset_id") == dataset_id)


def stage_accepted(spark: SparkSession, lz: Landing, stage_dir: str) -> Conversion:
    """Parse accepted bodies once into a records table partitioned by dataset.

    The stage cuts the lineage back to the bodies: later steps (schema
    inference, per-dataset typed writes) read only their dataset's partition.
    """
    records = accepted_records(lz.landed, lz.checked)
    records.write.partitionBy("dataset_id").parquet(stage_dir)
    staged = spark.read.schema(records.schema).parquet(stage_dir)
    plans = collect_schemas(_schemas(lz, staged))
    return Conversion(lz, staged, plans, lz.datasets.collect())


def partition_columns(dataset: Row, plan: DatasetSchema) -> list[str]:
    """The configured partition columns; one that the header lacks is an error."""
    wanted, names = dataset["partition_columns"] or [], {n for n, _ in plan.columns}
    if missing := [c for c in wanted if c not in names]:
        raise ValueError(f"dataset {dataset['dataset_id']} has no column {', '.join(missing)} to partition by")
    return list(wanted)


def clear_output(spark: SparkSession, target: str) -> None:
    """Replace a dataset's earlier output, if there is any, by an empty table."""
    try:
        schema = spark.read.parquet(target).schema
    except AnalysisException:
        return
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(target)


def convert_to_parquet(spark: SparkSession, lz: Landing, lake_root: str) -> tuple[Conversion, dict[int, str]]:
    """Write each dataset's typed records as gzip Parquet under its target folder.

    A rerun replaces a folder's earlier output. Rejected objects are written to
    ``<lake_root>/_quarantine`` with their status. Returns the conversion and
    the written folder per dataset.
    """
    conv = stage_accepted(spark, lz, new_run_dir(spark, "landing_stage"))
    lz.checked.filter(F.col("status") != "ok").select(
        "object_id", "dataset_id", "bucket", "object_key", "last_modified", "status"
    ).write.mode("overwrite").parquet(f"{lake_root}/_quarantine")
    written = {}
    writes = []
    for ds in conv.datasets:
        plan = conv.plans.get(ds["dataset_id"])
        target = f"{lake_root.rstrip('/')}/{ds['target_folder'].strip('/')}"
        if plan is None:
            clear_output(spark, target)
            continue
        parts = partition_columns(ds, plan)
        typed = typed_dataset(conv.records(ds["dataset_id"]), plan)
        writes.append(partial(write_gzip_parquet, typed, target, level=9, mode="overwrite", partition_by=parts))
        written[ds["dataset_id"]] = target
    run_jobs(writes)
    return conv, written


def conversion_report(lz: Landing) -> DataFrame:
    """Per dataset: accepted and rejected objects, accepted records, header width."""
    ok = F.col("status") == "ok"
    per = lz.checked.groupBy("dataset_id").agg(
        F.count_if(ok).alias("n_objects"),
        F.count_if(~ok).alias("n_rejected"),
        F.sum(F.when(ok, F.col("n_records")).otherwise(F.lit(0))).alias("n_rows"),
    )
    widths = lz.references.select("dataset_id", F.size("reference").cast("bigint").alias("_w"))
    return (
        lz.datasets.select("dataset_id")
        .join(per, "dataset_id", "left")
        .join(widths, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
            F.coalesce("n_rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.when(F.col("n_objects") > 0, F.col("_w")).alias("n_cols"),
        )
    )


def csv_to_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convert every dataset's accepted CSV objects into gzip Parquet; report shapes."""
    lz = Landing.load(spark, base_dir).checkpointed()
    convert_to_parquet(spark, lz, new_run_dir(spark, "lake"))
    return conversion_report(lz)


def ingest_and_catalog(spark: SparkSession, lz: Landing, lake_root: str) -> DataFrame:
    """Convert all datasets, register each folder as its catalog table, report.

    Each table is external, partitioned by the dataset's partition columns, with
    partitions recovered; a rerun replaces the output and re-registers the
    table, so rows are never held twice. The report is read through the
    catalog tables.
    """
    conv, written = convert_to_parquet(spark, lz, lake_root)
    frames = []
    for ds in conv.datasets:
        did = ds["dataset_id"]
        name = ds["table_name"]
        if did not in written:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            frames.append(
                spark.range(1).select(
                    F.lit(did).cast("bigint").alias("dataset_id"),
                    F.lit(name).alias("table_name"),
                    F.lit(0).cast("bigint").alias("n_rows"),
                    F.lit(None).cast("bigint").alias("n_cols"),
                    F.lit(0).cast("bigint").alias("n_partitions"),
                )
            )
            continue
        plan = conv.plans[did]
        cols = catalog.create_table(spark, name, written[did], plan.columns, partition_columns(ds, plan)).collect()
        parts = [r["column_name"] for r in cols if r["is_partition"]]
        table = spark.table(f"`{name}`")
        n_parts = (
            F.count_distinct(F.struct(*[F.col(f"`{p}`") for p in parts]))
            if parts
            else F.lit(0)
        )
        frames.append(
            table.agg(
                F.count(F.lit(1)).alias("n_rows"), n_parts.cast("bigint").alias("n_partitions")
            ).select(
                F.lit(did).cast("bigint").alias("dataset_id"),
                F.lit(name).alias("table_name"),
                "n_rows",
                F.lit(len(cols)).cast("bigint").alias("n_cols"),
                "n_partitions",
            )
        )
    none = spark.createDataFrame([], "dataset_id bigint, table_name string, n_rows bigint, n_cols bigint, n_partitions bigint")
    return reduce(DataFrame.unionByName, frames, none)


def ingest_and_catalog_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    lz = Landing.load(spark, base_dir).checkpointed()
    return ingest_and_catalog(spark, lz, new_run_dir(spark, "lake"))


def convert_to_packed(spark: SparkSession, lz: Landing, root: str) -> DataFrame:
    """Pack each dataset's typed records and store them as level-9 gzip parts.

    A dataset with a NULL ``bigint``/``boolean`` value or no accepted record is
    ``not_packed`` and stores nothing. String widths are the widest UTF-8 value
    of the column in the dataset (at least 1).
    """
    conv = stage_accepted(spark, lz, new_run_dir(spark, "landing_stage"))
    counts = {
        r["dataset_id"]: int(r["n"] or 0)
        for r in lz.checked.filter(F.col("status") == "ok")
        .groupBy("dataset_id")
        .agg(F.sum("n_records").alias("n"))
        .collect()
    }
    out = []
    for ds in conv.datasets:
        did = ds["dataset_id"]
        plan = conv.plans.get(did)
        n = counts.get(did, 0)
        packable = plan is not None and n > 0 and all(
            not (t in ("bigint", "boolean") and typed < n)
            for (_, t), typed in zip(plan.columns, plan.typed_counts)
        )
        target = f"{root.rstrip('/')}/{ds['target_folder'].strip('/')}"
        if not packable:
            clear_packed(target)
            out.append((did, "not_packed", n, None, None))
            continue
        names = [name for name, _ in plan.columns]
        widths = {name: w for (name, t), w in zip(plan.columns, plan.widths) if t == "string"}
        typed = typed_dataset(conv.records(did), plan)
        packed, layout = pack_records(typed, names, string_widths=widths)
        manifest = write_packed(packed, target, layout, level=9, mode="overwrite")
        out.append((did, "ok", int(manifest["n_records"]), layout.width,
                    layout.width * int(manifest["n_records"])))
    return spark.createDataFrame(
        out, "dataset_id bigint, status string, n_records bigint, record_width bigint, raw_bytes bigint"
    )


def csv_to_packed_gzip(spark: SparkSession, base_dir: str) -> DataFrame:
    lz = Landing.load(spark, base_dir).checkpointed()
    return convert_to_packed(spark, lz, new_run_dir(spark, "packed_lake"))


# ----------------------------------------------------------- reference SQL
# DuckDB statements over the input tables that state what some jobs return.

LATEST_OBJECT_VERSIONS_SQL = """
WITH v AS (SELECT DISTINCT object_id, bucket, object_key, last_modified, size_bytes, etag
           FROM landed_objects),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, object_key
                                   ORDER BY last_modified DESC, object_id DESC) AS rn,
             count(*) OVER (PARTITION BY bucket, object_key) AS n_versions FROM v)
SELECT bucket, object_key, object_id, last_modified, size_bytes, etag, n_versions
FROM r WHERE rn = 1
"""

LANDING_INVENTORY_SQL = """
WITH v AS (SELECT DISTINCT object_id, dataset_id, bucket, object_key, last_modified, size_bytes,
                  octet_length(body) AS body_bytes FROM landed_objects),
r AS (SELECT *, row_number() OVER (PARTITION BY bucket, object_key
                                   ORDER BY last_modified DESC, object_id DESC) AS rn FROM v),
cur AS (SELECT dataset_id, count(*) AS n_keys, sum(size_bytes) AS n_bytes,
               count(*) FILTER (WHERE body_bytes = 0) AS n_empty FROM r WHERE rn = 1 GROUP BY 1),
h AS (SELECT dataset_id, count(*) AS n_versions, min(last_modified) AS first_upload,
             max(last_modified) AS last_upload FROM v GROUP BY 1)
SELECT d.dataset_id, coalesce(n_keys, 0)::BIGINT AS n_keys,
       coalesce(n_versions, 0)::BIGINT AS n_versions, coalesce(n_bytes, 0)::BIGINT AS n_bytes,
       coalesce(n_empty, 0)::BIGINT AS n_empty, first_upload, last_upload
FROM datasets d LEFT JOIN cur USING (dataset_id) LEFT JOIN h USING (dataset_id)
"""
