"""Long multi-line text through CSV: the hard case for quoted line breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from csvlake.session import new_run_dir
from csvlake.sinks.files import CSV_OPTIONS, read_csv_folder
from csvlake.sources.tables import load_table

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def stage_as_csv(df: DataFrame, path: str) -> None:
    """Write headed CSV with double-quote quoting and doubled inner quotes."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def multiline_text_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage all documents as CSV files and read them back whole.

    Each staged file is read by one task (quoted line breaks make a file
    unsplittable); the staged files follow the input's partitioning, so reads
    stay parallel.
    """
    out = new_run_dir(spark, "documents_csv")
    stage_as_csv(load_table(spark, base_dir, "documents").select(
        "doc_id", "text", "lang", "source", "n_chars"
    ), out)
    return read_csv_folder(spark, out, DOCUMENT_SCHEMA)


DOCUMENTS_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"
