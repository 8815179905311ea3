"""The corpus pipeline: raw documents to clean, tokenised training text.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents. All but the last keep the columns of
``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.benchmark_leaks import drop_leaked
from csvlake.llm.byte_pairs import RANK_FILE, decode, encode, load_ranks
from csvlake.llm.frames import stored
from csvlake.llm.near_duplicates import drop_near_duplicates
from csvlake.llm.repeated_passages import remove_repeated_passages
from csvlake.llm.toxicity import THRESHOLD, learn_toxicity, toxicity
from csvlake.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents whose toxicity reaches the threshold."""
    model = learn_toxicity(docs, load_table(spark, base_dir, "labels"))
    # An own column named like the score steps aside until rows are chosen.
    aside = {"score": "score of the documents"}
    scored = toxicity(docs.withColumnsRenamed(aside), model).where(F.col("score") < THRESHOLD)
    return scored.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each near-duplicate class."""
    return drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; ``n_chars`` follows the new text."""
    cut = remove_repeated_passages(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(*[f"`{c}`" for c in docs.columns])


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return drop_leaked(docs, load_table(spark, base_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    coded = decode(encode(docs.select("doc_id", "text", F.sha2("text", 256).alias("digest")), ranks), ranks)
    exact = F.coalesce(F.sha2("decoded", 256) == F.col("digest"), F.col("n_tokens") == 0)
    return coded.select("doc_id", "n_tokens", "ids", exact.alias("round_trip"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_leaks", without_benchmark_items),
    ("byte_pairs", tokenized),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; the last one's result."""
    docs = load_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"pipeline-{name}")
    return docs
