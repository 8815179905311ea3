"""Finds benchmark items inside documents by size-partitioned MinHash containment search.

A short item in a long document has a tiny Jaccard similarity to it, so plain MinHash misses
it. Items are therefore partitioned by size, and for each partition a document is seen as
overlapping windows of about twice the item's length: an item lies whole in one of them,
where its similarity is high. Shingles that no item has can't add to a containment and are
left out first. Windows and items that agree in any of the MinHash functions are then
checked by exact containment of shingles.

Everything is DataFrame expressions, so the scan, the shingle hashing and the search stay in
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import stored
from csvlake.sources.tables import load_table

SHINGLE = 5
#: With these, an item at the threshold is missed once in about a million windows.
HASHES = 64
#: Item shingles up to this number (16 bytes each) are sent to every task; more are shuffled.
BROADCAST_ROWS = 1_000_000
_NOT_ALNUM = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
_SPLIT = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def _shingled(rows: DataFrame, *keys: Column) -> DataFrame:
    """``keys`` and the array ``shingles`` of hashed word runs; shorter texts have none."""
    words = F.split(F.btrim(F.lower("text"), F.lit(_NOT_ALNUM)), _SPLIT)

    def runs(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word) - SHINGLE)
        hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(SHINGLE)]))
        return F.when(F.size(word) >= SHINGLE, hashed)

    # As a lambda's variable the word list is made once for a text, not once for each run.
    found = F.get(F.transform(F.array(words), runs), F.lit(0))
    return rows.select(*keys, found.alias("shingles"))


def _minima(shingles: str, hashes: int) -> Column:
    """For each hash function, its number and the least value over the shingles."""
    least = lambda i: F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, i)))
    return F.transform(F.sequence(F.lit(1), F.lit(hashes)), lambda i: F.xxhash64(i, least(i)))


def benchmark_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.8, hashes: int = HASHES) -> DataFrame:
    """Items of ``items(item_id, text)`` found in ``docs(doc_id, text)``.

    Returns one row ``doc_id, text_key, item_id, containment`` for each document and item
    where a window of the document holds at least ``threshold`` of the item's distinct
    five-word shingles (case and punctuation apart). Texts of fewer than five words, and
    null texts, never match. ``text_key`` tells apart documents that share an id. Repeated
    rows give one result.
    """
    own = F.xxhash64("text").alias("text_key")
    known = _shingled(items, F.col("item_id"), own).dropDuplicates(["item_id", "text_key"])
    known = known.where("shingles is not null").select("item_id", F.array_distinct("shingles").alias("known")).withColumn("n", F.size("known"))
    known = stored(known.withColumn("span", F.greatest(F.lit(8), F.pow(2, F.ceil(F.log2("n")))).cast("int")), "items")
    wanted = known.select("span", F.explode("known").alias("shingle")).distinct()
    small = wanted.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS and known.count() * hashes <= BROADCAST_ROWS
    sent = F.broadcast if small else lambda df: df

    each = _shingled(docs, F.col("doc_id"), own).select("doc_id", "text_key", F.posexplode("shingles").alias("at", "shingle"))
    hits = each.join(sent(wanted), "shingle")
    part = F.floor(F.col("at") / F.col("span"))
    windows = hits.withColumn("window", F.explode(F.array(part, part - 1))).groupBy("doc_id", "text_key", "span", "window")
    windows = windows.agg(F.collect_set("shingle").alias("found"))
    fewest = F.when(F.col("span") == 8, 1).otherwise(F.col("span") / 2 + 1)
    windows = windows.where(F.size("found") >= fewest * threshold)

    marked = windows.withColumn("minimum", F.explode(_minima("found", hashes)))
    index = known.select("item_id", "span", "known", "n", F.explode(_minima("known", hashes)).alias("minimum"))
    near = marked.join(sent(index), ["span", "minimum"])
    share = F.size(F.array_intersect("found", "known")) / F.col("n")
    near = near.select("doc_id", "text_key", "item_id", share.alias("containment")).where(F.col("containment") >= threshold)
    return near.groupBy("doc_id", "text_key", "item_id").agg(F.max("containment").alias("containment"))


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows in which an item was found."""
    leaks = benchmark_leaks(docs, items, threshold).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (F.xxhash64(docs["text"]) == leaks["key"])
    return docs.join(leaks, same, "left_anti")


def leaked_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which ``benchmark`` items are in which ``documents``."""
    leaks = benchmark_leaks(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "containment")
