"""Ranked lexical search: the best documents of the whole corpus for each of a set of items.

The search is a dual-tree search. Items and documents stand in two hierarchies whose nodes
hold the greatest weight of each term below them. The product of an item node and a document
node is therefore no less than any score between their members, and if it is below the
weakest k-th score found so far for the node's items, all of them are passed over at once.

Documents are read once for their terms, counted, and then searched in all tasks at the same
time. A first search of every 64th document gives each item a k-th score to start from, so
that tasks return few documents that don't make the final list.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from csvlake.llm.frames import map_batches, stored
from csvlake.llm.words import ALNUM, LOWER, RangeHash, Texts, find_words, list_column, text_slices
from csvlake.sources.tables import load_table

#: Items that are searched together; further ones take another pass over the documents.
BLOCK = 1024
#: Children of a tree node.
FAN = 8
NO_ID = np.iinfo(np.int64).max


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each term (letters and digits, without ASCII case) and where each text's begin."""
    words = find_words(texts, ALNUM)
    return RangeHash(texts, LOWER)(words.start, words.end), words.of


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """Coordinate maxima of the nodes of each level, from the root's children to ``leaves``."""
    levels = [leaves]
    while len(levels[0]) > FAN:
        levels.insert(0, np.maximum.reduceat(levels[0], np.arange(0, len(levels[0]), FAN), axis=0))
    return levels


@dataclass
class Items:
    """Terms of a block of items with their weights, as leaves of ``FAN`` items and the tree above."""

    weights: np.ndarray  # items x terms

    def __post_init__(self) -> None:
        starts = np.arange(0, len(self.weights), FAN)
        self.levels = _levels(np.maximum.reduceat(self.weights, starts, axis=0))
        self.terms = [np.flatnonzero(leaf) for leaf in self.levels[-1]]
        self.leaves = [self.weights[s : s + FAN, t].T for s, t in zip(starts, self.terms, strict=True)]

    def bounds(self, kth: np.ndarray) -> list[np.ndarray]:
        """The weakest k-th score among the items below each node, by level."""
        low = [np.minimum.reduceat(kth, np.arange(0, len(kth), FAN))]
        while len(low[0]) > FAN:
            low.insert(0, np.minimum.reduceat(low[0], np.arange(0, len(low[0]), FAN)))
        return low


def matches(items: Items, values: np.ndarray, kth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(item, document, score)`` of all pairs that reach the item's k-th score.

    ``values`` has the documents' term values (documents x terms). Scores are exact: all sums
    stay below 2**53.
    """
    # Documents with the same strongest term lie together, so that nodes are tight.
    order = np.argsort(values.argmax(axis=1), kind="stable")
    docs = _levels(np.maximum.reduceat(values[order], np.arange(0, len(values), FAN), axis=0))
    alive = np.ones((1, 1), bool)
    i_levels, lows = items.levels, items.bounds(kth)
    for depth in range(max(len(docs), len(i_levels))):
        # The shallower tree waits at its root until both have the same height left.
        d_level, i_level = (len(x) - max(len(docs), len(i_levels)) + depth for x in (docs, i_levels))
        if d_level >= 0:
            alive = np.repeat(alive, FAN if d_level else len(docs[0]), axis=0)[: len(docs[d_level])]
        if i_level >= 0:
            alive = np.repeat(alive, FAN if i_level else len(i_levels[0]), axis=1)[:, : len(i_levels[i_level])]
        if d_level >= 0 and i_level >= 0:
            rows, columns = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bound = docs[d_level][rows] @ i_levels[i_level][columns].T
            alive[np.ix_(rows, columns)] &= bound >= lows[i_level][columns]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for leaf in np.flatnonzero(alive.any(axis=0)):
        near = order[np.repeat(alive[:, leaf], FAN)[: len(order)]]
        scores = values[np.ix_(near, items.terms[leaf])] @ items.leaves[leaf]
        doc, item = np.nonzero((scores >= kth[leaf * FAN : (leaf + 1) * FAN]) & (scores > 0))
        found.append((item + leaf * FAN, near[doc], scores[doc, item]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows of each item's ``k`` best documents, in order of item and rank."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < k]


def _search(vectors: DataFrame, weights: np.ndarray, kth: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(item, doc_id, score)`` of each task's best documents that reach the ``kth`` scores."""
    shared = vectors.sparkSession.sparkContext.broadcast((weights, kth))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, low = shared.value
        items, low = Items(weights.astype(np.float64)), low.copy()
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                lists = batch.column(2)
                doc = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
                term, times = (np.asarray(batch.column(c).flatten()).astype(np.int64) for c in (2, 3))
                size = 10 + 90 * np.asarray(batch.column(1)) * n_docs // n_terms
                values = np.zeros((len(batch), weights.shape[1]))
                values[doc, term] = 1_000_000_000 * times // (1000 * times + 8 * size[doc])
                item, row, score = matches(items, values, low)
                if len(item):
                    ids = np.asarray(batch.column(0))[row]
                    best = tuple(np.concatenate(x) for x in zip(best, (item, ids, score), strict=True))
                    keep = _best(*best, k)
                    best = tuple(x[keep] for x in best)
                    count = np.bincount(best[0], minlength=len(low))
                    full = np.flatnonzero(count >= k)
                    low[full] = best[2][np.cumsum(count)[full] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(best[1]), pa.array(best[2].astype(np.int64))], ["item", "doc_id", "score"])

    return vectors.select("doc_id", "n", "terms", "times").mapInArrow(run, "item long, doc_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def term_vectors(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times``: a text's number of terms, and how often it has each of the sorted ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = shared.value
        sieve = np.zeros(1 << 20, bool)
        sieve[(vocabulary >> np.uint64(44)).astype(np.int64)] = True
        n, size, term, times = [], [], [], []
        for texts in text_slices(batch.column(1)):
            found, of = text_terms(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(of))
            maybe = sieve[(found >> np.uint64(44)).astype(np.int64)]
            found, doc = found[maybe], doc[maybe]
            at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
            hit = vocabulary[at] == found
            key, count = np.unique(doc[hit] * len(vocabulary) + at[hit], return_counts=True)
            n.append(np.diff(of))
            size.append(np.bincount(key // len(vocabulary), minlength=len(texts)))
            term.append(key % len(vocabulary))
            times.append(count)
        of = np.concatenate([[0], np.cumsum(np.concatenate(size))])
        lists = [list_column(np.concatenate(x), of, pa.int32()) for x in (term, times)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(n)), *lists], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_ID))).alias("doc_id"), "text")
    return map_batches(rows, work, "doc_id long, n long, terms array<int>, times array<int>")


def _search_block(docs: DataFrame, texts: list[str], k: int) -> DataFrame | None:
    hashes, of = zip(*(text_terms(t) for t in text_slices(pa.array(texts, pa.large_string()), 1 << 62)), strict=True)
    vocabulary = np.unique(hashes[0])
    if not len(vocabulary):
        return None
    vectors = stored(term_vectors(docs, vocabulary), "term-vectors")
    n_docs, n_terms = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_docs:
        return None
    in_docs = np.zeros(len(vocabulary))
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        in_docs[term] = count
    weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * in_docs + 1)))
    weights = np.zeros((len(texts), len(vocabulary)), np.float32)
    owner, term = np.repeat(np.arange(len(texts)), np.diff(of[0])), np.searchsorted(vocabulary, hashes[0])
    weights[owner, term] = weight[term]
    kth = np.ones(len(texts))
    first = _top(_search(vectors.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0), weights, kth, n_docs, n_terms, k), k)
    for item, score in first.where(F.col("rank") == k).select("item", "score").collect():
        kth[item] = score
    return _top(_search(vectors, weights, kth, n_docs, n_terms, k), k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of all ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    A term counts more the fewer documents have it, and less in longer documents. Equal
    scores are ranked by doc_id. Documents that share no term of weight with an item are not
    returned for it, so an item without text has no rows. Rows of ``items`` with the same id
    are one item with the terms of all their texts. Repeated documents are ranked one by one;
    those without an id come last among equal scores and have a null doc_id.
    """
    spark = docs.sparkSession
    texts = items.groupBy("item_id").agg(F.concat_ws("\n", F.sort_array(F.collect_set("text"))).alias("text"))
    # Items with similar words stand together in the tree.
    rows = texts.select("item_id", "text").orderBy("text", "item_id").toLocalIterator()
    kind = items.schema["item_id"].dataType.simpleString()
    out = None
    for block in _blocks(rows):
        found = _search_block(docs, [r.text for r in block], k)
        if found is not None:
            names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item long, item_id {kind}")
            found = found.join(F.broadcast(names), "item")
            doc_id = F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")).alias("doc_id")
            found = found.select("item_id", F.col("rank").cast("int").alias("rank"), doc_id, "score")
            out = found if out is None else out.union(found)
    return out if out is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def _blocks(rows: Iterator) -> Iterator[list]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == BLOCK:
            yield block
            block = []
    if block:
        yield block


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best of all ``documents`` for each ``benchmark`` item."""
    return best_documents(load_table(spark, base_dir, "documents"), load_table(spark, base_dir, "benchmark"))
