"""Document quality from two classifiers that teach each other.

One classifier sees only a text's content (shares of symbols, capitals, repeats, word
lengths), the other only what is recorded about it (source, language, length). Both start
from a bounded sample of labelled documents. In each round each labels the documents of an
unlabelled pool that it is surest of, and the other learns from them. At the end both are
calibrated and combined on labelled documents kept aside, and score every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import map_batches, stored
from csvlake.llm.words import NOT_SPACE, RangeHash, Texts, find_words, mix, per_text, text_slices
from csvlake.sources.tables import load_table

#: Most labelled and most unlabelled documents that a fit uses; those with the least hashed ids.
SAMPLE = 8_000
POOL = 16_000
ROUNDS = 5
#: Share of the pool that a classifier labels for the other in each round.
SURE = 0.05
BINS = 8
SOURCES = 64
KEPT_FROM = 0.5

_PUNCT = np.array([chr(i).isprintable() and not chr(i).isalnum() and i != 32 and i < 127 for i in range(256)])
_KINDS = [
    np.isin(np.arange(256), np.arange(65, 91)),
    np.isin(np.arange(256), np.arange(48, 58)),
    _PUNCT & ~np.isin(np.arange(256), list(b".,;:'\"-()?")),
    np.isin(np.arange(256), list(b".,;:?")),
    np.arange(256) == 10,
]


def content_features(texts: Texts) -> np.ndarray:
    """Numbers about each text's content; all 0 for an empty one."""
    words = find_words(texts, NOT_SPACE)
    n, size = np.diff(words.of), np.maximum(np.diff(texts.offsets), 1)
    hashes = RangeHash(texts)(words.start, words.end)
    doc = words.doc
    key = np.unique(mix(hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    distinct = np.bincount(doc[key], minlength=len(texts))
    follows = np.zeros(len(words), np.int64)
    follows[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    short = (words.end - words.start == 1).astype(np.int64)
    whole = np.maximum(n, 1)
    shares = [per_text(kind[texts.data].astype(np.int64), texts.offsets) / size for kind in _KINDS]
    letters = per_text(words.end - words.start, words.of) / whole
    # Distinct words grow with the root of a text's length, roughly.
    return np.stack([*shares, letters, distinct / whole**0.8, per_text(follows, words.of) / whole, per_text(short, words.of) / whole], axis=1)


def record_features(source: np.ndarray, lang: np.ndarray, length: np.ndarray) -> np.ndarray:
    """One-hot source and language (hashed) and the length's magnitude."""
    out = np.zeros((len(length), SOURCES + 16 + 24))
    rows = np.arange(len(length))
    out[rows, source % SOURCES] = 1
    out[rows, SOURCES + lang % 16] = 1
    out[rows, SOURCES + 16 + np.clip(np.log2(np.maximum(length, 1)), 0, 23).astype(int)] = 1
    return out


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, decay: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, weight = np.zeros(x.shape[1]), np.ones(len(x)) if weight is None else weight
    ridge = np.append(np.full(x.shape[1] - 1, decay), 1e-3)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + ridge * w
        w -= np.linalg.solve((x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(ridge), slope)
    return w


def _linear(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class QualityModel:
    edges: np.ndarray
    content: np.ndarray
    record: np.ndarray
    joint: np.ndarray

    def binned(self, content: np.ndarray) -> np.ndarray:
        """Which quantile range each number falls in, one-hot, so effects need not be linear."""
        out = np.zeros((len(content), self.edges.shape[1] * (self.edges.shape[0] + 1)))
        for k in range(self.edges.shape[1]):
            out[np.arange(len(content)), k * (self.edges.shape[0] + 1) + np.searchsorted(self.edges[:, k], content[:, k])] = 1
        return out

    def scores(self, content: np.ndarray, record: np.ndarray) -> np.ndarray:
        both = np.column_stack([_linear(self.binned(content), self.content), _linear(record, self.record)])
        return 1 / (1 + np.exp(-np.clip(_linear(both, self.joint), -30, 30)))


def cotrain(content: np.ndarray, record: np.ndarray, label: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Fit from rows whose ``label`` is 0 or 1, or -1 for the unlabelled pool."""
    edges = np.quantile(content, np.linspace(0, 1, 2 * BINS + 1)[1:-1], axis=0) if len(content) else np.zeros((1, content.shape[1]))
    model = QualityModel(edges, np.zeros(content.shape[1] * (len(edges) + 1) + 1), np.zeros(record.shape[1] + 1), np.zeros(3))
    known = np.flatnonzero(label >= 0)
    if len(np.unique(label[known])) < 2:
        model.joint[-1] = 0.0 if not len(known) else 30.0 * (2 * label[known][0] - 1)
        return model
    aside, start = known[::4], np.setdiff1d(known, known[::4])
    views = [model.binned(content), record]
    taught: list[dict[int, float]] = [{}, {}]
    share = label[start].mean()
    for turn in range(rounds + 1):
        weights = []
        for view, extra in zip(views, taught, strict=True):
            rows = np.concatenate([start, np.fromiter(extra, int, len(extra))])
            y = np.concatenate([label[start], np.fromiter(extra.values(), float, len(extra))])
            # A pseudo-label counts half as much as a given one.
            weights.append(logistic(view[rows], y, np.where(np.arange(len(rows)) < len(start), 1.0, 0.5)))
        if turn == rounds:
            break
        for k in (0, 1):
            pool = np.array([i for i in np.flatnonzero(label < 0) if i not in taught[1 - k]], int)
            order = pool[np.argsort(_linear(views[k][pool], weights[k]))]
            n = int(sure * (label < 0).sum())
            low, high = int(round(n * (1 - share))), int(round(n * share))
            # Only predictions clearly on their side of the base rate are passed on.
            z = _linear(views[k], weights[k])
            taught[1 - k].update({i: 0.0 for i in order[:low] if z[i] < -1})
            taught[1 - k].update({i: 1.0 for i in order[len(order) - high :] if z[i] > 1})
    model.content, model.record = weights
    both = np.column_stack([_linear(v[aside], w) for v, w in zip(views, weights, strict=True)])
    model.joint = logistic(both, label[aside])
    return model


def document_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and both views of ``docs(doc_id, text, source, lang)``; nulls are a value of their own."""
    coded = [F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("\x00"))), F.lit(1 << 20)).alias(c) for c in ("source", "lang")]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.concatenate([content_features(t) for t in text_slices(batch.column(1))])
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]), pa.array(found.ravel()))
        return pa.RecordBatch.from_arrays([batch.column(0), lists, *batch.columns[2:]], ["doc_id", "content", "source", "lang", "length"])

    rows = docs.select("doc_id", "text", *coded, F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("length"))
    return map_batches(rows, work, "doc_id long, content array<double>, source long, lang long, length long")


def _views(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    lists = batch.column("content")
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    content = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.zeros((0, len(_KINDS) + 4))
    return content, record_features(*(np.asarray(batch.column(c)) for c in ("source", "lang", "length")))


def learn_quality(features: DataFrame, labels: DataFrame, sample: int = SAMPLE, pool: int = POOL) -> QualityModel:
    """Co-train on bounded samples; a document labelled twice counts as good if one label says so."""
    marked = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    joined = features.join(marked, "doc_id", "left")
    order = F.xxhash64("doc_id")
    given = joined.where("label is not null").orderBy(order, "doc_id").limit(sample)
    rest = joined.where("label is null").orderBy(order, "doc_id").limit(pool)
    rows = pa.concat_tables([given.toArrow(), rest.toArrow()])
    content, record = _views(rows)
    return cotrain(content, record, np.asarray(rows["label"].fill_null(-1.0)))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score``: the chance from 0 to 1 that a document is good."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(*_views(batch)))], ["doc_id", "score"])

    return map_batches(features, work, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is worth keeping."""
    features = stored(document_features(load_table(spark, base_dir, "documents")), "features")
    model = learn_quality(features, load_table(spark, base_dir, "labels"))
    return score_quality(features, model).withColumn("kept", F.col("score") >= KEPT_FROM)
