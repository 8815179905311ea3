"""Removes passages that repeat, within a text or across documents, keeping the first.

Each line with words has a digest, and a line that occurred before goes, however short it is.
Lines are also cut into units at points that their own words choose (where the hash of two
neighbouring words is the least for three words around). A passage pasted into the middle of
another paragraph is so cut at the same points as its original. Digests are grouped over the
whole corpus; the occurrence in the document with the least doc_id, first in its text, stays.
Other occurrences of units go if neighbouring repeated units make a run of at least
``min_words`` words, so a chance repeat of a short phrase inside a line is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import map_batches, stored
from csvlake.llm.words import LOWER, RangeHash, Texts, Words, find_words, list_column, mix, text_slices
from csvlake.sources.tables import load_table

MIN_UNIT = 4
MIN_WORDS = 10
AROUND = 3
_LAST = (1 << 63) - 1


@dataclass
class Units:
    """Unit ``u`` has words ``first[u]`` to ``first[u + 1]``, line ``i`` units ``line[i]`` to ``line[i + 1]``."""

    words: Words
    first: np.ndarray
    new_line: np.ndarray
    doc: np.ndarray
    digest: np.ndarray
    line: np.ndarray
    line_digest: np.ndarray

    @property
    def size(self) -> np.ndarray:
        return np.diff(self.first)


def find_units(texts: Texts) -> Units:
    words = find_words(texts)
    n = len(words)
    hashes = RangeHash(texts, LOWER)(words.start, words.end)
    doc = words.doc
    line = np.cumsum(texts.data == 10, dtype=np.int32)[words.start] + doc if n else np.zeros(0, np.int64)
    begins = np.ones(n, bool)
    begins[1:] = line[1:] != line[:-1]
    cut = begins.copy()
    if n > 2 * AROUND:
        pair = mix(hashes + np.roll(hashes, -1) * np.uint64(3))
        inner = slice(AROUND, n - AROUND)
        least = line[: n - 2 * AROUND] == line[2 * AROUND :]
        for k in range(1, AROUND + 1):
            least &= (pair[inner] < pair[AROUND - k : n - AROUND - k]) & (pair[inner] < pair[AROUND + k : n - AROUND + k])
        cut[inner] |= least
    first = np.flatnonzero(cut)
    bounds = np.append(first, n)
    lines = np.append(np.flatnonzero(begins[first]), len(first))
    # A line's digest differs from that of a unit with the same words.
    line_digest = mix(_digests(hashes, bounds[lines]) + np.uint64(1))
    return Units(words, bounds, begins[first], doc[first], _digests(hashes, bounds), lines, line_digest)


def _digests(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash of the words between each two neighbouring ``bounds``, which cover all words."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + mix(place)), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def _own_key(digest: np.ndarray, doc: np.ndarray) -> np.ndarray:
    return mix(digest + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _repeated(key: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Whether each key is in ``seen`` or came before."""
    _, at = np.unique(key, return_index=True)
    again = np.ones(len(key), bool)
    again[at] = False
    return again | np.isin(key, seen)


def unit_digests(docs: DataFrame) -> DataFrame:
    """``(rank, digests)``: the distinct digests of each text's lines and units."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for texts in text_slices(batch.column(1)):
            units = find_units(texts)
            long = units.size >= MIN_UNIT
            digest = np.concatenate([units.digest[long], units.line_digest])
            doc = np.concatenate([units.doc[long], units.doc[units.line[:-1]]])
            _, at = np.unique(_own_key(digest, doc), return_index=True)
            at = at[np.argsort(doc[at], kind="stable")]
            of = np.searchsorted(doc[at], np.arange(len(texts) + 1))
            parts.append(list_column(digest[at].view(np.int64), of, pa.int64()))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.concat_arrays(parts)], ["rank", "digests"])

    return map_batches(docs.select(_rank(), "text"), work, "rank long, digests array<long>")


def _rank():
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("rank")


def _runs(marked: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Where runs of equally marked units of one text begin, and the end of the last."""
    edge = np.ones(len(doc) + 1, bool)
    edge[1:-1] = (marked[1:] != marked[:-1]) | (doc[1:] != doc[:-1])
    return np.flatnonzero(edge)


def removed_ranges(texts: Texts, seen: pa.Array, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges to remove, and the text of each. ``seen`` lists digests found earlier."""
    units = find_units(texts)
    size, n = units.size, len(units.doc)
    if not n:
        return (np.zeros(0, np.int64),) * 3
    flat = seen.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(seen), 0)))
    earlier = _own_key(flat, owner)
    in_line = np.diff(units.line)
    whole = np.repeat(_repeated(_own_key(units.line_digest, units.doc[units.line[:-1]]), earlier), in_line)
    repeated = _repeated(_own_key(units.digest, units.doc), earlier) & (size >= MIN_UNIT) | whole
    # A tiny piece of a line between two repeated units goes with them.
    tiny = (size < MIN_UNIT) & (np.repeat(in_line, in_line) > 1)
    inner = tiny[1:-1] & repeated[:-2] & repeated[2:] & (units.doc[:-2] == units.doc[2:])
    repeated[1:-1] |= inner
    run = _runs(repeated, units.doc)
    total = units.first[run[1:]] - units.first[run[:-1]]
    gone = np.repeat(repeated[run[:-1]] & (total >= min_words), np.diff(run)) | whole
    run = _runs(gone, units.doc)
    take = gone[run[:-1]]
    head, tail = run[:-1][take], run[1:][take]
    start = units.words.start[units.first[head]]
    after = np.append(units.words.start, len(texts.data))[units.first[tail]]
    end_of_text = texts.offsets[units.doc[head] + 1]
    last_word = units.words.end[units.first[tail] - 1]
    # A run that began inside a line leaves that line's break in place.
    breaks = np.append(units.new_line, True)[tail] & ~units.new_line[head]
    end = np.where(breaks, last_word, np.minimum(after, end_of_text))
    return start, end, units.doc[head]


def _cut(column: pa.Array, seen: pa.Array, min_words: int) -> tuple[pa.Array, pa.Array]:
    """The texts without the repeated runs, and the runs' places in the original, in characters."""
    texts_out, spans_out = [], []
    for texts in text_slices(column):
        start, end, doc = removed_ranges(texts, seen.slice(texts.first, len(texts)), min_words)
        change = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(change, start, 1)
        np.add.at(change, end, -1)
        keep = np.cumsum(change)[:-1] == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[texts.offsets].astype(np.int32)
        texts_out.append(pa.StringArray.from_buffers(len(texts), pa.py_buffer(kept), pa.py_buffer(texts.data[keep])))
        chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        origin = chars[texts.offsets[doc]]
        spans = pa.StructArray.from_arrays([pa.array(chars[start] - origin), pa.array(chars[end] - origin)], ["start", "end"])
        of = np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32)
        spans_out.append(pa.ListArray.from_arrays(pa.array(of), spans))
    text = pa.concat_arrays(texts_out)
    if column.null_count:
        text = pa.compute.if_else(column.is_valid(), text, pa.scalar(None, pa.string()))
    return text, pa.concat_arrays(spans_out)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus a column of what was cut.

    Whole lines go at any length; ``min_words`` holds for passages inside lines.
    The added column ``removed`` is an array of ``(start, end)`` character offsets into the
    original text. A null text stays null and an empty one empty. Rows that share a doc_id
    (repeated rows too) count as one document for what came first elsewhere, so they are cut
    alike; rows with a null doc_id come last and count as one document. Other columns pass
    through unchanged; an own column named ``removed`` is replaced.
    """
    digests = stored(unit_digests(docs), "units")
    each = digests.select("rank", F.explode("digests").alias("digest"))
    shared = each.groupBy("digest").agg(F.min("rank").alias("first"), F.max("rank").alias("last")).where("first < last")
    later = each.join(shared.select("digest", "first"), "digest").where("rank > first")
    seen = later.groupBy("rank").agg(F.collect_set("digest").alias("seen"))

    rest = [c for c in docs.columns if c not in ("text", "removed")]
    packed = docs.select(_rank(), F.struct(*[f"`{c}`" for c in rest]).alias("rest"), "text").join(seen, "rank", "left").select("rest", "text", "seen")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, removed = _cut(batch.column(1), batch.column(2), min_words)
        return pa.RecordBatch.from_arrays([batch.column(0), text, removed], ["rest", "text", "removed"])

    new = docs.sparkSession.createDataFrame([], "text string, removed array<struct<start:long,end:long>>").schema
    out = map_batches(packed, work, type(new)([packed.schema["rest"], *new.fields]))
    return out.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns if c != "removed"], "removed")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has: ``doc_id, text, removed``."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).withColumn("n_removed", F.size("removed"))
