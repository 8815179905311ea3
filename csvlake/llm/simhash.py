"""SimHash fingerprints of whole texts, and the documents that they link.

A fingerprint has 64 bits, each the majority of that bit over the hashes of a text's runs of
four words. Documents are linked if their fingerprints differ in at most four bits, and the
links' connected components are found over distinct fingerprints.

The search is a self-join of binary tries. Two nodes of a trie are visited together, and a
pair is left as soon as its bits differ in too many places. To spread one trie over many
tasks, the 64 bits are cut into six blocks: four differing bits leave at least two blocks
equal, so each choice of two blocks gives small tries of fingerprints that are equal there.
A trie that is too large for one task is divided again by its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import components, map_batches, stored
from csvlake.llm.words import LOWER, Texts, find_words, text_slices
from csvlake.sources.tables import load_table

SHINGLE = 4
SEED = 42
MAX_BITS = 4
#: Most fingerprints of a trie that one task joins with itself.
TRIE_SIZE = 1024
_U = np.uint64


def _bit_counts(hashes: np.ndarray, of: np.ndarray) -> np.ndarray:
    """How many of each text's hashes have each bit set (texts x 64); no text may be empty."""
    # Bytes of one integer count eight bits at once, over blocks too short to overflow.
    size = np.diff(of)
    blocks = -(-size // 255)
    at = np.repeat(of[:-1], blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    out = np.empty((len(size), 8, 8), np.int64)
    for k in range(8):
        lanes = np.add.reduceat(hashes >> _U(k) & _U(0x0101010101010101), at).view(np.uint8).reshape(-1, 8)
        out[:, :, k] = np.add.reduceat(lanes.astype(np.int64), np.cumsum(blocks) - blocks, axis=0)
    return out.reshape(len(size), 64)


def fingerprints(texts: Texts) -> np.ndarray:
    """Fingerprint of each text; zero for a text without words."""
    words = find_words(texts)
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    # The words of all texts in one line, with one space after each.
    size = words.end - words.start + 1
    at = np.concatenate([[0], np.cumsum(size)])
    line = LOWER[texts.data[np.minimum(np.arange(at[-1]) + np.repeat(words.start - at[:-1], size), len(texts.data) - 1)]]
    line[at[1:] - 1] = 32
    count = np.diff(words.of)
    n = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    of = np.concatenate([[0], np.cumsum(n)])
    first = np.repeat(words.of[:-1] - of[:-1], n) + np.arange(of[-1])
    last = np.minimum(first + SHINGLE, np.repeat(words.of[1:], n))
    data, digest = line.tobytes(), xxhash.xxh64_intdigest
    runs = zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in runs), np.uint64, of[-1])
    full = n > 0
    counts = _bit_counts(hashes, np.concatenate([[0], np.cumsum(n[full])]))
    majority = 2 * counts > n[full][:, None]
    out[full] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same of ``n`` members as the links (a, b), at most one for each."""
    label = np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
    member = np.flatnonzero(label != np.arange(n))
    return member, label[member]


def join_tries(group: np.ndarray, bits: np.ndarray, fixed: int = 0, budget: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect fingerprints of the same group that differ in at most ``budget`` bits.

    ``bits`` are distinct and ascending within each run of equal ``group``. All tries are
    traversed at once, level by level. A node is a range of ``bits``; ``fixed`` has the bits
    in which no two of a group differ.
    """
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    last = np.concatenate([first[1:], [len(group)]])
    many = last - first > 1
    a, a_end = first[many], last[many]
    b, b_end, errors = a, a_end, np.zeros(len(a), np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for bit in range(63, -1, -1):
        if fixed >> bit & 1 or not len(a):
            continue
        ones = np.concatenate([[0], np.cumsum(bits >> _U(bit) & _U(1), dtype=np.int64)])
        a_half, b_half = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        other = a != b  # a node paired with itself has its two halves as a pair only once
        a, a_end, b, b_end, errors = (
            np.concatenate(x)
            for x in (
                (a, a_half, a, a_half[other]),
                (a_half, a_end, a_half, a_end[other]),
                (b, b_half, b_half, b[other]),
                (b_half, b_end, b_end, b_half[other]),
                (errors, errors, errors + 1, errors[other] + 1),
            )
        )
        n = np.minimum(a_end - a, b_end - b)
        keep = (errors <= budget) & (n > 0) & ((a != b) | (n > 1))
        single = keep & (a_end - a == 1) & (b_end - b == 1)
        x, y = a[single], b[single]
        near = np.bitwise_count(bits[x] ^ bits[y]) <= budget
        found.append((x[near], y[near]))
        keep &= ~single
        a, a_end, b, b_end, errors = a[keep], a_end[keep], b[keep], b_end[keep], errors[keep]
    x, y = (np.concatenate(side) for side in zip(*found, strict=True))
    return _forest(len(bits), x, y)


def _divide(mask: int) -> list[int]:
    """Masks that add to ``mask`` each choice of two of six blocks of the remaining bits."""
    free = [i for i in range(64) if not mask >> i & 1]
    blocks = [sum(1 << int(i) for i in part) for part in np.array_split(free, MAX_BITS + 2)]
    return [mask | x | y for x, y in combinations(blocks, 2)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _join_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows ``(mask, bits)`` that come sorted by group.

    Groups above ``TRIE_SIZE`` pass through as ``(null, bits, mask)`` for another division.
    """
    names = ["a", "b", "mask"]

    def links(mask: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        fixed = np.bitwise_and.reduce(mask)
        key = bits & mask
        group = np.cumsum(np.concatenate([[False], (key[1:] != key[:-1]) | (mask[1:] != mask[:-1])]))
        size = np.bincount(group)[group]
        small = size <= TRIE_SIZE
        found = []
        # Tries that are joined together have at most about TRIE_SIZE squared pairs.
        part = np.cumsum(size[small])[np.searchsorted(group[small], group[small])] // TRIE_SIZE**2
        for own in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
            x, y = join_tries(group[small][own], bits[small][own], int(fixed))
            found.append((bits[small][own][x], bits[small][own][y]))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        rest, of = bits[~small].view(np.int64), mask[~small].view(np.int64)
        absent = np.arange(len(a) + len(rest)) < len(a)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate([a, rest])),
                pa.array(np.concatenate([b, rest]), mask=~absent),
                pa.array(np.concatenate([a, of]), mask=absent),
            ],
            names,
        )

    mask, bits, open_key = np.zeros(0, np.uint64), np.zeros(0, np.uint64), None
    for batch in batches:
        new_mask, new_bits = (np.asarray(batch.column(k)).view(np.uint64) for k in (0, 1))
        if open_key is not None:
            # The rest of a large group needs no room: its rows go on as they come.
            same = (new_mask == open_key[0]) & ((new_bits & new_mask) == open_key[1])
            if same.any():
                rest = new_bits[same].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(rest), pa.nulls(len(rest), pa.int64()), pa.array(new_mask[same].view(np.int64))], names)
            if same.all():
                continue
            new_mask, new_bits, open_key = new_mask[~same], new_bits[~same], None
        mask, bits = np.concatenate([mask, new_mask]), np.concatenate([bits, new_bits])
        if len(bits) < 16 * TRIE_SIZE:
            continue
        last = (mask == mask[-1]) & ((bits & mask) == (bits[-1] & mask[-1]))
        if last.sum() > TRIE_SIZE:
            open_key = mask[-1], bits[-1] & mask[-1]
            last[:] = False
        if not last.all():
            yield links(mask[~last], bits[~last])
        mask, bits = mask[last], bits[last]
    if len(bits):
        yield links(mask, bits)


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect the ``distinct(bits)`` fingerprints at most four bits apart."""
    rows, links = distinct.select(F.lit(0).cast("long").alias("mask"), "bits"), None
    masks = {0}
    while masks:
        divided = {m: _divide(m & (1 << 64) - 1) for m in masks}
        choices = F.create_map(*[x for m, parts in divided.items() for x in (F.lit(m).cast("long"), F.array(*[F.lit(_signed(p)).cast("long") for p in parts]))])
        spread = rows.select(F.explode(choices[F.col("mask")]).alias("mask"), "bits").distinct()
        key = F.col("bits").bitwiseAND(F.col("mask"))
        tries = spread.repartition("mask", key).sortWithinPartitions("mask", key, F.col("bits") < 0, "bits")
        found = stored(tries.mapInArrow(_join_sorted, "a long, b long, mask long"), "fingerprint-links")
        own = found.where("mask is null").select("a", "b")
        links = own if links is None else links.union(own)
        rows = found.where("mask is not null").select("mask", F.col("a").alias("bits"))
        masks = {r.mask for r in rows.select("mask").distinct().collect()}
    return links


def linked_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs(doc_id, text)``.

    The component id is the least doc_id that is reachable over links, null only if no row of
    the component has an id. Texts without words (null and empty ones too) have fingerprint
    zero and are linked like any other. Repeated rows stay; other columns are not read.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.concatenate([fingerprints(t) for t in text_slices(batch.column(1))])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    marked = stored(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, bits long"), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    found = components(fingerprint_links(distinct.select("bits"))).withColumnRenamed("node", "bits")
    placed = distinct.join(found, "bits", "left").select("bits", "least", F.coalesce("component", "bits").alias("component"))
    placed = stored(placed, "placed-fingerprints")
    least = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = stored(placed.join(least, "component").select("bits", "component_id"), "component-ids")
    return marked.join(ids, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every row of the ``documents`` table."""
    return linked_fingerprints(load_table(spark, base_dir, "documents"))
