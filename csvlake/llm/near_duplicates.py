"""Near-duplicate documents by weighted Jaccard similarity of word-shingle multisets.

Signatures follow BagMinHash: every shingle owns Poisson processes over its weight axis,
one for each dyadic weight range (0, 1], (1, 2], (2, 4], ... A text with the shingle ``w``
times takes the points whose weight level is at most ``w``, and each point falls in one
register. Two texts agree in a register with probability sum(min) / sum(max), the weighted
Jaccard similarity. Only points before a time at which all registers are filled need to be
drawn, so a long text costs one draw for each shingle.

Registers are banded, texts that share a band are compared, and a pair counts if the exact
multiset overlap reaches the threshold. Classes are the connected components of these links,
so texts that are linked already need no comparison: each band starts with the text that has
most in common with others, and goes on with further texts until all that are left are linked.
Most pairs below the threshold are told without their texts. Each text has a sketch of 512
bits, and two sketches differ in no more bits than the texts have shingles that only one of
them has. In large bands, shingles that no other text has also bound what a text can have in
common with others, so texts that merely share a passage leave uncompared.
Texts equal but for case and punctuation are one node from the start, so thousands of copies
make one comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import components, map_batches, stored
from csvlake.llm.words import ALNUM, LOWER, RangeHash, Texts, Words, find_words, mix, shingles, text_slices
from csvlake.sources.tables import load_table

SHINGLE = 5
BANDS, ROWS = 24, 5
#: Bands with more texts than this are thinned out by their texts' own shingles.
LARGE = 32
#: Size (log2 of its bits, 4 MB) of the bitmap that tells tasks which texts may be compared.
MARK_BITS = 25
#: Integers of a text's sketch.
SKETCH = 8
_U = np.uint64


def word_hashes(texts: Texts) -> tuple[Words, np.ndarray]:
    """Words without punctuation and ASCII case, and their hashes."""
    words = find_words(texts, ALNUM)
    return words, RangeHash(texts, LOWER)(words.start, words.end)


def weighted(doc: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (doc, item) pairs and how often each occurs."""
    key = mix(items + doc.astype(_U) * _U(0x9E3779B97F4A7C15))
    _, at, count = np.unique(key, return_index=True, return_counts=True)
    return doc[at], items[at], count


def bag_signatures(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n_docs: int, size: int) -> np.ndarray:
    """BagMinHash registers (n_docs x size) of weighted items; every doc needs an item."""
    registers = np.full(n_docs * size, np.iinfo(np.uint64).max, _U)
    total = np.bincount(doc, weight, n_docs)
    # A process for each item and dyadic weight range that its weight reaches into.
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    who = np.repeat(np.arange(len(doc)), levels)
    level = np.arange(len(who)) - np.repeat(np.cumsum(levels) - levels, levels)
    base = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1.0, base)
    seed, owner, most = mix(item[who] + level.astype(_U) * _U(0xD6E8FEB86659FD93)), doc[who], weight[who]
    until = size * (np.log(size) + 2) / np.maximum(total, 1)
    todo = np.arange(len(who))
    while len(todo):
        time, step, live = np.zeros(len(todo)), 0, todo
        while len(live):
            more = 4 if step else 1
            draws = mix(seed[live][:, None] + np.arange(step, step + more, dtype=_U) * _U(0xA0761D6478BD642F))
            gaps = -np.log(((draws >> _U(11)).astype(np.float64) + 1) * 2.0**-53) / width[live][:, None]
            times = time[:, None] + np.cumsum(gaps, axis=1)
            point = mix(draws ^ _U(0xE7037ED1A0B428DB))
            at = base[live][:, None] + width[live][:, None] * (((point >> _U(32)).astype(np.float64) + 1) * 2.0**-32)
            take = (times < until[owner[live]][:, None]) & (np.ceil(at) <= most[live][:, None])
            row, _ = np.nonzero(take)
            value = (times[take].astype(np.float32).view(np.uint32).astype(_U) << _U(32)) | (point[take] >> _U(32))
            np.minimum.at(registers, owner[live][row] * size + (point[take] & _U(0xFFFFFFFF)).astype(np.int64) % size, value)
            time, step = times[:, -1], step + more
            on = time < until[owner[live]]
            live, time = live[on], time[on]
        open_docs = (registers.reshape(n_docs, size) == np.iinfo(np.uint64).max).any(axis=1) & (total > 0)
        until = until * 2
        todo = np.flatnonzero(open_docs[owner])
    return registers.reshape(n_docs, size)


def _sketches(doc: np.ndarray, item: np.ndarray, weight: np.ndarray, n_docs: int) -> np.ndarray:
    """A sketch of each text: every occurrence of a shingle turns one bit."""
    of = np.repeat(np.arange(len(doc)), weight)
    time = np.arange(len(of)) - np.repeat(np.cumsum(weight) - weight, weight)
    bit = mix(item[of] + time.astype(_U) * _U(0xE7037ED1A0B428DB)) % _U(64 * SKETCH)
    turns = np.bincount(doc[of] * 64 * SKETCH + bit.astype(np.int64), minlength=n_docs * 64 * SKETCH)
    return np.packbits((turns & 1).astype(np.uint8)).view(np.int64).reshape(n_docs, SKETCH)


def _bands(texts: Texts, bands: int, rows: int) -> tuple[np.ndarray, ...]:
    words, hashes = word_hashes(texts)
    items, of = shingles(words, hashes, SHINGLE)
    n = len(texts)
    full = np.diff(of) > 0
    # The node: a hash of the whole word sequence.
    place = np.arange(len(words)) - np.repeat(words.of[:-1], np.diff(words.of))
    sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(hashes + mix(place)), dtype=_U)])
    node = mix(sums[words.of[1:]] - sums[words.of[:-1]]).view(np.int64)
    rank = np.cumsum(full) - 1
    doc, item, weight = weighted(np.repeat(rank, np.diff(of)), items)
    keys, sketches = np.zeros((n, bands), np.int64), np.zeros((n, SKETCH), np.int64)
    if full.any():
        sketches[full] = _sketches(doc, item, weight, int(full.sum()))
        signature = bag_signatures(doc, item, weight, int(full.sum()), bands * rows).reshape(-1, bands, rows)
        factors = mix(np.arange(1, rows + 1)) | _U(1)
        keys[full] = mix((mix(signature) * factors).sum(axis=2, dtype=_U) + np.arange(bands, dtype=_U)).view(np.int64)
    return full, node, keys, np.diff(of), sketches


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(doc_id, text_key, node, size, sketch, bands)`` for each row; node is null for a text without words.

    ``size`` counts the text's shingles.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = [_bands(t, bands, rows) for t in text_slices(batch.column(1))]
        full, node, keys, size, sketches = (np.concatenate(x) for x in zip(*parts, strict=True))
        of = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(of), pa.array(keys[full].ravel()))
        sketch = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * SKETCH), pa.array(sketches.ravel()))
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(node, mask=~full), pa.array(size), sketch, lists],
            ["doc_id", "text_key", "node", "size", "sketch", "bands"],
        )

    rows_in = docs.select(F.col("doc_id").cast("long"), "text", text_key())
    return map_batches(rows_in, work, "doc_id long, text_key long, node long, size long, sketch array<long>, bands array<long>")


def text_key() -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64("text").alias("text_key")


def _marks(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size in which the bit of every one of ``nodes(node)`` is set.

    Other nodes may share a bit with one of these, the more of them there are.
    """
    place = F.col("node").bitwiseAND((1 << MARK_BITS) - 1) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    found = nodes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(bits).toArrow()
    marks = np.zeros((1 << MARK_BITS - 15, 4096), np.uint8)
    for bucket, part in zip(found["bucket"], found["bits"], strict=True):
        marks[bucket.as_py() - 1] = np.frombuffer(part.as_buffer(), np.uint8)
    return marks.ravel()


def _node_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(node, text)`` with one text for each node of ``wanted(node)``.

    Tasks leave out texts that the bitmap rules out, and further copies within a batch, so
    that neither is shuffled. The join then takes out what only shares a bit.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_marks(wanted))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        nodes = []
        for texts in text_slices(batch.column(0)):
            words, hashes = word_hashes(texts)
            place = np.arange(len(words)) - np.repeat(words.of[:-1], np.diff(words.of))
            sums = np.concatenate([np.zeros(1, _U), np.cumsum(mix(hashes + mix(place)), dtype=_U)])
            nodes.append(mix(sums[words.of[1:]] - sums[words.of[:-1]]).view(np.int64))
        node, at = np.unique(np.concatenate(nodes), return_index=True)
        bit = node & (1 << MARK_BITS) - 1
        marked = shared.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
        return pa.RecordBatch.from_arrays([pa.array(node[marked]), batch.column(0).take(pa.array(at[marked]))], ["node", "text"])

    found = map_batches(docs.select("text"), work, "node long, text string")
    return found.join(wanted, "node", "left_semi").groupBy("node").agg(F.min("text").alias("text"))


def multiset_similarity(a: Texts, b: Texts) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of text i of ``a`` and of ``b``."""
    sides = []
    for texts in (a, b):
        items, of = shingles(*word_hashes(texts), SHINGLE)
        doc = np.repeat(np.arange(len(texts)), np.diff(of))
        key = mix(items + doc.astype(_U) * _U(0x9E3779B97F4A7C15))
        sides.append((*np.unique(key, return_index=True, return_counts=True), doc, np.diff(of)))
    (ka, ia, ca, doc, na), (kb, _, cb, _, nb) = sides
    _, i, j = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared = np.bincount(doc[ia[i]], np.minimum(ca[i], cb[j]), len(a))
    return shared / np.maximum(na + nb - shared, 1)


def _verified(pairs: DataFrame, threshold: float) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keep = []
        for a in text_slices(batch.column(2)):
            (b,) = text_slices(batch.column(3).slice(a.first, len(a)), 1 << 62)
            keep.append(multiset_similarity(a, b) >= threshold)
        return batch.select([0, 1]).filter(pa.array(np.concatenate(keep)))

    return map_batches(pairs.select("a", "b", "text_a", "text_b"), work, "a long, b long")


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs(a, b)`` of nodes whose ``texts(node, text)`` reach the threshold."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return _verified(pairs.join(left, "a").join(right, "b"), threshold)


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """``(band, node, size, sketch, weight)`` of bands with several of ``nodes(node, size, sketch, bands)``.

    The weight of a node counts the nodes in all its bands. The original of many edited copies
    shares more bands with them than they do with each other, so it has the greatest.
    """
    banded = nodes.select("node", "size", "sketch", F.explode("bands").alias("band"))
    sizes = banded.groupBy("band").agg(F.count("*").alias("together")).where("together > 1")
    shared = stored(banded.join(sizes, "band"), "shared")
    return shared.select("band", "node", "size", "sketch").join(shared.groupBy("node").agg(F.sum("together").alias("weight")), "node")


def _may_reach(threshold: float, common: Column, size: Column, other_size: Column) -> Column:
    """Whether texts of these sizes with at most ``common`` shingles in common can reach the threshold."""
    return common * (1 + threshold) >= threshold * (size + other_size) - 1e-6


def _close(threshold: float, a: str, b: str) -> Column:
    """Whether the sketches of ``a`` and ``b`` differ little enough for their texts to reach the threshold."""
    differ = sum((F.bit_count(F.col(f"{a}sketch")[k].bitwiseXOR(F.col(f"{b}sketch")[k])) for k in range(SKETCH)), F.lit(0))
    return differ * (1 + threshold) <= (1 - threshold) * (F.col(f"{a}size") + F.col(f"{b}size")) + 1e-6


def _open_bands(members: DataFrame, threshold: float) -> DataFrame:
    """The ``members`` of bands with several parts, and each band's largest part.

    Members that can't reach the threshold even with the smallest text of their band are left out.
    """
    parts = members.groupBy("band", "part").agg(F.count("*").alias("n"), F.max("weight").alias("weight"), F.min("size").alias("least"))
    largest = F.max_by("part", F.struct("n", -F.col("weight"), "part")).alias("largest")
    bands = parts.groupBy("band").agg(largest, F.min("least").alias("least"), F.count("*").alias("parts")).where("parts > 1")
    return members.join(bands.drop("parts"), "band").where(_may_reach(threshold, F.col("common"), F.col("size"), F.col("least"))).drop("least")


def _with_bounds(members: DataFrame, texts: DataFrame) -> DataFrame:
    """``members`` with ``common`` lowered to the shingles that a text shares with any other in large bands."""
    large = members.groupBy("band").agg(F.count("*").alias("n")).where(F.col("n") > LARGE).select("band", F.lit(True).alias("large"))
    marked = stored(members.join(large, "band", "left"), "marked")
    nodes = marked.where("large").select("node").distinct()

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for part in text_slices(batch.column(1)):
            items, of = shingles(*word_hashes(part), SHINGLE)
            doc, item, count = weighted(np.repeat(np.arange(len(part)), np.diff(of)), items)
            rows.append((np.asarray(batch.column(0))[part.first + doc], item.view(np.int64), count))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows, strict=True)], ["node", "item", "times"])

    items = map_batches(texts.join(nodes, "node", "left_semi"), work, "node long, item long, times long")
    each = items.groupBy("item").agg(F.count("*").alias("texts"), F.min("node").alias("node"), F.sum("times").alias("times"))
    own = stored(each.where("texts = 1").groupBy("node").agg(F.sum("times").alias("own")), "own-shingles")
    common = F.when(F.col("large"), F.col("size") - F.coalesce("own", F.lit(0))).otherwise(F.col("size"))
    return marked.join(own, "node", "left").withColumn("common", common).drop("large", "own")


def _linked(shared: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Components ``(node, component)`` of the similar nodes among those that share a band.

    In each pass some nodes of each band are compared with all others there that are not linked
    to them, and then leave the band. One of two nodes in different parts is outside the largest
    part, so only those take a turn. Their number grows from pass to pass, which keeps the
    passes few in a large band of unlike texts.
    """
    members, turns = shared.withColumns({"common": F.col("size"), "part": F.col("node")}), 1
    compared, links, found = None, None, None
    while not (members := stored(_open_bands(members, threshold), "members")).isEmpty():
        if turns == 64:
            members = stored(_open_bands(_with_bounds(members.drop("largest"), texts), threshold), "members")
        block = F.pmod(F.xxhash64("node", F.lit(turns)), F.lit(turns)).alias("block")
        first = F.max_by(F.struct("node", "part", "size", "common", "sketch"), F.struct("weight", "node")).alias("first")
        firsts = stored(members.where("part <> largest").groupBy("band", block).agg(first).select("band", "first"), "firsts")
        able = _may_reach(threshold, F.least("common", "first.common"), F.col("size"), F.col("first.size")) & _close(threshold, "", "first.")
        pairs = members.join(firsts, "band").where((F.col("part") != F.col("first.part")) & able)
        pairs = pairs.select(F.least("node", "first.node").alias("a"), F.greatest("node", "first.node").alias("b")).distinct()
        pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "pairs")
        compared = pairs if compared is None else compared.union(pairs)
        similar = stored(_similar(pairs, texts, threshold), "similar")
        if found is None or not similar.isEmpty():
            links = similar if links is None else links.union(similar)
            found = components(links)
        members = members.join(firsts.select("band", F.col("first.node").alias("node")), ["band", "node"], "left_anti")
        members = members.drop("part", "largest").join(found, "node", "left")
        members = members.withColumn("part", F.coalesce("component", "node")).drop("component")
        turns *= 64
    return found if found is not None else components(shared.select(F.col("node").alias("a"), F.col("node").alias("b")))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Near-duplicate class of every row of ``docs(doc_id, text)``.

    Returns ``doc_id, text_key, node, class_id, class_size``. The class id is the least
    doc_id of the class (null ids come last), and class_size counts its rows. ``node`` is
    equal within a class. A text of one to four words is one shingle. A null text, or one
    without letters or digits, has no node and is a class of its own. Repeated rows are in
    the same class. Other columns are not read.
    """
    signed = stored(signatures(docs, bands, rows), "signatures")
    nodes = signed.where("node is not null").select("node", "size", "sketch", "bands").dropDuplicates(["node"])
    shared = stored(_shared_bands(nodes), "bands")
    texts = stored(_node_texts(docs, stored(shared.select("node").distinct(), "wanted")), "texts")
    found = _linked(shared, texts, threshold)

    members = signed.join(found, "node", "left").select("doc_id", "text_key", F.coalesce("component", "node").alias("node"))
    # Both are stored, so that classes are counted where their rows lie, and the join can split a large class.
    members = stored(members, "members")
    sizes = members.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    sizes = stored(sizes.where("class_size > 1"), "sizes")
    return members.join(sizes, "node", "left").select(
        "doc_id",
        "text_key",
        "node",
        F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every row of the ``documents`` table."""
    return near_duplicate_classes(load_table(spark, base_dir, "documents")).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of each near-duplicate class, with all columns of ``docs``.

    The row with the least doc_id stays; of repeated rows with that id, one stays. Texts
    without words all stay.
    """
    classes = stored(near_duplicate_classes(docs, threshold), "classes")
    firsts = classes.where("node is not null and doc_id <=> class_id")
    firsts = firsts.groupBy("node").agg(F.min("text_key").alias("text_key"), F.min("class_id").alias("id"), F.count("*").alias("rows"))
    kept = firsts.select("id", F.col("text_key").alias("key"), "rows")
    wordless = classes.where("node is null").select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.lit(1).alias("rows"))
    kept = stored(kept.union(wordless.distinct()), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_key())
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    once = rows.where("rows = 1").select("row.*")
    return once.union(rows.where("rows > 1").dropDuplicates(["doc_id", "text_key"]).select("row.*"))
