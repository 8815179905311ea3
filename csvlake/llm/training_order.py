"""Token sequences in a random but repeatable training order, as fixed-stride shard files.

Each document's tokens, closed by an end token, are cut into sequences of equal length. A
keyed Feistel network with cycle-walking permutes all (document, sequence) places, so where
a sequence goes depends on the key alone and no task needs to know the others' sequences. A
shard is a range of permuted places. Shards in order hold the training order, and every
record has the same length, so a reader finds any global slot by arithmetic and reads on.

Record: document id (8 bytes), sequence number and token count (4 bytes each), the token ids
(2 bytes each, the rest filled with the end token), and a closing line feed. Integers are
little-endian. Spark's own text writer stores the records, so shards can be on any storage
that Spark writes, and a failed task leaves no partial shard.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from csvlake.llm.byte_pairs import RANK_FILE, BytePairEncoder, load_ranks, made_once
from csvlake.llm.frames import map_batches
from csvlake.llm.words import list_column, mix, text_slices
from csvlake.session import new_run_dir
from csvlake.sources.tables import load_table

LENGTH = 256
SHARD_BYTES = 32 << 20
HEADER = 16
#: Up to this number of shards, their first slots (200 bytes each) are sent to every task.
BROADCAST_SHARDS = 50_000
_ROUNDS = 6


def permute(places: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to ``places``.

    The Feistel network permutes the next even power of two; a result beyond ``size`` goes
    through it again until it lies inside.
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key & (1 << 64) - 1) + np.arange(1, _ROUNDS + 1, dtype=np.uint64))
    out = places.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for k in keys:
            left, right = right, left ^ (mix(right ^ k) & mask)
        out[todo] = left << half | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def write_training_order(docs: DataFrame, ranks: dict[bytes, int], path: str, key: int = 0, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the sequences of ``docs(doc_id, text)`` in the order of ``key`` under ``path``.

    A null or empty text has one sequence, of the end token. Documents with the same id, or
    with none, share a place and follow one another in the order of their sequences. Token
    ids must be below 65,536.
    """
    end = max(ranks.values()) + 1
    size = F.octet_length(F.coalesce("text", F.lit("")))
    low, high, longest, total = docs.agg(F.min("doc_id"), F.max("doc_id"), F.max(size), F.sum(size)).first()
    low, high = low or 0, high or 0
    parts = (longest or 0) // length + 1
    n_docs = min(high - low + 2, (1 << 62) // parts)
    places = n_docs * parts
    stride = HEADER + 2 * length + 1
    # A token has two bytes, and stands for two bytes of text or more in most languages.
    shards = max(1, -(-(total or 0) // shard_bytes))
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder, out = made_once(BytePairEncoder, shared), []
        ids_of = batch.column(0)
        given = np.asarray(ids_of.fill_null(0)).astype(np.int64)
        number = np.where(np.asarray(ids_of.is_null()), n_docs - 1, (given - low) % n_docs)
        for texts in text_slices(batch.column(1)):
            ids, of = encoder.encode(texts)
            count = np.diff(of) + 1
            n = -(-count // length)
            first = np.concatenate([[0], np.cumsum(n)])
            owner = np.repeat(np.arange(len(texts)), n)
            part = np.arange(first[-1]) - first[owner]
            records = np.zeros(first[-1], [("doc", "<i8"), ("part", "<i4"), ("count", "<i4"), ("tokens", "<u2", (length,))])
            tokens = np.full(first[-1] * length, end, np.uint16)
            tokens[np.arange(len(ids)) + np.repeat(first[:-1] * length - of[:-1], np.diff(of))] = ids
            records["doc"], records["part"], records["tokens"] = given[texts.first + owner], part, tokens.reshape(-1, length)
            records["count"] = np.minimum(length, count[owner] - part * length)
            place = permute(number[texts.first + owner] * parts + part, places, key)
            data = records.view(np.uint8)
            offsets = np.arange(len(records) + 1, dtype=np.int32) * (stride - 1)
            rows = pa.BinaryArray.from_buffers(pa.binary(), len(records), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
            out.append(pa.RecordBatch.from_arrays([pa.array(place), rows], ["place", "record"]))
        return pa.concat_batches(out)

    rows = map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "place long, record binary")
    shard = F.least(F.floor(F.col("place") / F.lit(places / shards)), F.lit(shards - 1)).cast("int")
    ordered = rows.repartitionById(shards, shard).sortWithinPartitions("place", "record")
    ordered.select(F.col("record").cast("string")).write.option("lineSep", "\n").text(path)


def read_training_order(spark: SparkSession, path: str, length: int = LENGTH) -> DataFrame:
    """Sequences under ``path`` with their global slots: where to find and resume each.

    Returns ``slot, shard, offset, doc_id, part, n_tokens, tokens``.
    """
    stride = HEADER + 2 * length + 1
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    sizes = files.select("path", (F.col("length") / stride).cast("long").alias("n"))
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        kind = np.dtype([("doc", "<i8"), ("part", "<i4"), ("count", "<i4"), ("tokens", "<u2", (length,)), ("end", "u1")])
        out = []
        for path, content in zip(*batch.columns, strict=True):
            records = np.frombuffer(content.as_buffer(), kind)
            n, size = len(records), records["count"].astype(np.int64)
            flat = records["tokens"][np.arange(length) < size[:, None]]
            tokens = list_column(flat, np.concatenate([[0], np.cumsum(size)]), pa.int32())
            at = np.arange(n)
            name = pa.array([path.as_py()]).take(pa.array(np.zeros(n, np.int32)))
            out.append(pa.RecordBatch.from_arrays([pa.array(at), name, pa.array(at * stride), pa.array(records["doc"]), pa.array(records["part"]), pa.array(records["count"]), tokens], names))
        return pa.concat_batches(out)

    names = ["record", "path", "offset", "doc_id", "part", "n_tokens", "tokens"]
    schema = "record long, path string, offset long, doc_id long, part int, n_tokens int, tokens array<int>"
    # Joined after the records are read, so that no shard's content is shuffled.
    starts = F.broadcast(starts) if sizes.count() <= BROADCAST_SHARDS else starts
    records = map_batches(files.select("path", "content"), work, schema).join(starts, "path")
    return records.select((F.col("first") + F.col("record")).alias("slot"), F.regexp_extract("path", "[^/]*$", 0).alias("shard"), *names[2:])


def training_order(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all ``documents`` as training shards and list every sequence with its slot."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    path = new_run_dir(spark, "training-order")
    write_training_order(load_table(spark, base_dir, "documents"), ranks, path)
    return read_training_order(spark, path).drop("tokens")
