"""Byte-level BPE: texts to token ids and back, with the ranks of a public vocabulary.

A text is cut where white space follows other characters; no match of the split pattern
crosses such a point. Most of the resulting words repeat, so each task folds the ranked
merges once over the byte arrays of the words it has not seen, all of them together, and
keeps the result. Decoding concatenates the tokens' byte strings.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from csvlake.llm.frames import map_batches, with_text_columns
from csvlake.llm.words import SPACE, RangeHash, Texts, take_lists, text_slices
from csvlake.sources.tables import load_table

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Words a task remembers before it starts afresh, and the longest it encodes with others.
REMEMBERED = 600_000
LONG = 256
_NONE = np.iinfo(np.int64).max


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (one base64 token and rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _after_wide_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a non-ASCII white-space character ends just before each position."""
    one, two, three = (data[np.maximum(at - k, 0)].astype(np.int64) for k in (1, 2, 3))
    pair = (two == 0xC2) & ((one == 0x85) | (one == 0xA0))
    code = (three << 16) | (two << 8) | one
    wide = (code >= 0xE28080) & (code <= 0xE2808A)
    return pair | wide | np.isin(code, [0xE19A80, 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080])


class BytePairEncoder:
    """Encodes with ``ranks``; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(PATTERN)
        self.single = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = {}
        for token, rank in ranks.items():
            for k in range(1, len(token)):
                left, right = ranks.get(token[:k]), ranks.get(token[k:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        # An open hash table in two arrays, at most a quarter full.
        self.bits = max(4, int(np.ceil(np.log2(len(pairs) * 4 + 4))))
        self.keys = np.full(1 << self.bits, -1)
        self.values = np.full(1 << self.bits, _NONE)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            lost = self.keys[at] != keys
            self.values[at[~lost]] = values[~lost]
            keys, values, at = keys[lost], values[lost], (at[lost] + 1) & ((1 << self.bits) - 1)
        self._forget()

    def _forget(self) -> None:
        self.known, self.row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.tokens, self.token_of = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = self._slot(keys)
        found = self.keys[at]
        out = np.where(found == keys, self.values[at], _NONE)
        more = np.flatnonzero((found != keys) & (found != -1))
        while len(more):
            at[more] = (at[more] + 1) & ((1 << self.bits) - 1)
            found = self.keys[at[more]]
            hit = found == keys[more]
            out[more[hit]] = self.values[at[more[hit]]]
            more = more[~hit & (found != -1)]
        return out

    def fold(self, data: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of byte strings: in each, merge the lowest-ranked pair until none is left."""
        ids, owner = self.single[data], np.repeat(np.arange(len(of) - 1), np.diff(of))
        done_ids, done_owner = [], []
        rank = np.full(len(ids), _NONE)
        same = owner[1:] == owner[:-1]
        rank[:-1][same] = self._rank(ids[:-1][same], ids[1:][same])
        while len(ids):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            # Rank and place in one number: the least has the lowest rank, leftmost.
            place = np.arange(len(ids))
            best = np.minimum.reduceat(np.where(rank == _NONE, _NONE, rank << 32 | place), first)
            size = np.diff(np.append(first, len(ids)))
            over = np.repeat(best == _NONE, size)
            done_ids.append(ids[over])
            done_owner.append(owner[over])
            at = best[best != _NONE] & 0xFFFFFFFF
            ids[at] = rank[at]
            keep = ~over
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            ids, owner, rank, at = ids[keep], owner[keep], rank[keep], moved[at]
            for spot in (at, at[at > 0] - 1):
                rank[spot] = _NONE
                spot = spot[spot + 1 < len(ids)]
                spot = spot[owner[spot] == owner[spot + 1]]
                rank[spot] = self._rank(ids[spot], ids[spot + 1])
        ids, owner = np.concatenate([*done_ids, ids]), np.concatenate([*done_owner, owner])
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.uint32), np.searchsorted(owner[order], np.arange(len(of)))

    def fold_long(self, text: bytes) -> list[int]:
        """The same for one long string, with a heap of its pairs."""
        ids: list[int] = self.single[np.frombuffer(text, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        parts = [text[i : i + 1] for i in range(len(text))]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (rank := self.ranks.get(parts[i] + parts[j])) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids)):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], parts[i], ids[j], after[i] = rank, parts[i] + parts[j], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [i for i in ids if i >= 0]

    def _learn(self, texts: Texts, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words that are new to this task."""
        # Words between white space keep apart when joined; the first or last of a text may not.
        alone = ~SPACE[texts.data[start]] | SPACE[texts.data[end - 1]] | _after_wide_space(texts.data, end)
        order = np.argsort(alone, kind="stable")
        start, end, hashes, n_joined = start[order], end[order], hashes[order], int((~alone).sum())
        bounds = np.concatenate([[0], np.cumsum(end - start)])
        data = texts.data[np.arange(bounds[-1]) + np.repeat(start - bounds[:-1], end - start)]
        whole = data.tobytes()
        parts = [whole[: bounds[n_joined]], *(whole[a:b] for a, b in zip(bounds[n_joined:-1], bounds[n_joined + 1 :], strict=True))]
        pieces = [piece for part in parts for piece in self.split.findall(part.decode("utf-8", "surrogateescape"))]
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        of = chars[np.concatenate([[0], np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))])]
        long = np.flatnonzero(np.diff(of) > LONG)
        if len(long):
            keep = np.ones(len(data), bool)
            for k in long:
                keep[of[k] : of[k + 1]] = False
            tokens, token_of = self.fold(data[keep], np.concatenate([[0], np.cumsum(keep)])[of])
            folded = {k: np.array(self.fold_long(data[of[k] : of[k + 1]].tobytes()), np.uint32) for k in long}
            tokens = np.concatenate([folded.get(k, tokens[token_of[k] : token_of[k + 1]]) for k in range(len(pieces))])
            size = np.diff(token_of)
            size[long] = [len(folded[k]) for k in long]
            token_of = np.concatenate([[0], np.cumsum(size)])
        else:
            tokens, token_of = self.fold(data, of)
        word_of = token_of[np.searchsorted(of, bounds)]
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.row = np.insert(self.row, at, len(self.token_of) - 1 + order)
        self.known = np.insert(self.known, at, hashes[order])
        self.token_of = np.concatenate([self.token_of, word_of[1:] + len(self.tokens)])
        self.tokens = np.concatenate([self.tokens, tokens])

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts, end to end, and where each text's begin."""
        space = SPACE[texts.data]
        cut = np.zeros(len(space), bool)
        cut[1:] = space[1:] & ~space[:-1]
        cut[texts.offsets[:-1][texts.offsets[:-1] < len(cut)]] = True
        start = np.flatnonzero(cut)
        inner = ~np.isin(start, texts.offsets)
        start = start[~(inner & _after_wide_space(texts.data, start))]
        end = np.append(start[1:], len(cut)) if len(start) else start
        found, at, back = np.unique(RangeHash(texts)(start, end), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.known, found)
        new = np.append(self.known, 0)[place] != found
        new |= place == len(self.known)
        if new.any():
            self._learn(texts, start[at[new]], end[at[new]], found[new])
        place = np.searchsorted(self.known, found)
        ids, of = take_lists(self.tokens, self.token_of, self.row[place][back])
        return ids, of[np.searchsorted(start, texts.offsets)]


class BytePairDecoder:
    """Concatenates the byte strings of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.of = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])

    def decode(self, ids: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, byte_of = take_lists(self.bytes, self.of, ids.astype(np.int64))
        return data, byte_of[of]


def _binary(data: np.ndarray, of: np.ndarray) -> pa.Array:
    return pa.BinaryArray.from_buffers(pa.binary(), len(of) - 1, [None, pa.py_buffer(of.astype(np.int32)), pa.py_buffer(data)])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids``: little-endian unsigned 32-bit token ids.

    A null or empty text has no tokens. Special tokens in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(column: pa.Array) -> list[pa.Array]:
        encoder = made_once(BytePairEncoder, shared)
        counts, ids = [], []
        for texts in text_slices(column):
            flat, of = encoder.encode(texts)
            counts.append(np.diff(of))
            ids.append(_binary(flat.astype("<u4").view(np.uint8), of * 4))
        return [pa.array(np.concatenate(counts)), pa.concat_arrays(ids)]

    return with_text_columns(docs, work, "n_tokens long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    kept = encoded.select(*[c for c in encoded.columns if c != "decoded"])
    at = kept.columns.index("ids")

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        decoder = made_once(BytePairDecoder, shared)
        parts = []
        for texts in text_slices(batch.column(at).fill_null(b"")):
            data, of = decoder.decode(texts.data.view("<u4"), texts.offsets // 4)
            parts.append(_binary(data, of))
        return pa.RecordBatch.from_arrays([*batch.columns, pa.concat_arrays(parts)], [*batch.schema.names, "decoded"])

    return map_batches(kept, work, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))


_made: dict[type, tuple[dict[bytes, int], object]] = {}


def made_once(kind: type, shared: Broadcast):
    """The encoder or decoder of this Python worker; an encoder keeps the words it has learnt."""
    ranks = shared.value
    if kind not in _made or (_made[kind][0] is not ranks and _made[kind][0] != ranks):
        _made[kind] = ranks, kind(ranks)
    return _made[kind][1]


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    ``tokenizer_dir`` holds the rank file and defaults to the variable TOKENIZER_DIR.
    """
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    coded = decode(encode(docs, ranks).select("doc_id", "n_tokens", "ids"), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
