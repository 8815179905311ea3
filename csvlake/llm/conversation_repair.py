"""Cheapest repair of conversations to the order ``system? (user assistant)+``.

Each turn is kept, given another role or deleted, and empty turns may be inserted. A turn
becomes a symbol of its role and its fault, and equal consecutive symbols become a run. The
cost of a run is a min-plus matrix between the places in the expected order where it may
begin and end. Binary powers of these matrices are cached, so that a run of any length takes
few products. The choices are then unrolled from the costs into one letter for each edit.

The turns of a conversation reach one task as a sorted stream of a few bytes each, and later
as a stream of texts; no task holds a conversation's texts at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from csvlake.llm.frames import stored

SPACES = " \t\n\x0b\x0c\r"
#: Faults of a turn; the first that holds counts.
SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
#: Places in the expected order: before the first turn, after system, user and assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
OTHER = START
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT, RENAME, DELETE, CUT_OFF = 2, 2, 3, 1
#: The place that an inserted or renamed turn leads to.
NEXT = [USER, USER, ASSISTANT, USER]

Costs = tuple[float, ...]


def _kept(place: int, role: int) -> int | None:
    """The place after a turn that keeps its role, or None where the order forbids it."""
    if role == SYSTEM:
        return SYSTEM if place == START else None
    return role if role != OTHER and NEXT[place] == role else None


@lru_cache(maxsize=None)
def _choices(symbol: int) -> list[list[tuple[str, int, int]]]:
    """For each place the edits of a turn: letter, cost and next place, in order of letter."""
    role, fault = divmod(symbol, 4)
    out = []
    for place in range(4):
        edits = [("D", DELETE, place)]
        if fault <= TRUNCATED:
            kept = _kept(place, role)
            edits += [("K", CUT_OFF * fault, kept)] if kept is not None else []
            edits += [("R", RENAME + CUT_OFF * fault, NEXT[place])]
        out.append(edits)
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a[:, :, None] + b[None, :, :]).min(axis=1)


def _inserts() -> np.ndarray:
    """Cost of reaching each place from each other by inserted turns."""
    costs = np.full((4, 4), np.inf)
    for place in range(4):
        costs[place, place] = 0
        costs[place, NEXT[NEXT[place]]] = min(costs[place, NEXT[NEXT[place]]], 2 * INSERT)
        costs[place, NEXT[place]] = min(costs[place, NEXT[place]], INSERT)
    return costs


INSERTS = _inserts()
#: Cost from each place to a complete conversation once all turns are done.
AT_END: Costs = tuple(INSERTS[:, [START, ASSISTANT]].min(axis=1).tolist())


@lru_cache(maxsize=None)
def transition(symbol: int, power: int) -> np.ndarray:
    """Costs between places over ``2 ** power`` turns of one symbol."""
    if power:
        half = transition(symbol, power - 1)
        return _product(half, half)
    costs = np.full((4, 4), np.inf)
    for place, edits in enumerate(_choices(symbol)):
        for _, cost, to in edits:
            costs[place, to] = min(costs[place, to], cost)
    return _product(INSERTS, costs)


@lru_cache(maxsize=1 << 16)
def _before(symbol: int, length: int, after: Costs) -> Costs:
    """Costs from each place to the end, before a run, from those after it."""
    costs = np.array(after)
    for power in range(length.bit_length()):
        if length >> power & 1:
            costs = (transition(symbol, power) + costs).min(axis=1)
    return tuple(costs.tolist())


def _unroll(symbol: int, length: int, place: int, after: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits of a run from ``place``, the least in ASCII order, and the place after it."""
    costs = [after]
    for _ in range(length):
        costs.append(_before(symbol, 1, costs[-1]))
    letters = []
    for left in range(length, 0, -1):
        done = False
        while not done:
            options = [(letter, cost + costs[left - 1][to], to, True) for letter, cost, to in _choices(symbol)[place]]
            options.append(("I", INSERT + costs[left][NEXT[place]], NEXT[place], False))
            letter, _, place, done = min(o for o in options if o[1] == costs[left][place])
            letters.append(letter)
    return "".join(letters), place


_unroll_short = lru_cache(maxsize=1 << 16)(_unroll)


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Cost and letters (Keep, Rename, Delete, Insert) of the cheapest repair of a conversation."""
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    after = [AT_END]
    for symbol, length in reversed(runs):
        after.append(_before(symbol, length, after[-1]))
    after.reverse()
    place, letters = START, []
    for (symbol, length), costs in zip(runs, after[1:], strict=True):
        unroll = _unroll_short if length <= 64 else _unroll
        found, place = unroll(symbol, length, place, costs)
        letters.append(found)
    while AT_END[place]:
        letters.append("I")
        place = NEXT[place]
    return int(after[0][START]), "".join(letters)


def _order(*more: str) -> list[Column]:
    """Turns in order; rows of one turn by role and text."""
    return [F.asc_nulls_first("turn"), *(F.col(c) for c in ("role", "start", "digest", *more))]


def _turns(conversations: DataFrame) -> DataFrame:
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).withColumns(
        {"start": F.left("text", F.lit(16)), "digest": F.unhex(F.md5("text"))}
    )


def _symbols(turns: DataFrame) -> DataFrame:
    """Rows ``(conv_id, turn, role, start, digest, symbol)``: four times the role's place, plus the fault."""
    initial = F.left("role", F.lit(1))
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    marked = turns.select("conv_id", "turn", "role", "start", "digest", role.alias("place"), last.alias("last"))
    copies = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = (
        F.when(F.col("last") == "", BLANK)
        .when(F.row_number().over(copies) > 1, DUPLICATE)
        .when(~F.col("last").isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return marked.select("conv_id", "turn", "role", "start", "digest", (4 * F.col("place") + fault).cast("byte").alias("symbol"))


def _by_conversation(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[tuple[object, bool, pa.RecordBatch]]:
    """Pieces of one conversation each from sorted batches, and whether a new one begins."""
    previous, begun = None, False
    for batch in batches:
        ids = batch.column(column).to_pylist()
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a < b:
                yield ids[a], not begun or ids[a] != previous, batch.slice(a, b - a)
                previous, begun = ids[a], True


def conversation_edits(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: turn numbers
    that are missing between the least and the greatest, turns by their first fault, adjacent
    roles in a wrong order, and the cost and letters of the edits. Blank turns and repeats of
    an earlier turn must go (3 each); another role or an inserted turn costs 2, and a turn
    that stays without a sentence's end costs 1. Among equally cheap repairs the letters that
    come first in ASCII order count.

    Null roles and texts count as one space, and null turns come first. Rows without conv_id
    are one conversation. Other columns are not read.
    """
    return _edits(_turns(conversations))


def _edits(turns: DataFrame) -> DataFrame:
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string"

    def summary(pieces: list[pa.RecordBatch]) -> tuple:
        symbols = np.concatenate([np.asarray(p.column(2)) for p in pieces])
        turns = np.concatenate([np.asarray(p.column(1).drop_null()) for p in pieces])
        gaps = int(turns[-1] - turns[0]) + 1 - len(np.unique(turns)) if len(turns) else 0
        fault = np.bincount(symbols & 3, minlength=4)
        place = symbols >> 2
        pairs = place[:-1] * 4 + place[1:]
        legal = np.isin(pairs, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER]).sum()
        cost, audit = cheapest_edits(symbols.astype(np.uint8).tobytes())
        return gaps, int(fault[BLANK]), int(fault[DUPLICATE]), int(fault[TRUNCATED]), int(len(pairs) - legal), cost, audit

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, pieces, current = [], [], None

        def flush() -> pa.RecordBatch:
            ids, *columns = zip(*rows, strict=True)
            types = [pa.int64()] * len(counts) + [pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(ids, current_type), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["conv_id", *counts, "audit"])

        current_type = None
        for conv_id, new, piece in _by_conversation(batches):
            current_type = piece.schema.field(0).type
            if new and pieces:
                rows.append((current, *summary(pieces)))
                pieces = []
                if len(rows) >= 1000:
                    yield flush()
                    rows.clear()
            current = conv_id
            pieces.append(piece)
        if pieces:
            rows.append((current, *summary(pieces)))
            yield flush()

    ordered = _symbols(turns).repartition("conv_id").sortWithinPartitions("conv_id", *_order())
    return ordered.select("conv_id", "turn", "symbol").mapInArrow(run, schema)


def repaired_turns(conversations: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns ``(conv_id, place, role, text)`` after the ``edits`` of :func:`conversation_edits`.

    ``place`` counts a conversation's turns from 1. Each partition has whole conversations,
    one after the other, with their turns in order.
    """
    return _repaired(_turns(conversations), edits)


def _repaired(turns: DataFrame, edits: DataFrame) -> DataFrame:
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.withColumn("audit", F.lit(None).cast("string")).unionByName(edits.select("conv_id", "audit"), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, place = "", 0, START, 0
        for conv_id, new, piece in _by_conversation(batches):
            out = []
            for role, text, letters in zip(*(piece.column(k).to_pylist() for k in (1, 2, 3)), strict=True):
                if letters is not None:
                    audit, at, state, place = letters, 0, START, 0
                elif audit[at] == "D":
                    at += 1
                else:
                    state = (_kept(state, _PLACES.get(role[:1], OTHER)) if audit[at] == "K" else NEXT[state])
                    out.append((role if audit[at] == "K" else ROLES[state], text))
                    at += 1
                # Inserted turns come before the turn that the next letter is for.
                while at < len(audit) and audit[at] == "I":
                    state, at = NEXT[state], at + 1
                    out.append((ROLES[state], ""))
            if out:
                roles, texts = zip(*out, strict=True)
                ids = pa.array([conv_id] * len(out), piece.schema.field(0).type)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.arange(len(out)) + place + 1), pa.array(roles), pa.array(texts)], ["conv_id", "place", "role", "text"])
            place += len(out)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
    return ordered.select("conv_id", "role", "text", "audit").mapInArrow(run, f"conv_id {kind}, place long, role string, text string")


_PLACES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def turn_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the partitions of :func:`repaired_turns`."""
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, digest, current = [], None, None

        def flush(like: pa.DataType) -> pa.RecordBatch:
            ids, digests = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(ids, like), pa.array(digests)], ["conv_id", "repaired_sha256"])

        like = pa.null()
        for conv_id, new, piece in _by_conversation(batches):
            like = piece.schema.field(0).type
            if new:
                if digest:
                    done.append((current, digest.hexdigest()))
                if len(done) >= 1000:
                    yield flush(like)
                    done.clear()
                digest, current = hashlib.sha256(), conv_id
            lines = "\n".join(f"{r}:{t}" for r, t in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist(), strict=True))
            digest.update((lines if new else "\n" + lines).encode())
        if digest:
            done.append((current, digest.hexdigest()))
            yield flush(like)

    return repaired.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The columns of :func:`conversation_edits` with the digest of each repaired conversation.

    A conversation of which nothing stays has the digest of the empty string.
    """
    turns = _turns(conversations)
    edits = stored(_edits(turns), "conversation-edits")
    digests = turn_digests(_repaired(turns, edits)).withColumnRenamed("conv_id", "id")
    empty = F.lit(hashlib.sha256().hexdigest())
    found = edits.join(digests, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return found.select(*edits.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
