"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads lower-cased words and predicts the next one in two steps: a class, then the
word within it. Frequent words have learnt classes of equal size. All other words, seen or
not, fall into classes by their last letters, where a word's share follows its count over
the whole corpus, so every text has a probability. The state is carried from window to
window through a document's end.

Counts come from one pass over all training documents. The network is trained by truncated
backpropagation on consecutive windows of all training text, each of which is used once: a
round takes every third window, each task trains on its own, and the weights are averaged
after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import map_batches, stored
from csvlake.llm.toxicity import held_out
from csvlake.llm.words import LOWER, RangeHash, Texts, find_words, list_column, text_slices
from csvlake.sources.tables import load_table

GROUPS, MEMBERS = 64, 32
ENDINGS = 32
HIDDEN = 24
#: Words whose counts every task holds (24 bytes each); counts of the others are joined.
HELD = 1 << 17
WINDOW = 32
#: Stands after the end of a text in its last window, where nothing is predicted.
PADDING = -1
ROUNDS = 3
#: Windows that a task gathers before it trains on them.
TRAINED = 50_000
#: Words that a task gathers before it scores them together, in order of length.
GATHERED = 4_000_000
END = np.int64(-7046029254386353131)
_SHAPES = {
    "reads": (GROUPS * MEMBERS + ENDINGS + 1, 3 * HIDDEN),
    "moves": (HIDDEN, 3 * HIDDEN),
    "classes": (HIDDEN + 1, GROUPS + ENDINGS),
    "words": (GROUPS, MEMBERS, HIDDEN + 1),
}


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending class of each word, one end token after each text, and their offsets."""
    words = find_words(texts)
    ranges = RangeHash(texts, LOWER)
    ending = (ranges(np.maximum(words.end - 2, words.start), words.end) >> np.uint64(59)).astype(np.int64)
    at = words.of[1:]
    return np.insert(ranges(words.start, words.end).view(np.int64), at, END), np.insert(ending, at, 0), words.of + np.arange(len(words.of))


def distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words, and which of them each word is."""
    found = pa.array(words).dictionary_encode()
    return np.asarray(found.dictionary), np.asarray(found.indices)


@dataclass
class Vocabulary:
    """Sorted hashes of frequent words with their counts and model ids (-1 for none)."""

    words: np.ndarray
    counts: np.ndarray
    ids: np.ndarray
    ending_mass: np.ndarray
    total: int
    distinct: int

    def look_up(self, words: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Model ids, and counts with -1 where they must be joined."""
        words, of = distinct(words)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        ids = np.where(held, self.ids[at], -1)[of]
        return np.where(ids >= 0, ids, GROUPS * MEMBERS + ending), np.where(held, self.counts[at], -1)[of]


def start_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Small random weights, with biases that give every word its share in the corpus."""
    rng = np.random.default_rng(0)
    out = {k: rng.normal(0, 0.1, shape).astype(np.float32) for k, shape in _SHAPES.items()}
    counts = np.full(GROUPS * MEMBERS, 1e-3)
    known = vocabulary.ids >= 0
    counts[vocabulary.ids[known]] = np.maximum(vocabulary.counts[known], 1e-3)
    counts = counts.reshape(GROUPS, MEMBERS)
    out["words"][..., -1] = np.log(counts)
    out["classes"][-1] = np.log(np.concatenate([counts.sum(axis=1), vocabulary.ending_mass]))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place of ``x``."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _softmax(x: np.ndarray, log: bool) -> np.ndarray:
    """Probabilities over the columns, or their logarithms, in place of ``x``."""
    ones = np.ones(x.shape[1], np.float32)
    with np.errstate(over="ignore"):
        shares = np.exp(x)
        total = shares @ ones
    # Finding each row's greatest value costs more than all else, and is rarely needed.
    if not ((total > 1e-30) & (total < 1e30)).all():
        x -= x.max(axis=1, keepdims=True)
        shares = np.exp(x)
        total = shares @ ones
    if log:
        x -= np.log(total)[:, None]
    else:
        np.multiply(shares, (1 / total)[:, None], out=x)
    return x


def step(weights: dict[str, np.ndarray], read: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the gated unit: the new state, and what backpropagation needs.

    Each text has a column, so that a gate of all texts is one run of memory.
    """
    x, m = np.ascontiguousarray(weights["reads"][read].T), weights["moves"].T @ state
    gates, fresh, moved = x[: 2 * HIDDEN], x[2 * HIDDEN :], m[2 * HIDDEN :]
    gates += m[: 2 * HIDDEN]
    keep, reset = _sigmoid(gates)[:HIDDEN], gates[HIDDEN:]
    fresh += reset * moved
    np.tanh(fresh, out=fresh)
    return fresh + keep * (state - fresh), keep, reset, fresh, moved


def with_ones(states: np.ndarray) -> np.ndarray:
    """The states (one in a row) with a last column that the biases are multiplied by."""
    out = np.ones((len(states), HIDDEN + 1), np.float32)
    out[:, :-1] = states
    return out


def predictions(weights: dict[str, np.ndarray], states: np.ndarray, target: np.ndarray, log: bool = True) -> tuple[np.ndarray, ...]:
    """Log-probabilities of the classes, and of the words of each target's learnt class.

    Without ``log`` they are probabilities. The latter come sorted by class: ``learnt`` has their rows, ``bounds`` where classes begin.
    """
    group = np.where(target < GROUPS * MEMBERS, target // MEMBERS, target - GROUPS * MEMBERS + GROUPS).astype(np.int16)
    classes = np.empty((len(target), GROUPS + ENDINGS), np.float32)
    states = with_ones(states)
    # A part at a time, so that it stays in the processor's cache.
    for first in range(0, len(target), 1024):
        _softmax(np.matmul(states[first : first + 1024], weights["classes"], out=classes[first : first + 1024]), log)
    learnt = np.argsort(group, kind="stable")
    bounds = np.searchsorted(group[learnt], np.arange(GROUPS + 1, dtype=np.int16))
    learnt = learnt[: bounds[-1]]
    near, inner = states[learnt], np.empty((len(learnt), MEMBERS), np.float32)
    for g in np.flatnonzero(np.diff(bounds)):
        rows = slice(bounds[g], bounds[g + 1])
        np.matmul(near[rows], weights["words"][g].T, out=inner[rows])
    return group, classes, learnt, _softmax(inner, log), bounds


def train(weights: dict[str, np.ndarray], windows: np.ndarray, rate: float = 0.1, batch: int = 256) -> dict[str, np.ndarray]:
    """AdaGrad over ``windows`` (rows of model ids, with padding at the end), each from an empty state."""
    weights = {k: v.copy() for k, v in weights.items()}
    seen = {k: np.full_like(v, 1e-2) for k, v in weights.items()}
    windows = windows[np.random.default_rng(0).permutation(len(windows))]
    for first in range(0, len(windows), batch):
        ids = windows[first : first + batch].T.astype(np.int64)
        steps, n = len(ids) - 1, ids.shape[1]
        live = np.flatnonzero(ids[1:].ravel() != PADDING)
        target = ids[1:].ravel()[live]
        ids[ids == PADDING] = GROUPS * MEMBERS + ENDINGS
        states, kept = [np.zeros((HIDDEN, n), np.float32)], []
        for t in range(steps):
            state, *rest = step(weights, ids[t], states[-1])
            states.append(state)
            kept.append(rest)
        flat = with_ones(np.concatenate([s.T for s in states[1:]])[live])
        group, slope, learnt, inner, bounds = predictions(weights, flat[:, :-1], target, log=False)
        slope[np.arange(len(target)), group] -= 1
        inner[np.arange(len(learnt)), target[learnt] % MEMBERS] -= 1
        grads = {"classes": np.ascontiguousarray((slope.T @ flat).T), "words": np.zeros_like(weights["words"])}
        near, inner_back = flat[learnt], np.empty((len(learnt), HIDDEN), np.float32)
        for g in np.flatnonzero(np.diff(bounds)):
            rows = slice(bounds[g], bounds[g + 1])
            np.matmul(inner[rows], weights["words"][g, :, :-1], out=inner_back[rows])
            np.matmul(inner[rows].T, near[rows], out=grads["words"][g])
        back = slope @ weights["classes"][:-1].T
        back[learnt] += inner_back
        # Padding adds nothing to the loss, so no slope comes back from it.
        whole = np.zeros((steps * n, HIDDEN), np.float32)
        whole[live] = back
        back = np.ascontiguousarray(whole.reshape(steps, n, HIDDEN).transpose(0, 2, 1))
        later, grads["moves"] = np.zeros((HIDDEN, n), np.float32), np.zeros_like(weights["moves"])
        d_reads = np.empty((3 * HIDDEN, steps, n), np.float32)
        for t in range(steps - 1, -1, -1):
            keep, reset, fresh, moved = kept[t]
            d = back[t] + later
            later = d * keep
            d -= later
            d_fresh, d_moved = d * (1 - fresh * fresh), np.empty((3 * HIDDEN, n), np.float32)
            into = np.multiply(d_fresh, reset, out=d_moved[2 * HIDDEN :])
            np.multiply(d * keep, states[t] - fresh, out=d_moved[:HIDDEN])
            np.multiply(into * moved, 1 - reset, out=d_moved[HIDDEN : 2 * HIDDEN])
            d_reads[: 2 * HIDDEN, t], d_reads[2 * HIDDEN :, t] = d_moved[: 2 * HIDDEN], d_fresh
            grads["moves"] += (d_moved @ states[t].T).T
            later += weights["moves"] @ d_moved
        read, by_word = ids[:-1].ravel(), np.zeros(weights["reads"].shape[::-1], np.float32)
        for total, d in zip(by_word, d_reads.reshape(3 * HIDDEN, -1)):
            np.add.at(total, read, d)
        grads["reads"] = np.ascontiguousarray(by_word.T)
        for k, g in grads.items():
            g /= n
            np.clip(g, -1, 1, out=g)
            seen[k] += g * g
            g *= rate
            g /= np.sqrt(seen[k])
            weights[k] -= g
    return weights


def document_scores(weights: dict[str, np.ndarray], ids: np.ndarray, of: np.ndarray, together: int = 512) -> np.ndarray:
    """Natural log-probability of each document's class and learnt-word choices.

    Documents of similar length run side by side, window after window with carried state.
    """
    size, out = np.diff(of), np.zeros(len(of) - 1)
    order = np.argsort(-size, kind="stable")
    for first in range(0, len(order), together):
        docs = order[first : first + together]
        begin, longest = of[docs], int(size[docs[0]])
        # How many of the documents, the longest first, have a word at each place.
        alive = len(docs) - np.searchsorted(size[docs][::-1], np.arange(longest), "right")
        state = np.zeros((HIDDEN, len(docs)), np.float32)
        previous = np.full(len(docs), GROUPS * MEMBERS + ENDINGS)
        for start in range(0, longest, 2 * WINDOW):
            states, targets, live = [], [], alive[start : start + 2 * WINDOW]
            for t, n in enumerate(live, start):
                state = step(weights, previous[:n], state[:, :n])[0]
                previous = ids[begin[:n] + t]
                states.append(state.T)
                targets.append(previous)
            target = np.concatenate(targets)
            group, classes, learnt, inner, _ = predictions(weights, np.concatenate(states), target)
            logs = classes[np.arange(len(target)), group].astype(np.float64)
            logs[learnt] += inner[np.arange(len(learnt)), target[learnt] % MEMBERS]
            owner = np.arange(len(target)) - np.repeat(np.cumsum(live) - live, live)
            out[docs] += np.bincount(owner, logs, len(docs))
    return out


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, ending, n)``: how often each hashed word is in ``docs(text)``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [tokens(t)[:2] for t in text_slices(batch.column(0))]
        word, of = distinct(np.concatenate([w for w, _ in found]))
        ending = np.empty(len(word), np.int64)
        ending[of] = np.concatenate([e for _, e in found])
        return pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending), pa.array(np.bincount(of))], ["word", "ending", "n"])

    return map_batches(docs.select("text"), work, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    by_ending = {r.ending: (r.n, r.words) for r in counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    top = counts.orderBy(F.desc("n"), "word").limit(HELD).toArrow()
    word, ending, n = (np.asarray(top[c]).astype(np.int64) for c in ("word", "ending", "n"))
    if not len(word):
        word, ending, n = np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64)
    ids = np.where(np.arange(len(word)) < GROUPS * MEMBERS, np.arange(len(word)), -1)
    mass = np.array([by_ending.get(e, (0, 0)) for e in range(ENDINGS)], float) @ [1, 0.5] + 0.5
    mass -= np.bincount(ending[ids >= 0], n[ids >= 0] + 0.5, ENDINGS)
    order = np.argsort(word)
    total, distinct = (sum(x[k] for x in by_ending.values()) for k in (0, 1))
    return Vocabulary(word[order], n[order], ids[order], np.maximum(mass, 0.5), total, distinct)


def training_windows(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Consecutive windows of model ids, so that each word and each end is predicted once.

    A window begins with the word before it, the first of a text with the mark of its start.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for texts in text_slices(batch.column(0)):
            word, ending, of = tokens(texts)
            ids, _ = vocabulary.look_up(word, ending)
            n = -(-np.diff(of) // WINDOW)
            owner = np.repeat(np.arange(len(texts)), n)
            start = of[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
            at = start[:, None] + np.arange(-1, WINDOW)
            found = np.where(at < of[owner + 1][:, None], ids[np.clip(at, 0, len(ids) - 1)], PADDING)
            rows.append(np.where(at < of[owner][:, None], GROUPS * MEMBERS + ENDINGS, found))
        rows = np.concatenate(rows)
        return pa.RecordBatch.from_arrays([list_column(rows.ravel().astype(np.int32), np.arange(len(rows) + 1) * (WINDOW + 1), pa.int32())], ["ids"])

    return map_batches(docs.select("text"), work, "ids array<int>")


def learn_model(windows: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Train in all tasks at once and average their weights, by windows, after each round.

    Each round has its own share of the windows.
    """
    weights = start_weights(vocabulary)
    for turn in range(rounds):
        shared = windows.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            own, n, parts, begun = shared.value, 0, [], 0
            for batch in chain(batches, [None]):
                if batch is not None:
                    rows = np.asarray(batch.column(0).flatten()).astype(np.int16).reshape(-1, WINDOW + 1)
                    parts.append(rows[(turn - begun) % rounds :: rounds])
                    begun += len(rows)
                if parts and (batch is None or sum(map(len, parts)) >= TRAINED):
                    rows, parts = np.concatenate(parts), []
                    own, n = train(own, rows, 0.3 / (1 + turn / 2)), n + len(rows)
            if n:
                flat = np.concatenate([own[k].ravel() for k in _SHAPES]).astype(np.float64) * n
                yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([flat])], ["n", "weights"])

        trained = windows.mapInArrow(run, "n long, weights array<double>").select("n", F.posexplode("weights").alias("at", "w"))
        mean = trained.groupBy("at").agg((F.sum("w") / F.sum("n")).alias("w")).toArrow().sort_by("at")
        if not mean.num_rows:
            continue
        flat, done = np.asarray(mean["w"]).astype(np.float32), 0
        for k, shape in _SHAPES.items():
            weights[k] = flat[done : done + int(np.prod(shape))].reshape(shape)
            done += int(np.prod(shape))
    return weights


def score_documents(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for ``docs(doc_id, text)``.

    Scores are log10 probabilities of the whole text and its end. The base score takes words
    as independent, each by its share in the corpus with half a count added; one more such
    half count stands for words never seen. A null text counts as empty, which has only its
    end. Repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))
    names = ["doc_id", "key", "n_tokens", "n_known", "held_log", "choice_log", "n_rare", "rare"]
    base_mass = np.log10(vocabulary.total + 0.5 * (vocabulary.distinct + 1))

    def finish(parts: list[tuple]) -> pa.RecordBatch:
        vocabulary, weights = shared.value
        doc_id, key = (pa.concat_arrays([p[k] for p in parts]) for k in (0, 1))
        ids = np.concatenate([p[2] for p in parts]).astype(np.int64)
        size = np.concatenate([p[3] for p in parts])
        choice = document_scores(weights, ids, np.concatenate([[0], np.cumsum(size)])) / np.log(10)
        known, held, n_rare, mass = (np.concatenate([p[k] for p in parts]) for k in (4, 5, 6, 7))
        rare = pa.concat_arrays([p[8] for p in parts])
        return pa.RecordBatch.from_arrays([doc_id, key, pa.array(size), pa.array(known), pa.array(held), pa.array(choice - mass), pa.array(n_rare), rare], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _ = shared.value
        ending_log = np.log10(vocabulary.ending_mass)
        parts, gathered = [], 0
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                word, ending, of = tokens(texts)
                ids, count = vocabulary.look_up(word, ending)
                doc, n = np.repeat(np.arange(len(texts)), np.diff(of)), len(texts)
                log = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
                other = ids >= GROUPS * MEMBERS
                # Words outside the learnt classes: their share within their ending's class.
                mass = np.bincount(doc[other], ending_log[ending[other]] - log[other], n)
                far = np.flatnonzero(count < 0)
                rare = list_column(word[far], np.searchsorted(doc[far], np.arange(n + 1)), pa.int64())
                rows = slice(texts.first, texts.first + n)
                own = batch.slice(rows.start, n)
                parts.append((own.column(0), own.column(1), ids.astype(np.int16), np.diff(of), np.bincount(doc[count > 0], minlength=n), np.bincount(doc, log, n), np.bincount(doc[far], minlength=n), mass, rare))
                gathered += len(word)
            if gathered >= GATHERED:
                yield finish(parts)
                parts, gathered = [], 0
        if parts:
            yield finish(parts)

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    schema = "doc_id long, key long, n_tokens long, n_known long, held_log double, choice_log double, n_rare long, rare array<long>"
    scored = stored(rows.mapInArrow(run, schema), "scores")
    each = scored.select("key", F.explode("rare").alias("word")).groupBy("key", "word").agg(F.count("*").alias("times"))
    each = each.join(counts.select("word", "n"), "word", "left")
    far = each.groupBy("key").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("far_log"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("far_known"),
        F.sum("times").alias("far"),
    )
    # Repeated rows share a key, so their sums are as many times too large.
    share = F.coalesce(F.col("n_rare") / F.col("far"), F.lit(0.0))
    log = F.coalesce(F.col("far_log") * share, F.lit(0.0))
    return scored.drop("rare").join(far, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.round(F.col("far_known") * share), F.lit(0))).cast("long").alias("n_known"),
        (F.col("held_log") + log - F.col("n_tokens") * F.lit(float(base_mass))).alias("base_score"),
        (F.col("choice_log") + log).alias("score"),
    )


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document, learnt from those outside the held-out fifth."""
    docs = load_table(spark, base_dir, "documents").select("doc_id", "text")
    learnt = docs.where(~held_out(5, 1))
    counts = stored(count_words(learnt), "word-counts")
    vocabulary = learn_vocabulary(counts)
    weights = learn_model(stored(training_windows(learnt, vocabulary), "windows"), vocabulary)
    scored = score_documents(docs, counts, vocabulary, weights)
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", F.lit(vocabulary.total).alias("train_tokens"), "base_score", "score")
