"""Toxicity scores from a factorization machine over hashed terms.

Terms are words without case and punctuation, and the first 4 to 6 bytes of longer words, so
that unseen endings of a known stem count. The machine adds to the linear weights an inner
product for each pair of terms in a text, which learns that two terms matter together. It
is fitted on a bounded sample of labelled documents; scoring reads every whole text.

The fit has two steps. The first learns from terms that are telling on their own. The second
looks at what is left unexplained, and gives pairs of terms that are toxic only together a
factor of their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import map_batches, stored, with_text_columns
from csvlake.llm.words import ALNUM, LOWER, RangeHash, Texts, find_words, list_column, per_text, text_slices
from csvlake.sources.tables import load_table

#: Most labelled documents that a fit uses; those with the least hashed ids are taken.
SAMPLE = 10_000
#: Texts of the sample that must have a term for it to be a feature.
MIN_TEXTS = 5
#: Standard deviations by which a feature's share of toxic texts must differ from the mean.
MIN_SURPRISE = 4.0
#: The same for pairs of terms, of which there are many more, and for the terms of such pairs.
MIN_PAIR_SURPRISE = 8.0
MIN_PART_SURPRISE = 1.5
#: Factors that the machine has for such pairs; the most surprising pairs come first.
PAIRS = 32
STEMS = (4, 5, 6)
THRESHOLD = 0.3


@dataclass
class FactorizationMachine:
    """``terms`` are sorted hashes; row i of ``linear`` and ``factors`` belongs to term i."""

    bias: float
    terms: np.ndarray
    linear: np.ndarray
    factors: np.ndarray

    def margins(self, term: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Log-odds of texts from their distinct term numbers."""
        v = self.factors[term]
        summed = np.stack([per_text(v[:, k], of) for k in range(v.shape[1])], axis=1)
        pairs = (summed**2).sum(axis=1) - per_text((v**2).sum(axis=1), of)
        return self.bias + per_text(self.linear[term], of) + 0.5 * pairs


def text_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed terms of each text, with repeats, and the text of each."""
    words = find_words(texts, ALNUM)
    ranges = RangeHash(texts, LOWER)
    doc = words.doc
    terms, docs = [ranges(words.start, words.end)], [doc]
    for size in STEMS:
        long = words.end - words.start > size
        terms.append(ranges(words.start[long], words.start[long] + size, seed=size))
        docs.append(doc[long])
    return np.concatenate(terms), np.concatenate(docs)


def fit(terms: np.ndarray, found: list[np.ndarray], labels: np.ndarray, bias: float, rank: int = 4, epochs: int = 6, seed: int = 0) -> FactorizationMachine:
    """AdaGrad on the logistic loss. ``found`` numbers the distinct ``terms`` of each text."""
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(bias, terms, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), rank)))
    seen_bias, seen_linear, seen_factors = 1.0, np.ones(len(terms)), np.ones((len(terms), rank))
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            size = np.array([len(found[i]) for i in batch])
            of = np.concatenate([[0], np.cumsum(size)])
            term = np.concatenate([found[i] for i in batch])
            row = np.repeat(np.arange(len(batch)), size)
            slope = 1 / (1 + np.exp(-np.clip(model.margins(term, of), -30, 30))) - labels[batch]
            v = model.factors[term]
            pull = slope[row]
            g = np.bincount(term, pull, len(terms)) + 1e-3 * model.linear
            seen_linear += g * g
            model.linear -= 0.1 * g / np.sqrt(seen_linear)
            for k in range(rank):
                others = per_text(v[:, k], of)[row] - v[:, k]
                g = np.bincount(term, pull * others, len(terms)) + 1e-2 * model.factors[:, k]
                seen_factors[:, k] += g * g
                model.factors[:, k] -= 0.02 * g / np.sqrt(seen_factors[:, k])
            g = slope.sum()
            seen_bias += g * g
            model.bias -= 0.05 * g / np.sqrt(seen_bias)
    return model


def unexplained_pairs(found: list[np.ndarray], labels: np.ndarray, margins: np.ndarray) -> list[tuple[int, int, float]]:
    """Pairs of terms whose texts are toxic far more often than ``margins`` tell, with the log-odds missing.

    ``found`` has the distinct term numbers of each text.
    """
    size = np.array([len(f) for f in found])
    term, row = np.concatenate(found), np.repeat(np.arange(len(found)), size)
    if not len(term):
        return []
    margins, n_terms = margins.copy(), term.max() + 1

    def surprise(group: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
        chance = 1 / (1 + np.exp(-margins[rows]))
        spread = np.bincount(group, chance * (1 - chance), n)
        return np.bincount(group, labels[rows] - chance, n) / np.sqrt(np.maximum(spread, 1e-9))

    of = np.searchsorted(row, np.arange(len(found) + 1))
    by_term = np.argsort(term, kind="stable")
    texts = np.split(row[by_term], np.cumsum(np.bincount(term, minlength=n_terms))[:-1])
    pairs = []
    for a, rows in enumerate(texts):
        # All other terms of the texts that hold a.
        n = of[rows + 1] - of[rows]
        at = np.repeat(of[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        others, where = term[at], np.repeat(rows, n)
        after = others > a
        others, where = others[after], where[after]
        often = np.bincount(others, minlength=n_terms) >= MIN_TEXTS
        z = surprise(others, where, n_terms)
        pairs += [(z[b], a, b) for b in np.flatnonzero(often & (z >= MIN_PAIR_SURPRISE))]
    chosen = []
    for _, a, b in sorted(pairs, reverse=True):
        rows = np.intersect1d(texts[a], texts[b])
        # An earlier pair may have explained these texts, as a word and its stem do.
        if surprise(np.zeros(len(rows), int), rows, 1)[0] >= MIN_PAIR_SURPRISE:
            toxic = (labels[rows].sum() + 0.5) / (len(rows) + 1)
            missing = np.log(toxic / (1 - toxic)) - np.median(margins[rows])
            if missing > 0:
                margins[rows] += missing
                chosen.append((int(a), int(b), float(missing)))
        if len(chosen) == PAIRS:
            break
    return chosen


def _with_pairs(model: FactorizationMachine, pairs: list[tuple[int, int, float]], terms: np.ndarray) -> FactorizationMachine:
    """``model`` with one more factor for each of ``pairs``, which number their terms in ``terms``."""
    if not pairs:
        return model
    known = np.union1d(model.terms, terms[[t for a, b, _ in pairs for t in (a, b)]])
    linear, factors = np.zeros(len(known)), np.zeros((len(known), model.factors.shape[1] + len(pairs)))
    at = np.searchsorted(known, model.terms)
    linear[at], factors[at, : model.factors.shape[1]] = model.linear, model.factors
    for k, (a, b, missing) in enumerate(pairs, model.factors.shape[1]):
        factors[np.searchsorted(known, terms[[a, b]]), k] = np.sqrt(missing)
    return FactorizationMachine(model.bias, known, linear, factors)


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat values of a list column and where each row's begin."""
    of = column.offsets.to_numpy()
    return column.flatten().to_numpy(), of - of[0]


def _numbers(terms: np.ndarray, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that each text's terms have in ``terms``, if any, and where each text's begin."""
    term, of = _lists(column)
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(len(of), np.int64)
    term = term.view(np.uint64)
    at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
    hit = terms[at] == term
    return at[hit], np.concatenate([[0], np.cumsum(hit)])[of]


def surprising_terms(texts: DataFrame, model: FactorizationMachine, floor: float, least: float, *, either: bool = False) -> np.ndarray:
    """Sorted terms whose texts are toxic more often than ``model`` tells, by ``least`` standard deviations.

    With ``either``, also those whose texts are toxic less often. No text counts as less likely
    toxic than the log-odds ``floor``. ``texts(row, toxic, terms)`` are counted in Spark tasks;
    only the terms found leave them.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        margins = model.margins(*_numbers(model.terms, batch.column(2)))
        chance = 1 / (1 + np.exp(-np.maximum(margins, floor)))
        term, of = _lists(batch.column(2))
        term, number, n = np.unique(term, return_inverse=True, return_counts=True)
        sums = [np.bincount(number, np.repeat(v, np.diff(of)), len(term)) for v in (batch.column(1).to_numpy() - chance, chance * (1 - chance))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (term, n, *sums)], ["term", "n", "more", "spread"])

    counted = map_batches(texts, work, "term long, n long, more double, spread double")
    each = counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("n", "more", "spread")])
    surprise = F.col("more") / F.sqrt(F.greatest("spread", F.lit(1e-9)))
    found = each.where((F.col("n") >= MIN_TEXTS) & ((F.abs(surprise) if either else surprise) >= least))
    return np.sort(np.asarray(found.select("term").toArrow()["term"]).astype(np.int64).view(np.uint64))


def texts_with(texts: DataFrame, terms: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The numbers of each text's terms in ``terms``, and the labels, in the order of ``texts``."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        number, of = _numbers(terms, batch.column(2))
        return pa.RecordBatch.from_arrays([*batch.columns[:2], list_column(number, of, pa.int32())], ["row", "toxic", "found"])

    table = map_batches(texts, work, "row long, toxic int, found array<int>").toArrow().sort_by("row").combine_chunks()
    if not table.num_rows:
        return [], np.zeros(0)
    number, of = _lists(table["found"].chunk(0))
    return np.split(number.astype(np.int64), of[1:-1]), np.asarray(table["toxic"], float)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on at most ``sample`` documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    Rows without an id, a text or a label are left out. A document labelled twice counts
    as toxic if one label says so. Without any label the model scores every text 0.

    The terms of these documents stay in a stored table. The driver gets only the telling ones.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for texts in text_slices(batch.column(0)):
            term, doc = text_terms(texts)
            order = np.lexsort((term, doc))
            term, doc = term[order], doc[order]
            new = np.ones(len(term), bool)
            new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
            parts.append(list_column(term[new].view(np.int64), np.searchsorted(doc[new], np.arange(len(texts) + 1)), pa.int64()))
        return pa.RecordBatch.from_arrays([pa.concat_arrays(parts), batch.column(1)], ["terms", "toxic"])

    found = map_batches(rows, work, "terms array<long>, toxic int")
    texts = stored(found.select(F.monotonically_increasing_id().alias("row"), "toxic", "terms"), "labelled-terms")
    size = texts.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    start = FactorizationMachine(-np.inf, np.zeros(0, np.uint64), np.zeros(0), np.zeros((0, 4)))
    if not size["n"]:
        return start
    share = (size["toxic"] + 0.5) / (size["n"] + 1)
    start.bias = float(np.log(share / (1 - share)))
    terms = surprising_terms(texts, start, start.bias, MIN_SURPRISE, either=True)
    numbers, toxic = texts_with(texts, terms)
    model = fit(terms, numbers, toxic, start.bias)
    # No text counts as less likely toxic than the mean, so that a few odd labels make no pair.
    parts = surprising_terms(texts, model, start.bias, MIN_PART_SURPRISE)
    margins = model.margins(np.concatenate(numbers), np.concatenate([[0], np.cumsum([len(f) for f in numbers])]))
    pairs = unexplained_pairs(texts_with(texts, parts)[0], toxic, np.maximum(margins, start.bias))
    return _with_pairs(model, pairs, parts)


def toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that a text is toxic.

    A null or empty text gets the score of a text without known terms.
    """
    sieve = np.zeros(1 << 20, bool)
    sieve[(model.terms >> np.uint64(44)).astype(np.int64)] = True

    def work(column: pa.Array) -> list[pa.Array]:
        scores = [np.zeros(0)]
        for texts in text_slices(column):
            term, doc = text_terms(texts)
            maybe = sieve[(term >> np.uint64(44)).astype(np.int64)]
            term, doc = term[maybe], doc[maybe]
            if len(term):
                at = np.minimum(np.searchsorted(model.terms, term), len(model.terms) - 1)
                hit = model.terms[at] == term
                both = np.unique(doc[hit] * len(model.terms) + at[hit])
                doc, term = np.divmod(both, len(model.terms))
            margins = model.margins(term.astype(np.int64), np.searchsorted(doc, np.arange(len(texts) + 1)))
            with np.errstate(over="ignore"):
                scores.append(1 / (1 + np.exp(-margins)))
        return [pa.array(np.concatenate(scores))]

    return with_text_columns(docs, work, "score double")


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the test part of a fixed split by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = load_table(spark, base_dir, "documents")
    model = learn_toxicity(docs, load_table(spark, base_dir, "labels").where(~held_out(4, 2)))
    scored = toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
