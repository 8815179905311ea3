"""Language identification by a linear-chain conditional random field over words.

Each word is labelled with a language. Its affixes, inner character n-grams and the word
itself (the lexicon feature) vote through learnt weights, and learnt transitions carry the
context, so a word that two languages share takes the language around it. Training lines are
spliced from documents of different languages, which teaches the transitions where text
switches. Forward-backward gives each word's language probabilities; a text's score is
their mean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.frames import with_text_columns
from csvlake.llm.toxicity import held_out
from csvlake.llm.words import ALNUM, LOWER, RangeHash, Texts, Words, find_words, text_slices
from csvlake.sources.tables import load_table

#: Most labelled documents of each language that a fit uses; those with the least hashed ids.
SAMPLE = 600
BITS = 17
#: Words in a chain. A longer text is labelled in several chains.
CHAIN = 256
UNKNOWN = "und"


def word_features(texts: Texts, words: Words) -> np.ndarray:
    """Hashed features (words x features): affixes, inner trigrams and the word; 0 is none."""
    ranges, start, end = RangeHash(texts, LOWER), words.start, words.end
    size = end - start
    spans = [(start, np.minimum(start + k, end), size >= k) for k in (1, 2, 3)]
    spans += [(np.maximum(end - k, start), end, size >= k) for k in (1, 2, 3, 4)]
    spans += [(np.minimum(start + k, end), np.minimum(start + k + 3, end), size > k + 3) for k in (1, 2, 3)]
    spans.append((start, end, size > 0))
    kinds = [1, 2, 3, 4, 5, 6, 7, 8, 8, 8, 9]
    out = np.zeros((len(words), len(spans)), np.int32)
    for k, ((a, b, has), kind) in enumerate(zip(spans, kinds, strict=True)):
        out[:, k] = np.where(has, (ranges(a, b, seed=kind) >> np.uint64(64 - BITS)).astype(np.int32) | 1, 0)
    return out


@dataclass
class LanguageField:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        out = np.zeros((len(features), len(self.languages)), np.float32)
        for k in range(features.shape[1]):
            out += self.weights[features[:, k]]
        return out

    def marginals(self, scores: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities and summed pair probabilities.

        ``scores`` is (steps, chains, labels); ``valid`` marks the steps before a chain's end.
        """
        p = np.exp(scores - scores.max(axis=2, keepdims=True))
        move = np.exp(self.transitions).astype(p.dtype)
        ahead, back = np.empty_like(p), np.ones_like(p)
        ahead[0] = p[0] / p[0].sum(axis=1, keepdims=True)
        for t in range(1, len(p)):
            a = (ahead[t - 1] @ move) * p[t]
            ahead[t] = a / a.sum(axis=1, keepdims=True)
        for t in range(len(p) - 2, -1, -1):
            b = (p[t + 1] * back[t + 1]) @ move.T
            back[t] = np.where(valid[t + 1][:, None], b / b.sum(axis=1, keepdims=True), 1)
        both = ahead * back
        both /= both.sum(axis=2, keepdims=True)
        later = p[1:] * back[1:]
        norm = np.einsum("tbi,ij,tbj->tb", ahead[:-1], move, later, optimize=True)
        pairs = np.einsum("tbi,tbj->ij", ahead[:-1] * (valid[1:] / norm)[..., None], later, optimize=True) * move
        return both, pairs


def fit(features: list[np.ndarray], labels: np.ndarray, languages: list[str], steps: int = 300, seed: int = 0) -> LanguageField:
    """AdaGrad on the likelihood of spliced lines. Text i has one row of features a word."""
    n = len(languages)
    model = LanguageField(languages, np.zeros((1 << BITS, n), np.float32), np.zeros((n, n), np.float32))
    rng, length, lines = np.random.default_rng(seed), 48, 96
    by_language = [[i for i in np.flatnonzero(labels == k) if len(features[i])] for k in range(n)]
    usable = [k for k in range(n) if by_language[k]]
    if n < 2 or not usable:
        return model
    seen, seen_moves = np.full_like(model.weights, 0.1), np.ones_like(model.transitions)
    valid = np.ones((length, lines), bool)
    for _ in range(steps):
        rows, truth = [], []
        for _ in range(lines):
            left = length
            while left:
                k = usable[rng.integers(len(usable))]
                text = features[by_language[k][rng.integers(len(by_language[k]))]]
                size = min(left, int(rng.integers(4, length)), len(text))
                at = int(rng.integers(len(text) - size + 1))
                rows.append(text[at : at + size])
                truth += [k] * size
                left -= size
        x = np.concatenate(rows)
        y = np.array(truth).reshape(lines, length)
        scores = model.emissions(x).reshape(lines, length, n).transpose(1, 0, 2)
        found, pairs = model.marginals(scores, valid)
        slope = found.transpose(1, 0, 2).reshape(-1, n) - np.eye(n, dtype=np.float32)[y.ravel()]
        touched, place = np.unique(x, return_inverse=True)
        place = place.reshape(x.shape).ravel()
        for k in range(n):
            g = np.bincount(place, np.repeat(slope[:, k], x.shape[1]), len(touched)) + 1e-3 * model.weights[touched, k]
            seen[touched, k] += g * g
            model.weights[touched, k] -= 0.2 * g / np.sqrt(seen[touched, k])
        model.weights[0] = 0
        steps_taken = np.bincount((y[:, :-1] * n + y[:, 1:]).ravel(), minlength=n * n).reshape(n, n)
        g = (pairs - steps_taken) / lines
        seen_moves += g * g
        model.transitions -= 0.2 * g / np.sqrt(seen_moves)
    return model


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageField:
    """Fit on at most ``sample`` documents of each language in ``docs(doc_id, text, lang)``.

    Rows without a text or a language are left out.
    """
    known = docs.where("text is not null and lang is not null")
    languages = [r.lang for r in known.select("lang").distinct().orderBy("lang").collect()]
    chosen = [known.where(F.col("lang") == name).select("text", "lang", F.xxhash64("doc_id").alias("k")).orderBy("k").limit(sample) for name in languages]
    features, labels = [np.zeros((0, 11), np.int32)], [-1]
    for number, rows in enumerate(chosen):
        for texts in text_slices(rows.select("text").toArrow()["text"]):
            words = find_words(texts, ALNUM)
            found = word_features(texts, words)
            features += [found[a:b] for a, b in zip(words.of[:-1], words.of[1:], strict=True)]
            labels += [number] * len(texts)
    return fit(features, np.array(labels), languages)


def _has_letter(texts: Texts) -> np.ndarray:
    plain = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
    seen = np.concatenate([[0], np.cumsum(plain[texts.data])])[texts.offsets]
    out = np.diff(seen) > 0
    for i in np.flatnonzero(~out):
        out[i] = any(c.isalpha() for c in texts.text(i).decode("utf-8", "replace"))
    return out


def text_languages(texts: Texts, model: LanguageField) -> np.ndarray:
    """Mean language probabilities of each text's words (texts x languages)."""
    words = find_words(texts, ALNUM)
    n = np.diff(words.of)
    chains = -(-n // CHAIN)
    owner = np.repeat(np.arange(len(texts)), chains)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(chains) - chains, chains)
    start = words.of[owner] + nth * CHAIN
    size = np.minimum(CHAIN, words.of[owner + 1] - start)
    total = np.zeros((len(texts), len(model.languages)))
    if len(owner):
        steps = int(size.max())
        valid = np.arange(steps)[:, None] < size
        scores = np.zeros((steps, len(owner), len(model.languages)), np.float32)
        scores[valid] = model.emissions(word_features(texts, words))[(start + np.arange(steps)[:, None])[valid]]
        found, _ = model.marginals(scores, valid)
        np.add.at(total, owner, (found * valid[..., None]).sum(axis=0))
    return total / np.maximum(n, 1)[:, None]


def identify(docs: DataFrame, model: LanguageField) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language.

    A text that is null or has no letters is ``und`` with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def work(column: pa.Array) -> list[pa.Array]:
        labels, scores = [np.zeros(0, int)], [np.zeros(0)]
        for texts in text_slices(column):
            known = _has_letter(texts) if model.languages else np.zeros(len(texts), bool)
            means = text_languages(texts, model) if known.any() else np.zeros((len(texts), max(1, len(model.languages))))
            labels.append(np.where(known, means.argmax(axis=1), len(model.languages)))
            scores.append(np.where(known, np.clip(means.max(axis=1), 0, 1), 0))
        return [pa.array(names[np.concatenate(labels)], pa.string()), pa.array(np.concatenate(scores))]

    return with_text_columns(docs, work, "lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from those outside the held-out fifth."""
    docs = load_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(~held_out(5, 0)))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
