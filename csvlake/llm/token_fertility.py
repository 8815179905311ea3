"""Quality rules from how public vocabularies cut a text.

Three measures tell running text from junk: characters per token, the share of bytes that a
vocabulary with byte fallback has to spell out, and the entropy of the text's tokens. What
is usual differs by language, so each language has its own bands, taken from the quantiles
of all its documents; a document without a language is held against those of its script.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from csvlake.llm.byte_pairs import RANK_FILE, BytePairEncoder, load_ranks, made_once
from csvlake.llm.frames import stored, with_text_columns
from csvlake.llm.words import RangeHash, Texts, find_words, mix, per_text, shingles, text_slices
from csvlake.sources.tables import load_table

PIECE_FILE = "piece_bpe_32k.model"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WINDOW = 8
#: How far a measure may lie below its language's median, in quartile distances; twice that above.
WIDTHS = 2.5
#: Least quartile distance, for measures that are the same in most texts.
LEAST = 0.002
#: Languages whose bands (about 150 bytes each) are sent to every task; more are joined by shuffle.
SENT_GROUPS = 50_000
MEASURES = ("chars_per_token", "fallback_share", "token_entropy")
FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, chars_per_token double, fallback_share double, token_entropy double, script string"
)
#: First code points of scripts in the basic plane, and their names.
SCRIPTS = [(0, "Latin"), (0x370, "Greek"), (0x400, "Cyrillic"), (0x530, "Armenian"), (0x590, "Hebrew"), (0x600, "Arabic"), (0x900, "Indic"), (0xE00, "Thai"), (0x1100, "Korean"), (0x1200, "Other"), (0x1E00, "Latin"), (0x2000, "Other"), (0x3040, "Japanese"), (0x3400, "Han"), (0xAC00, "Korean"), (0xD7B0, "Other")]


@cache
def covered_characters(path: str) -> np.ndarray:
    """For each code point, whether the vocabulary has it as a piece of its own."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    covered = np.zeros(0x110000, bool)
    covered[[ord(p) for i in range(len(pieces)) if len(p := pieces.id_to_piece(i)) == 1]] = True
    covered[[9, 10, 13, 32]] = True
    return covered


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code points of UTF-8 bytes, and where each begins."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    b = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(4)]
    two = (b[0] & 0x1F) << 6 | b[1] & 0x3F
    three = (b[0] & 0x0F) << 12 | (b[1] & 0x3F) << 6 | b[2] & 0x3F
    four = (b[0] & 0x07) << 18 | (b[1] & 0x3F) << 12 | (b[2] & 0x3F) << 6 | b[3] & 0x3F
    return np.select([b[0] < 0x80, b[0] < 0xE0, b[0] < 0xF0], [b[0], two, three], np.minimum(four, 0x10FFFF)), at


def _repeats(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word offsets, repeated lines and words in repeated windows of each text."""
    n, words, ranges = len(texts), find_words(texts), RangeHash(texts)
    runs, of = shingles(words, ranges(words.start, words.end), WINDOW)
    enough = np.repeat(np.diff(words.of) >= WINDOW, np.diff(of))
    doc = np.repeat(np.arange(n), np.diff(of))
    at = (np.arange(len(runs)) - np.repeat(of[:-1] - words.of[:-1], np.diff(of)))[enough]
    key = mix(runs + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[enough]
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    twice = np.zeros(len(key), bool)
    twice[order[same]] = twice[order[same + 1]] = True
    covers = np.bincount(at[twice], minlength=len(words) + 1) - np.bincount(at[twice] + WINDOW, minlength=len(words) + 1)
    repeated = (np.cumsum(covers)[: len(words)] > 0).astype(np.int64)

    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(breaks + 1, texts.offsets[:-1])
    start = start[start < len(texts.data)]
    end = np.append(start[1:], len(texts.data))
    end = end - (texts.data[end - 1] == 10) if len(start) else end
    filled = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[filled], end[filled]
    owner = np.searchsorted(texts.offsets, start, "right") - 1
    _, first = np.unique(mix(ranges(start, end) + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    lines = np.bincount(owner, minlength=n) - np.bincount(owner[first], minlength=n)
    return words.of, lines, per_text(repeated, words.of)


def _measure(texts: Texts, encoder: BytePairEncoder, covered: np.ndarray) -> list[np.ndarray]:
    n = len(texts)
    word_of, lines, repeated = _repeats(texts)
    points, at = code_points(texts.data)
    char_of = np.searchsorted(at, texts.offsets)
    n_chars = np.diff(char_of)
    blank = np.isin(points, [32, *range(9, 14)])
    spelled = np.where(covered[points], 0, np.diff(np.append(at, len(texts.data))))
    letters = np.array([chr(i).isalpha() for i in range(128)])
    kind = np.searchsorted([s for s, _ in SCRIPTS], points, "right") - 1
    is_letter = np.where(points < 128, letters[np.minimum(points, 127)], points >= 0xAA)
    names = sorted({name for _, name in SCRIPTS})
    number = np.array([names.index(name) for _, name in SCRIPTS])[kind]
    doc = np.repeat(np.arange(n), n_chars)
    counts = np.bincount((doc * len(names) + number)[is_letter], minlength=n * len(names)).reshape(n, len(names))
    script = np.where(counts.any(axis=1), np.array(names)[counts.argmax(axis=1)], "None")

    ids, of = encoder.encode(texts)
    n_tokens = np.diff(of)
    both = np.sort(np.repeat(np.arange(n), n_tokens) << 32 | ids)
    first = np.flatnonzero(np.concatenate([both[:1] >= 0, both[1:] != both[:-1]]))
    count = np.diff(np.append(first, len(both)))
    whole = np.maximum(n_tokens, 1)
    entropy = np.log2(whole) - np.bincount(both[first] >> 32, count * np.log2(np.maximum(count, 1)), n) / whole
    sums = [np.diff(word_of), per_text((~blank).astype(np.int64), char_of), per_text(SYMBOLS[texts.data].astype(np.int64), texts.offsets), lines, repeated, n_tokens]
    return [*sums, n_chars / whole, per_text(spelled, char_of) / np.maximum(np.diff(texts.offsets), 1), entropy, script]


def measure_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``docs`` with word counts, repeats and the vocabulary measures (see ``FIELDS``).

    Words are runs of characters other than ASCII white space. A null or empty text has 0
    everywhere and the script ``None``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_ranks(os.path.join(tokenizer_dir, RANK_FILE)))
    pieces = os.path.join(tokenizer_dir, PIECE_FILE)

    def work(column: pa.Array) -> list[pa.Array]:
        encoder, covered = made_once(BytePairEncoder, shared), covered_characters(pieces)
        parts = [_measure(texts, encoder, covered) for texts in text_slices(column)]
        return [pa.array(np.concatenate(x)) for x in zip(*parts, strict=True)]

    return with_text_columns(docs, work, FIELDS)


def add_bands(measured: DataFrame, widths: float = WIDTHS) -> DataFrame:
    """``measured`` with ``in_bands``: whether every measure is usual for its language.

    A language's band runs from the median over all its documents by ``widths`` quartile
    distances downwards and twice as many upwards. Texts shorter than the language's median
    length vary more, so their band is wider by the root of the ratio.
    """
    group = F.coalesce("lang", F.concat(F.lit("script "), "script"))
    grouped = measured.withColumn("band_group", group)
    middle = [F.percentile_approx(m, [0.25, 0.5, 0.75]).alias(f"{m}_q") for m in MEASURES]
    quantiles = grouped.where("n_words >= 20").groupBy("band_group").agg(*middle, F.percentile_approx("n_tokens", 0.5).alias("usual_q"))
    wider = widths * F.greatest(F.lit(1.0), F.sqrt(F.col("usual_q") / F.greatest("n_tokens", F.lit(1))))

    def inside(m: str) -> Column:
        low, mid, high = (F.get(f"{m}_q", F.lit(i)) for i in range(3))
        return F.col(m).between(mid - wider * F.greatest(mid - low, F.lit(LEAST)), mid + 2 * wider * F.greatest(high - mid, F.lit(LEAST)))

    ok = inside(MEASURES[0]) & inside(MEASURES[1]) & inside(MEASURES[2])
    quantiles = stored(quantiles, "bands")
    if quantiles.count() <= SENT_GROUPS:
        quantiles = F.broadcast(quantiles)
    joined = grouped.join(quantiles, "band_group", "left").withColumn("in_bands", F.coalesce(ok, F.lit(True)))
    return joined.drop("band_group", "usual_q", *[f"{m}_q" for m in MEASURES])


def fertile_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word counts, measures and the verdict for every document.

    A document fails the plain rules with fewer than 20 words or more than 30 % of its words
    in repeated windows; it is kept if it passes them and lies in its language's bands.
    """
    docs = load_table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    measured = measure_texts(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"]).drop("text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = add_bands(stored(measured, "measures")).withColumn("base_failed", failed)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*first, (~F.col("base_failed") & F.col("in_bands")).alias("kept"), "n_tokens", *MEASURES, "lang", "script")
