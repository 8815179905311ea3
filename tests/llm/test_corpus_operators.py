"""Corpus operators on small texts made up for these tests, against plain Python versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from csvlake.llm import (
    benchmark_leaks,
    byte_pairs,
    language_model,
    languages,
    near_duplicates,
    quality_cotraining,
    repeated_passages,
    token_fertility,
    toxicity,
    training_order,
    words,
)
from csvlake.llm.frames import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"
ODD_TEXTS = [None, "", "   \n ", "one", "é 漢字  x", "!!! ...", "12 34", "a" * 3000, "same same same same same same same"]


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, wordless and long texts; a null id, a repeated row and an id used twice."""
    rows = [(i, t, "en", "s", 1, "own column") for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id here at all, my friend", None, None, None, None), rows[3], (3, "other text of the same id", "fr", "s", 2, "x")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANK_FILE))


def normal(text):
    return re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def shingle_counts(text):
    w = normal(text)
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_word_ranges_and_hashes():
    texts = next(words.text_slices(pa.array(["a b  a", None, "", "b", "\ta\n"])))
    found = words.find_words(texts)
    assert [texts.data[a:b].tobytes() for a, b in zip(found.start, found.end)] == [b"a", b"b", b"a", b"b", b"a"]
    assert found.of.tolist() == [0, 3, 3, 3, 4, 5]
    hashes = words.RangeHash(texts)(found.start, found.end)
    assert hashes[0] == hashes[2] == hashes[4] != hashes[1] == hashes[3]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({found[i] for i in range(31)}) == 1
    assert len({found[i] for i in range(100, 120)}) == 1
    assert found[0] != found[100]


def test_bag_signatures_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    items = words.mix(np.arange(300))
    a = rng.integers(1, 9, 300)
    b = np.where(rng.random(300) < 0.3, rng.integers(1, 9, 300), a)
    s = near_duplicates.bag_signatures(np.repeat([0, 1], 300), np.tile(items, 2), np.concatenate([a, b]), 2, 4000)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_near_duplicate_classes_match_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        base = sentence(rng, rng.randrange(20, 200)).split()
        texts.append(" ".join(base))
        for edits in rng.sample(range(0, 12), 3):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(copy))
    texts += [texts[0].upper()] * 40
    counts = [shingle_counts(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sum((counts[i] & counts[j]).values()) >= 0.8 * sum((counts[i] | counts[j]).values()) and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    first = {c: label.index(c) for c in set(label)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: first[c] for i, c in enumerate(label)}


def test_near_duplicates_among_texts_with_a_passage_in_common(spark):
    rng = random.Random(11)
    passage, texts = sentence(rng, 120), []
    for _ in range(60):
        own = sentence(rng, 40).split()
        texts += [" ".join([passage, *own]), " ".join([passage, *own[:-1], "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Texts of different pairs have a similarity of 0.6 and often share a band.
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_texts_that_only_share_a_passage_are_not_compared(spark):
    rng = random.Random(14)
    passage = sentence(rng, 60, 9999)
    texts = [f"{passage} {sentence(rng, 60, 99999)}" for _ in range(300)]
    texts += [t + " end" for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs, bands=200, rows=2).collect()}
    assert found == {i: i % 300 for i in range(len(texts))}


def test_edited_copies_of_one_text_are_one_class(spark):
    rng = random.Random(12)
    original = sentence(rng, 300, 9999).split()
    texts = []
    for i in range(1000):
        copy = original[:]
        for at in rng.sample(range(300), 5):
            copy[at] = f"new{i}x{at}"
        texts.append(" ".join(copy))
    # The copies are similar to the original, but most of them not to each other.
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(original)])), "doc_id long, text string")
    assert {r.class_size for r in near_duplicates.near_duplicate_classes(docs).collect()} == {1001}


def test_near_duplicates_of_odd_rows(spark, odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    rows = kept.collect()
    # The row that is there twice stays once; wordless texts all stay.
    assert len(rows) == odd.count() - 1
    assert near_duplicates.drop_near_duplicates(odd.limit(0)).count() == 0


def test_repeated_passages_are_cut_once(spark):
    rng = random.Random(5)
    passage, line = sentence(rng, 80, 9999), sentence(rng, 15, 9999)
    own = [sentence(rng, 60, 99999) for _ in range(4)]
    texts = [f"{own[0]}\n{passage}", f"{own[1]} {passage} {own[2]}", f"{line}\n{own[3]}\n{line}", "short line\nshort line"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    out = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert out[0].text == texts[0] and out[3].text == "short line\n"
    assert own[1] in out[1].text and own[2] in out[1].text
    assert len(set(passage.split()) & set(out[1].text.split())) < 25
    assert out[2].text == f"{line}\n{own[3]}\n"
    for i, text in enumerate(texts):
        cut = "".join(text[a:b] for a, b in zip([0, *(s.end for s in out[i].removed)], [*(s.start for s in out[i].removed), len(text)]))
        assert cut == out[i].text


def test_repeated_lines_go_whatever_their_length(spark):
    nine = "one two three four five six seven eight nine"
    texts = [f"Menu\ntea\ngreen tea\n{nine}", f"soup\n{nine}\nbread", "Menu\ntea\ngreen tea\nblack tea", f"He said {nine} again", "Tea"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs).collect()}
    # Nine words inside a longer line are no line of their own.
    assert out == {0: texts[0], 1: "soup\nbread", 2: "black tea", 3: texts[3], 4: ""}


def test_repeated_passages_of_odd_rows(spark, odd):
    out = repeated_passages.remove_repeated_passages(odd)
    assert out.columns == [*odd.columns, "removed"]
    assert Counter(r.text for r in out.collect()) == Counter(r.text for r in odd.collect())
    assert repeated_passages.remove_repeated_passages(odd.limit(0)).count() == 0


def test_benchmark_leaks_match_brute_force(spark, odd):
    rng = random.Random(7)
    items = [sentence(rng, rng.randrange(3, 70)) for _ in range(30)]
    texts = [sentence(rng, 400) for _ in range(20)]
    for k, item in enumerate(items):
        w = item.split()
        texts.append(f"{sentence(rng, rng.randrange(300))} {' '.join(w[: len(w) * (10 - k % 5) // 10])} {sentence(rng, 50)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame([*enumerate(items), (99, None), (98, "")], "item_id long, text string")
    runs = lambda t: {s for s in shingle_counts(t) if len(s) == 5}
    expected = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if runs(item) and len(runs(item) & runs(t)) >= 0.8 * len(runs(item))}
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks.benchmark_leaks(docs, table).collect()} == expected
    assert benchmark_leaks.drop_leaked(odd, table).count() == odd.count()
    assert benchmark_leaks.drop_leaked(odd, table.limit(0)).columns == odd.columns


def test_byte_pairs_match_the_tokenizer_library(spark, odd, ranks):
    import tiktoken

    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    signs = list("aaabcd eE  \t\n\r'sltn129!?.é漢字😀  　\u0085\x1c​½Аб")
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(1500)] + ["ab" * 400, " " * 500 + "x", "<|endoftext|>"]
    encoder = byte_pairs.BytePairEncoder(ranks)
    for part in words.text_slices(pa.array(texts), 4000):
        ids, of = encoder.encode(part)
        for i in range(len(part)):
            assert ids[of[i] : of[i + 1]].tolist() == library.encode_ordinary(texts[part.first + i])
    rows = byte_pairs.decode(byte_pairs.encode(odd, ranks), ranks).collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() and len(r.ids) == 4 * r.n_tokens for r in rows)


def test_training_order_is_a_repeatable_permutation(spark, odd, ranks, tmp):
    for n in (1, 2, 3, 7, 1000, 4097):
        assert sorted(training_order.permute(np.arange(n), n, 5).tolist()) == list(range(n))
    orders = []
    for path, key in (("a", 1), ("b", 1), ("c", 2)):
        training_order.write_training_order(odd, ranks, f"{tmp}/{path}", key=key, length=16, shard_bytes=900)
        rows = sorted(training_order.read_training_order(spark, f"{tmp}/{path}", length=16).collect())
        assert [r.slot for r in rows] == list(range(len(rows))) and len({r.shard for r in rows}) > 1
        orders.append([(r.doc_id, r.part, r.tokens) for r in rows])
    assert orders[0] == orders[1] != orders[2]
    assert sorted(orders[0]) == sorted(orders[2])
    tokens = {v: k for k, v in ranks.items()}
    text = b"".join(tokens[t] for _, part, ids in sorted(x for x in orders[0] if x[0] == 7) for t in ids[: None if len(ids) == 16 and ids[-1] in tokens else -1])
    assert text.decode() == ODD_TEXTS[7]


def test_fertility_counts_match_plain_python(spark, odd):
    rng = random.Random(2)
    texts = ["\n".join(rng.choice(["a b c d e f g h", "x # y", "", " ", sentence(rng, 9)]) for _ in range(12)) for _ in range(40)]
    docs = odd.union(spark.createDataFrame([(100 + i, t, "en", "s", 1, "") for i, t in enumerate(texts)], SCHEMA))
    for r in token_fertility.measure_texts(docs, os.environ["TOKENIZER_DIR"]).collect():
        text = r.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        at = {}
        for i in range(len(w) - 7):
            at.setdefault(tuple(w[i : i + 8]), []).append(i)
        repeated = {j for v in at.values() if len(v) > 1 for i in v for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected


def test_toxicity_learns_and_handles_odd_rows(spark, odd):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 60) + (" blorg" if i % 5 == 0 else ""), i % 5 == 0) for i in range(1200)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows[:800]] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labels)
    held = toxicity.toxicity(docs.where("doc_id >= 800"), model).collect()
    assert all((r.score >= toxicity.THRESHOLD) == (r.doc_id % 5 == 0) for r in held)
    scored = toxicity.toxicity(odd, model)
    assert scored.columns == [*odd.columns, "score"] and scored.where("score between 0 and 1").count() == odd.count()
    assert {r.score for r in toxicity.toxicity(odd, toxicity.learn_toxicity(docs, labels.limit(0))).collect()} == {0.0}


def test_toxicity_fit_takes_only_telling_terms_to_the_driver(spark, monkeypatch):
    # Words and labels are made up for the test.
    text = "concat_ws(' ', transform(sequence(1, 100), i -> concat('w', pmod(xxhash64(id, i), 3000))), if(id % 10 = 0, 'zorvath', ''))"
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.expr(text).alias("text")).cache()
    taken, to_arrow = [], type(docs).toArrow

    def watched(df):
        table = to_arrow(df)
        taken.append(table.nbytes)
        return table

    monkeypatch.setattr(type(docs), "toArrow", watched)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic")))
    assert sum(taken) < 200_000
    assert toxicity.toxicity(docs, model).where((F.col("score") >= 0.3) != (F.col("doc_id") % 10 == 0)).isEmpty()


def test_languages_in_mixed_text(spark, odd):
    rng = random.Random(6)
    stems = {"aa": ["ung", "keit", "der", "sch"], "bb": ["tion", "the", "ing", "wh"]}
    text = lambda k, n: " ".join("".join(rng.choice(stems[k]) for _ in range(rng.randrange(1, 4))) for _ in range(n))
    docs = spark.createDataFrame([(i, text(k, 40), k) for i, k in enumerate(["aa", "bb"] * 60)], "doc_id long, text string, lang string")
    model = languages.learn_languages(docs)
    new = spark.createDataFrame([(0, text("aa", 30)), (1, text("bb", 30)), (2, text("aa", 30) + " " + text("bb", 10)), (3, text("bb", 600))], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify(new, model).collect()}
    assert [found[i].lang_pred for i in range(4)] == ["aa", "bb", "aa", "bb"]
    assert 0.6 < found[2].score < 0.9 < found[0].score
    rows = languages.identify(odd, model).collect()
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) for r in rows)
    assert {r.lang_pred for r in languages.identify(odd, languages.learn_languages(docs.limit(0))).collect()} == {"und"}


def test_language_model_scores(spark, odd):
    rng = random.Random(8)
    follow = {i: [rng.randrange(60) for _ in range(3)] for i in range(60)}

    def chain(n):
        w = [rng.randrange(60)]
        while len(w) < n:
            w.append(rng.choice(follow[w[-1]]))
        return " ".join(f"W{x}" for x in w)

    docs = spark.createDataFrame([(i, chain(rng.randrange(20, 300))) for i in range(600)], "doc_id long, text string").union(odd.select("doc_id", "text"))
    learnt = docs.where("doc_id % 4 <> 1")
    counts = language_model.count_words(learnt).cache()
    vocabulary = language_model.learn_vocabulary(counts)
    weights = language_model.learn_model(language_model.training_windows(learnt, vocabulary), vocabulary)
    cut = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["\n"]
    seen = Counter(w for r in learnt.collect() for w in cut(r.text))
    n, v = sum(seen.values()), len(seen)
    base = lambda t: sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in cut(t))
    texts = Counter((r.doc_id, round(base(r.text), 6), len(cut(r.text)), sum(seen[w] > 0 for w in cut(r.text))) for r in docs.collect())
    rows = language_model.score_documents(docs, counts, vocabulary, weights).collect()
    assert Counter((r.doc_id, round(r.base_score, 6), r.n_tokens, r.n_known) for r in rows) == texts
    held = [r for r in rows if r.doc_id is not None and r.doc_id % 4 == 1 and r.doc_id > 20]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_from_short_texts(spark):
    rng = random.Random(13)
    # Each word has one that follows it, so the order tells far more than the counts.
    texts = [" ".join(f"w{(first + i) % 40}" for i in range(rng.randrange(5, 21))) for first in (rng.randrange(40) for _ in range(4000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = language_model.count_words(docs).cache()
    vocabulary = language_model.learn_vocabulary(counts)
    weights = language_model.learn_model(language_model.training_windows(docs, vocabulary), vocabulary)
    total = language_model.score_documents(docs, counts, vocabulary, weights).agg(F.sum("score").alias("own"), F.sum("base_score").alias("base")).first()
    assert total.own > 0.8 * total.base


def test_language_model_without_text_to_learn_from(spark, odd):
    counts = language_model.count_words(odd.limit(0)).cache()
    vocabulary = language_model.learn_vocabulary(counts)
    weights = language_model.learn_model(language_model.training_windows(odd.limit(0), vocabulary), vocabulary)
    rows = language_model.score_documents(odd, counts, vocabulary, weights).collect()
    assert len(rows) == odd.count()
    assert all(r.n_known == 0 and r.base_score == 0 and -1e6 < r.score < 0 for r in rows)


def test_training_windows_cover_all_text(spark):
    texts = [None, "", "one", " ".join(f"w{i}" for i in range(31)), " ".join(f"w{i}" for i in range(1000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    vocabulary = language_model.learn_vocabulary(language_model.count_words(docs))
    ids = [i for r in language_model.training_windows(docs, vocabulary).collect() for i in r.ids[1:] if i != language_model.PADDING]
    expected = Counter(w for t in texts for w in [*(t or "").split(), "end"])
    assert sorted(Counter(ids).values()) == sorted(expected.values())


def test_next_word_probabilities_sum_to_one():
    held = np.arange(2048)
    vocabulary = language_model.Vocabulary(held, held[::-1] + 1, held, np.full(32, 9.0), 1, 1)
    weights = language_model.start_weights(vocabulary)
    target = np.concatenate([held, 2048 + np.arange(language_model.ENDINGS)])
    state = np.tile(np.linspace(-1, 1, language_model.HIDDEN, dtype=np.float32), (len(target), 1))
    group, classes, learnt, inner, _ = language_model.predictions(weights, state, target)
    log = classes[np.arange(len(target)), group].astype(float)
    log[learnt] += inner[np.arange(len(learnt)), target[learnt] % language_model.MEMBERS]
    assert abs(np.exp(log).sum() - 1) < 1e-3


def test_next_word_probabilities_of_far_apart_scores():
    held = np.arange(2048)
    weights = language_model.start_weights(language_model.Vocabulary(held, held + 1, held, np.full(32, 9.0), 1, 1))
    states = np.zeros((3, language_model.HIDDEN), np.float32)
    target = np.array([0, 40, 2048])
    plain = language_model.predictions(weights, states, target)
    for shift in (-300, 300):  # beyond what float32 holds as a power of e
        moved = weights | {"classes": weights["classes"] + np.float32(shift) * (np.arange(25) == 24)[:, None], "words": weights["words"] + np.float32(shift) * (np.arange(25) == 24)}
        for log in (True, False):
            _, classes, _, inner, _ = language_model.predictions(moved, states, target, log)
            for found, expected in ((classes, plain[1]), (inner, plain[3])):
                assert np.allclose(found, expected if log else np.exp(expected), atol=1e-3)


def test_quality_cotraining(spark, odd):
    rng = random.Random(9)
    good = lambda i: i % 3 > 0
    text = lambda i: sentence(rng, 80) if good(i) else " ".join(["spam###"] * 30 + ["x"] * 20)
    docs = spark.createDataFrame([(i, text(i), "en", "a" if good(i) else "b") for i in range(900)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(good(i))) for i in range(150)], "doc_id long, quality int")
    model = quality_cotraining.learn_quality(quality_cotraining.document_features(docs), labels)
    scored = quality_cotraining.score_quality(quality_cotraining.document_features(docs.where("doc_id >= 150")), model).collect()
    assert len(scored) == 750 and all((r.score >= 0.5) == good(r.doc_id) for r in scored)
    rows = quality_cotraining.score_quality(quality_cotraining.document_features(odd), model)
    assert rows.where("score between 0 and 1").count() == odd.count()


def test_splits_and_digests(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    for r in byte_pairs.tokenized_documents(spark, base).join(spark.read.parquet(f"{base}/documents.parquet"), "doc_id").limit(50).collect():
        assert r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest()
    marked = spark.range(50).select(F.col("id").alias("doc_id")).select("doc_id", toxicity.held_out(4, 2).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in marked)
