import math
import random
import re
from collections import Counter

from odd_texts import ODD_TEXTS

from csvlake.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def plain_search(docs, items, k):
    counts = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    in_docs = Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * in_docs[t] + 1))) for t in terms(text)}
        scores = []
        for doc_id, c in counts:
            size = 10 + 90 * c.total() * n_docs // n_terms
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * size)) for t, w in weight.items() if c[t])
            if score:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_matches_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(f"W{int(rng.paretovariate(0.6)) % 700}" for _ in range(n))
    docs = list(enumerate([*ODD_TEXTS, *(text(rng.randrange(1, 200)) for _ in range(700))]))
    docs += [(1000 + i, docs[50][1]) for i in range(30)]  # ties
    items = [(i, text(rng.randrange(1, 40))) for i in range(150)] + [(900, docs[50][1]), (901, None), (902, "!"), (903, "nowhere"), (904, "漢字")]
    found = best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
        spark.createDataFrame([(*i, 0) for i in items + items[:3]], "item_id int, text string, score int"),
        k=7,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 7))


def test_search_without_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "one two"), (None, "one")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).count() == 0
    assert best_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in best_documents(docs.withColumn("text", docs.text), items).orderBy("rank").collect()] in ([None, 1], [None], [])
