import random
import re

import numpy as np
import xxhash
from odd_texts import ODD_TEXTS

from csvlake.llm import simhash


def plain_fingerprint(text):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    """Component number of each fingerprint, from all pairs."""
    label = list(range(len(bits)))
    for i, x in enumerate(bits):
        for j in np.flatnonzero(np.bitwise_count(np.array(bits[:i], np.uint64) ^ np.uint64(x)) <= 4):
            if label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if v == old else v for v in label]
    return label


def test_linked_fingerprints_match_brute_force(spark):
    rng = random.Random(4)
    texts = [*ODD_TEXTS, "A b\tC\n d  e", "word " * 900]
    for _ in range(40):
        base = [f"W{rng.randrange(5000)}" for _ in range(rng.randrange(1, 400))]
        for edits in (0, 1, 2, 5):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(999)}"
            texts.append(" ".join(copy))
    # An id used twice, and rows without one.
    ids = [*range(10, 10 + len(texts) - 3), 10, None, None]
    docs = spark.createDataFrame([(i, t, "own") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, bits string")
    bits = [plain_fingerprint(t) for t in texts]
    label = plain_components(bits)
    least = {c: min((i for i, own in zip(ids, label, strict=True) if own == c and i is not None), default=None) for c in label}
    expected = [(i, f"{x:016x}", least[c]) for i, x, c in zip(ids, bits, label, strict=True)]
    order = lambda rows: sorted(rows, key=str)
    assert order(map(tuple, simhash.linked_fingerprints(docs).collect())) == order(expected)
    assert simhash.linked_fingerprints(docs.limit(0)).count() == 0


def test_large_tries_are_divided(spark):
    rng = np.random.default_rng(2)
    base = int(rng.integers(1 << 63)) << 1
    # More fingerprints than a task joins, all alike in the upper bits, and some far ones.
    low = rng.choice(1 << 20, 3 * simhash.TRIE_SIZE, replace=False)
    bits = np.unique(np.concatenate([np.uint64(base) ^ low.astype(np.uint64), rng.integers(1 << 63, size=500).astype(np.uint64)]))
    distinct = spark.createDataFrame([(int(x),) for x in bits.view(np.int64)], "bits long")
    place = {int(x): i for i, x in enumerate(bits.view(np.int64))}
    links = np.array([(place[r.a], place[r.b]) for r in simhash.fingerprint_links(distinct).collect()])
    near = [(i, j + i + 1) for i in range(len(bits)) for j in np.flatnonzero(np.bitwise_count(bits[i + 1 :] ^ bits[i]) <= 4)]
    assert (np.bitwise_count(bits[links[:, 0]] ^ bits[links[:, 1]]) > 0).all()
    found, expected = (simhash._forest(len(bits), *np.array(x).T) for x in (links, near))
    assert np.array_equal(found[0], expected[0]) and np.array_equal(found[1], expected[1])
