"""Terms that are toxic only together. Words and labels are made up for the test."""

import numpy as np

from csvlake.llm.toxicity import learn_toxicity, toxicity


def test_terms_that_are_toxic_only_together(spark):
    rng = np.random.default_rng(3)
    words = [f"{a}{b}{c}" for a in "bdfgklm" for b in ("ana", "ero", "ilu", "oti") for c in ("", "s", "ndor", "vek")]

    def texts(n, extra):
        return [" ".join([*rng.choice(words, 25), *extra]) for _ in range(n)]

    # 10 % of the texts are toxic. Each of the two words is mostly in harmless texts.
    rows = [(t, 1) for t in texts(40, ["zorvath", "quimber"])]
    for word in ("zorvath", "quimber"):
        rows += [(t, int(i < 20)) for i, t in enumerate(texts(360, [word]))]
    rows += [(t, int(i < 920)) for i, t in enumerate(texts(9240, []))]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)

    def flagged(extra):
        new = spark.createDataFrame([(i, t) for i, t in enumerate(texts(100, extra))], "doc_id long, text string")
        return toxicity(new, model).where("score >= 0.3").count()

    assert flagged(["quimber", "zorvath"]) >= 95
    assert flagged(["zorvath"]) <= 5
    assert flagged(["quimber"]) <= 5
    assert flagged([]) <= 5
