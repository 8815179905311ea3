"""Stages of the corpus pipeline on documents whose other columns have awkward names."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_all_columns(spark, tmp):
    text = "these are some plain words of a clean document number"
    docs = [(i, f"{text} {i} {'x' * i}", "en", "web", 60, i * 10, "k", 0.5, "first") for i in range(8)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, id long, key string, score double, `a.1` string"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp}/documents.parquet")
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(f"{tmp}/labels.parquet")
    leaked = "seven words that only the benchmark has"
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        if name == "near_duplicates":
            continue  # these texts are near duplicates on purpose
        out = stage(spark, docs, tmp)
        assert out.columns == docs.columns
        kept = {r.doc_id: r for r in out.collect()}
        assert len(kept) == 8 and all(r.id == 10 * i and r.score == 0.5 and r["a.1"] == "first" for i, r in kept.items()), name
    rows = spark.createDataFrame([(9, leaked, *docs.first()[2:])], schema)
    assert corpus_pipeline.without_benchmark_items(spark, docs.union(rows), tmp).count() == 8
