"""The corpus pipeline on small tables made up for the tests."""

import random

import corpus_pipeline

DDL = "doc_id bigint, text string, n_dropped string, mark string"


def tables(spark, folder, labels):
    random.seed(3)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrs"]
    clean = [" ".join(random.choices(words, k=60)) for _ in range(12)]
    footer = "All of these pages are made up and may be read by any person who likes to"
    texts = [None, "", clean[0], clean[0], *(f"{text}\n{footer}" for text in clean[1:]), f"so it is said {' '.join(words[:12])} and so on"]
    rows = [(k, text, "own", "x") for k, text in enumerate(texts)]
    spark.createDataFrame(rows, DDL).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    items = [("q", " ".join(words[:12]))]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return len(rows)


def test_stages_keep_clean_documents_without_labels(spark, tmp_path):
    """No labels, no n_chars, and a column that has the name of one that an operator adds."""
    n = tables(spark, tmp_path, [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "n_dropped", "mark"]
        assert {r.n_dropped for r in docs.collect()} == {"own"}
        sizes.append(docs.count())
    # The null and the empty text are near duplicates, as are the two equal ones.
    assert sizes == [n, n, n - 2, n - 3]
    assert sum("made up" in (r.text or "") for r in docs.collect()) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
