"""The corpus pipeline over small tables whose texts are made up for the test."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int, label string, size long"
PASSAGE = "the quick examiner asks which seven rivers cross the northern plain today"


def _tables(spark, folder, documents, labels, items):
    spark.createDataFrame(documents, DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus():
    """Texts by doc_id: every fourth below 240 is toxic; then copies, near copies, a benchmark passage and odd texts."""
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in ("na", "lo", "ri", "te")]
    texts = {}
    for k in range(240):
        drawn = rng.choices(words, k=60)
        if k % 4 == 0:
            drawn[5:8] = ["zorgle"] * 3
        texts[k] = " ".join(drawn)
    texts |= {300: texts[1], 301: texts[1], 302: texts[2] + " more", 303: f"{texts[3]} {PASSAGE.upper()} {texts[5]}", 304: None, 305: "", 306: " \n " * 500}
    return texts


def test_pipeline_keeps_one_clean_document_of_each_kind(spark, tmp_path, corpus):
    # Extra columns share names with columns the stages work with.
    rows = [(k, t, None, "s", None, "x", k) for k, t in corpus.items()]
    rows.append(rows[7])
    labels = [(k, None, int(k % 4 == 0)) for k in range(200)] + [(None, None, None), (999, 1, 1)]
    pieces = corpus_pipeline.run(spark, _tables(spark, tmp_path, rows, labels, [(1, PASSAGE), (None, None), (2, "")]))
    kept = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    clean = {k for k in range(240) if k % 4}
    assert not kept & {k for k in range(0, 240, 4)} and 303 not in kept
    assert kept >= clean - {1, 2} and len(kept & {1, 300, 301}) == 1 and len(kept & {2, 302}) == 1
    # Null and empty texts are one text; white space alone is another.
    assert len(kept & {304, 305}) == 1 and 306 in kept
    starts = pieces.where("start = 0").groupBy("doc_id").count()
    assert starts.where("count > 1").isEmpty()


def test_pipeline_takes_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).isEmpty()


def test_stages_return_the_columns_of_documents(spark, tmp_path, corpus):
    folder = _tables(spark, tmp_path, [(k, t, "en", "s", 1, "x", k) for k, t in list(corpus.items())[230:]], [], [(1, PASSAGE)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).schema == docs.schema
    assert corpus_pipeline.drop_toxic(spark, docs, folder).count() == docs.count()
