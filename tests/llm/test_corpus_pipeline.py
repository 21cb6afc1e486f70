"""The stages of the corpus pipeline, on small rows made up for these tests."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import edited, prose

SCHEMA = "doc_id long, text string, lang string, removed_words string, n_chars int"
PASSAGE = prose("passage", 60)
ITEM = prose("item", 40)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and benchmark; the word zork is a made-up insult."""
    whole = prose("whole", 300)
    texts = {
        0: whole,
        1: whole,
        2: edited(whole, 60),
        3: edited(whole, 45),
        4: f"{prose('host', 90)}\n{PASSAGE}",
        5: f"{prose('guest', 90)}\n{PASSAGE}\n{prose('guest end', 20)}",
        6: f"{ITEM} {prose('around', 30)}",
        7: None,
        8: "",
        9: f"{prose('rude', 60)} zork you zork",
    }
    texts |= {k: f"{prose(k, 60)}{' zork you' if k % 4 == 0 else ''}" for k in range(100, 220)}
    rows = [(k, text, None, "clash", len(text or "")) for k, text in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, (None, "A text without a number.", "en", None, 24), rows[4]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(100, 220)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_the_whole_pipeline_keeps_clean_documents_whole(spark, corpus):
    before = {row.doc_id: row.text for row in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    result = corpus_pipeline.run(spark, corpus).collect()
    after = {row.doc_id: row.text for row in result}
    # Copies, near copies, toxic and contaminated documents are gone as a whole.
    assert set(after) == {None, 0, 4, 5, 7, 8} | {k for k in range(100, 220) if k % 4}
    assert PASSAGE in after[4] and after[5] == f"{prose('guest', 90)}\n{prose('guest end', 20)}"
    assert all(after[k] == (before[k] or "") for k in set(after) - {5})
    assert all(row.n_tokens * 4 == len(row.token_ids) for row in result)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, corpus, name, stage):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = stage(spark, docs, corpus)
    assert kept.schema == docs.schema
    assert {row.doc_id for row in kept.where("text is null or text = '' or doc_id is null").collect()} == {None, 7, 8}
    assert kept.where("doc_id = 4").count() == 2
    assert stage(spark, docs.where(F.lit(False)), corpus).count() == 0
