"""The corpus pipeline from end to end on the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = corpus_pipeline.run(spark, data_dir)
    assert got.columns == [*docs.columns, "token_ids"]
    ids = [r.doc_id for r in got.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and len(ids) > docs.count() / 2
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, data_dir).columns == docs.columns


def test_documents_go_if_no_row_of_their_id_is_kept(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (4, "f")], "doc_id long, text string")
    verdicts = lambda null_kept: spark.createDataFrame(
        [(1, True), (2, False), (2, True), (3, False), (None, null_kept), (4, True)], "doc_id long, kept boolean")
    texts = lambda df: sorted(r.text for r in df.collect())
    assert texts(corpus_pipeline.drop_ids(docs, verdicts(True))) == ["a", "b", "c", "e", "f"]
    assert texts(corpus_pipeline.drop_ids(docs, verdicts(False))) == ["a", "b", "c", "f"]
