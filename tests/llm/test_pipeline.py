import corpus_pipeline
from parcelflow.llm import jobs


def test_stages_keep_columns_and_shrink(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf_small)
        assert out.columns == docs.columns
        docs = corpus_pipeline.materialize(out, "stage")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > sizes[4] > 0.5 * sizes[0]
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_odd_and_empty_tables(spark, odd_dir, odd_documents, no_documents):
    """Missing values, clashing columns and no rows at all pass through every stage."""
    for docs in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, odd_dir)
            assert out.columns == docs.columns or stage is corpus_pipeline.STAGES[-1][1]
            out.collect()
    assert jobs.read_table(spark, odd_dir, "documents").count() > 0


def test_leaks_are_dropped_row_by_row(spark, sf_small):
    """Made-up rows without a doc_id, or sharing one, go only if their own text leaks."""
    leak = jobs.read_table(spark, sf_small, "benchmark").where("length(text) > 100").first().text
    rows = [(i, text) for i in (None, 1) for text in (leak, "nothing of any item", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, sf_small).collect()
    assert len(left) == 4 and {tuple(r) for r in left} == {r for r in rows if r[1] != leak}


def test_copies_are_dropped_row_by_row(spark, sf_small):
    """Made-up rows: a copy without a doc_id goes, and a text of its own stays whatever id it shares."""
    copy, own = "one two three four five six seven", "a text that stands nowhere else in this table"
    rows = [(1, copy), (2, copy), (2, own), (None, copy), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), sf_small)
    texts = [r.text for r in left.collect()]
    assert sorted(texts, key=str) == sorted([copy, own, None], key=str)
