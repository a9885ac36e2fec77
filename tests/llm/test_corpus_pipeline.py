import corpus_pipeline

TEXT = "\n".join(f"the {a} of a much copied page names {b} and then {a} once more" for a, b in
                 [("start", "rivers"), ("middle", "hills"), ("end", "towns")])


def test_one_of_many_copies_comes_out_with_its_text(spark, tmp_path):
    # Made-up pages: twelve exact copies of one, and one of its own.
    rows = [(i, TEXT) for i in range(12)] + [(20, "a page that nobody has copied")]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "which of these questions has an answer")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text) for r in docs.collect() if r.text) == [rows[0], rows[-1]]
