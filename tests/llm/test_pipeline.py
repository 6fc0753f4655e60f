import corpus_pipeline


def test_stages_on_odd_documents(spark, make_docs, odd_texts, tmp_path):
    prose = [f"The {a} {b} walks home along the quiet river in the evening." for a in ("old", "tall", "young", "kind")
             for b in ("man", "woman", "doctor", "farmer", "sailor")]
    item = "a benchmark question that nobody should ever see in the training text"
    # The password is made up for the test.
    texts = [*prose, prose[0], f"{prose[1]} {item} again.", f"{prose[2]} password=hunter22 {prose[7]}", *odd_texts]
    docs = make_docs(texts)
    spark.createDataFrame([(i, 1, 0) for i in range(len(prose) + 3)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "tokens" or kept.columns == columns
    before = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/secrets").collect()}
    assert len(prose) not in before and 0 in before
    assert item not in before[len(prose) + 1].text
    assert "hunter22" not in before[len(prose) + 2].text
    assert all(r.n_chars == len(r.text) for r in before.values())
    assert kept.count() == len(before) and kept.where("exact").count() == len(before)


def test_run_writes_every_stage(spark, make_docs, tmp_path):
    make_docs(["one text", "another text", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 2
