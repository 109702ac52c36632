import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, documents, tmp_path):
    # Made-up texts and credentials.
    prose = " ".join(f"the thing number {i} of the nation" for i in range(40))
    question = "which of these nine rivers is the longest one in northern regions"
    rows = [(1, prose, "en", "a"), (2, prose, "en", "b"), (3, f"Well, {question}?", "en", "a"), (4, "the nation token=abcdefghijkl", "en", "a"), (5, None, "en", "a"), (6, "?!", None, None), (7, "la nation des eaux", "fr", None), (None, "the other thing", "en", "a")]
    documents(rows).withColumn("copy", F.lit("x")).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [*corpus_pipeline.COLUMNS]
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 4, 7, None}, {1, 3, 4, 7, None}, {1, 4, 7, None}, {1, 4, 7, None}]
    assert {r.text for r in docs.collect() if r.doc_id == 4} == {"the nation [secret]"}
    result = corpus_pipeline.run(spark, str(tmp_path))
    (run_folder,) = {os.path.dirname(os.path.dirname(f.removeprefix("file:"))) for f in result.inputFiles()}
    assert os.listdir(run_folder) == ["mixing"]
    assert {r.doc_id for r in result.collect()} <= {1, 4, 7, None}


def test_each_group_of_near_copies_keeps_one_document(spark, documents):
    prose = {c: " ".join(f"{c}{i}" for i in range(200)) for c in "abcdef"}
    rows = [(None, prose["a"]), (None, prose["a"]), (None, prose["b"]), (7, prose["c"]), (7, prose["d"]), (7, prose["d"]), (8, prose["d"]), (None, prose["e"]), (9, prose["e"]), (None, prose["f"], "en"), (None, prose["f"], "de")]
    got = corpus_pipeline.one_of_near_copies(spark, documents(rows), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in got) == [("a", None), ("b", None), ("c", 7), ("d", 7), ("e", 9), ("f", None)]
