"""The corpus pipeline on the smallest corpus and on odd documents."""

import corpus_pipeline

from ledgerlane.llm.decontamination import with_leaks


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "shard"]
    rows = found.collect()
    assert {r.shard for r in rows} <= set(range(16))
    assert len({r.doc_id for r in rows}) > docs.count() / 3
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert with_leaks(found, benchmark).where("size(leaks) > 0").isEmpty()


def test_odd_documents(spark, tmp_path):
    text = "the people went to the market and bought bread for their friends"
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, text, "en", None, 9), (3, text, "en", None, 9), (None, text + " today again", None, "b", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept <= {(3, text), (None, text + " today again")} and kept


def test_columns_with_names_of_results_keep_their_values(spark, tmp_path):
    """The rows are made up, with columns that stages add on their way."""
    extra = {"copies": 3, "size": 4, "score": 5, "leaks": 6, "shard": 7, "lang_pred": 8, "taken": 9, "row": 10, "place": 11}
    text = "the people went to the market and bought bread for their friends in town number"
    rows = [(i, f"{text} {i} " * (i + 1), "en", "ab"[i % 2], *extra.values()) for i in range(8)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} int" for c in extra)
    docs = spark.createDataFrame(rows, schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == [*docs.columns, "shard_2"]
    kept = found.collect()
    assert kept and all(r[c] == v for r in kept for c, v in extra.items())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
