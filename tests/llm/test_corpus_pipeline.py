"""Which documents the stages keep when ids or languages are missing."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def _words(first: int) -> str:
    return " ".join(f"word{i * i % 977}" for i in range(first, first + 40))


def test_documents_without_an_own_id_are_told_apart(spark, scratch):
    spark.createDataFrame([(1, _words(300))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame([(None, _words(0), "a"), (None, _words(100), "b"), (None, _words(100), "c"), (5, _words(200), "d"),
                                  (5, _words(200), "d"), (None, _words(300), "e"), (None, _words(400), "f"), (9, _words(400), "g"),
                                  (8, _words(400), "h")], SCHEMA)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        one = corpus_pipeline.one_of_each_group(spark, docs, scratch)
        plan = one._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert set(one.columns) == set(docs.columns)
    kept = sorted(row["lang"] for row in one.collect())
    assert kept in (["a", "b", "d", "e", "h"], ["a", "c", "d", "e", "h"])
    assert "Exchange hashpartitioning" not in plan  # texts stay where they are
    clean = corpus_pipeline.without_benchmarks(spark, docs, scratch)
    assert sorted(row["lang"] for row in clean.collect()) == ["a", "b", "c", "d", "d", "f", "g", "h"]


def test_texts_with_letters_stay_if_no_language_is_named(spark, scratch):
    docs = spark.createDataFrame([(1, "Some text", None), (2, "\u00e9", None), (3, "12 - 7", None), (4, None, None)], SCHEMA)
    assert {row["doc_id"] for row in corpus_pipeline.known_language(spark, docs, scratch).collect()} == {1, 2}
