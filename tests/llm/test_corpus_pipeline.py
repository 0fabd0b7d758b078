"""Stages of the corpus pipeline on small rows."""

import corpus_pipeline


def test_documents_without_an_id_are_judged_and_mixed(spark, tmp_path):
    item = " ".join(f"w{i}" for i in range(30))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # With a single source the mix takes every document.
    rows = [(1, "one text of its own", "a"), (None, "another text here", "a"), (None, item, "a"), (None, "and a third text", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    mixed = corpus_pipeline.mix(spark, clean, str(tmp_path)).collect()
    assert sorted(r["text"] for r in mixed) == ["and a third text", "another text here", "one text of its own"]
    assert all(r["pieces"] for r in mixed) and sum(r["doc_id"] is None for r in mixed) == 2


def test_a_near_copy_leaves_nothing_behind(spark):
    lines = [f"{a} line of the long story about {b} things" for a in ("First", "Second", "Third", "Next", "Last") for b in ("old", "new", "odd", "big")]
    changed = [*lines[:7], "Something else was written here instead of it", *lines[8:]]
    docs = [(1, "\n".join(lines), "a"), (2, "\n".join(changed), "b"), (3, "A text of its own", "c")]
    cleaned = corpus_pipeline.drop_boilerplate(spark, spark.createDataFrame(docs, "doc_id long, text string, source string"), "")
    kept = corpus_pipeline.drop_near_duplicates(spark, cleaned, "")
    assert sorted(kept.collect()) == [docs[0], docs[2]]
