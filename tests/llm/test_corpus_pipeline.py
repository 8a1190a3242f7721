import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [[], [(99, 1, 0)], [(1, None, None)]])
def test_documents_stay_without_usable_quality_labels(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "A clean text."), (2, "Another one, just as clean.")], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()) == [1, 2]


def test_documents_labelled_bad_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "A text.")], "doc_id long, text string")
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 0


def test_all_stages_over_odd_rows(spark, tmp_path):
    # Made-up documents: good, junk, toxic, copied, personal, missing and repeated ones.
    good = "The {0} river rises in the hills near {0} and runs past quiet villages before it reaches the {0} sea."
    towns = [f"{a}{b}{c}" for a in ("Al", "Bor", "Cam") for b in ("de", "mi", "ro") for c in ("n", "ster", "ville", "wick")]
    texts = [good.format(t) for t in towns] + ["$$ ## 11 %% @@ 00 ** " * 4 + str(i) for i in range(20)]
    texts += [good.format(t) + " You are an idiot and a moron, you bastard." for t in towns[:20]]
    n = len(texts)
    texts += [texts[0], texts[1] + " Write to Dr Adam Miller.", None, "", "word " * 30_000]
    rows = [(i, t, None if i % 5 else "x", 0.5, i) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, _score double, n_chars long"
    spark.createDataFrame([*rows, rows[2]], schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(not 36 <= i < 56), int(i >= 56)) for i in range(n)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs.limit(0), docs):
            out = stage(spark, table, str(tmp_path))
            assert name == "packing" or out.columns == docs.columns
            assert table is docs or out.count() == 0
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert {2, 3, 20} <= kept and not kept & set(range(36, n)) and n not in kept
