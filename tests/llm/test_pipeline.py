from pyspark.sql import functions as F

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    words = " ".join(f"w{k}" for k in range(60))
    rows = [(2, words, "a"), (5, words + " end", "b"), (7, "other words stand here alone", "c"), (7, "other words stand here alone", "c"), (None, words, "d"), (None, None, "e"), (9, None, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    kept = found.select(F.coalesce("doc_id", F.lit(-1))).collect()
    groups = sorted(r[0] for r in kept)
    assert len(groups) == 4 and groups[0] == -1 and groups[-2:] == [7, 9]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_texts_stay_where_no_language_is_named(spark):
    rows = [(1, "a clean text", None), (2, "ein Satz", None), (3, "12 !?", None), (4, "", None), (5, None, None), (None, "água", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert found.columns == docs.columns
    assert {r.text for r in found.collect()} == {"a clean text", "ein Satz", "água"}


def test_different_texts_under_one_id_both_stay(spark):
    texts = [" ".join(f"{c}{k}" for k in range(40)) for c in "abc"]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2])], "doc_id long, text string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.text for r in found.collect()) == texts


def benchmark(spark, tmp_path, rows):
    spark.createDataFrame(rows, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    passage = " ".join(f"item{k}" for k in range(14))
    folder = benchmark(spark, tmp_path, [(1, passage)])
    rows = [(1, f"before {passage} after", 5), (1, "a text of its own", 6), (2, None, 7), (None, f"x {passage}", 8), (None, "y", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hit long")
    found = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert found.columns == docs.columns
    assert sorted(r.hit for r in found.collect()) == [6, 7, 9]


def test_personal_data_is_masked_and_the_length_follows(spark):
    # The address is made up for the test.
    docs = spark.createDataFrame([(1, "write to ana@example.org now", 28), (2, None, None)], "doc_id long, text string, n_chars long")
    rows = sorted(corpus_pipeline.mask_personal_data(spark, docs, "").collect())
    assert [tuple(r) for r in rows] == [(1, "write to [EMAIL] now", 20), (2, None, None)]


def test_all_stages_in_turn(spark, tmp_path):
    words = " ".join(f"word{k}" for k in range(60))
    passage = " ".join(f"item{k}" for k in range(14))
    folder = benchmark(spark, tmp_path, [(1, passage)])
    rows = [(1, words), (2, f"{words} end"), (3, passage), (4, "12 ?"), (5, "a short clean text"), (6, None)]
    docs = spark.createDataFrame([(*r, "en", "web", 0, "x") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(found) == 2 and 5 in found and (1 in found or 2 in found)
    assert found[5].n_chars == 18 and len(found[5].tokens) >= 4 and found[5].row == "x"
