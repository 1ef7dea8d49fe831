"""Stages from raw documents to token ids, each on the table that the one before wrote."""

import random

import corpus_pipeline

RANDOM = random.Random(11)
ENGLISH = "the house and garden with what they would have thought through there which".split()
GERMAN = "das haus und der garten mit ich nicht auch schön zwischen über durch welche".split()
FINNISH = "talo ja puutarha kanssa mitä he olisivat ajatelleet läpi siellä joka hyvää päivää".split()


def said(words, n=60):
    return " ".join(RANDOM.choices(words, k=n))


def test_texts_in_no_learned_language_are_dropped(spark, documents):
    learned = [(said(words), lang) for words, lang in ((ENGLISH, "en"), (GERMAN, "de")) for _ in range(30)]
    others = [said(FINNISH), "漢字 " * 40, "漢字仮名 " * 40 + "the house", "12 -- 34", "", None]
    rows = [(i, text, lang, "test", len(text or "")) for i, (text, lang) in enumerate([*learned, *[(text, None) for text in others], ("the garden", None)])]
    docs = spark.createDataFrame(rows, documents([]).schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id").collect()
    assert sorted(row.doc_id for row in kept) == [*range(60), 66]


def test_repeated_and_null_ids_are_decided_row_by_row(spark, documents, tmp_path):
    a, b, c, d, item = (said(ENGLISH, 80) for _ in range(5))
    rows = [(7, a), (7, a), (7, b), (3, b), (None, c), (None, c), (None, a), (5, item), (5, d), (None, item + " garden"), (None, None)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(rows)
    for number, stage in enumerate((corpus_pipeline.keep_known_languages, corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated)):
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        if number == 1:
            texts = sorted((row.doc_id or 0, row.text) for row in docs.collect())
            assert texts == sorted([(7, a), (3, b), (0, c), (5, item), (5, d)])
    assert sorted((row.doc_id or 0, row.text) for row in docs.collect()) == sorted([(7, a), (3, b), (0, c), (5, d)])
    assert set(corpus_pipeline.mask_personal_data(spark, docs, "").columns) == set(docs.columns)
