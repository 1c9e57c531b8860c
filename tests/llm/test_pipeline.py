"""The corpus pipeline, end to end."""

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents

from emberlake.llm import language_id


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001/documents.parquet"))
    before = {r["doc_id"] for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert {r["doc_id"] for r in docs.collect()} <= before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() >= docs.count()


def test_stages_take_odd_and_empty_tables(spark):
    for table in (documents(spark, ODD_TEXTS), documents(spark, ODD_TEXTS).limit(0), documents(spark, [None, ""], langs=[None, None])):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, table, "").collect()


def test_unlabelled_documents_stay(spark):
    table = documents(spark, ["some words", "中文", "12 !", "", None], langs=[None] * 5)
    assert {r["doc_id"] for r in corpus_pipeline.known_languages(spark, table, "").collect()} == {0, 1}


def test_run_stores_every_stage(spark, data_root):
    assert corpus_pipeline.run(spark, str(data_root / "sf0.001")).where("n_used > length").count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    right = [r["lang_pred"] == truth[r["doc_id"]] for r in found.collect()]
    assert len(right) > 150 and sum(right) >= 0.98 * len(right)


def test_language_spans_and_odd_texts(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    model = language_id.LanguageModel.learn(docs.select("text", "lang"))
    text = {r["lang"]: r["text"] for r in docs.where("n_chars between 400 and 700").collect()}
    texts = [None, "", "123 !?", "中文", text["en"] + " " + text["de"], text["fr"], "퟿ İİ " + text["en"]]
    rows = [r["found"] for r in language_id.languages(documents(spark, texts), model).collect()]
    rows = sorted(rows, key=lambda r: [s.split(":")[0] for s in r["lang_spans"].split(",")])
    assert sum(r["lang_pred"] == "und" and r["lang_score"] == 0 for r in rows) == 3
    assert any([s.split(":")[0] for s in r["lang_spans"].split(",")] == ["en", "de"] for r in rows)


def test_viterbi_shortcut_agrees():
    import numpy as np

    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = rng.normal(size=(rng.integers(1, 40), 3)) * 6
        main = language_id.single_language(scores)
        if main is not None:
            assert (language_id.viterbi(scores) == main).all()
    between = np.array([[0.0, -8.0, -20.0], [-20.0, -8.0, 0.0]])
    assert language_id.viterbi(between, 12.0).tolist() == [0, 2] and language_id.single_language(between, 12.0) is None
