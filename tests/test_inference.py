from pyspark.sql import functions as F

from tessera.operators.inference import apply_text_model, failure_counts
from tessera.plans import inference as inf
from tests.conftest import table_folder


def shouting_model():
    def model(text):
        if text is None:
            raise ValueError("no text")
        if "boom" in text:
            raise RuntimeError("boom seen")
        return ("long" if len(text) > 3 else "short"), float(len(text))
    return model


def test_rows_fail_alone_and_inputs_are_code_point_prefixes(spark):
    rows = [(1, "abcd"), (2, "ab"), (3, None), (4, "xx boom"), (5, "é" * 600), (6, "😀" * 513)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in apply_text_model(docs, shouting_model).collect()}
    assert (got[1].label, got[1].score, got[1].error) == ("long", 4.0, None)
    assert (got[2].label, got[2].score) == ("short", 2.0)
    assert got[3].label is None and got[3].score is None and got[3].error == "no text"
    assert got[4].error == "boom seen"
    assert got[5].score == 512.0 and got[6].score == 512.0
    fails = {r.error: r.rows for r in failure_counts(apply_text_model(docs, shouting_model)).collect()}
    assert fails == {"no text": 1, "boom seen": 1}


def test_batching_does_not_change_results(spark):
    folder = table_folder("odd")
    a = {tuple(r) for r in inf.batch_inference(spark, folder).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        docs = inf.read_table(spark, folder, "documents").select("doc_id", "text").repartition(5)
        b = {tuple(r) for r in apply_text_model(docs, inf.lexicon_model).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert a == b
    texts = {r.doc_id: r.text for r in inf.read_table(spark, folder, "documents").collect()}
    for doc_id, label, score, error in a:
        t = texts[doc_id]
        if t is None or not t[:512].strip():
            assert error == "empty text" and label is None
        else:
            assert (label, score) == inf.lexicon_sentiment(t[:512]) and error is None
    assert len(a) == len(texts)
