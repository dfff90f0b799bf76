"""The mixed corpus keeps different texts that share id, source and size. The rows are made up for the test."""

from __future__ import annotations

from collections import Counter

from tessera.llm.source_mix import take_mix


def test_texts_with_the_same_id_are_told_apart(spark):
    rows = [(1, f"word{i} and more", "web") for i in range(40)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (Counter(r.text for r in take_mix(docs.repartition(n)).collect()) for n in (2, 7))
    assert first == again
    assert {t for t in first if t} == {t for _, t, _ in rows if t}
