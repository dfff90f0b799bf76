"""Applying a user-supplied text model to every row, with failures kept per row.

The model is built once per Python worker from a factory (worker processes are reused across
tasks) and called on each row's input inside Arrow batches, so results do not depend on how
rows are batched or ordered. A row whose call raises gets null outputs and the error message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Model = Callable[[str], tuple[str, float]]

_MODELS: dict[Callable[[], Model], Model] = {}

RESULT_SCHEMA = "doc_id bigint, label string, score double, error string"


def _model(factory: Callable[[], Model]) -> Model:
    if factory not in _MODELS:
        _MODELS[factory] = factory()
    return _MODELS[factory]


def apply_text_model(docs: DataFrame, factory: Callable[[], Model], key: str = "doc_id", text: str = "text",
                     prefix: int = 512) -> DataFrame:
    """(key, label, score, error) per row from the model applied to the first ``prefix`` characters."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(factory)
        for pdf in batches:
            labels, scores, errors = [], [], []
            for value in pdf["__input"]:
                try:
                    label, score = model(None if value is None or value != value else value)
                    labels.append(None if label is None else str(label))
                    scores.append(None if score is None else float(score))
                    errors.append(None)
                except Exception as exc:
                    labels.append(None)
                    scores.append(None)
                    errors.append(str(exc))
            yield pd.DataFrame({"doc_id": pdf["__key"], "label": labels, "score": scores, "error": errors})

    rows = docs.select(F.col(key).cast("bigint").alias("__key"), F.substring(text, 1, prefix).alias("__input"))
    return rows.mapInPandas(run, RESULT_SCHEMA).withColumnRenamed("doc_id", key)


def failure_counts(results: DataFrame, error: str = "error") -> DataFrame:
    """Failed rows per error message."""
    return results.where(F.col(error).isNotNull()).groupBy(error).agg(F.count(F.lit(1)).alias("rows"))
