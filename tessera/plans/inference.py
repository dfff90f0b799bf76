"""Batch inference over documents with a user-supplied text model, and a lexicon sentiment model."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.inference import apply_text_model, failure_counts
from tessera.sources.files import write_results
from tessera.sources.tables import read_table

# small opinion word lists of the lexicon model
POSITIVE = {"good", "great", "excellent", "love", "best", "happy", "nice", "wonderful", "fine", "clean", "fast"}
NEGATIVE = {"bad", "poor", "terrible", "hate", "worst", "sad", "awful", "slow", "broken", "dirty", "wrong"}

_WORD = re.compile(r"\w+")


def lexicon_sentiment(text: str | None) -> tuple[str, float]:
    """(label, score) from opinion word counts; score = (pos - neg) / (pos + neg + 1).

    Raises for a missing or blank text, which has nothing to classify.
    """
    if text is None or not text.strip():
        raise ValueError("empty text")
    words = _WORD.findall(text.lower())
    pos = sum(w in POSITIVE for w in words)
    neg = sum(w in NEGATIVE for w in words)
    score = (pos - neg) / (pos + neg + 1)
    return ("positive" if score > 0 else "negative" if score < 0 else "neutral"), score


def lexicon_model():
    return lexicon_sentiment


def batch_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment of the first 512 characters of every document, with per-row errors."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_text_model(docs, lexicon_model)


def write_batch_inference(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write the per-document results and the count of failed rows by error message."""
    results = batch_inference(spark, folder).cache()
    write_results(results, f"{out_dir}/results", fmt="parquet")
    write_results(failure_counts(results), f"{out_dir}/failures", fmt="json")
