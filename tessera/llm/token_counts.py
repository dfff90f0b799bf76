"""Token counts by the whole-token shortcut.

Before the run, every string of the vocabulary is encoded by itself, which proves which strings
are one token as a whole. In a text, pre-tokens among these count one each without any merging;
only the other pre-tokens go through the tokenizer, each distinct one once per worker.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies of this kind split a text into pre-tokens.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
REMEMBERED = 1 << 19


class Counter:
    """Counts tokens as the tokenizer described by ``spec`` (the content of its .json file) does."""

    def __init__(self, spec: str, whole: frozenset[str] | None = None) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.split = regex.compile(PRE_TOKENS).findall
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, added))) if added else None
        self.counts = dict.fromkeys(self.prove_whole() if whole is None else whole, 1)

    def prove_whole(self) -> frozenset[str]:
        """The strings of the vocabulary that are one pre-token and encode alone as one token."""
        texts = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        texts = [t for t in texts if self.split(t) == [t] and not (self.special and self.special.search(t))]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return frozenset(t for t, e in zip(texts, found) if len(e) == 1)

    def count(self, texts: list[str | None]) -> list[int]:
        """Tokens of each whole text, 0 for null. Special strings inside a text are one token each."""
        parts, specials = [], []
        for text in texts:
            text = text or ""
            found = self.special.split(text) if self.special else [text]
            specials.append(len(found) - 1)
            parts.append([p for part in found for p in self.split(part)])
        new = list(set().union(*parts).difference(self.counts))
        self.counts.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        totals = [n + sum(map(self.counts.__getitem__, p)) for n, p in zip(specials, parts)]
        if len(self.counts) > REMEMBERED:
            for pre_token in new:
                del self.counts[pre_token]
        return totals


@lru_cache(maxsize=1)
def _counter(spec: str, whole: frozenset[str]) -> Counter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    return Counter(spec, whole)


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of every whole text; a null text counts as empty.

    ``tokenizer`` is the path, on the driver, of a byte-level .json vocabulary; tasks get its
    content. No begin, end or padding tokens are counted. Repeated rows and null keys are kept;
    other columns of ``docs`` are neither read nor returned.
    """
    spec = Path(tokenizer).read_text(encoding="utf-8")
    whole = Counter(spec).prove_whole()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(spec, whole)
        for batch in batches:
            yield batch[["key", "n_bytes"]].assign(n_tokens=[n for i in range(0, len(batch), 256) for n in counter.count(batch["text"].iloc[i:i + 256].tolist())])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    rows = docs.select(F.col(key).alias("key"), size.alias("n_bytes"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
