"""Quality rules: word and line measures, and zstandard compression bands.

A text that compresses far better than prose repeats itself; one that hardly compresses is
noise. Both the whole text and fixed chunks of it are compressed, because a long text can hide a
repeated or random part. What is normal depends on the length and the script, so the limits are
learned from the texts themselves: from the quartiles of the ratio in each narrow band of lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import find_words

SYMBOLS = "#*$%&|<>"
WINDOW = 5
CHUNK_BYTES = 4096
#: From this many bytes on: least and greatest ratio of plain to compressed size. Shorter texts
#: are too short to judge, because the frame's overhead hides how regular they are.
BANDS = ((256, 1.05, 4.0), (1024, 1.25, 5.0), (4096, 1.4, 6.0), (16384, 1.5, 7.0))
#: Learned bands for each doubling of the length, the fewest different texts that a band is learned from (with fewer, only BANDS hold),
#: and how far the limits lie outside the quartiles of the logarithm, in distances between them. Many near copies don't make that distance less than NEAREST.
STEPS, LEAST_TEXTS, REACH, NEAREST = 2, 20, 2.0, 0.03
#: A text is rejected when more than this share of its full chunks is out of the chunks' band.
BAD_CHUNKS = 0.3

FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, bad_chunks double, base_failed boolean, kept boolean")


def limits(n_bytes: int, bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """Least and greatest ratio for a text of ``n_bytes`` bytes; any ratio passes below the first band."""
    return next(((low, high) for least, low, high in reversed(bands) if n_bytes >= least), (0.0, float("inf")))


def length_band(n_bytes: int, wide: bool) -> int:
    """Number of a learned band; texts of mostly non-ASCII bytes compress differently and have bands of their own."""
    return 2 * int(STEPS * math.log2(n_bytes)) + wide


def is_wide(data: bytes) -> bool:
    return 2 * len(data.translate(None, bytes(range(128)))) > len(data)


def learn_limits(docs: DataFrame, text: str = "text") -> dict[int, tuple[float, float]]:
    """Least and greatest normal ratio by length band, from all texts; copies count once."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            found = [t.encode("utf-8", "surrogatepass") for t in batch["text"] if isinstance(t, str)]
            yield pd.DataFrame([(length_band(len(x), is_wide(x)), len(x), math.log(len(x) / len(packer.compress(x)))) for x in found if len(x) >= BANDS[0][0]],
                               columns=["band", "bytes", "ratio"])

    ratios = docs.select(F.col(text).alias("text")).mapInPandas(run, "band int, bytes long, ratio double").distinct()
    quartiles = ratios.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("ratio", [0.25, 0.75]).alias("q")).where(F.col("n") >= LEAST_TEXTS)
    out = {}
    for r in quartiles.collect():
        low, high = r["q"]
        reach = REACH * max(high - low, NEAREST)
        out[r["band"]] = math.exp(low - reach), math.exp(high + reach)
    return out


def normal_ratios(n_bytes: int, wide: bool, learned: Mapping[int, tuple[float, float]]) -> tuple[float, float]:
    """Least and greatest ratio for a text, within BANDS and the learned limits."""
    low, high = limits(n_bytes)
    least, greatest = learned.get(length_band(n_bytes, wide), (low, high)) if n_bytes >= BANDS[0][0] else (low, high)
    return max(low, least), min(high, greatest)


def compression(data: bytes, packer: zstandard.ZstdCompressor, chunk_bytes: int = CHUNK_BYTES,
                bands: Sequence[tuple[int, float, float]] = BANDS) -> tuple[float, float]:
    """Ratio of the whole text, and the share of its full chunks whose ratio is out of their band."""
    if not data:
        return 1.0, 0.0
    ratio = len(data) / len(packer.compress(data))
    low, high = limits(chunk_bytes, bands)
    chunks = [data[i:i + chunk_bytes] for i in range(0, len(data) - chunk_bytes + 1, chunk_bytes)]
    bad = sum(not low <= chunk_bytes / len(packer.compress(x)) <= high for x in chunks)
    return ratio, bad / len(chunks) if chunks else 0.0


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\f\r"):
            again += line in seen
            seen.add(line)
    return again


def _measures(texts: pd.Series, learned: Mapping[int, tuple[float, float]]) -> pd.DataFrame:
    texts = [t if isinstance(t, str) else "" for t in texts]
    packer = zstandard.ZstdCompressor(level=3)
    words, repeated = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for block in find_words(texts):
        words[block.first:block.last] = block.per_text()
        at, window = block.windows(WINDOW)
        _, which, times = np.unique(window + block.doc[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
                                    return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        cover = np.zeros(len(block.doc) + 1, np.int64)
        np.add.at(cover, twice, 1)
        np.add.at(cover, twice + WINDOW, -1)
        repeated[block.first:block.last] = block.per_text(np.cumsum(cover)[:-1] > 0)
    rows = []
    for text, n, again in zip(texts, words.tolist(), repeated.tolist()):
        data = text.encode("utf-8", "surrogatepass")
        spaces = len(data) - len(data.translate(None, b" \t\n\x0b\f\r"))
        wide = is_wide(data)
        ratio, bad = compression(data, packer, bands=[(CHUNK_BYTES, *normal_ratios(CHUNK_BYTES, wide, learned))])
        low, high = normal_ratios(len(data), wide, learned)
        failed = n < 10 or 100 * again > 20 * n
        rows.append((n, len(text) - spaces, sum(map(text.count, SYMBOLS)), repeated_lines(text), again,
                     ratio, bad, failed, not failed and low <= ratio <= high and bad <= BAD_CHUNKS))
    return pd.DataFrame(rows, columns=[f.split()[0] for f in FIELDS.split(", ")])


def measure_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Measures and verdict of every whole text: (key, n_words, ..., base_failed, kept).

    ``base_failed`` marks texts of fewer than ten words and texts of which over a fifth lies in
    five-word runs that occur twice. ``kept`` also asks for compression ratios that are normal among
    ``docs``. A null text counts as empty and fails. Repeated rows and null keys are judged like others.
    """
    learned = learn_limits(docs, text)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["key"]], _measures(batch["text"], learned)], axis=1)

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, {FIELDS}").withColumnRenamed("key", key)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    learned = learn_limits(docs, text)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return _measures(texts, learned)["kept"]

    return docs.where(good(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_quality(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio", "bad_chunks")
