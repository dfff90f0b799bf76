"""Language identification by one bit-sliced Bloom filter that answers for all languages at once.

Each slot of the filter holds a bit mask with one bit per language. The AND of a letter
trigram's slots is the set of languages that contain the trigram, possibly with a few more.
Popcounts of these sets over a whole text, corrected for the share of such false positives,
decide its language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.similarity_join import stored

UNDETERMINED = "und"
PLANE = 32  # languages per mask
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
BLOCK = 1 << 20
FALSE_RATE = 0.01  # greatest chance that a language seems to contain a trigram which it doesn't
MOST_BITS = 23  # of the number of slots: 32 MB per 32 languages


@dataclass
class LanguageFilter:
    """Learned languages, the most frequent first, and the filter: a row of slots per 32 languages."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> Iterator[np.ndarray]:
    """Codes of the letter trigrams of a whole text, block by block.

    The text is lower-cased, each run of other characters counts as one space, and a space is
    added at both ends. A text without letters has no trigram.
    """
    if not text:
        return
    carry = np.array([32], np.uint64)
    for at in range(0, len(text), BLOCK):
        part = text[at:at + BLOCK].lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(part, np.uint32).astype(np.uint64)
        chars = np.concatenate([carry, np.where(_letters()[chars], chars, 32)])
        if at + BLOCK >= len(text):
            chars = np.append(chars, np.uint64(32))
        keep = np.ones(len(chars), bool)
        keep[1:] = (chars[1:] != 32) | (chars[:-1] != 32)
        chars = chars[keep]
        if len(chars) >= 3:
            yield (chars[:-2] << np.uint64(42)) | (chars[1:-1] << np.uint64(21)) | chars[2:]
        carry = chars[-2:]


def _slots(codes: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    for factor in HASHES:
        spread = codes * np.uint64(factor)
        yield ((spread ^ (spread >> np.uint64(29))) * np.uint64(HASHES[0])) >> np.uint64(64 - bits)


def _room(bits: int) -> int:
    """Trigrams of one language that 2^``bits`` slots hold at FALSE_RATE."""
    return int(-math.log(1 - FALSE_RATE ** (1 / len(HASHES))) * 2 ** bits / len(HASHES))


def _fitting(grams: DataFrame, bits: int) -> tuple[DataFrame, int]:
    """The trigrams (code, lang, n) that the filter takes, and the bits it needs, ``bits`` at least.

    A language with more trigrams than the largest filter holds leaves out those in the fewest texts.
    """
    most = max(bits, MOST_BITS)
    level = F.floor(16 * F.log2("n")).cast("int")
    held = grams.groupBy("lang", level.alias("level")).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("level", ascending=False)
    held["total"] = held.groupby("lang")["n"].cumsum()
    over = held[held["total"] > _room(most)].groupby("lang")["level"].max()
    needed = held.loc[held["total"] <= _room(most), "total"].max() if len(held) else 0
    while bits < most and needed > _room(bits):
        bits += 1
    for lang, left_out in over.items():
        grams = grams.where((F.col("lang") != int(lang)) | (level > int(left_out)))
    return grams, bits


def learn_filter(rows: DataFrame, text: str = "text", lang: str = "lang", bits: int = 18,
                 ratio: float = 4.0) -> LanguageFilter:
    """Learn the filter from all rows with a text and a language.

    A trigram belongs to a language if the share of the language's texts that hold it is at
    least 1/``ratio`` of its share in any language. The filter has 2^``bits`` slots per 32 languages,
    or as many more as FALSE_RATE asks for, up to 2^MOST_BITS, however many rows there are.
    """
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    planes = max(1, -(-len(languages) // PLANE))
    if not languages:
        return LanguageFilter([], np.zeros((planes, 1 << bits), np.uint32), np.zeros(0))
    index = {x: i for i, x in enumerate(languages)}
    totals = [sizes[x] for x in languages]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                found = [np.unique(np.concatenate(grams)) for t in texts if (grams := list(trigrams(t)))]
                if found:
                    codes, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pd.DataFrame({"lang": index[language], "code": codes.astype(np.int64), "n": n})

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in _slots(batch["code"].to_numpy().astype(np.uint64), bits):
                yield pd.DataFrame({"plane": batch["lang"] // PLANE, "slot": at.astype(np.int32), "mask": np.left_shift(1, batch["lang"].to_numpy(np.int64) % PLANE)})

    share = F.col("n") / F.element_at(F.array(*[F.lit(float(n)) for n in totals]), F.col("lang") + 1)
    grams = (rows.mapInPandas(count, "lang int, code long, n long").groupBy("code", "lang").agg(F.sum("n").alias("n"))
             .groupBy("code").agg(F.collect_list(F.struct("lang", "n", share.alias("share"))).alias("by_lang")))
    top = F.array_max(F.transform("by_lang", lambda x: x["share"]))
    grams = grams.select("code", F.explode(F.filter("by_lang", lambda x: x["share"] * ratio >= top)).alias("x")).select("code", "x.lang", "x.n")
    grams, bits = _fitting(stored(grams, "trigrams"), bits)
    slots = np.zeros((planes, 1 << bits), np.uint32)
    filled = (grams.mapInPandas(place, "plane int, slot int, mask long").groupBy("plane", "slot")
              .agg(F.bit_or("mask").alias("mask")).select(F.col("plane").cast("short"), "slot", F.col("mask").cast("int")).toPandas())
    slots[filled["plane"], filled["slot"]] = filled["mask"].to_numpy().view(np.uint32)
    fill = [np.count_nonzero(slots[i // PLANE] & np.uint32(1 << i % PLANE)) / (1 << bits) for i in range(len(languages))]
    return LanguageFilter(languages, slots, np.array(fill) ** len(HASHES))


def identify(text: str | None, model: LanguageFilter) -> tuple[str, float]:
    """The language of a whole text, and its share of the corrected counts of all languages."""
    hits, n = np.zeros(len(model.languages)), 0
    bits = model.slots.shape[1].bit_length() - 1
    for codes in trigrams(text):
        n += len(codes)
        places = list(_slots(codes, bits))
        for plane, slots in enumerate(model.slots):
            masks = np.bitwise_and.reduce([slots[at] for at in places])
            for i in range(plane * PLANE, min((plane + 1) * PLANE, len(hits))):
                hits[i] += np.count_nonzero(masks & np.uint32(1 << i % PLANE))
    if not n or not len(hits):
        return UNDETERMINED, 0.0
    true = np.maximum(hits - n * model.false_rates, 0) / np.maximum(1 - model.false_rates, 1e-9)
    best = int(np.argmax(true))
    return model.languages[best], float(true[best] / true.sum()) if true[best] else 0.0


def identify_languages(docs: DataFrame, model: LanguageFilter, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score) for every row of ``docs``, repeated rows and null keys included.

    ``lang_pred`` is a learned language, the most frequent one if no trigram is known, or ``und``
    for a null text, a text without letters or a model without languages. Ties go to the more
    frequent language. Other columns of ``docs`` are neither read nor returned.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [identify(t, model) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]})

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(predict, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, learn_filter(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
