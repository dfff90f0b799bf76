"""Phrases whose words occur together far more often than apart, from sorted streams of phrase counts.

The counts of all words and phrases form one stream. In suffix order (last word first) every phrase follows
its own endings, so one pass carries along the counts of its right parts and finds how often each phrase is
extended to the left. In prefix order the next pass does the same for left parts and right extensions.
Partitions are ranges of the order and are read row by row: no table of phrases is held or looked up.

Before that, phrases are counted in two steps. Pairs of words are first counted in a fixed number of slots. A
pair whose slot stays below the least count can't be frequent, nor can a longer phrase with it, so these are left
out of the exact count. Pairs that share a slot only let some more phrases through, never fewer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import Words, find_words, mix
from tessera.session import scratch_path

#: What ends a piece of text; phrases don't reach across it.
BREAKS = re.compile("[.,;:!?\n-\r]+")
BLANKS = re.compile("[ \t]+")
#: Slots in which pairs are counted, as a power of two. Each task holds a byte for each of them.
SLOT_BITS = 26
BLOCK_BITS = 16


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[str, Words]]:
    """The words of a batch by language, in blocks of whole pieces."""
    for lang, texts in batch.groupby("lang", sort=False)["text"]:
        pieces: list[str] = []
        for text in texts:
            if "\t" in text or "  " in text:
                text = BLANKS.sub(" ", text)
            pieces += BREAKS.split(text)
        for words in find_words(pieces, lower=True):
            yield lang, words


def _slots(lang: str, hashes: np.ndarray, bits: int) -> np.ndarray:
    salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), np.uint64)
    return mix(hashes ^ salt) >> np.uint64(64 - bits)


def frequent_slots(texts: DataFrame, least: int, bits: int = SLOT_BITS) -> np.ndarray:
    """One bit for each slot, set where its pairs occur ``least`` times or more (255 times, if ``least`` is above that)."""
    size = 1 << BLOCK_BITS

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for lang, words in _blocks(batch):
                slots, n = np.unique(_slots(lang, words.windows(2)[1], bits), return_counts=True)
                seen[slots] = np.minimum(seen[slots] + n, 255)
        for block in range(len(seen) // size):
            part = seen[block * size:(block + 1) * size]
            used = np.flatnonzero(part)
            if len(used):
                yield pd.DataFrame({"block": [block], "slots": [used.astype(np.uint16).tobytes()], "n": [part[used].tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, np.zeros(size, np.int64)
        for batch in batches:
            for block, slots, n in zip(batch["block"], batch["slots"], batch["n"]):
                if block != current:
                    if current is not None:
                        yield result(current, total)
                    current, total = block, np.zeros(size, np.int64)
                total[np.frombuffer(slots, np.uint16)] += np.frombuffer(n, np.uint8)
        if current is not None:
            yield result(current, total)

    def result(block: int, total: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"block": [block], "frequent": [np.packbits(total >= min(least, 255)).tobytes()]})

    parts = texts.mapInPandas(count, "block int, slots binary, n binary").repartition("block").sortWithinPartitions("block")
    frequent = np.zeros(((1 << bits) // size, size // 8), np.uint8)
    for row in parts.mapInPandas(add, "block int, frequent binary").toLocalIterator():
        frequent[row["block"]] = np.frombuffer(row["frequent"], np.uint8)
    return frequent.ravel()


def _phrases(words: Words, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The text from the start of each first word to the end of each last one."""
    start, length = words.start[first], words.end[last] - words.start[first]
    offsets = np.concatenate([[0], np.cumsum(length)])
    chars = np.frombuffer(words.data, np.uint8)[np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars)])


def count_phrases(texts: DataFrame, least: int, bits: int = SLOT_BITS) -> DataFrame:
    """Exact counts of words, and of phrases of two and three words, that occur ``least`` times or more in a language.

    A row with size 0 and an empty phrase has the number of all words. ``texts`` has ``lang`` and ``text``, without nulls.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_slots(texts, least, bits))

    def rows(lang: str, words: Words, size: int, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        _, one, n = np.unique(hashes, return_index=True, return_counts=True)
        return batch(lang, _phrases(words, at[one], at[one] + size - 1), n)

    def batch(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.repeat(lang, len(phrases)), phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for lang, words in _blocks(part.to_pandas()):
                total = len(words.hash)
                if not total:
                    continue
                yield batch(lang, pa.array([""]), np.array([total]))
                yield rows(lang, words, 1, np.arange(total), words.hash)
                at, hashes = words.windows(2)
                slots = _slots(lang, hashes, bits)
                keep = frequent.value[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
                yield rows(lang, words, 2, at[keep], hashes[keep])
                starts = np.zeros(total + 1, bool)
                starts[at[keep]] = True
                at, hashes = words.windows(3)
                keep = starts[at] & starts[at + 1]
                yield rows(lang, words, 3, at[keep], hashes[keep])

    # language and phrase as one key make smaller rows to shuffle; a phrase has no tab
    counts = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy(F.concat_ws("\t", "lang", "phrase").alias("key")).agg(F.sum("n").alias("n"))
    counts = counts.withColumn("phrase", F.substring_index("key", "\t", -1))
    lang = F.left("key", F.length("key") - F.length("phrase") - 1)
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return counts.select(lang.alias("lang"), size.alias("size"), "phrase", "n").where((F.col("size") == 0) | (F.col("n") >= least))


def part_counts(counts: DataFrame) -> DataFrame:
    """Phrases with the counts of their parts and of their most frequent extension, by a pass in each order.

    ``first_1``, ``first_2``, ``last_1`` and ``last_2`` count the first and last one and two words of a phrase; ``longer`` is the
    count of the most frequent phrase of three words around a phrase of two.
    """
    stream = counts.where("size > 0").withColumn("words", F.split("phrase", " "))
    for side, sign in (("last", -1), ("first", 1)):
        order = [f"_{i}" for i in (1, 2, 3)]
        for i, name in enumerate(order, 1):
            stream = stream.withColumn(name, F.try_element_at("words", F.lit(sign * i)))
        stream = stream.repartitionByRange("lang", "_1").sortWithinPartitions("lang", *order)
        so_far = Window.partitionBy("lang", "_1").orderBy("_2", "_3").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        stream = (stream.withColumn(f"{side}_1", F.first("n").over(so_far))
                  .withColumn(f"{side}_2", F.last(F.when(F.col("size") == 2, F.col("n")), ignorenulls=True).over(so_far))
                  .withColumn(f"longer_{side}", F.max(F.when(F.col("size") == 3, F.col("n"))).over(Window.partitionBy("lang", "_1", "_2"))))
        stream = stream.drop(*order)
    longer = F.when(F.col("size") == 2, F.greatest("longer_first", "longer_last"))
    return stream.where("size > 1").withColumn("longer", F.coalesce(longer, F.lit(0))).drop("words", "longer_first", "longer_last")


def _score(left: str, right: str) -> Column:
    """1,000,000 n n / (left right), rounded down. Products have up to 38 digits, enough for counts up to 10^16."""
    wide = "CAST({} AS DECIMAL(19, 0))"
    return F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({wide.format('n')} * {wide.format('n')})) div ({wide.format(left)} * {wide.format(right)})")


def find_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50, text: str = "text", lang: str = "lang",
                 slot_bits: int = SLOT_BITS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by score.

    A phrase that occurs a times is cut into two parts, which occur l and r times; its score is 1,000,000 a a / (l r),
    rounded down, for the cut where that is lowest. Phrases that occur less than ``least`` times don't count, nor
    do those of which ``covered`` percent or more lie in one longer phrase. A-Z are lower-cased. Returns lang, rank,
    phrase, a, l, r, the number of the language's words n, and score. Ties go to the larger a, then to the smaller phrase.

    Null texts are empty, and texts without a language form the language ``und``. Repeated rows count each time, other
    columns have no effect, and a table without words gives no rows. More slots spare larger corpora work, for a byte of memory in
    each task; results don't depend on them.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    path = scratch_path(docs.sparkSession, "phrase-counts")
    count_phrases(texts, least, slot_bits).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)

    cuts = part_counts(counts).withColumn("one", F.when(F.col("size") == 2, _score("first_1", "last_1")).otherwise(_score("first_1", "last_2")))
    cuts = cuts.withColumn("two", F.when(F.col("size") == 3, _score("first_2", "last_1")))
    second = F.coalesce(F.col("two") < F.col("one"), F.lit(False))
    scored = cuts.where(~((F.col("longer") > 0) & (100 * F.col("longer") >= covered * F.col("n")))).select(
        "lang", "phrase", F.col("n").alias("a"), F.when(second, F.col("first_2")).otherwise(F.col("first_1")).alias("l"),
        F.when(second | (F.col("size") == 2), F.col("last_1")).otherwise(F.col("last_2")).alias("r"), F.when(second, F.col("two")).otherwise(F.col("one")).alias("score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("n").alias("n"))
    return scored.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents."""
    return find_phrases(spark.read.parquet(f"{folder}/documents.parquet"))
