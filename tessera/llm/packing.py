"""Packing tokenized documents into sequences of a fixed capacity, with as few sequences as possible.

How pieces fit together depends only on their lengths, so the plan is made from the number of
pieces of each length: at most ``capacity`` counts, however large the corpus. Pieces above a third
of the capacity, of which no sequence holds more than two, are matched greedily; shorter ones then
fill the tightest gap that holds them. Each piece finds its place by its rank among those of its length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.session import checkpoint_dir

END = np.uint32(0).tobytes()
REMEMBERED = 1 << 20


class Encoder:
    """Token ids of texts, as little-endian 32-bit integers.

    For vocabularies that drop white space: no token then spans two words, so each distinct word
    is encoded once and remembered.
    """

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        words = [(t or "").encode().split() for t in texts]
        new = list(set().union(*words).difference(self.ids))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.ids.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        for text in words:
            yield b"".join(map(self.ids.__getitem__, text))
        if len(self.ids) > REMEMBERED:
            for word in new:
                del self.ids[word]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    return Encoder(spec)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids) for the tokens of every whole text and the id 0 that ends it.

    Only documents of more than ``capacity`` tokens are cut; their pieces hold ``capacity`` tokens
    but for the last. A null text counts as empty and gives one piece of one token. ``ids`` are
    little-endian unsigned 32-bit integers. ``tokenizer`` is the path of a .json vocabulary that
    drops white space, on the driver; tasks get its content.
    """
    spec = Path(tokenizer).read_text(encoding="utf-8")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(spec)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                rows = [(k, i // capacity, i, min(capacity, len(ids) // 4 - i), ids[4 * i:4 * (i + capacity)])
                        for k, ids in enumerate(x + END for x in encoder.encode(part["text"].tolist()))
                        for i in range(0, len(ids) // 4, capacity)]
                which, *columns = zip(*rows)
                yield pd.DataFrame({"key": part["key"].iloc[list(which)].array} | dict(zip(("piece", "start", "length", "ids"), columns)))

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInPandas(run, f"key {kind}, piece int, start long, length long, ids binary").withColumnRenamed("key", key)


class _Plan:
    """Groups of equal sequences by the gap they have left, and the places given to each length."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.sequences = capacity, 0
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, sequences)
        self.places: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, pieces in each, offset
        self.used: dict[int, int] = defaultdict(int)

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def put(self, length: int, first: int, n: int, gap: int, each: int = 1) -> None:
        """Put ``each`` pieces into each of ``n`` sequences from ``first`` on, which have ``gap`` left."""
        self.places.append((length, self.used[length], first, each, self.capacity - gap))
        self.used[length] += n * each

    def fill(self, length: int, count: int) -> None:
        """Best fit: each piece goes where it leaves the smallest gap."""
        gap = length
        while count:
            gap = next((g for g in range(gap, self.capacity + 1) if self.gaps.get(g)), 0)
            if gap:
                first, n = self.gaps[gap].pop()
            else:
                gap, n = self.capacity, -(-count // (self.capacity // length))
                first = self.open(n)
            each = gap // length
            full = min(n, count // each)
            rest = min(count - full * each, each) if full < n else 0
            for m, k in ((full, each), (min(rest, 1), rest), (n - full - min(rest, 1), 0)):
                if m and k:
                    self.put(length, first, m, gap, k)
                if m:
                    self.gaps[gap - k * length].append((first, m))
                first += m
            count -= full * each + rest


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length: (length, first rank, first sequence,
    pieces in each sequence, offset of the first). A place holds from its first rank to the next's."""
    left, plan = dict(counts), _Plan(capacity)
    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for length in large:
        for other in (x for x in large if x <= length and x + length <= capacity):
            n = min(left[length], left[other]) if other != length else left[length] // 2
            if n:
                first = plan.open(n)
                plan.put(length, first, n, capacity)
                plan.put(other, first, n, capacity - length)
                plan.gaps[capacity - length - other].append((first, n))
                left[length] -= n
                left[other] -= n
        if n := left[length]:
            first = plan.open(n)
            plan.put(length, first, n, capacity)
            plan.gaps[capacity - length].append((first, n))
            left[length] = 0
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        plan.fill(length, left[length])
    return plan.places


def pack(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """``pieces`` (key, piece, length, ...) with sequence_id and offset.

    Every piece of 1 to ``capacity`` tokens gets a place, repeated rows too, and the pieces of a
    sequence follow each other without gaps. ``pieces`` is stored in the checkpoint folder first, so
    that ranks and counts come from the same rows even if an executor is lost.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.withColumn("_salt", F.pmod(F.xxhash64(key, "piece"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))).checkpoint()
    sizes = pieces.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = np.array(sorted(plan_sequences(counts, capacity)) or np.empty((0, 5)), np.int64)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch.pop("_rank").to_numpy()
            _, first_rank, first, each, offset = places[np.searchsorted(starts, length << 44 | rank, "right") - 1].T
            sequence, at = np.divmod(rank - first_rank, each)
            yield batch.assign(sequence_id=first + sequence, offset=offset + at * length)

    before = F.coalesce(F.sum("_n").over(Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(key, "piece"))
    ranked = (pieces.join(sizes.select("length", "_salt", before.alias("_before")), ["length", "_salt"])
              .withColumn("_rank", F.col("_before") + within - 1).select(*[c for c in pieces.columns if c != "_salt"], "_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInPandas(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Where the tokens of each document go: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = cut_documents(docs, tokenizer, capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
