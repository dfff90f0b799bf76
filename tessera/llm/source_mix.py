"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size is the number of copies each of its documents should have.
The whole part is taken as it is. The fractional parts are rounded together: of two documents with
fractional copies, one passes words to the other at random until one of them has a whole number of
copies, so their words in total don't change and each document keeps its expected number. What is
left fractional in one task meets what is left in others, level by level, in a reduction tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
FAN_IN_BITS = 10  # a node of the tree rounds about 2^10 documents
SAME = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """(source, source_size, target) from (source, size).

    Sources in the order of their code points, null last, have the given weights in turn. Their
    targets add up to all sizes and stop at ``most`` times the source's size; what that leaves over
    goes to the others by weight. Only sums over the sources reach the driver.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # a row for each source, not for each document
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight).checkpoint()
    cap = F.col("source_size") * most
    level, capped = 0.0, -1
    while True:
        above = cap < F.col("weight") * level if capped >= 0 else F.lit(False)
        found = sources.agg(F.sum("source_size").alias("all"), F.sum(F.when(above, cap)).alias("held"),
                            F.sum(F.when(~above, F.col("weight"))).alias("free"), F.count_if(above).alias("n")).first()
        if found["n"] == capped or not found["free"]:
            break
        level, capped = ((found["all"] or 0) - (found["held"] or 0)) / found["free"], found["n"]
    return sources.select("source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def round_pairwise(size: np.ndarray, part: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractional copies pair by pair: all become 0 or 1 but for one at most, and the sum of
    size times copies stays the same."""
    part = part.copy()
    held = 0
    for i, chance in enumerate(rng.random(len(part)).tolist()[1:], 1):
        a, b, p, q = size[held], size[i], part[held], part[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        moved = up if chance * (up + down) < down else -down
        part[held], part[i] = p + moved / a, q - moved / b
        for j in (held, i):
            if abs(part[j] - round(part[j])) < SAME:
                part[j] = round(part[j])
        if part[held] in (0, 1):
            held = i
    return part


def round_last(size: np.ndarray, copies: np.ndarray, most: float) -> np.ndarray:
    """Round what is left of a source, large documents first, so that smaller ones make up for them."""
    out, owed = np.empty(len(size)), 0.0
    for i in np.argsort(-size, kind="stable"):
        wanted = copies[i] + owed / size[i]
        out[i] = min(max(round(wanted), 0), np.floor(most))
        owed = (wanted - out[i]) * size[i]
    return out


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0, seed: int = 7,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size, source_size, target, copies): how often the mix takes each document.

    Sizes are words; a null text has none, and documents without words are not taken. No document
    has more than ``most`` copies. Draws depend on the seed and the keys alone, so reruns agree.
    Repeated rows are rounded as documents of their own.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("draw", F.xxhash64(F.lit(seed), "key", "size")).checkpoint()
    targets = source_targets(rows, weights, most)
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (rows.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
            .select("d.*", "source_size", "target", share.alias("copies"), F.floor(F.log2(F.greatest("size", F.lit(1)))).cast("int").alias("class")))
    fractional = F.abs(F.col("copies") - F.round("copies")) > SAME

    def level(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["draw", "key", "size"], ignore_index=True)
        whole = np.floor(group["copies"].to_numpy())
        rng = np.random.default_rng(int(group["draw"].iloc[0]) & (1 << 63) - 1)
        return group.assign(copies=whole + round_pairwise(group["size"].to_numpy(float), group["copies"].to_numpy() - whole, rng))

    def last(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["size", "draw", "key"], ignore_index=True)
        return group.assign(copies=round_last(group["size"].to_numpy(float), group["copies"].to_numpy(), most))

    done, left = [rows.where(~fractional)], rows.where(fractional)
    n = left.groupBy("source", "class").count().agg(F.max("count")).first()[0] or 0
    bits = max(0, n.bit_length() - FAN_IN_BITS)
    while True:
        node = F.shiftrightunsigned("draw", 64 - bits) if bits else F.lit(0)
        rounded = left.groupBy("source", "class", node.alias("node")).applyInPandas(lambda k, g: level(g), left.schema).checkpoint()
        done.append(rounded.where(~fractional))
        left = rounded.where(fractional)
        if not bits:
            break
        bits = max(0, bits - FAN_IN_BITS)
    done.append(left.groupBy("source").applyInPandas(last, left.schema))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", F.round("copies").cast("long").alias("copies"))


def take_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_sources`` takes it, with its columns.

    Rows that share doc_id, source and size are told apart by their texts, in an order that a repeated task finds again.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    same = ["doc_id", "source", "size"]
    together = Window.partitionBy(*same)
    mix = mix_sources(docs, weights, most).where("copies > 0").select(*same, "copies").withColumn(
        "turn", F.row_number().over(together.orderBy(F.desc("copies")))).alias("m")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", size.alias("size")).withColumn(
        "turn", F.row_number().over(together.orderBy(F.xxhash64("row.text")))).alias("d")
    on = [F.col(f"d.{c}").eqNullSafe(F.col(f"m.{c}")) for c in [*same, "turn"]]
    return rows.join(mix, on).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that brings all sources to their targets."""
    mix = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
