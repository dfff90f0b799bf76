"""Agglomerative clustering: the exact single-linkage tree of any number of points, and other linkages of a bounded number.

Single linkage merges along a minimum spanning tree. Points are put into small blocks of neighbours; the tree of all
points lies within the trees of pairs of blocks. Only pairs that can hold one of its edges are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import scratch_path

BLOCK_POINTS = 500
#: Blocks that the driver compares with each other, by their boxes; more points make larger blocks instead.
BLOCKS = 8_000
#: Points that decide where blocks are cut. They affect the sizes of blocks, not the tree.
SPLIT_SAMPLE = 200_000
#: Edges of similar length that one task merges at a time.
BAND_EDGES = 1_000_000


def spanning_edges(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both ends and the length of every edge of a minimum spanning tree of the rows of ``x``."""
    n, axes = len(x), [np.ascontiguousarray(c) for c in x.T]
    best, link, at = np.full(n, np.inf), np.zeros(n, np.int64), 0
    waiting, ends, lengths = np.ones(n, bool), np.empty(n - 1, np.int64), np.empty(n - 1)
    for i in range(n - 1):
        waiting[at] = False
        apart = sum((c - c[at]) ** 2 for c in axes)
        closer = waiting & (apart < best)
        best[closer], link[closer], best[at] = apart[closer], at, np.inf
        at = int(best.argmin())
        ends[i], lengths[i] = at, best[at]
    return link[ends], ends, np.sqrt(lengths)


def _splits(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value at which each part of space is cut in half, from the whole down."""
    axis, value, parts = np.zeros(2 ** depth - 1, np.int64), np.zeros(2 ** depth - 1), {0: sample}
    for node in range(2 ** depth - 1):
        part = parts.pop(node)
        if len(part):
            axis[node] = np.ptp(part, axis=0).argmax()
            value[node] = np.median(part[:, axis[node]])
        right = part[:, axis[node]] > value[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[~right], part[right]
    return axis, value


def _blocks(points: DataFrame, key: str, cols: Sequence[str], n: int, size: int) -> DataFrame:
    """One row for each block: its points, their box, and their own spanning tree."""
    size = max(size, n // BLOCKS)
    depth = max(0, int(np.ceil(np.log2(max(n / size, 1)))))
    sample = points.sample(min(1.0, SPLIT_SAMPLE / n), seed=1).select(*cols).toPandas().to_numpy(np.float64) if depth else np.empty((0, len(cols)))
    axis, value = _splits(sample, depth)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, node = batch[list(cols)].to_numpy(np.float64), np.zeros(len(batch), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] > value[node])
            yield pd.DataFrame({"id": batch[key], "x": list(x), "leaf": node})

    def build(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids, x = block["id"].to_numpy(), np.stack(block["x"].to_numpy())
        left, right, height = spanning_edges(x)
        return pd.DataFrame([(block["block"].iloc[0], ids, x.ravel(), x.min(0), x.max(0), height.max(initial=0.0), ids[left], ids[right], height)])

    placed = points.mapInPandas(place, "id long, x array<double>, leaf long")
    # leaves that many points with an equal coordinate share become several blocks
    parts = placed.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * size)).alias("parts"))
    block = F.concat_ws("-", "leaf", F.pmod(F.xxhash64("id"), "parts"))
    return placed.join(parts, "leaf").select("id", "x", block.alias("block")).groupBy("block").applyInPandas(
        build, "block string, ids array<long>, x array<double>, low array<double>, high array<double>, longest double, "
               "a array<long>, b array<long>, height array<double>")


def _close_blocks(boxes: pd.DataFrame) -> pd.DataFrame:
    """Pairs of blocks that can hold an edge of the tree.

    Two blocks are linked by a path over the first points of other blocks and the blocks' own trees. An edge
    between them that is longer than all of that path isn't needed.
    """
    first, low, high = (np.stack(boxes[c].to_numpy()) for c in ("first", "low", "high"))
    n, longest = len(boxes), boxes["longest"].to_numpy()
    left, right, height = spanning_edges(first)
    path, seen = np.zeros((n, n), np.float32), [0]
    for u, v, h in zip(left, right, np.nextafter(height.astype(np.float32), np.float32(np.inf))):
        path[v, seen] = path[seen, v] = np.maximum(path[u, seen], h)
        seen.append(v)
    pairs = []
    for i in range(n - 1):
        gap = np.maximum(0, np.maximum(low[i] - high[i + 1:], low[i + 1:] - high[i]))
        reach = np.maximum(np.maximum(longest[i], longest[i + 1:]), path[i, i + 1:])
        near = i + 1 + np.flatnonzero(np.sqrt((gap ** 2).sum(1)) <= reach)
        pairs.append(pd.DataFrame({"left": i, "right": near}))
    pairs = pd.concat(pairs) if pairs else pd.DataFrame({"left": [], "right": []})
    names = boxes["block"].to_numpy()
    return pd.DataFrame({"left": names[pairs["left"].astype(int)], "right": names[pairs["right"].astype(int)]})


def candidate_edges(points: DataFrame, key: str, cols: Sequence[str], size: int = BLOCK_POINTS) -> DataFrame:
    """Edges (a, b, height) that hold a minimum spanning tree of all points; a few for each point."""
    spark, path = points.sparkSession, scratch_path(points.sparkSession, "linkage")
    places = points.groupBy(*cols).agg(F.min(key).alias(key))
    places.write.parquet(f"{path}/places")
    places = spark.read.parquet(f"{path}/places")
    copies = points.join(places.withColumnRenamed(key, "a"), list(cols)).where(F.col("a") < F.col(key)).select("a", F.col(key).alias("b"), F.lit(0.0).alias("height"))
    n = places.count()
    if not n:
        return copies
    _blocks(places, key, cols, n, size).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    boxes = blocks.select("block", F.slice("x", 1, len(cols)).alias("first"), "low", "high", "longest").toPandas()
    edges = copies.unionByName(blocks.select(F.explode(F.arrays_zip("a", "b", "height")).alias("e")).select("e.a", "e.b", "e.height"))
    if len(boxes) == 1:
        return edges

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, x, more_ids, more_x in zip(batch["ids"], batch["x"], batch["more_ids"], batch["more_x"]):
                both = np.concatenate([ids, more_ids])
                left, right, height = spanning_edges(np.concatenate([x, more_x]).reshape(len(both), -1))
                cross = (left < len(ids)) != (right < len(ids))
                yield pd.DataFrame({"a": both[left[cross]], "b": both[right[cross]], "height": height[cross]})

    pairs = spark.createDataFrame(_close_blocks(boxes), "left string, right string")
    pairs = pairs.join(blocks.select(F.col("block").alias("left"), "ids", "x"), "left")
    pairs = pairs.join(blocks.select(F.col("block").alias("right"), F.col("ids").alias("more_ids"), F.col("x").alias("more_x")), "right")
    pairs = pairs.select("ids", "x", "more_ids", "more_x").repartition(max(spark.sparkContext.defaultParallelism, len(boxes) // 16))
    return edges.unionByName(pairs.mapInPandas(across, "a long, b long, height double"))


def merge_in_order(edges: DataFrame, band_edges: int = BAND_EDGES) -> tuple[DataFrame, DataFrame]:
    """The merges that edges (a, b, height) cause from the shortest to the longest, and the cluster of each of their points after that.

    Merges have merge_no, a, b, height and size; points have id and cluster, the id of one of its points. Edges are merged in bands of similar height. Each band is one task's work and knows earlier bands only by
    the cluster that each point is in by then, so no task or driver holds all points.
    """
    spark, path = edges.sparkSession, scratch_path(edges.sparkSession, "merges")
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "height").distinct()
    edges.write.parquet(f"{path}/edges")
    edges = spark.read.parquet(f"{path}/edges")
    bands = -(-edges.count() // band_edges)
    ranged = edges.repartitionByRange(max(bands, 1), "height", "a", "b") if bands > 1 else edges
    ranged.withColumn("band", F.spark_partition_id() if bands > 1 else F.lit(0)).write.partitionBy("band").parquet(f"{path}/bands")
    points = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    places = points.select("id", F.col("id").alias("cluster"), F.lit(1).cast("long").alias("held"))

    def unite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        above: dict[int, int] = {}
        held: dict[int, int] = {}

        def top(c: int) -> int:
            while above[c] != c:
                above[c] = c = above[above[c]]
            return c

        for batch in batches:
            merges = []
            for a, b, height, left, right, n_left, n_right in batch.itertuples(index=False):
                for c, n in ((left, n_left), (right, n_right)):
                    if c not in above:
                        above[c], held[c] = c, n
                left, right = top(left), top(right)
                if left != right:
                    left, right = sorted((left, right), key=held.get)
                    above[left] = right
                    held[right] += held[left]
                    merges.append((a, b, height, held[right]))
            yield pd.DataFrame(merges, columns=["a", "b", "height", "size"]).assign(old=None, new=None)
        last = [(None, None, None, held[top(c)], c, top(c)) for c in above]
        yield pd.DataFrame(last, columns=["a", "b", "height", "size", "old", "new"])

    done, before = [], 0
    for band in range(bands):
        rows = spark.read.parquet(f"{path}/bands").where(F.col("band") == band).select("a", "b", "height")
        for end, cluster, held in (("a", "left", "n_left"), ("b", "right", "n_right")):
            rows = rows.join(places.select(F.col("id").alias(end), F.col("cluster").alias(cluster), F.col("held").alias(held)), end)
        rows = rows.where(F.col("left") != F.col("right")).select("a", "b", "height", "left", "right", "n_left", "n_right")
        merged = rows.repartition(1).sortWithinPartitions("height", "a", "b").mapInPandas(unite, "a long, b long, height double, size long, old long, new long")
        merged.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/merged-{band}")
        merged = spark.read.parquet(f"{path}/merged-{band}")
        merges = merged.where("old IS NULL")
        done.append(merges.select((F.col("row") + before + 1).alias("merge_no"), "a", "b", "height", "size"))
        changed = merged.where("old IS NOT NULL").select(F.col("old").alias("cluster"), "new", F.col("size").alias("now"))
        places = places.join(changed, "cluster", "left").select("id", F.coalesce("new", "cluster").alias("cluster"), F.coalesce("now", "held").alias("held"))
        if band + 1 < bands:
            before += merges.count()
            places.write.parquet(f"{path}/places-{band}")
            places = spark.read.parquet(f"{path}/places-{band}")
    tree = done[0] if done else spark.createDataFrame([], "merge_no long, a long, b long, height double, size long")
    for merges in done[1:]:
        tree = tree.unionByName(merges)
    return tree, places.select("id", "cluster")


def single_linkage(points: DataFrame, key: str, cols: Sequence[str], size: int = BLOCK_POINTS, band_edges: int = BAND_EDGES) -> DataFrame:
    """The exact single-linkage merges of points with distinct ``key`` and no missing values in ``cols``."""
    return merge_in_order(candidate_edges(points, key, cols, size), band_edges)[0]


def cut_merges(points: DataFrame, key: str, merges: DataFrame, clusters: int | None = None, height: float | None = None) -> DataFrame:
    """Clusters (key, cluster) after the merges up to a height, or until ``clusters`` are left, numbered from 0 by their smallest key."""
    if height is None:
        kept = merges.where(F.col("merge_no") <= points.count() - clusters)
    else:
        kept = merges.where(F.col("height") <= height)
    places = merge_in_order(kept.select("a", "b", "height"))[1]
    groups = points.select(F.col(key).alias("id")).join(places, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    firsts = groups.groupBy("cluster").agg(F.min("id").alias("first"))
    path = scratch_path(points.sparkSession, "clusters")
    firsts.sort("first").withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    firsts = points.sparkSession.read.parquet(path)
    # row numbers count up within each sorted partition; add what the partitions before hold
    part, sizes, before = F.shiftright("row", 33), {}, 0
    for row in firsts.groupBy(part.alias("part")).count().sort("part").collect():
        sizes[row["part"]], before = before, before + row["count"]
    offsets = points.sparkSession.createDataFrame(list(sizes.items()), "part long, before long")
    numbers = firsts.withColumn("part", part).join(offsets, "part").select("cluster", (F.col("row") - F.shiftleft("part", 33) + F.col("before")).cast("int").alias("number"))
    return groups.join(numbers, "cluster").select(F.col("id").alias(key), F.col("number").alias("cluster"))


def agglomerate(centres: np.ndarray, weights: np.ndarray, linkage: str) -> list[tuple[int, int, float, float]]:
    """Merges (left, right, height, size) of weighted points by ward, complete, average or single linkage, lowest first.

    Chains of nearest neighbours find merges without searching all pairs for the smallest distance. New clusters
    are numbered from len(centres) on.
    """
    n, weight = len(centres), weights.astype(np.float64).copy()
    apart = sum((c[:, None] - c[None]) ** 2 for c in centres.astype(np.float64).T)
    apart = apart * 2 * np.outer(weight, weight) / np.add.outer(weight, weight) if linkage == "ward" else np.sqrt(apart)
    np.fill_diagonal(apart, np.inf)
    alive, chain, found = np.ones(n, bool), [], []
    while len(found) < n - 1:
        if not chain:
            chain.append(int(alive.argmax()))
        i = chain[-1]
        j = int(apart[i].argmin())
        if len(chain) > 1 and apart[i, chain[-2]] <= apart[i, j]:
            j = chain[-2]
        else:
            chain.append(j)
            continue
        del chain[-2:]
        height, left, right = apart[i, j], apart[i], apart[j]
        if linkage == "ward":
            row = ((weight[i] + weight) * left + (weight[j] + weight) * right - weight * height) / (weight[i] + weight[j] + weight)
        elif linkage == "average":
            row = (weight[i] * left + weight[j] * right) / (weight[i] + weight[j])
        else:
            row = np.maximum(left, right) if linkage == "complete" else np.minimum(left, right)
        found.append((i, j, np.sqrt(height) if linkage == "ward" else height))
        weight[j] += weight[i]
        alive[i] = False
        row[~alive] = np.inf
        row[j] = np.inf
        apart[j], apart[:, j], apart[i], apart[:, i] = row, row, np.inf, np.inf
    names, total, merges = list(range(n)), list(weights.astype(float)), []
    above = list(range(n))

    def top(c: int) -> int:
        while above[c] != c:
            above[c] = c = above[above[c]]
        return c

    for i, j, height in sorted(found, key=lambda m: m[2]):
        i, j = top(i), top(j)
        above[i], total[j] = j, total[i] + total[j]
        merges.append((*sorted((names[i], names[j])), float(height), float(total[j])))
        names[j] = n + len(merges) - 1
    return merges
