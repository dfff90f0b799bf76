"""Exact top-k search by inner product with a pivot-distance index.

Adding one coordinate that brings all indexed vectors to the same length turns the greatest inner
product into the least distance. Each vector is keyed by its nearest pivot and its distance from it.
A query visits the cell of its nearest pivot first. By the triangle inequality, a vector at distance
r from a pivot is at least |r - d| from a query at distance d from it; so rings of the sorted
distances are searched outwards from d and cells are left out once this bound passes the k-th best.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir

PIVOTS = 32
RING = 512  # vectors compared at once
PART = 20_000  # vectors or queries of a cell that one task gets, about
RESULT = "query_id long, vec_id long, score long"


def scaled(vectors: DataFrame, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(vec_id, v): each component x as floor(``scale`` * x).

    Vectors that are null or empty, hold a null, infinite or NaN component, or have another
    dimension than most, take no part. Components must stay below 2^20 for scores to be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    good = good.select(F.col(key).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    common = good.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("v") == (common["n"] if common else 0))


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best of each query, by query and rank; equal scores by smaller id."""
    order = np.lexsort((ids, -score, query))
    q = query[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def search_cell(rows: pd.DataFrame, queries: pd.DataFrame, longest: float, k: int) -> pd.DataFrame:
    """The best rows of one cell for each query, ring by ring, outwards from the query's distance.

    ``queries`` have their distance ``d`` from the cell's pivot and ``floor``, a score that k other
    vectors reach, or null.
    """
    rows = rows.sort_values("r", ignore_index=True)
    x, ids, r = np.stack(rows["v"]), rows["vec_id"].to_numpy(), rows["r"].to_numpy()
    q, d, own = np.stack(queries["v"]), queries["d"].to_numpy(), queries["vec_id"].to_numpy()
    floor = queries["floor"].to_numpy(float, na_value=-np.inf)
    square = (q ** 2).sum(1) + longest
    found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    starts = np.arange(0, len(r), RING)
    low, high = r[starts], r[np.minimum(starts + RING, len(r)) - 1]
    gaps = np.maximum(0, np.maximum(low[None, :] - d[:, None], d[:, None] - high[None, :]))
    turns = np.argsort(gaps, axis=1, kind="stable")
    for turn in range(len(starts)):
        ring = turns[:, turn]
        reach = np.sqrt(np.maximum(square - 2 * floor, 0))
        near = gaps[np.arange(len(q)), ring] <= reach * (1 + 1e-9) + 1e-6
        if not near.any():
            break
        for at in np.unique(ring[near]):
            who = np.flatnonzero(near & (ring == at))
            part = slice(starts[at], starts[at] + RING)
            scores = q[who] @ x[part].T
            a, b = np.nonzero((scores >= floor[who, None]) & (ids[part][None, :] != own[who, None]))
            found = [np.concatenate(p) for p in zip(found, (who[a], ids[part][b], scores[a, b]))]
        keep = best(*found, k)
        found = [f[keep] for f in found]
        full = np.flatnonzero(np.bincount(found[0], minlength=len(q)) == k)
        last = np.searchsorted(found[0], full, "right") - 1
        floor[full] = np.maximum(floor[full], found[2][last])
    return pd.DataFrame({"query_id": own[found[0]], "vec_id": found[1], "score": found[2].astype(np.int64)})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` greatest inner products of each query with the
    vectors of other ids, equal scores by smaller id; all of them where there are fewer.

    Both tables are (vec_id, v) as from ``scaled``. Ids are unique; of repeated ids each row counts.
    Pivots are a sample of ``pivots`` vectors and only steer the search. Large cells are split over
    tasks, and so are the queries that visit them.
    """
    checkpoint_dir(vectors.sparkSession)
    vectors = vectors.checkpoint()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).toPandas()
    if sample.empty:
        return vectors.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    longest = vectors.agg(F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))).first()[0]
    centre = np.stack(sample["v"])
    centre = np.column_stack([centre, np.sqrt(np.maximum(longest - (centre ** 2).sum(1), 0))])

    def distances(v: pd.Series, indexed: bool) -> np.ndarray:
        x = np.stack(v)
        x = np.column_stack([x, np.sqrt(np.maximum(longest - (x ** 2).sum(1), 0)) if indexed else np.zeros(len(x))])
        return np.sqrt(np.maximum((x ** 2).sum(1)[:, None] + (centre ** 2).sum(1) - 2 * x @ centre.T, 0))

    def keyed(batches):
        for batch in batches:
            if len(batch):
                d = distances(batch["v"], True)
                yield batch.assign(cell=d.argmin(1).astype(np.int32), r=d.min(1))

    def measured(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(ds=list(distances(batch["v"], False)))

    index = vectors.mapInPandas(keyed, "vec_id long, v array<double>, cell int, r double").checkpoint()
    cells = {c["cell"]: c for c in index.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.min("r").alias("low"), F.max("r").alias("high")).collect()}
    asked = queries.select("vec_id", "v").mapInPandas(measured, "vec_id long, v array<double>, ds array<double>").checkpoint()
    splits, shares = -(-max(c["n"] for c in cells.values()) // PART), -(-max(asked.count(), 1) // PART)

    def visit(visits: DataFrame) -> DataFrame:
        """The best of each visited cell. visits: vec_id, v, cell, d, floor."""
        every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        # both sides need keys of one type: an int and a long of equal value hash to different partitions
        rows = index.withColumn("part", F.pmod(F.xxhash64("vec_id", "r"), F.lit(splits)).cast("int")).withColumn("share", every(shares))
        visits = visits.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")).withColumn("part", every(splits))
        on = ["cell", "part", "share"]
        none = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        return rows.groupBy(on).cogroup(visits.groupBy(on)).applyInPandas(
            lambda a, b: search_cell(a, b, longest, k) if len(a) and len(b) else none, RESULT)

    def ranked(found: DataFrame) -> DataFrame:
        """Each query's k best of at most k from each cell and part."""
        pair = F.struct((-F.col("score")).alias("minus"), "vec_id")
        return found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(pair)), 1, k).alias("best"))

    filled = F.array(*[F.lit(c) for c in sorted(cells)])
    home = F.array_min(F.transform(filled, lambda c: F.struct(F.get("ds", c).alias("d"), c.alias("cell"))))
    first = visit(asked.select("vec_id", "v", home["cell"].alias("cell"), home["d"].alias("d"), F.lit(None).cast("double").alias("floor"))).checkpoint()
    floors = ranked(first).select(F.col("query_id").alias("vec_id"), F.when(F.size("best") == k, -F.element_at("best", -1)["minus"]).cast("double").alias("floor"))
    ranges = F.array(*[F.struct(F.lit(c).alias("cell"), F.lit(x["low"]).alias("low"), F.lit(x["high"]).alias("high")) for c, x in sorted(cells.items())])
    length = F.aggregate("v", F.lit(float(longest)), lambda a, x: a + x * x)
    reach = F.when(F.col("floor").isNull(), float("inf")).otherwise(F.sqrt(F.greatest(length - 2 * F.col("floor"), F.lit(0.0)))) * (1 + 1e-9) + 1e-6
    others = (asked.withColumn("home", home["cell"]).join(floors.dropDuplicates(["vec_id"]), "vec_id", "left").withColumn("reach", reach)
              .withColumn("x", F.explode(ranges)).withColumn("d", F.get("ds", F.col("x.cell")))
              .where((F.col("x.cell") != F.col("home")) & (F.greatest(F.col("x.low") - F.col("d"), F.col("d") - F.col("x.high")) <= F.col("reach")))
              .select("vec_id", "v", "x.cell", "d", "floor"))
    return (ranked(first.unionByName(visit(others))).select("query_id", F.posexplode("best").alias("at", "x"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.minus")).alias("score")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = scaled(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))
