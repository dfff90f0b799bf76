"""Bootstrap inference for linear and logistic models with all replicates fitted together.

Resampling with replacement is replaced by Poisson(1) row weights drawn from a counter-based
generator keyed by (seed, row key, replicate), so a row's weights do not depend on partitioning
or retries. Each pass over the rows accumulates, per replicate, the weighted normal-equation
terms in numpy inside the tasks; only R x p x p sums are shuffled and reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_M = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(30)])


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """(rows x replicates) Poisson(1) counts from hashes of (seed, key, replicate)."""
    k = keys.astype(np.uint64)[:, None]
    r = np.arange(replicates, dtype=np.uint64)[None, :]
    with np.errstate(over="ignore"):
        h = _splitmix(_splitmix(k ^ np.uint64(seed) * np.uint64(0x100000001B3)) + r)
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


def _design(pdf: pd.DataFrame, cols: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=np.float64) for c in cols])


def _sum_terms(df: DataFrame, key: str, cols: Sequence[str], label: str, replicates: int, seed: int,
               beta: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per replicate: A = sum w x x^T (times p(1-p) when beta is given) and b = sum w x y (or the
    logistic gradient sum w (p - y) x), plus the replicate's total weight."""
    spark = df.sparkSession
    p = len(cols) + 1
    bc = spark.sparkContext.broadcast(beta)
    names = list(cols)

    def run(batches):
        b_ = bc.value
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = _design(pdf, names)
            y = pdf[label].to_numpy(dtype=np.float64)
            w = poisson_weights(pdf[key].to_numpy(), replicates, seed)
            if b_ is None:
                a = np.einsum("ir,ij,ik->rjk", w, x, x)
                g = np.einsum("ir,ij,i->rj", w, x, y)
            else:
                pr = 1.0 / (1.0 + np.exp(-(x @ b_.T)))
                a = np.einsum("ir,ij,ik->rjk", w * pr * (1 - pr), x, x)
                g = np.einsum("ir,ij->rj", w * (pr - y[:, None]), x)
            rows = pd.DataFrame({"r": np.arange(replicates, dtype=np.int32),
                                 "a": list(a.reshape(replicates, -1)), "g": list(g), "n": w.sum(axis=0)})
            yield rows

    part = df.select(key, *names, label).mapInPandas(run, "r int, a array<double>, g array<double>, n double")
    tot = part.groupBy("r").agg(
        F.array(*[F.sum(F.col("a")[i]) for i in range(p * p)]).alias("a"),
        F.array(*[F.sum(F.col("g")[i]) for i in range(p)]).alias("g"), F.sum("n").alias("n")).collect()
    bc.unpersist()
    a = np.zeros((replicates, p, p))
    g = np.zeros((replicates, p))
    n = np.zeros(replicates)
    for row in tot:
        a[row["r"]] = np.array(row["a"]).reshape(p, p)
        g[row["r"]] = row["g"]
        n[row["r"]] = row["n"]
    return a, g, n


def bootstrap_linear(df: DataFrame, key: str, cols: Sequence[str], label: str, replicates: int = 1000,
                     seed: int = 42) -> np.ndarray:
    """Least-squares coefficients (intercept first) for each replicate; one pass over the rows."""
    a, g, _ = _sum_terms(df, key, cols, label, replicates, seed, None)
    out = np.full((replicates, len(cols) + 1), np.nan)
    for r in range(replicates):
        try:
            out[r] = np.linalg.solve(a[r], g[r])
        except np.linalg.LinAlgError:
            continue
    return out


def bootstrap_logistic(df: DataFrame, key: str, cols: Sequence[str], label: str, replicates: int = 1000,
                       seed: int = 42, c: float = 1.0, iterations: int = 25, tol: float = 1e-8) -> np.ndarray:
    """L2 logistic coefficients (intercept first, unpenalized) for each replicate by Newton steps,
    every step one pass over the rows for all replicates. Failed fits are NaN rows."""
    p = len(cols) + 1
    beta = np.zeros((replicates, p))
    pen = np.eye(p) / c
    pen[0, 0] = 0.0
    ok = np.ones(replicates, dtype=bool)
    for _ in range(iterations):
        h, grad, _ = _sum_terms(df, key, cols, label, replicates, seed, beta)
        step_max = 0.0
        for r in range(replicates):
            if not ok[r]:
                continue
            try:
                step = np.linalg.solve(h[r] + pen, grad[r] + pen @ beta[r])
            except np.linalg.LinAlgError:
                ok[r] = False
                continue
            beta[r] -= step
            step_max = max(step_max, float(np.abs(step).max()))
        if step_max < tol:
            break
    beta[~ok | ~np.isfinite(beta).all(axis=1)] = np.nan
    return beta


def summarize(spark: SparkSession, coefs: np.ndarray, names: Sequence[str]) -> DataFrame:
    """Per parameter over successful replicates: mean, population sigma, 2.5th and 97.5th percentiles."""
    rows = [(str(names[j]), int(r), float(coefs[r, j])) for r in range(len(coefs)) for j in range(len(names))
            if np.isfinite(coefs[r]).all()]
    reps = spark.createDataFrame(rows, "parameter string, replicate int, value double")
    q = F.percentile("value", F.array(F.lit(0.025), F.lit(0.975)))
    return reps.groupBy("parameter").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"),
                                         q.alias("q")).select(
        "parameter", "mean", "std", F.col("q")[0].alias("ci_low"), F.col("q")[1].alias("ci_high"))


def mean_prediction(df: DataFrame, cols: Sequence[str], coefs: np.ndarray, first: int = 100,
                    logistic: bool = False) -> F.Column:
    """Mean over the first replicates of each row's prediction (probabilities when logistic)."""
    use = [c for c in coefs[:first] if np.isfinite(c).all()]
    terms = []
    for b in use:
        lin = F.lit(float(b[0]))
        for j, col in enumerate(cols):
            lin = lin + F.lit(float(b[j + 1])) * F.col(col)
        terms.append(1.0 / (1.0 + F.exp(-lin)) if logistic else lin)
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total / F.lit(float(len(terms)))
