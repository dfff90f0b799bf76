"""Feature preparation: imputation, clamping, scaling, encoding, binning and splits.

Everything learned from data (means, quantiles, dictionaries) is computed by one
aggregate and applied as plain column expressions, so the fitted values can be
reused on new rows or on a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_hash
from tessera.operators.quantiles import column_quantiles


def null_nan(c: Column) -> Column:
    """NaN becomes NULL (Spark sorts NaN above every number)."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def column_means(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Means of several columns in one pass; nulls ignored."""
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def impute(df: DataFrame, values: dict[str, float | None]) -> DataFrame:
    """Fill nulls of each column with a fitted value (mean or median)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill each column with its mean."""
    return impute(df, column_means(df, cols))


def column_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact interpolated medians of several columns from one ranked pass (one small row per column)."""
    got = {r["column_name"]: r["q"][0] for r in column_quantiles(df, cols, [0.5]).collect()}
    return {c: got.get(c) for c in cols}


def clip(c: Column, lo, hi, absolute: bool = False) -> Column:
    """Optional absolute value, then clamp; NULL stays NULL."""
    x = F.abs(c) if absolute else c
    return F.when(x.isNull(), F.lit(None)).when(x < lo, lo).when(x > hi, hi).otherwise(x)


def quartile_fences(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10000) -> dict[str, tuple]:
    """Per column (q1 - 1.5 IQR, q3 + 1.5 IQR) from one aggregate over all columns.

    ``exact=False`` uses ``percentile_approx`` whose sketch is bounded in size
    (rank error about 1/accuracy), the choice for very large inputs.
    """
    if exact:
        row = {r["column_name"]: r["q"] for r in column_quantiles(df, cols, [0.25, 0.75]).collect()}
    else:
        first = df.agg(*[F.percentile_approx(F.col(c), [0.25, 0.75], accuracy).alias(c) for c in cols]).first()
        row = {c: first[c] for c in cols}
    out = {}
    for c in cols:
        q = row.get(c)
        if q is None or q[0] is None:
            out[c] = (None, None, None, None)
            continue
        q1, q3 = float(q[0]), float(q[1])
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def winsorize(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Clamp each column to its fences; no rows removed."""
    return df.withColumns(
        {c: clip(F.col(c), F.lit(f[2]), F.lit(f[3])) for c, f in fences.items() if f[2] is not None}
    )


def filter_iqr(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows outside the inclusive 1.5 IQR fences column by column.

    Each column's quartiles are taken over the rows that survived the previous
    columns, so the filters are applied in sequence on a cached input.
    """
    cur = df
    for c in cols:
        f = quartile_fences(cur, [c])[c]
        if f[2] is None:
            continue
        cur = cur.filter(F.col(c).between(f[2], f[3]))
    return cur


def standard_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population sigma per column (sigma 0 or undefined taken as 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    out = {}
    for c in cols:
        m = row[f"m_{c}"]
        s = row[f"s_{c}"]
        out[c] = (m if m is not None else 0.0, s if s not in (None, 0.0) else 1.0)
    return out


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """(x - mean) / sigma with fitted statistics."""
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()})


def fit_label_codes(df: DataFrame, col: str, transform: Column | None = None,
                    small_dictionary: int = 100_000) -> DataFrame:
    """Dictionary (value, code) with codes 0..k-1 in sorted order of the distinct values.

    A dictionary of at most ``small_dictionary`` values is numbered in one task; a larger one
    by a distributed rank, so a high-cardinality column is never numbered in one task.
    """
    val = transform if transform is not None else F.col(col)
    from tessera.operators.metrics import global_rank
    d = df.select(val.alias("value")).where(F.col("value").isNotNull()).distinct().cache()
    if d.count() <= small_dictionary:
        return d.select("value", (F.row_number().over(Window.orderBy("value")) - 1).alias("code"))
    return global_rank(d, ["value"]).select("value", F.col("__rank").alias("code"))


def apply_label_codes(df: DataFrame, col: str, codes: DataFrame, out: str | None = None,
                      transform: Column | None = None, unseen: int = 0, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Replace a column by its code; unseen and null values take ``unseen``.

    The dictionary is broadcast only when its row count is within ``broadcast_rows``;
    a larger dictionary is joined with a shuffle.
    """
    out = out or col
    val = transform if transform is not None else F.col(col)
    tmp = f"__v_{col}"
    d = codes.withColumnRenamed("value", tmp).withColumnRenamed("code", f"__c_{col}")
    if codes.count() <= broadcast_rows:
        d = F.broadcast(d)
    joined = df.withColumn(tmp, val).join(d, on=tmp, how="left")
    return joined.withColumn(out, F.coalesce(F.col(f"__c_{col}"), F.lit(unseen)).cast("double")).drop(tmp, f"__c_{col}")


def bin_right_closed(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (a, b]; values outside every bin give NULL."""
    expr = None
    for i in range(len(edges) - 1):
        cond = (c > edges[i]) & (c <= edges[i + 1])
        expr = F.when(cond, labels[i]) if expr is None else expr.when(cond, labels[i])
    return expr.otherwise(F.lit(None))


def count_edges_below(c: Column, edges: Column, n_edges: int = 4) -> Column:
    """1 + number of the ``n_edges`` array entries strictly below x: right-closed
    quantile bins in which equal values share a bin. NULL stays NULL."""
    below = F.lit(1)
    for i in range(n_edges):
        below = below + F.when(edges.getItem(i) < c, 1).otherwise(0)
    return F.when(c.isNull(), F.lit(None)).otherwise(below).cast("int")


def split_random(df: DataFrame, key: str, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Add ``in_test``: a seeded hash of the key below the test fraction (size approximate)."""
    return df.withColumn("in_test", uniform_hash(seed, key) < F.lit(test_fraction))


def hash_rank(df: DataFrame, group: str | None, key: str, seed: int, buckets: int = 1024) -> DataFrame:
    """Add ``__rank`` (1-based) and ``__n``: each row's position within its group in
    the order of a seeded hash of the key (ties by key), and the group size.

    The hash is uniform, so it is cut into ``buckets`` equal ranges: rows are
    numbered inside (group, bucket) and a small table of bucket counts gives each
    bucket's offset. No task ever holds a whole group, even a group with most rows.
    """
    g = [F.col(group)] if group else []
    d = df.withColumn("__h", uniform_hash(seed, key)).withColumn("__b", F.floor(F.col("__h") * buckets).cast("int"))
    counts = d.groupBy(*g, "__b").agg(F.count(F.lit(1)).alias("__c"))
    wcum = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *g, "__b",
        F.coalesce(F.sum("__c").over(wcum), F.lit(0)).alias("__off"),
        F.sum("__c").over(Window.partitionBy(*g)).alias("__n"),
    )
    w = Window.partitionBy(*g, "__b").orderBy("__h", key)
    join_keys = ([group] if group else []) + ["__b"]
    return (
        d.withColumn("__rn", F.row_number().over(w))
        .join(F.broadcast(offsets), on=join_keys, how="inner")
        .withColumn("__rank", F.col("__off") + F.col("__rn"))
        .drop("__h", "__b", "__rn", "__off")
    )


def split_stratified(df: DataFrame, key: str, label: str, seed: int, test_fraction: float = 0.2) -> DataFrame:
    """Add ``in_test`` keeping class proportions: within each class the rows with the
    lowest seeded hash ranks form round(fraction * class size) test rows."""
    return (
        hash_rank(df, label, key, seed)
        .withColumn("in_test", F.col("__rank") <= F.round(F.col("__n") * F.lit(test_fraction)))
        .drop("__rank", "__n")
    )


def assign_folds(df: DataFrame, key: str, label: str, seed: int, k: int = 5) -> DataFrame:
    """Class-balanced folds: within each class the i-th row in seeded hash order goes
    to fold i mod k, so fold sizes within a class differ by at most 1."""
    return (
        hash_rank(df, label, key, seed)
        .withColumn("fold", ((F.col("__rank") - 1) % k).cast("int"))
        .drop("__rank", "__n")
    )
