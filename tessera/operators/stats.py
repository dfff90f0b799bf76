"""Descriptive statistics and profiles as single-pass aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.quantiles import column_quantiles


def stack(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column_name",
          value: str = "value", as_string: bool = True) -> DataFrame:
    """Long form: one row per input row and column, (keep..., name, value)."""
    items = [F.struct(F.lit(c).alias(name), (F.col(c).cast("string") if as_string else F.col(c)).alias(value))
             for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("__kv")).select(*keep, f"__kv.{name}", f"__kv.{value}")


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Count and percentage of all rows per value (NULL is its own value)."""
    g = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    return g.select(col, F.col(count_name).cast("bigint"), (F.lit(100.0) * F.col(count_name) / total).alias("pct"))


def distinct_and_nulls(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null values and null rows, from one stacked two-level aggregate."""
    long = stack(df, cols)
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
    )


def describe(df: DataFrame, cols: Sequence[str], name: str = "measure") -> DataFrame:
    """Per column over non-null values: count, mean, interpolated median, sample sigma, min, max."""
    long = stack(df, cols, as_string=False, value="v")
    moments = long.groupBy("column_name").agg(
        F.count("v").cast("bigint").alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    medians = column_quantiles(df, cols, [0.5]).select("column_name", F.col("q")[0].alias("median"))
    return moments.join(medians, "column_name", "left").select(
        F.col("column_name").alias(name), "count", "mean", "median", "std", "min", "max")


def equal_width_histogram(df: DataFrame, value: str, cls: str, classes: Sequence[int], bins: int = 20) -> DataFrame:
    """Counts and densities per class over equal-width bins between the global min and max.

    Bin b covers [min + b w, min + (b + 1) w); the last bin also holds the maximum;
    when min = max one bin holds everything and w = 1. Empty bins appear with 0.
    """
    rng = df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = rng["lo"], rng["hi"]
    w = F.when(hi > lo, (hi - lo) / F.lit(float(bins))).otherwise(F.lit(1.0))
    b = F.when(hi > lo, F.least(F.floor((F.col(value) - lo) / w), F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = df.groupBy(F.col(cls).alias(cls), b.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    class_rows = counts.groupBy(cls).agg(F.sum("rows").alias("class_rows"))
    grid = (df.sparkSession.range(1)
            .select(F.explode(F.array(*[F.lit(c) for c in classes])).alias(cls))
            .select(cls, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    out = grid.join(counts, [cls, "bin"], "left").join(class_rows, cls, "left")
    return out.select(
        F.col(cls).cast("int").alias(cls), F.col("bin").cast("int"),
        (lo + F.col("bin") * w).alias("lower"), (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.try_divide(F.coalesce(F.col("rows"), F.lit(0)).cast("double"), F.col("class_rows") * w).alias("density"),
    )


def pearson_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows, with n.

    One aggregate computes the co-moments of all pairs; NULL when n < 2 or a
    column has zero variance on the pair's rows.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a))
        xb = F.when(both, F.col(b))
        aggs += [F.count(xa).alias(f"n{i}"), F.covar_pop(xa, xb).alias(f"c{i}"),
                 F.var_pop(xa).alias(f"va{i}"), F.var_pop(xb).alias(f"vb{i}")]
    row = df.agg(*aggs)
    items = []
    for i, (a, b) in enumerate(pairs):
        r = F.when((F.col(f"n{i}") >= 2) & (F.col(f"va{i}") > 0) & (F.col(f"vb{i}") > 0),
                   F.col(f"c{i}") / F.sqrt(F.col(f"va{i}") * F.col(f"vb{i}")))
        items.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"n{i}").cast("bigint").alias("n"),
                              r.alias("r")))
        if a != b:
            items.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"),
                                  F.col(f"n{i}").cast("bigint").alias("n"), r.alias("r")))
    return row.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def least_squares_line(x: Column, y: Column) -> list[Column]:
    """Aggregates n, slope and intercept of y on x over rows where both are present."""
    return [F.regr_count(y, x).cast("bigint").alias("n"), F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept")]
