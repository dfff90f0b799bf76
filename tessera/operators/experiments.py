"""Experiment-run statistics: leaderboards, factor effects, intervals, pairwise tests, power, curves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import distributions as dist
from tessera.operators.quantiles import exact_quantiles
from tessera.operators.stats import stack

FACTORS = ["model", "optimizer", "scheduler", "augmentation", "training", "regularization"]


def variant_moments(runs: DataFrame, group: str, metric: str) -> DataFrame:
    """Per variant: runs, mean, sample and population sigma, min and max of the metric."""
    return runs.groupBy(group).agg(
        F.count(metric).cast("bigint").alias("runs"), F.avg(metric).alias("mean"),
        F.stddev_samp(metric).alias("std"), F.stddev_pop(metric).alias("std_pop"),
        F.min(metric).alias("min"), F.max(metric).alias("max"))


def leaderboard(runs: DataFrame, group: str, metric: str, effect: float = 0.5, alpha: float = 0.05) -> DataFrame:
    """Per variant statistics rounded to 4 places, Student t 95% intervals, rank and t-test power."""
    m = variant_moments(runs, group, metric)
    tq = dist.t_quantile(F.lit(0.975), F.col("runs") - 1)
    half = tq * F.col("std") / F.sqrt(F.col("runs"))
    w = Window.orderBy(F.desc("mean"), F.asc(group))
    power = dist.one_sample_power_col(F.lit(effect), F.col("runs"), F.lit(alpha))
    out = m.select(
        group, "runs",
        F.round("mean", 4).alias("mean_accuracy"), F.round("std", 4).alias("std_accuracy"),
        F.round("min", 4).alias("min_accuracy"), F.round("max", 4).alias("max_accuracy"),
        F.when(F.col("runs") >= 2, F.col("mean") - half).alias("ci_low"),
        F.when(F.col("runs") >= 2, F.col("mean") + half).alias("ci_high"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.when(F.col("runs") >= 2, power).alias("power"),
    )
    return out.withColumn("sufficient", F.coalesce(F.col("power") >= 0.8, F.lit(False)))


def normal_intervals(runs: DataFrame, group: str, metric: str) -> DataFrame:
    """mean -/+ 1.96 population sigma / sqrt(n) per variant."""
    m = variant_moments(runs, group, metric)
    half = F.lit(1.96) * F.col("std_pop") / F.sqrt(F.col("runs"))
    return m.select(group, "runs", "mean", (F.col("mean") - half).alias("ci_low"),
                    (F.col("mean") + half).alias("ci_high"))


def factor_effects(runs: DataFrame, metric: str, factors: Sequence[str] = FACTORS) -> DataFrame:
    """Runs, mean, sample sigma, min and max of the metric per level of each factor (one stacked aggregate)."""
    long = stack(runs, factors, keep=[metric], name="factor", value="level")
    return long.groupBy("factor", "level").agg(
        F.count(metric).cast("bigint").alias("runs"), F.avg(metric).alias("mean"),
        F.stddev_samp(metric).alias("std"), F.min(metric).alias("min"), F.max(metric).alias("max"))


def box_summary(runs: DataFrame, group: str, metric: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group."""
    q = exact_quantiles(runs, metric, [0.25, 0.5, 0.75], by=[group])
    q = q.select(group, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumns({"lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
                       "hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))})
    # one row per group: adaptive execution broadcasts it when its measured size allows
    j = runs.select(group, metric).join(q, group)
    x = F.col(metric)
    return j.groupBy(group, "q1", "median", "q3").agg(
        F.min(F.when(x >= F.col("lo"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("hi"), x)).alias("whisker_high"),
        F.count_if((x < F.col("lo")) | (x > F.col("hi"))).cast("bigint").alias("outliers"))


def pair_tests(runs: DataFrame, group: str, metric: str, top: int = 5) -> DataFrame:
    """Pooled-variance two-sample t-tests between every pair of the top variants by mean."""
    m = variant_moments(runs, group, metric)
    ranked = m.withColumn("rk", F.row_number().over(Window.orderBy(F.desc("mean"), F.asc(group)))).where(
        F.col("rk") <= top)
    a = ranked.select(*[F.col(c).alias(f"a_{c}") for c in ranked.columns])
    b = ranked.select(*[F.col(c).alias(f"b_{c}") for c in ranked.columns])
    pairs = a.join(F.broadcast(b), F.col("a_rk") < F.col("b_rk"))
    df = F.col("a_runs") + F.col("b_runs") - 2
    sp = F.sqrt(((F.col("a_runs") - 1) * F.col("a_std") ** 2 + (F.col("b_runs") - 1) * F.col("b_std") ** 2) / df)
    diff = F.col("a_mean") - F.col("b_mean")
    ok = (df >= 1) & (sp > 0)
    t = F.when(ok, diff / (sp * F.sqrt(1.0 / F.col("a_runs") + 1.0 / F.col("b_runs"))))
    out = pairs.select(
        F.col(f"a_{group}").alias("variant_a"), F.col(f"b_{group}").alias("variant_b"),
        diff.alias("mean_diff"), t.alias("t_stat"), df.cast("bigint").alias("df"),
        F.when(ok, sp).alias("sp"), "a_rk", "b_rk")
    out = out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(),
                                           dist.t_two_sided_p(F.col("t_stat"), F.col("df"))))
    return out.select(
        "variant_a", "variant_b", "mean_diff", "t_stat", "df", "p_value",
        F.when(F.col("sp").isNotNull(), F.col("mean_diff") / F.col("sp")).alias("cohens_d"),
        F.when(F.col("p_value").isNotNull(), F.col("p_value") < 0.05).alias("significant"))


def early_stop(curve: str, patience: int = 5):
    """Struct column (best, best_epoch, final_epoch, early_stopped) from walking a validation curve.

    best starts at 0; a value strictly above best resets the wait; at ``patience``
    epochs without a gain the run stops. Null entries count as no gain.
    """
    init = F.struct(F.lit(0.0).alias("best"), F.lit(None).cast("int").alias("best_epoch"),
                    F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop"), F.lit(0).alias("i"))

    def step(acc, x):
        i = acc["i"] + 1
        gain = x.isNotNull() & (x > acc["best"])
        running = acc["stop"].isNull()
        best = F.when(running & gain, x).otherwise(acc["best"])
        be = F.when(running & gain, i).otherwise(acc["best_epoch"])
        wait = F.when(running & gain, F.lit(0)).when(running, acc["wait"] + 1).otherwise(acc["wait"])
        stop = F.when(running & ~gain & (acc["wait"] + 1 >= patience), i).otherwise(acc["stop"])
        return F.struct(best.alias("best"), be.alias("best_epoch"), wait.alias("wait"), stop.alias("stop"),
                        i.alias("i"))

    walked = F.aggregate(F.col(curve), init, step)
    return F.struct(walked["best"].alias("best"), walked["best_epoch"].alias("best_epoch"),
                    F.coalesce(walked["stop"], F.size(curve)).cast("int").alias("final_epoch"),
                    walked["stop"].isNotNull().alias("early_stopped"))


def curves_long(runs: DataFrame, keys: Sequence[str], arrays: dict[str, str]) -> DataFrame:
    """One row per run and epoch 1..m (m = the longest list); shorter lists give NULL."""
    sizes = [F.coalesce(F.size(F.col(a)), F.lit(0)) for a in arrays.values()]
    m = F.greatest(*sizes) if len(sizes) > 1 else sizes[0]
    base = runs.select(*keys, *arrays.values(), F.greatest(m, F.lit(0)).alias("__m")).where(F.col("__m") > 0)
    ex = base.select(*keys, *arrays.values(), F.explode(F.sequence(F.lit(1), F.col("__m"))).alias("epoch"))
    return ex.select(*keys, F.col("epoch").cast("int"),
                     *[F.try_element_at(F.col(a), F.col("epoch")).alias(name) for name, a in arrays.items()])
