"""Training-run analytics: variant leaderboard, factor effects, box summaries, pair tests and curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import experiments as ex
from tessera.sources.tables import read_table

METRIC = "best_accuracy"
CURVES = {"train_loss": "train_losses", "train_accuracy": "train_accuracies", "val_loss": "val_losses",
          "val_accuracy": "val_accuracies"}


def runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "experiment_runs")


def completed(df: DataFrame) -> DataFrame:
    return df.where(F.col(METRIC).isNotNull())


def factor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy statistics per level of each experiment factor."""
    return ex.factor_effects(completed(runs(spark, folder)), METRIC)


def factor_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Mean best accuracy for each optimizer and scheduler pair that has runs."""
    return completed(runs(spark, folder)).groupBy("optimizer", "scheduler").agg(
        F.count(F.lit(1)).cast("bigint").alias("runs"), F.avg(METRIC).alias("mean_accuracy"))


def factor_pivot_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The same means as a table: one row per optimizer, one column per scheduler."""
    return completed(runs(spark, folder)).groupBy("optimizer").pivot("scheduler").avg(METRIC)


def accuracy_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of best accuracy per variant."""
    return ex.box_summary(completed(runs(spark, folder)), "config_name", METRIC)


def early_stop_summary(spark: SparkSession, folder: str, patience: int = 5) -> DataFrame:
    """Best score, best epoch, final epoch and patience stop per run, from its validation curve."""
    df = runs(spark, folder).where(F.coalesce(F.size("val_accuracies"), F.lit(0)) > 0)
    s = ex.early_stop("val_accuracies", patience)
    return df.select("run_uid", "config_name", s.alias("s")).select(
        "run_uid", "config_name", F.col("s.best").alias("best_val_accuracy"),
        F.col("s.best_epoch").alias("best_epoch"), F.col("s.final_epoch").alias("final_epoch"),
        F.col("s.early_stopped").alias("early_stopped"))


def learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run and epoch from the per-run metric arrays."""
    return ex.curves_long(runs(spark, folder), ["run_uid", "config_name"], CURVES)


def variant_pair_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled t-tests, effect sizes and mean differences between every pair of the five best variants."""
    return ex.pair_tests(completed(runs(spark, folder)), "config_name", METRIC, top=5)


def experiment_report(runs_df: DataFrame) -> dict[str, DataFrame]:
    """All report tables of an experiment from its run records."""
    done = completed(runs_df)
    stops = runs_df.where(F.coalesce(F.size("val_accuracies"), F.lit(0)) > 0).select(
        "config_name", ex.early_stop("val_accuracies").alias("s"))
    return {
        "leaderboard": ex.leaderboard(done, "config_name", METRIC),
        "factor_effects": ex.factor_effects(done, METRIC),
        "pair_tests": ex.pair_tests(done, "config_name", METRIC, top=5),
        "normal_intervals": ex.normal_intervals(done, "config_name", METRIC),
        "training_summary": stops.groupBy("config_name").agg(
            F.avg("s.final_epoch").alias("mean_epochs"),
            F.count_if("s.early_stopped").cast("bigint").alias("early_stops")),
    }


def experiment_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-variant leaderboard with Student t intervals, rank and t-test power."""
    return experiment_report(runs(spark, folder))["leaderboard"]


def write_experiment_report(spark: SparkSession, runs_json: str, out_dir: str) -> dict[str, str]:
    """Read run records from JSON (nested per-epoch arrays) and write every report table as Parquet."""
    from tessera.sources.files import read_json_records
    tables = experiment_report(read_json_records(spark, runs_json))
    paths = {}
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


# DuckDB statements giving the same results over the tables registered as views.
FACTOR_EFFECTS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS factor, {f} AS level, CAST(count(best_accuracy) AS BIGINT) AS runs, avg(best_accuracy) AS mean, "
    f"stddev_samp(best_accuracy) AS std, min(best_accuracy) AS min, max(best_accuracy) AS max "
    f"FROM experiment_runs WHERE best_accuracy IS NOT NULL GROUP BY {f}" for f in ex.FACTORS)

FACTOR_PIVOT_SQL = """
SELECT optimizer, scheduler, CAST(count(*) AS BIGINT) AS runs, avg(best_accuracy) AS mean_accuracy
FROM experiment_runs WHERE best_accuracy IS NOT NULL GROUP BY optimizer, scheduler
"""

ACCURACY_BOX_SUMMARY_SQL = """
WITH r AS (SELECT config_name, best_accuracy AS x FROM experiment_runs WHERE best_accuracy IS NOT NULL),
q AS (SELECT config_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM r GROUP BY config_name),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.config_name, q1, median, q3, min(x) FILTER (x >= lo) AS whisker_low, max(x) FILTER (x <= hi) AS whisker_high,
       CAST(count(*) FILTER (x < lo OR x > hi) AS BIGINT) AS outliers
FROM r JOIN f USING (config_name) GROUP BY f.config_name, q1, median, q3
"""

LEARNING_CURVES_SQL = """
WITH r AS (
  SELECT run_uid, config_name, train_losses, train_accuracies, val_losses, val_accuracies,
         greatest(coalesce(len(train_losses), 0), coalesce(len(train_accuracies), 0), coalesce(len(val_losses), 0),
                  coalesce(len(val_accuracies), 0)) AS m FROM experiment_runs
)
SELECT run_uid, config_name, CAST(e AS INTEGER) AS epoch, train_losses[e] AS train_loss,
       train_accuracies[e] AS train_accuracy, val_losses[e] AS val_loss, val_accuracies[e] AS val_accuracy
FROM r, range(1, m + 1) t(e) WHERE m > 0
"""
