"""Telecom subscriber analytics: rule-based churn propensity and a column profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators import rules as ru
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subscribers")


def churn_rule_score(spark: SparkSession, folder: str) -> DataFrame:
    """Preset churn propensity per subscriber, clamped to [0, 1]."""
    return subscribers(spark, folder).select("customer_ref", ru.churn_rules().alias("score"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column in table order: type name, rows, nulls, blanks (strings empty after trimming
    spaces) and exact distinct non-null values, from one stacked two-level aggregate."""
    fields = df.schema.fields
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f.name).cast("string").alias("value"),
                      F.lit(isinstance(f.dataType, StringType)).alias("is_text"))
             for i, f in enumerate(fields)]
    long = df.select(F.explode(F.array(*items)).alias("c")).select("c.*")
    per_value = long.groupBy("position", "column_name", "data_type", "value", "is_text").agg(
        F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").isNotNull() & (F.trim(F.col("value")) == "")
    return per_value.groupBy("position", "column_name", "data_type").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blanks"),
        F.count("value").cast("bigint").alias("distinct_values"),
    ).select(F.col("position").cast("int"), "column_name", "data_type", "row_count", "nulls", "blanks",
             "distinct_values")


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every subscriber column: type, nulls, blanks and distinct values."""
    return profile_columns(subscribers(spark, folder))


# DuckDB statements giving the same results over the tables registered as views.
CHURN_RULE_SCORE_SQL = """
SELECT customer_ref, CAST(least(greatest(CAST(0.1 AS DECIMAL(12,4))
  + (CASE WHEN contract = 'Month-to-month' THEN CAST(0.3 AS DECIMAL(12,4)) ELSE 0 END)
  + (CASE WHEN monthly_charges > 70 THEN CAST(0.2 AS DECIMAL(12,4)) ELSE 0 END)
  + (CASE WHEN tenure < 12 THEN CAST(0.15 AS DECIMAL(12,4)) ELSE 0 END)
  + (CASE WHEN payment_method = 'Electronic check' THEN CAST(0.1 AS DECIMAL(12,4)) ELSE 0 END), 0), 1) AS DOUBLE)
  AS score
FROM subscribers
"""

_SUB_COLS = [("customer_ref", "string"), ("gender", "string"), ("senior_citizen", "bigint"), ("partner", "string"),
             ("dependents", "string"), ("tenure", "bigint"), ("phone_service", "string"),
             ("multiple_lines", "string"), ("internet_service", "string"), ("online_security", "string"),
             ("online_backup", "string"), ("device_protection", "string"), ("tech_support", "string"),
             ("streaming_tv", "string"), ("streaming_movies", "string"), ("contract", "string"),
             ("paperless_billing", "string"), ("payment_method", "string"), ("monthly_charges", "double"),
             ("total_charges", "string"), ("churn", "string")]

PROFILE_TABLE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER ({c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (trim({c}) = '') AS BIGINT)" if t == "string" else "CAST(0 AS BIGINT)")
    + f" AS blanks, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM subscribers"
    for i, (c, t) in enumerate(_SUB_COLS))


def one_hot_tables(spark: SparkSession, folder: str) -> dict:
    """``rows`` (customer_ref, features, churn) and ``names``, the features' names in vector order.

    A flag stands for each value found in a text column, however rare; a null counts as a value.
    The driver gets the distinct values of each column.
    """
    t = read_table(spark, folder, "subscribers")
    texts = [f.name for f in t.schema if f.dataType.simpleString() == "string" and f.name not in ("customer_ref", "total_charges", "churn")]
    charges = F.expr("try_cast(trim(total_charges) AS double)")
    found = t.agg(F.avg(charges).alias("mean"), *[F.sort_array(F.collect_set(F.struct(c))).alias(c) for c in texts]).first()
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("senior_citizen", "tenure", "monthly_charges")]
    values = [(c, x[0]) for c in texts for x in found[c]]
    flags = [F.col(c).eqNullSafe(F.lit(v)).cast("double") for c, v in values]
    churn = F.when(F.col("churn") == "Yes", 1).when(F.col("churn") == "No", 0)
    rows = t.select("customer_ref", F.array(*numbers, F.coalesce(charges, F.lit(found["mean"] or 0.0)), *flags).alias("features"), churn.alias("churn"))
    return {"rows": rows, "names": ["senior_citizen", "tenure", "monthly_charges", "total_charges", *[f"{c}_{v}" for c, v in values]]}


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """A numeric feature vector for each subscriber, with a flag for each category value; its names are
    written beside the checkpoints as one row per feature."""
    tables = one_hot_tables(spark, folder)
    names = spark.createDataFrame(list(enumerate(tables["names"])), "position int, feature string")
    names.coalesce(1).write.parquet(scratch_path(spark, "one-hot-names"))
    return tables["rows"]
