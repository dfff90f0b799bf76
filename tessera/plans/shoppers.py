"""Shopper-profile analytics: value scores, order-value regressions and winsorized measures."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import customers as cu
from tessera.operators import prep
from tessera.operators import stats as st
from tessera.sources.tables import read_table

PROFILE_MEASURES = ["age", "income", "spending_score", "avg_order_value", "days_since_last_purchase",
                    "mobile_app_usage", "customer_satisfaction", "returns_rate", "avg_rating"]


def shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shopper_profiles")


def customer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value, engagement, churn risk and continuous RFM score per shopper."""
    return cu.customer_scores(shoppers(spark, folder))


def trend_line(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope and intercept of order value on income per loyalty-program group."""
    df = shoppers(spark, folder)
    return df.groupBy(F.col("loyalty_program").cast("int").alias("loyalty_program")).agg(
        *st.least_squares_line(F.col("income"), F.col("avg_order_value")))


def ols_fit(df: DataFrame, y: str, xs: list[str]) -> dict:
    """Ordinary least squares with intercept from one aggregate of centred co-moments.

    Only the (d+1) x (d+1) moment matrix reaches the driver, whatever the row count.
    """
    cols = xs + [y]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}_{b}"))
    row = df.agg(*aggs).first()
    n = row["n"]
    d = len(xs)
    cov = np.zeros((d + 1, d + 1))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            key = f"c_{a}_{b}" if i <= j else f"c_{b}_{a}"
            cov[i, j] = row[key] if row[key] is not None else np.nan
    sxx, sxy, syy = cov[:d, :d], cov[:d, d], cov[d, d]
    beta = np.linalg.solve(sxx, sxy)
    means = np.array([row[f"m_{c}"] for c in xs])
    intercept = row[f"m_{y}"] - float(means @ beta)
    sse = n * (syy - float(sxy @ beta))
    r2 = 1.0 - sse / (n * syy) if syy > 0 else None
    return {"n": n, "intercept": intercept, "coef": dict(zip(xs, beta.tolist())), "r2": r2}


def linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of order value on income, age and spending score: coefficients, R^2 and n."""
    xs = ["income", "age", "spending_score"]
    df = shoppers(spark, folder).where(
        F.col("avg_order_value").isNotNull() & F.col("income").isNotNull() & F.col("age").isNotNull()
        & F.col("spending_score").isNotNull())
    fit = ols_fit(df, "avg_order_value", xs)
    rows = [("intercept", float(fit["intercept"]))] + [(x, float(fit["coef"][x])) for x in xs] + [
        ("r2", None if fit["r2"] is None else float(fit["r2"])), ("n", float(fit["n"]))]
    return spark.createDataFrame(rows, "term string, value double")


def approx_winsorize_with_fences(spark: SparkSession, folder: str, accuracy: int = 10000):
    """Shopper measures clamped to 1.5 IQR fences from approximate quartiles, and the fences table."""
    df = shoppers(spark, folder).select("customer_id", *PROFILE_MEASURES)
    fences = prep.quartile_fences(df, PROFILE_MEASURES, exact=False, accuracy=accuracy)
    fence_rows = [(c, f[0], f[1], f[2], f[3]) for c, f in fences.items()]
    fence_df = spark.createDataFrame(fence_rows, "column_name string, q1 double, q3 double, low double, high double")
    return prep.winsorize(df, fences), fence_df


def approx_winsorize(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper measures clamped to interquartile fences computed with approximate quartiles."""
    return approx_winsorize_with_fences(spark, folder)[0]


# DuckDB statements giving the same results over the tables registered as views.
CUSTOMER_SCORES_SQL = """
SELECT customer_id,
  avg_order_value * purchase_frequency * (1 - returns_rate) * customer_satisfaction AS clv,
  0.3 * online_visits + 0.3 * mobile_app_usage + 0.2 * review_count + 0.2 * loyalty_program AS engagement,
  0.4 * days_since_last_purchase + 0.3 * (1 - customer_satisfaction) + 0.3 * returns_rate AS risk,
  CASE WHEN total_purchases * avg_order_value + 1 > 0
       THEN total_purchases * ln(total_purchases * avg_order_value + 1) / (1 + days_since_last_purchase) END
    AS rfm_score
FROM shopper_profiles
"""

TREND_LINE_SQL = """
SELECT CAST(loyalty_program AS INTEGER) AS loyalty_program, CAST(regr_count(avg_order_value, income) AS BIGINT) AS n,
  CASE WHEN regr_count(avg_order_value, income) >= 2 AND var_pop(CASE WHEN avg_order_value IS NOT NULL THEN income END) > 0
       THEN regr_slope(avg_order_value, income) END AS slope,
  CASE WHEN regr_count(avg_order_value, income) >= 2 AND var_pop(CASE WHEN avg_order_value IS NOT NULL THEN income END) > 0
       THEN regr_intercept(avg_order_value, income) END AS intercept
FROM shopper_profiles GROUP BY loyalty_program
"""
