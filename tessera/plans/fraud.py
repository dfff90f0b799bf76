"""Card-transaction analytics: rule scores, reports, fraud rates, histograms and category drift."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as me
from tessera.operators import rules as ru
from tessera.operators import series as se
from tessera.operators import stats as st
from tessera.sources.tables import card_txns


def with_rule_score(txns: DataFrame) -> DataFrame:
    """Add the preset rule ``score``, ``risk_level`` and ``action``."""
    c = F.col
    score = ru.fraud_rules(c("amount"), c("txn_ts"), c("country"), c("account_age"), c("rapid_repeat"),
                           c("merchant_category"))
    return txns.withColumn("score", score).withColumns({
        "risk_level": ru.tiers(c("score"), ru.FRAUD_LEVELS, ru.FRAUD_LEVEL_DEFAULT),
        "action": ru.tiers(c("score"), ru.FRAUD_ACTIONS, ru.FRAUD_ACTION_DEFAULT),
    })


def fraud_rule_score(spark: SparkSession, folder: str) -> DataFrame:
    """Preset rule score, risk level and action for every distinct transaction."""
    return with_rule_score(card_txns(spark, folder)).select("transaction_id", "score", "risk_level", "action")


def txn_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each transaction's customer was spending just before it: time since the previous transaction,
    transactions in the last hour and day, and the day's spend."""
    recent = se.recent_activity(card_txns(spark, folder), "transaction_id", "customer_id", "txn_ts", "amount",
                                {"1h": 3_600, "24h": 86_400})
    return recent.select("transaction_id", "customer_id", "seconds_since_previous", F.col("rows_1h").alias("txns_1h"),
                         F.col("rows_24h").alias("txns_24h"), F.col("amount_24h").alias("spend_24h"))


def log_cyclic_features(spark: SparkSession, folder: str) -> DataFrame:
    """ln(amount + 1) and the sine and cosine of the hour on a 24-hour circle."""
    t = card_txns(spark, folder)
    hour = F.hour("txn_ts")
    angle = F.lit(2 * math.pi) * hour / F.lit(24.0)
    return t.select(
        "transaction_id",
        F.when(F.col("amount") > -1, F.log1p("amount")).alias("amount_log"),
        hour.cast("int").alias("hour"), F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"))


def fixed_decimals(c, places: int):
    """Text with exactly ``places`` decimals, half up on the shortest decimal form of the double."""
    return F.round(c.cast("string").cast("decimal(38,12)"), places).cast(f"decimal(38,{places})").cast("string")


def transaction_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """One printable report line per transaction with amount, category, rule score and risk."""
    t = with_rule_score(card_txns(spark, folder))
    report = F.concat(
        F.lit("Transaction "), F.col("transaction_id").cast("string"),
        F.lit(" | "), F.date_format("txn_ts", "yyyy-MM-dd HH:mm"),
        F.lit(" | amount "), F.coalesce(fixed_decimals(F.col("amount"), 2), F.lit("n/a")),
        F.lit(" | "), F.coalesce(F.col("merchant_category"), F.lit("unknown")),
        F.lit(" | score "), fixed_decimals(F.col("score"), 3),
        F.lit(" | risk "), F.col("risk_level"))
    return t.select("transaction_id", report.alias("report"))


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the rule score (> 0.5) against the fraud label."""
    t = with_rule_score(card_txns(spark, folder))
    return me.binary_counts(t, F.col("score") > 0.5, F.col("is_fraud") == 1)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under the ROC curve of the rule score against the fraud label."""
    t = with_rule_score(card_txns(spark, folder)).select("score", "is_fraud")
    return me.roc_auc(t, "score", "is_fraud")


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """ROC and precision-recall points of the rule score, one per distinct score."""
    t = with_rule_score(card_txns(spark, folder)).select("score", "is_fraud")
    return me.roc_points(t, "score", "is_fraud").select("threshold", "fpr", "tpr", "precision")


CATEGORY_COLUMNS = ["customer_id", "merchant_name", "merchant_category", "transaction_type", "country", "city"]


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values and null rows of the main attributes, over all stored rows."""
    from tessera.sources.tables import read_table
    return st.distinct_and_nulls(read_table(spark, folder, "card_txns"), CATEGORY_COLUMNS)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions per merchant category (as stored) and their share of all transactions."""
    return st.value_counts(card_txns(spark, folder), "merchant_category", "transactions")


AMOUNT_EDGES = [0.0, 100.0, 500.0, 1000.0, 5000.0, float("inf")]
AMOUNT_LABELS = ["0-100", "100-500", "500-1000", "1000-5000", "5000+"]


def fraud_rate_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate and count overall and by amount bin, hour, merchant category and country."""
    from tessera.operators.prep import bin_right_closed
    t = card_txns(spark, folder)
    dims = F.array(
        F.struct(F.lit("overall").alias("dimension"), F.lit("all").alias("level")),
        F.struct(F.lit("amount_bin").alias("dimension"),
                 bin_right_closed(F.col("amount"), AMOUNT_EDGES, AMOUNT_LABELS).alias("level")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("txn_ts").cast("string").alias("level")),
        F.struct(F.lit("merchant_category").alias("dimension"), F.col("merchant_category").alias("level")),
        F.struct(F.lit("country").alias("dimension"), F.upper(F.trim("country")).alias("level")),
    )
    long = t.select(F.explode(dims).alias("d"), "is_fraud").select("d.dimension", "d.level", "is_fraud")
    agg = long.groupBy("dimension", "level").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
    empty_bins = spark.range(1).select(
        F.lit("amount_bin").alias("dimension"),
        F.explode(F.array(*[F.lit(x) for x in AMOUNT_LABELS])).alias("level"),
        F.lit(0).cast("bigint").alias("transactions"), F.lit(0).cast("bigint").alias("frauds"))
    allrows = agg.unionByName(empty_bins).groupBy("dimension", "level").agg(
        F.sum("transactions").alias("transactions"), F.sum("frauds").alias("frauds"))
    return allrows.select(
        "dimension", "level", F.col("transactions").cast("bigint"), F.col("frauds").cast("bigint"),
        F.try_divide(F.col("frauds").cast("double"), F.col("transactions")).alias("fraud_rate"))


def amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """20 equal-width amount bins per fraud class, with counts and densities; empty bins included."""
    t = card_txns(spark, folder).where(F.col("amount").isNotNull()).select("amount", "is_fraud")
    return st.equal_width_histogram(t, "amount", "is_fraud", [0, 1], 20)


DRIFT_COLUMNS = ["merchant_category", "transaction_type", "country", "city"]


def unseen_categories(spark: SparkSession, folder: str, cutoff: str = "2025-11-01") -> DataFrame:
    """Per column, values present from the cutoff on that never occur before it, with the
    number of later transactions carrying them. One stacked aggregate, no join."""
    t = card_txns(spark, folder).withColumn("__train", F.col("txn_ts") < F.lit(cutoff).cast("timestamp_ntz"))
    long = st.stack(t, DRIFT_COLUMNS, keep=["__train"]).where(F.col("value").isNotNull())
    g = long.groupBy("column_name", "value").agg(
        F.max(F.col("__train").cast("int")).alias("seen"), F.count_if(~F.col("__train")).alias("scoring_rows"))
    return g.where((F.col("seen") == 0) & (F.col("scoring_rows") > 0)).select(
        "column_name", "value", F.col("scoring_rows").cast("bigint"))


# DuckDB statements giving the same results over the tables registered as views.
_DISTINCT_TXNS = "(SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)"

_RULE_SCORE = """
  least(CAST(
    (CASE WHEN amount > 2000 THEN 0.3 ELSE 0 END) +
    (CASE WHEN hour(txn_ts) >= 23 OR hour(txn_ts) <= 4 THEN 0.2 ELSE 0 END) +
    (CASE WHEN upper(trim(country)) <> 'US' THEN 0.15 ELSE 0 END) +
    (CASE WHEN account_age < 1 THEN 0.25 ELSE 0 END) +
    (CASE WHEN rapid_repeat = 1 THEN 0.4 ELSE 0 END) +
    (CASE WHEN merchant_category IN ('online_shopping', 'travel') THEN 0.1 ELSE 0 END) AS DECIMAL(12,4)), 1.0)
"""

_SCORED = f"""
scored AS (
  SELECT *, CAST({_RULE_SCORE} AS DOUBLE) AS score FROM {_DISTINCT_TXNS}
), tiered AS (
  SELECT *, CASE WHEN score > 0.7 THEN 'HIGH' WHEN score > 0.3 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
         CASE WHEN score > 0.8 THEN 'BLOCK' WHEN score > 0.6 THEN 'REVIEW' WHEN score > 0.5 THEN 'CAUTION'
              WHEN score < 0.2 THEN 'APPROVE' ELSE 'APPROVE_MONITOR' END AS action
  FROM scored
)
"""

FRAUD_RULE_SCORE_SQL = f"WITH {_SCORED} SELECT transaction_id, score, risk_level, action FROM tiered"

LOG_CYCLIC_FEATURES_SQL = f"""
SELECT transaction_id, CASE WHEN amount > -1 THEN ln(amount + 1) END AS amount_log,
       CAST(hour(txn_ts) AS INTEGER) AS hour, sin(2 * pi() * hour(txn_ts) / 24.0) AS hour_sin,
       cos(2 * pi() * hour(txn_ts) / 24.0) AS hour_cos
FROM {_DISTINCT_TXNS}
"""

TRANSACTION_REPORT_TEXT_SQL = f"""
WITH {_SCORED}
SELECT transaction_id,
  'Transaction ' || transaction_id || ' | ' || strftime(txn_ts, '%Y-%m-%d %H:%M') || ' | amount ' ||
  coalesce(CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,12)), 2) AS DECIMAL(38,2))::VARCHAR, 'n/a') ||
  ' | ' || coalesce(merchant_category, 'unknown') || ' | score ' ||
  CAST(CAST(score AS DECIMAL(38,3)) AS VARCHAR) || ' | risk ' || risk_level AS report
FROM tiered
"""

BINARY_METRICS_SQL = f"""
WITH {_SCORED}, c AS (
  SELECT count(*) AS rows, count(*) FILTER (score > 0.5 AND is_fraud = 1) AS tp,
         count(*) FILTER (score > 0.5 AND is_fraud <> 1) AS fp, count(*) FILTER (score <= 0.5 AND is_fraud <> 1) AS tn,
         count(*) FILTER (score <= 0.5 AND is_fraud = 1) AS fn FROM tiered
), m AS (
  SELECT *, tp / greatest(tp + fp, 1) AS p, tp / greatest(tp + fn, 1) AS r FROM c
)
SELECT CAST(rows AS BIGINT) AS rows, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn,
       CAST(fn AS BIGINT) AS fn, (tp + tn) / rows AS accuracy, p AS precision, r AS recall,
       2 * p * r / greatest(p + r, 1e-8) AS f1 FROM m
"""

ROC_AUC_SQL = f"""
WITH {_SCORED}, per AS (
  SELECT score, count(*) FILTER (is_fraud = 1) AS pos, count(*) FILTER (is_fraud <> 1) AS neg FROM tiered GROUP BY score
), acc AS (
  SELECT *, coalesce(sum(pos) OVER (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
  FROM per
), t AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(neg * (above + pos / 2.0)) AS area FROM acc)
SELECT CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives,
       CASE WHEN coalesce(p, 0) = 0 OR coalesce(n, 0) = 0 THEN 0.5 ELSE area / (p * n) END AS auc FROM t
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values, "
    f"CAST(count(*) FILTER ({c} IS NULL) AS BIGINT) AS nulls FROM card_txns"
    for c in CATEGORY_COLUMNS)

VALUE_COUNTS_SQL = f"""
SELECT merchant_category, CAST(count(*) AS BIGINT) AS transactions,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_DISTINCT_TXNS} GROUP BY merchant_category
"""

FRAUD_RATE_BY_DIMENSION_SQL = f"""
WITH t AS (SELECT * FROM {_DISTINCT_TXNS}), long AS (
  SELECT 'overall' AS dimension, 'all' AS level, is_fraud FROM t
  UNION ALL SELECT 'amount_bin', CASE WHEN amount > 0 AND amount <= 100 THEN '0-100'
      WHEN amount > 100 AND amount <= 500 THEN '100-500' WHEN amount > 500 AND amount <= 1000 THEN '500-1000'
      WHEN amount > 1000 AND amount <= 5000 THEN '1000-5000' WHEN amount > 5000 THEN '5000+' END, is_fraud FROM t
  UNION ALL SELECT 'hour', CAST(hour(txn_ts) AS VARCHAR), is_fraud FROM t
  UNION ALL SELECT 'merchant_category', merchant_category, is_fraud FROM t
  UNION ALL SELECT 'country', upper(trim(country)), is_fraud FROM t
), g AS (
  SELECT dimension, level, count(*) AS transactions, count(*) FILTER (is_fraud = 1) AS frauds
  FROM long GROUP BY dimension, level
  UNION ALL SELECT 'amount_bin', unnest(['0-100', '100-500', '500-1000', '1000-5000', '5000+']), 0, 0
)
SELECT dimension, level, CAST(sum(transactions) AS BIGINT) AS transactions, CAST(sum(frauds) AS BIGINT) AS frauds,
       CASE WHEN sum(transactions) > 0 THEN sum(frauds) / sum(transactions) END AS fraud_rate
FROM g GROUP BY dimension, level
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH t AS (SELECT amount, is_fraud FROM {_DISTINCT_TXNS} WHERE amount IS NOT NULL),
r AS (SELECT min(amount) AS lo, max(amount) AS hi FROM t),
p AS (SELECT lo, CASE WHEN hi > lo THEN (hi - lo) / 20.0 ELSE 1.0 END AS w, hi > lo AS spread FROM r),
b AS (
  SELECT is_fraud, CASE WHEN spread THEN least(CAST(floor((amount - lo) / w) AS INTEGER), 19) ELSE 0 END AS bin
  FROM t, p
), c AS (SELECT is_fraud, bin, count(*) AS rows FROM b GROUP BY ALL),
cr AS (SELECT is_fraud, sum(rows) AS class_rows FROM c GROUP BY is_fraud)
SELECT CAST(grid.is_fraud AS INTEGER) AS is_fraud, CAST(bin_no AS INTEGER) AS bin, lo + bin_no * w AS lower,
       lo + (bin_no + 1) * w AS upper, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows,
       coalesce(c.rows, 0) / (cr.class_rows * w) AS density
FROM (SELECT f.is_fraud, x.bin_no FROM (SELECT unnest([0, 1]) AS is_fraud) f,
      (SELECT unnest(range(0, 20)) AS bin_no) x) grid
CROSS JOIN p
LEFT JOIN c ON c.is_fraud = grid.is_fraud AND c.bin = grid.bin_no
LEFT JOIN cr ON cr.is_fraud = grid.is_fraud
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH t AS (SELECT *, txn_ts < TIMESTAMP '2025-11-01' AS tr FROM {_DISTINCT_TXNS}), long AS (
  SELECT 'merchant_category' AS column_name, merchant_category AS value, tr FROM t
  UNION ALL SELECT 'transaction_type', transaction_type, tr FROM t
  UNION ALL SELECT 'country', country, tr FROM t
  UNION ALL SELECT 'city', city, tr FROM t
)
SELECT column_name, value, CAST(count(*) FILTER (NOT tr) AS BIGINT) AS scoring_rows
FROM long WHERE value IS NOT NULL GROUP BY column_name, value
HAVING max(CAST(tr AS INTEGER)) = 0 AND count(*) FILTER (NOT tr) > 0
"""

TXN_VELOCITY_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) transaction_id, customer_id, txn_ts, amount FROM card_txns)
SELECT transaction_id, customer_id,
       epoch_us(txn_ts - max(txn_ts) OVER (PARTITION BY customer_id ORDER BY txn_ts
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)) / 1e6 AS seconds_since_previous,
       count(*) OVER (PARTITION BY customer_id ORDER BY txn_ts
                RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS txns_1h,
       count(*) OVER day AS txns_24h, coalesce(sum(amount) OVER day, 0) AS spend_24h
FROM t
WINDOW day AS (PARTITION BY customer_id ORDER BY txn_ts
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
