"""Retail invoice and order analytics: RFM tables and codes, top customers, value slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import customers as cu
from tessera.sources.tables import read_table


def valid_invoice_sales(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "invoice_lines")
    return cu.valid_sales(lines, "customer_id", "quantity", "unit_price")


def rfm_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer recency, frequency and spend from valid invoice lines (repeated lines each count)."""
    return cu.rfm_table(valid_invoice_sales(spark, folder), "customer_id", "invoice_no", "invoice_ts")


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quintile R, F, M scores and the three-digit RFM code per invoicing customer."""
    return cu.rfm_codes(rfm_table(spark, folder)).select("customer_id", "r_score", "f_score", "m_score", "rfm_code")


def order_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders joined to their line items as sales lines (invoice = order, price = extended price / quantity)."""
    orders = read_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    items = read_table(spark, folder, "lineitem").select("l_orderkey", "l_quantity", "l_extendedprice")
    joined = orders.join(items, orders.o_orderkey == items.l_orderkey, "inner")
    lines = joined.select(
        F.col("o_orderkey").alias("invoice"),
        F.col("o_custkey").alias("customer"),
        F.col("o_orderdate").alias("ts"),
        F.col("l_quantity").alias("quantity"),
        F.try_divide(F.col("l_extendedprice"), F.col("l_quantity")).alias("unit_price"),
    )
    return cu.valid_sales(lines, "customer", "quantity", "unit_price")


def customer_value_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Which customers are worth most and which are slipping: per RFM code, the number of
    customers and their mean recency, frequency and spend, from orders and line items."""
    rfm = cu.rfm_codes(cu.rfm_table(order_sales(spark, folder), "customer", "invoice", "ts"))
    return rfm.groupBy("rfm_code").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency_days").alias("mean_recency"),
        F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary"),
    )


def top_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k customers with the highest net spend, cancellations included."""
    lines = read_table(spark, folder, "invoice_lines").where(F.col("customer_id").isNotNull())
    per_invoice = lines.groupBy("customer_id", "invoice_no").agg(
        F.sum(cu.money(F.col("quantity") * F.col("unit_price"))).alias("s"))
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.sum("s").cast("double").alias("net_spend"), F.count(F.lit(1)).alias("invoices"))
    top = per_customer.orderBy(F.desc("net_spend"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("net_spend"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "net_spend",
                      F.col("invoices").cast("bigint").alias("invoices"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers keep buying, and what they spend, in each month after their first purchase.

    One row per month of first purchase and month since then, up to the latest month with any sale.
    """
    month = F.trunc("invoice_ts", "month")
    monthly = valid_invoice_sales(spark, folder).groupBy("customer_id", month.alias("month")).agg(
        F.sum(cu.money(F.col("total"))).alias("revenue"))
    first = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = first.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    # from here on there is at most one row per pair of months
    latest = F.max("month").over(Window.partitionBy())
    months = (active.withColumn("latest", latest).where("month = cohort_month")
              .select("cohort_month", F.col("active").alias("cohort_customers"),
                      F.explode(F.expr("sequence(cohort_month, latest, interval 1 month)")).alias("month")))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_no"), "cohort_customers",
        F.coalesce("active", F.lit(0)).alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_customers")).alias("retention"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"))


# DuckDB statements giving the same results over the tables registered as views.
RFM_TABLE_SQL = """
WITH v AS (
  SELECT customer_id, invoice_no, invoice_ts, CAST(quantity * unit_price AS DECIMAL(38,6)) AS total
  FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM v)
SELECT customer_id, max(invoice_ts) AS last_purchase_ts,
       CAST(floor(epoch_us((SELECT s FROM snap) - max(invoice_ts)) / 86400000000) AS BIGINT) AS recency_days,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
       CAST(sum(total) AS DOUBLE) AS monetary
FROM v GROUP BY customer_id
"""

_RFM_CODES_SQL = """
e AS (
  SELECT quantile_cont(recency_days, [0.2, 0.4, 0.6, 0.8]) AS er,
         quantile_cont(frequency, [0.2, 0.4, 0.6, 0.8]) AS ef,
         quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) AS em FROM r
), s AS (
  SELECT r.*, 6 - (1 + len(list_filter(er, lambda x: x < recency_days))) AS r_score,
         1 + len(list_filter(ef, lambda x: x < frequency)) AS f_score,
         1 + len(list_filter(em, lambda x: x < monetary)) AS m_score
  FROM r, e
)
"""

RFM_SCORES_SQL = f"""
WITH r AS ({RFM_TABLE_SQL}), {_RFM_CODES_SQL}
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score, CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_code
FROM s
"""

CUSTOMER_VALUE_SLICE_SQL = f"""
WITH v AS (
  SELECT o_orderkey AS invoice_no, o_custkey AS customer_id, o_orderdate AS invoice_ts,
         CAST(l_quantity * (l_extendedprice / l_quantity) AS DECIMAL(38,6)) AS total
  FROM orders JOIN lineitem ON o_orderkey = l_orderkey
  WHERE o_custkey IS NOT NULL AND l_quantity > 0 AND l_extendedprice / l_quantity > 0
), snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM v),
r AS (
  SELECT customer_id,
         CAST(floor(epoch_us((SELECT s FROM snap) - max(invoice_ts)) / 86400000000) AS BIGINT) AS recency_days,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(sum(total) AS DOUBLE) AS monetary
  FROM v GROUP BY customer_id
), {_RFM_CODES_SQL}
SELECT CAST(100 * r_score + 10 * f_score + m_score AS INTEGER) AS rfm_code, CAST(count(*) AS BIGINT) AS customers,
       avg(recency_days) AS mean_recency, avg(frequency) AS mean_frequency, avg(monetary) AS mean_monetary
FROM s GROUP BY 1
"""

TOP_CUSTOMERS_SQL = """
WITH c AS (
  SELECT customer_id, CAST(sum(CAST(quantity * unit_price AS DECIMAL(38,6))) AS DOUBLE) AS net_spend,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
  FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY net_spend DESC, customer_id) AS INTEGER) AS rank, customer_id, net_spend, invoices
FROM c ORDER BY net_spend DESC, customer_id LIMIT 10
"""

COHORT_RETENTION_SQL = """
WITH v AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_ts) AS DATE) AS month,
         CAST(quantity * unit_price AS DECIMAL(38,6)) AS total
  FROM invoice_lines WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), c AS (SELECT customer_id, min(month) AS cohort_month FROM v GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month),
m AS (
  SELECT cohort_month, cohort_customers,
         CAST(unnest(generate_series(cohort_month, (SELECT max(month) FROM v), INTERVAL 1 MONTH)) AS DATE) AS month FROM s
), a AS (
  SELECT cohort_month, month, count(DISTINCT customer_id) AS active_customers, CAST(sum(total) AS DOUBLE) AS revenue
  FROM v JOIN c USING (customer_id) GROUP BY cohort_month, month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_no, cohort_customers,
       coalesce(active_customers, 0) AS active_customers,
       coalesce(active_customers, 0) / cohort_customers AS retention, coalesce(revenue, 0) AS revenue
FROM m LEFT JOIN a USING (cohort_month, month)
"""
