"""Customer analytics: recency / frequency / monetary tables, quintile codes and value scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.prep import count_edges_below
from tessera.operators.quantiles import quantile_values

MICROS_PER_DAY = 86_400_000_000


def money(c: Column) -> Column:
    """Line amounts as decimals so sums do not depend on the order of addition."""
    return c.cast("decimal(38,6)")


def valid_sales(lines: DataFrame, customer: str, quantity: str, price: str) -> DataFrame:
    """Lines with a customer, positive quantity and positive price, plus ``total``."""
    return lines.where(
        F.col(customer).isNotNull() & (F.col(quantity) > 0) & (F.col(price) > 0)
    ).withColumn("total", F.col(quantity) * F.col(price))


def rfm_table(sales: DataFrame, customer: str, invoice: str, ts: str, snapshot: Column | None = None) -> DataFrame:
    """Per customer: last purchase, whole days to the snapshot, distinct invoices and spend.

    ``sales`` carries ``total`` per line. The snapshot defaults to the latest sale
    plus one day, evaluated once as a scalar subquery. Invoices are pre-aggregated
    (customer, invoice) first, so the distinct count needs no second distinct pass
    and each customer's lines shrink to one row per invoice before the final shuffle.
    """
    if snapshot is None:
        snapshot = sales.select(F.max(ts) + F.expr("INTERVAL 1 DAY")).scalar()
    per_invoice = sales.groupBy(customer, invoice).agg(
        F.max(ts).alias("__last"), F.sum(money(F.col("total"))).alias("__spend")
    )
    per_customer = per_invoice.groupBy(customer).agg(
        F.max("__last").alias("last_purchase_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("__spend").alias("__spend"),
    )
    elapsed = F.unix_micros(snapshot.cast("timestamp")) - F.unix_micros(F.col("last_purchase_ts").cast("timestamp"))
    return per_customer.select(
        F.col(customer).alias("customer_id"),
        "last_purchase_ts",
        F.floor(elapsed / F.lit(MICROS_PER_DAY)).cast("bigint").alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("__spend").cast("double").alias("monetary"),
    )


QUINTILES = [0.2, 0.4, 0.6, 0.8]


def quintile_edges(df: DataFrame, cols: Sequence[str]) -> dict[str, list[float] | None]:
    """Per column, its interpolated 20/40/60/80th percentiles, from one ranked pass over all
    columns, so no task holds a column's distinct values. None for a column without values."""
    return quantile_values(df, cols, QUINTILES)


def rfm_codes(rfm: DataFrame, recency: str = "recency_days", frequency: str = "frequency",
              monetary: str = "monetary", edges: dict[str, list[float] | None] | None = None) -> DataFrame:
    """Add r_score, f_score, m_score and rfm_code = 100R + 10F + M.

    Bins are right-closed quintiles (1 + edges strictly below the value); recency
    is reversed so 5 is the most recent. The edges are those of ``rfm`` itself unless given,
    and enter the scoring expressions as constants.
    """
    edges = edges or quintile_edges(rfm, [recency, frequency, monetary])

    def bin_of(name: str) -> Column:
        known = F.array(*map(F.lit, edges[name])) if edges[name] else F.lit(None).cast("array<double>")
        return count_edges_below(F.col(name).cast("double"), known)

    scored = rfm.withColumns({
        "r_score": (F.lit(6) - bin_of(recency)).cast("int"),
        "f_score": bin_of(frequency),
        "m_score": bin_of(monetary),
    })
    return scored.withColumn(
        "rfm_code", (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int")
    )


def customer_scores(df: DataFrame) -> DataFrame:
    """Lifetime value, engagement, churn risk and continuous RFM score per shopper."""
    log_arg = F.col("total_purchases") * F.col("avg_order_value") + F.lit(1.0)
    return df.select(
        "customer_id",
        (F.col("avg_order_value") * F.col("purchase_frequency") * (F.lit(1.0) - F.col("returns_rate"))
         * F.col("customer_satisfaction")).alias("clv"),
        (F.lit(0.3) * F.col("online_visits") + F.lit(0.3) * F.col("mobile_app_usage")
         + F.lit(0.2) * F.col("review_count") + F.lit(0.2) * F.col("loyalty_program")).alias("engagement"),
        (F.lit(0.4) * F.col("days_since_last_purchase") + F.lit(0.3) * (F.lit(1.0) - F.col("customer_satisfaction"))
         + F.lit(0.3) * F.col("returns_rate")).alias("risk"),
        F.when(log_arg > 0, F.col("total_purchases") * F.ln(log_arg)
               / (F.lit(1.0) + F.col("days_since_last_purchase"))).alias("rfm_score"),
    )
