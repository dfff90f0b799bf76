"""Customer value from invoice lines: earlier-period RFM features, later-period spend, and a
bootstrapped linear value model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bootstrap as bs
from tessera.operators import customers as cu
from tessera.operators import prep
from tessera.sources.results import finish_job
from tessera.sources.tables import read_table

SPLIT = "2025-10-01"
FEATURES = ["recency", "frequency", "monetary"]


def clv_tables(spark: SparkSession, folder: str, seed: int = 42, replicates: int = 1000, split: str = SPLIT) -> dict:
    lines = read_table(spark, folder, "invoice_lines")
    valid = cu.valid_sales(lines, "customer_id", "quantity", "unit_price").cache()
    dropped = lines.count() - valid.count()
    cut = F.lit(split).cast("timestamp_ntz")
    early = valid.where(F.col("invoice_ts") < cut)
    later = valid.where(F.col("invoice_ts") >= cut).groupBy("customer_id").agg(
        F.sum(cu.money(F.col("total"))).cast("double").alias("target"))
    rfm = cu.rfm_table(early, "customer_id", "invoice_no", "invoice_ts")
    data = rfm.select("customer_id", F.col("recency_days").cast("double").alias("recency"),
                      F.col("frequency").cast("double").alias("frequency"), "monetary").join(
        later, "customer_id", "left").fillna(0.0, ["target"]).cache()
    stats = prep.standard_stats(data, FEATURES)
    z = prep.standardize(data, stats).cache()
    coefs = bs.bootstrap_linear(z, "customer_id", FEATURES, "target", replicates, seed)
    summary = bs.summarize(spark, coefs, ["intercept"] + FEATURES)
    pred = z.select("customer_id", bs.mean_prediction(z, FEATURES, coefs, 100).alias("predicted_value"))
    return {"summary": summary, "rfm": data, "predictions": pred, "dropped_lines": dropped, "coefficients": coefs.tolist()}


def clv_bootstrap_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per coefficient of a bootstrapped least-squares model of later spend on earlier RFM: mean,
    sigma and 95% interval.

    Under ``path`` it saves this ``summary``, the ``rfm`` table, the number of dropped lines and the
    ``predictions`` for every customer.
    """
    return finish_job(spark, "customer-value-job", clv_tables(spark, folder), "summary", path)
