"""Daily price bars: technical indicators, lookback samples, scaling and forecasting inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import series as se
from tessera.sources.tables import price_bars

LOOKBACK = 60
TRAIN_CUTOFF = "2025-10-01"


def price_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and day: 20-day mean, 14-day RSI, MACD with signal, Bollinger bands, volume ratio."""
    return se.indicators(price_bars(spark, folder))


def lookback_samples(bars: DataFrame, n: int = LOOKBACK, train_share: float = 0.8) -> DataFrame:
    """Per symbol: the previous n closes as input and the close as target, split chronologically."""
    w = Window.partitionBy("symbol").orderBy("bar_date")
    s = bars.select("symbol", "bar_date", "close", se.lookback("close", n, w).alias("sequence"),
                    F.row_number().over(w).alias("pos"), F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"))
    s = s.where(F.col("pos") > n)
    idx = F.col("pos") - n
    cut = F.floor((F.col("n") - n) * F.lit(train_share))
    return s.select("symbol", "bar_date", "sequence", F.col("close").alias("target"),
                    F.when(idx <= cut, "train").otherwise("test").alias("split"))


def lookback_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Samples of 60 previous closes with the next close as target, split 80/20 in date order per symbol."""
    return lookback_samples(price_bars(spark, folder))


def series_minmax_scale(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    """Closes scaled per symbol by the minimum and maximum of its bars before the cutoff."""
    b = price_bars(spark, folder)
    train = F.col("bar_date") < F.lit(cutoff).cast("timestamp_ntz")
    fit = b.groupBy("symbol").agg(F.min(F.when(train, F.col("close"))).alias("lo"),
                                  F.max(F.when(train, F.col("close"))).alias("hi"))
    j = b.join(fit, "symbol")
    scaled = (F.when(F.col("lo").isNull(), F.lit(None))
              .when(F.col("hi") == F.col("lo"), F.lit(0.0))
              .otherwise((F.col("close") - F.col("lo")) / (F.col("hi") - F.col("lo"))))
    return j.select("symbol", "bar_date", scaled.alias("scaled_close"))


# DuckDB statements giving the same results over the tables registered as views.
_BARS = "(SELECT * FROM price_bars QUALIFY row_number() OVER (PARTITION BY symbol, bar_date) = 1)"


PRICE_INDICATORS_SQL = f"""
WITH b AS {_BARS},
d AS (SELECT *, coalesce(close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_date), 0) AS diff FROM b),
w1 AS (
  SELECT symbol, bar_date, close, volume,
    count(*) OVER w20 AS c20, avg(close) OVER w20 AS m20, stddev_samp(close) OVER w20 AS s20,
    count(volume) OVER w20 AS cv20, avg(volume) OVER w20 AS v20,
    count(*) OVER w14 AS c14, avg(greatest(diff, 0)) OVER w14 AS g14, avg(greatest(-diff, 0)) OVER w14 AS l14,
    list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l12,
    list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l26
  FROM d
  WINDOW w20 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
w2 AS (
  SELECT *,
    list_sum(list_transform(l12, lambda x, i: x * pow({1 - 2 / 13}, len(l12) - i))) /
      list_sum(list_transform(l12, lambda x, i: pow({1 - 2 / 13}, len(l12) - i))) -
    list_sum(list_transform(l26, lambda x, i: x * pow({1 - 2 / 27}, len(l26) - i))) /
      list_sum(list_transform(l26, lambda x, i: pow({1 - 2 / 27}, len(l26) - i))) AS macd
  FROM w1
),
w3 AS (
  SELECT *, list(macd) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l9
  FROM w2
)
SELECT symbol, bar_date, close, CASE WHEN c20 = 20 THEN m20 END AS sma_20,
  CASE WHEN c14 = 14 THEN (CASE WHEN l14 > 0 THEN 100 - 100 / (1 + g14 / l14) WHEN g14 > 0 THEN 100 END) END AS rsi_14,
  macd,
  list_sum(list_transform(l9, lambda x, i: x * pow({1 - 2 / 10}, len(l9) - i))) /
    list_sum(list_transform(l9, lambda x, i: pow({1 - 2 / 10}, len(l9) - i))) AS macd_signal,
  CASE WHEN c20 = 20 THEN m20 + 2 * s20 END AS bb_upper, CASE WHEN c20 = 20 THEN m20 - 2 * s20 END AS bb_lower,
  CASE WHEN c20 = 20 AND cv20 = 20 AND v20 <> 0 THEN volume / v20 END AS volume_ratio
FROM w3
"""

LOOKBACK_SEQUENCES_SQL = f"""
WITH b AS {_BARS},
s AS (
  SELECT symbol, bar_date, close,
    list(close) OVER (PARTITION BY symbol ORDER BY bar_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS sequence,
    row_number() OVER (PARTITION BY symbol ORDER BY bar_date) AS pos, count(*) OVER (PARTITION BY symbol) AS n
  FROM b
)
SELECT symbol, bar_date, sequence, close AS target,
       CASE WHEN pos - 60 <= floor((n - 60) * 0.8) THEN 'train' ELSE 'test' END AS split
FROM s WHERE pos > 60
"""

SERIES_MINMAX_SCALE_SQL = f"""
WITH b AS {_BARS},
f AS (SELECT symbol, min(close) FILTER (bar_date < TIMESTAMP '2025-10-01') AS lo,
             max(close) FILTER (bar_date < TIMESTAMP '2025-10-01') AS hi FROM b GROUP BY symbol)
SELECT symbol, bar_date, CASE WHEN lo IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (close - lo) / (hi - lo) END
  AS scaled_close
FROM b JOIN f USING (symbol)
"""
