"""Next-close forecasting from lookback windows: one linear model for all symbols.

Samples are the 60 previous closes of each bar, scaled per symbol by the minimum and maximum of
the closes its training samples cover. The model is a ridge regression solved from one pass of
normal-equation sums (61 x 61), so training cost is one aggregation over the samples whatever
the number of symbols. The 30-step forecast runs per symbol inside one row: the last 60 scaled
closes form an array and each step appends the model's prediction, all with JVM array
functions.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import series as se
from tessera.plans.prices import LOOKBACK, lookback_samples
from tessera.sources.results import finish_job
from tessera.sources.tables import price_bars

HORIZON = 30
RIDGE = 1e-4
# forecasts never fall below this share of the symbol's training minimum
FLOOR_SHARE = 0.01


def training_scaler(samples: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol: lo and hi of the closes that training samples use (inputs and targets)."""
    last_train = samples.where(F.col("split") == "train").groupBy("symbol").agg(F.max("bar_date").alias("__last"))
    used = bars.join(last_train, "symbol").where(F.col("bar_date") <= F.col("__last"))
    return used.groupBy("symbol").agg(F.min("close").alias("lo"), F.max("close").alias("hi"))


def scaled(c: Column) -> Column:
    span = F.col("hi") - F.col("lo")
    return F.when(span == 0, F.lit(0.0)).otherwise((c - F.col("lo")) / span)


def unscaled(c: Column) -> Column:
    return c * (F.col("hi") - F.col("lo")) + F.col("lo")


def scaled_samples(samples: DataFrame, scaler: DataFrame) -> DataFrame:
    j = samples.join(scaler, "symbol")
    span = F.col("hi") - F.col("lo")
    seq = F.transform("sequence", lambda x: F.when(span == 0, F.lit(0.0)).otherwise((x - F.col("lo")) / span))
    return j.select("symbol", "bar_date", "split", "lo", "hi", "target", F.element_at("sequence", -1).alias("previous"),
                    array_to_vector(seq).alias("features"), scaled(F.col("target")).alias("label"))


def fit(train: DataFrame) -> LinearRegressionModel:
    return LinearRegression(featuresCol="features", labelCol="label", regParam=RIDGE, elasticNetParam=0.0,
                            solver="normal", standardization=False).fit(train)


def test_metrics(pred: DataFrame) -> DataFrame:
    """MSE, RMSE, MAE and R2 in price units over test samples, with the previous-close RMSE."""
    err = F.col("predicted") - F.col("target")
    naive = F.col("previous") - F.col("target")
    m = pred.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.avg(naive * naive).alias("naive_mse"), F.var_pop("target").alias("var"),
                 F.count(F.lit(1)).alias("samples"))
    return m.select("samples", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    (F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"),
                    F.sqrt("naive_mse").alias("previous_close_rmse"))


def _dot(window: Column, weights: list[float], intercept: float) -> Column:
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(window, w, lambda a, b: a * b), F.lit(float(intercept)), lambda acc, x: acc + x)


def forecasts(bars: DataFrame, scaler: DataFrame, model: LinearRegressionModel, horizon: int = HORIZON,
              n: int = LOOKBACK) -> DataFrame:
    """(symbol, horizon, forecast_close) for steps 1..horizon after each symbol's last bar."""
    w = Window.partitionBy("symbol").orderBy(F.col("bar_date").desc())
    # per symbol only the last n bars are kept, by a group limit that runs before the shuffle
    last = bars.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= n)
    hist = last.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("bar_date", "close"))).alias("h"))
    hist = hist.where(F.size("h") == n).join(scaler, "symbol")
    span = F.col("hi") - F.col("lo")
    start = F.transform("h", lambda s: F.when(span == 0, F.lit(0.0)).otherwise((s["close"] - F.col("lo")) / span))
    weights = [float(x) for x in model.coefficients.toArray()]
    floor_scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col("lo") * FLOOR_SHARE - F.col("lo")) / span)
    path = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), start,
        lambda acc, _: F.concat(acc, F.array(F.greatest(_dot(F.slice(acc, -n, n), weights, model.intercept),
                                                        floor_scaled))))
    out = hist.select("symbol", "lo", "hi", F.posexplode(F.slice(path, n + 1, horizon)).alias("__h", "__v"))
    close = F.greatest(unscaled(F.col("__v")), F.col("lo") * FLOOR_SHARE)
    return out.select("symbol", (F.col("__h") + 1).cast("int").alias("horizon"), close.alias("forecast_close"))


def price_forecast_tables(spark: SparkSession, folder: str) -> dict:
    bars = price_bars(spark, folder).cache()
    samples = lookback_samples(bars)
    scaler = training_scaler(samples, bars).cache()
    data = scaled_samples(samples, scaler).cache()
    model = fit(data.where(F.col("split") == "train"))
    pred = model.transform(data.where(F.col("split") == "test")).withColumn(
        "predicted", unscaled(F.col("prediction")))
    return {"bars": bars, "scaler": scaler, "model": model, "metrics": test_metrics(pred),
            "forecast": forecasts(bars, scaler, model), "indicators": se.indicators(bars)}


def price_forecast_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """30 recursive next-close forecasts per symbol from one lookback model trained on all symbols.

    Under ``path`` it saves these as ``forecast``, the ``indicators``, the test ``metrics``, the fitted
    ``scaler`` and the ``model``.
    """
    t = price_forecast_tables(spark, folder)
    del t["bars"]
    return finish_job(spark, "price-forecast-job", t, "forecast", path)
