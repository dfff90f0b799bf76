import os

import pytest
from pyspark.ml.regression import LinearRegressionModel

from tessera.plans import forecast as fc
from tessera.session import scratch_path
from tests.conftest import table_folder


def test_forecast_rows_quality_and_saved_parts(spark):
    folder = table_folder("odd")
    out = scratch_path(spark, "test-forecast")
    t = fc.price_forecast_tables(spark, folder)
    rows = fc.price_forecast_job(spark, folder, out).collect()
    symbols = {r.symbol for r in t["bars"].groupBy("symbol").count().where("count >= 60").collect()}
    assert {(r.symbol, r.horizon) for r in rows} == {(s, h) for s in symbols for h in range(1, 31)}
    assert all(r.forecast_close > 0 for r in rows)
    m = t["metrics"].first()
    assert m.rmse <= 1.5 * m.previous_close_rmse
    assert abs(m.rmse ** 2 - m.mse) < 1e-9 and m.r2 <= 1.0
    model = LinearRegressionModel.load(os.path.join(out, "model"))
    assert list(model.coefficients) == pytest.approx(list(t["model"].coefficients))
    assert spark.read.parquet(os.path.join(out, "scaler")).count() == t["scaler"].count()
    assert spark.read.parquet(os.path.join(out, "indicators")).count() == t["bars"].count()


def test_recursive_step_feeds_predictions_back(spark):
    # a made-up straight-line series: each close is one more than the one before
    bars = spark.createDataFrame([("S", i, float(100 + i)) for i in range(80)], "symbol string, d int, close double")
    bars = bars.selectExpr("symbol", "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, d) AS bar_date", "close")
    samples = fc.lookback_samples(bars)
    scaler = fc.training_scaler(samples, bars)
    model = fc.fit(fc.scaled_samples(samples, scaler).where("split = 'train'"))
    got = [r.forecast_close for r in fc.forecasts(bars, scaler, model).orderBy("horizon").collect()]
    assert len(got) == 30
    # a straight line stays (nearly) a straight line when predictions are fed back
    assert abs(got[0] - 180.0) < 1.0 and abs(got[1] - got[0] - 1.0) < 0.2
