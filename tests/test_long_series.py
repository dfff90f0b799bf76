"""Indicators of series that span many blocks equal those computed over the whole history at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tessera.operators import series


def test_indicators_of_a_long_series(spark):
    rng = np.random.default_rng(5)
    sizes = {"long": 3 * series.BLOCK + 7, "block": series.BLOCK, "short": 3}
    bars = pd.concat([pd.DataFrame({
        "symbol": name, "bar_date": pd.Timestamp("2001-03-01") + pd.to_timedelta(np.arange(n) * 9, "h"),
        "close": 50 + rng.normal(size=n).cumsum(), "volume": rng.integers(1, 99, n)}) for name, n in sizes.items()])
    got = series.indicators(spark.createDataFrame(bars.sample(frac=1, random_state=1)).repartition(6)).toPandas()
    assert len(got) == len(bars)
    for name, own in bars.groupby("symbol"):
        close = own["close"]
        macd = close.ewm(span=12).mean() - close.ewm(span=26).mean()
        step = close.diff().fillna(0)
        gain, loss = step.clip(lower=0).rolling(14).mean(), (-step).clip(lower=0).rolling(14).mean()
        want = pd.DataFrame({
            "macd": macd, "macd_signal": macd.ewm(span=9).mean(), "sma_20": close.rolling(20).mean(), "rsi_14": 100 - 100 / (1 + gain / loss),
            "bb_upper": close.rolling(20).mean() + 2 * close.rolling(20).std(), "volume_ratio": own["volume"] / own["volume"].rolling(20).mean()})
        mine = got[got["symbol"] == name].sort_values("bar_date")
        for column in want:
            assert np.allclose(mine[column].astype(float), want[column], rtol=1e-9, atol=1e-9, equal_nan=True), (name, column)


def test_sums_are_carried_over_blocks(spark):
    # with a span far longer than a block, a mean that forgot earlier blocks would be clearly off
    values = np.arange(2 * series.BLOCK + 100.0)
    rows = pd.DataFrame({"id": None, "time": pd.Timestamp("2020-01-01") + pd.to_timedelta(values, "min"), "x": values}).astype({"id": "string"})
    placed = series.in_blocks(spark.createDataFrame(rows, "id string, time timestamp, x double"), "id", "time", 1)
    got = series.ewm_means(placed, "id", {"mean": ("x", 5000)}).orderBy("at").toPandas()
    assert got["at"].tolist() == list(range(len(values)))
    assert np.allclose(got["mean"], rows["x"].ewm(span=5000).mean(), rtol=1e-9)
    with pytest.raises(ValueError):
        series.ewm_means(placed, "id", {"mean": ("x", 2)})
