import numpy as np
import pytest

from tessera.plans import shoppers, subscribers
from tests.conftest import table_folder


def test_linear_regression_matches_least_squares(spark):
    f = table_folder("sf0.01")
    got = {r.term: r.value for r in shoppers.linear_regression(spark, f).collect()}
    pdf = shoppers.shoppers(spark, f).select("avg_order_value", "income", "age", "spending_score").toPandas().dropna()
    x = np.column_stack([np.ones(len(pdf)), pdf[["income", "age", "spending_score"]].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, pdf["avg_order_value"].to_numpy(), rcond=None)
    for name, b in zip(["intercept", "income", "age", "spending_score"], beta):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-9)
    resid = pdf["avg_order_value"].to_numpy() - x @ beta
    y = pdf["avg_order_value"].to_numpy()
    assert got["r2"] == pytest.approx(1 - (resid ** 2).sum() / ((y - y.mean()) ** 2).sum(), rel=1e-6)
    assert got["n"] == len(pdf)


def test_approx_winsorize_only_moves_values_outside_fences(spark):
    f = table_folder("sf0.01")
    got, fences = shoppers.approx_winsorize_with_fences(spark, f)
    raw = shoppers.shoppers(spark, f).toPandas().set_index("customer_id")
    out = got.toPandas().set_index("customer_id")
    assert len(out) == len(raw)
    for c in shoppers.PROFILE_MEASURES:
        x = raw[c].astype(float)
        q1, q3 = x.quantile(0.25), x.quantile(0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        exact = x.clip(lo, hi)
        inside = x.between(lo, hi)
        assert np.allclose(out.loc[inside[inside].index, c], exact[inside], equal_nan=True)
        assert out[c].isna().sum() == x.isna().sum()
    assert fences.count() == len(shoppers.PROFILE_MEASURES)
