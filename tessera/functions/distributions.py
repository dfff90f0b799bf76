"""Student t and noncentral t probabilities for aggregated rows.

Applied through vectorized pandas UDFs to small aggregated tables (one row per
variant or pair), never to raw rows. Implemented from the textbook definitions:
the t CDF through the regularized incomplete beta function (continued fraction,
modified Lentz method), its inverse by bisection, and the noncentral t tail by
integrating the normal tail over the chi distribution of the denominator.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def _beta_cf(a: float, b: float, x: float) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(lbeta)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_cf(a, b, x) / a
    return 1.0 - front * _beta_cf(b, a, 1.0 - x) / b


def t_sf_two_sided(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student t with df degrees of freedom."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return float("nan")
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_cdf(t: float, df: float) -> float:
    p = 0.5 * t_sf_two_sided(t, df)
    return 1.0 - p if t >= 0 else p


def t_ppf(q: float, df: float) -> float:
    """Quantile of Student t by bisection on the CDF (to about 1e-12)."""
    if df is None or df <= 0:
        return float("nan")
    if q == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, df) > q:
        lo *= 2.0
    while t_cdf(hi, df) < q:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, df) < q:
            lo = mid
        else:
            hi = mid
        if hi - lo < 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


def _norm_sf(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.vectorize(math.erfc)(x / math.sqrt(2.0))


def noncentral_t_tails(c: float, df: float, nc: float, points: int = 20001) -> float:
    """P(T' > c) + P(T' < -c) for noncentral t with df and noncentrality nc.

    T' = (Z + nc) / S with S = sqrt(V / df), V chi-square(df); the normal tails
    are integrated over the density of S on a fine grid (Simpson's rule).
    """
    s_hi = 1.0 + 12.0 / math.sqrt(2.0 * df) + 2.0
    s = np.linspace(1e-9, s_hi, points)
    k = df / 2.0
    logf = (math.log(2.0) + k * math.log(k) - math.lgamma(k) + (df - 1.0) * np.log(s) - k * s * s)
    f = np.exp(logf)
    tails = _norm_sf(c * s - nc) + (1.0 - _norm_sf(-c * s - nc))
    h = s[1] - s[0]
    wts = np.ones(points)
    wts[1:-1:2], wts[2:-1:2] = 4.0, 2.0
    return float(np.sum(wts * f * tails) * h / 3.0)


def one_sample_power(effect: float, n: int, alpha: float = 0.05) -> float:
    """Power of the two-sided one-sample t-test at effect size d and n observations."""
    if n is None or n < 2:
        return float("nan")
    df = n - 1.0
    crit = t_ppf(1.0 - alpha / 2.0, df)
    return noncentral_t_tails(crit, df, effect * math.sqrt(n))


def _map(fn, *series: pd.Series) -> pd.Series:
    out = [None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else fn(*vals)
           for vals in zip(*series)]
    return pd.Series([None if v is None or math.isnan(v) else v for v in out], dtype="float64")


def _t_p(t: pd.Series, df: pd.Series) -> pd.Series:
    return _map(lambda a, b: t_sf_two_sided(float(a), float(b)), t, df)


def _t_q(q: pd.Series, df: pd.Series) -> pd.Series:
    return _map(lambda a, b: t_ppf(float(a), float(b)) if b > 0 else float("nan"), q, df)


def _power(effect: pd.Series, n: pd.Series, alpha: pd.Series) -> pd.Series:
    return _map(lambda e, m, a: one_sample_power(float(e), int(m), float(a)), effect, n, alpha)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """Column: two-sided Student t p-value."""
    return pandas_udf(_t_p, "double")(t.cast("double"), df.cast("double"))


def t_quantile(q: Column, df: Column) -> Column:
    """Column: Student t quantile."""
    return pandas_udf(_t_q, "double")(q.cast("double"), df.cast("double"))


def one_sample_power_col(effect: Column, n: Column, alpha: Column) -> Column:
    """Column: power of the two-sided one-sample t-test."""
    return pandas_udf(_power, "double")(effect.cast("double"), n.cast("double"), alpha.cast("double"))
