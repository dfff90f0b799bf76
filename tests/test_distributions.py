import pytest

from tessera.functions import distributions as d


@pytest.mark.parametrize("df,q", [(1, 12.706204736), (2, 4.302652730), (5, 2.570581836), (10, 2.228138852),
                                  (30, 2.042272456), (100, 1.983971519)])
def test_t_quantile_matches_published_table(df, q):
    assert d.t_ppf(0.975, df) == pytest.approx(q, rel=1e-8)


@pytest.mark.parametrize("t,df,p", [(2.228138852, 10, 0.05), (1.0, 5, 0.363217), (2.0, 20, 0.059266)])
def test_two_sided_p(t, df, p):
    assert d.t_sf_two_sided(t, df) == pytest.approx(p, rel=1e-4)


def test_power_of_one_sample_test():
    # 34 observations give about 0.808 power at d = 0.5, alpha = 0.05 (two-sided)
    assert d.one_sample_power(0.5, 34) == pytest.approx(0.8078, abs=1e-3)
    assert d.one_sample_power(0.5, 33) < 0.8 < d.one_sample_power(0.5, 34)
    assert d.one_sample_power(0.0, 20) == pytest.approx(0.05, abs=1e-6)
