import math

import numpy as np
import pytest

from tessera.functions import distributions as dist
from tessera.plans import experiments as xp
from tests.conftest import assert_matches_sql, table_folder

CASES = [
    (xp.factor_effects, xp.FACTOR_EFFECTS_SQL),
    (xp.factor_pivot, xp.FACTOR_PIVOT_SQL),
    (xp.accuracy_box_summary, xp.ACCURACY_BOX_SUMMARY_SQL),
    (xp.learning_curves, xp.LEARNING_CURVES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    f = table_folder(folder)
    assert_matches_sql(fn(spark, f), sql, f)


def walk(curve, patience=5):
    best, best_epoch, wait = 0.0, None, 0
    for i, x in enumerate(curve, start=1):
        if x is not None and x > best:
            best, best_epoch, wait = x, i, 0
        else:
            wait += 1
            if wait == patience:
                return best, best_epoch, i, True
    return best, best_epoch, len(curve), False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_early_stop_matches_python_walk(spark, folder):
    f = table_folder(folder)
    got = {r.run_uid: (r.best_val_accuracy, r.best_epoch, r.final_epoch, r.early_stopped)
           for r in xp.early_stop_summary(spark, f).collect()}
    expected = {r.run_uid: walk(list(r.val_accuracies))
                for r in xp.runs(spark, f).collect() if r.val_accuracies}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][1:] == v[1:] and math.isclose(got[k][0], v[0])


def test_early_stop_edge_cases(spark):
    rows = [(1, [0.1, 0.2, 0.2, 0.2, 0.2, 0.2, 0.2, 0.9]), (2, [None, None]), (3, [0.0, 0.0, 0.0, 0.0, 0.0]),
            (4, [0.5])]
    df = spark.createDataFrame(rows, "run_uid long, val_accuracies array<double>")
    from tessera.operators.experiments import early_stop
    got = {r.run_uid: tuple(r.s) for r in df.select("run_uid", early_stop("val_accuracies").alias("s")).collect()}
    for k, curve in rows:
        assert got[k] == walk(curve)


def test_pair_tests_and_leaderboard_match_python(spark):
    f = table_folder("sf0.01")
    pdf = xp.completed(xp.runs(spark, f)).select("config_name", "best_accuracy").toPandas()
    g = pdf.groupby("config_name")["best_accuracy"]
    stats = g.agg(["count", "mean", "std"]).reset_index()
    stats = stats.sort_values(["mean", "config_name"], ascending=[False, True]).reset_index(drop=True)
    top = stats.head(5)
    got = {(r.variant_a, r.variant_b): r for r in xp.variant_pair_tests(spark, f).collect()}
    assert len(got) == 10
    for i in range(5):
        for j in range(i + 1, 5):
            a, b = top.iloc[i], top.iloc[j]
            df = a["count"] + b["count"] - 2
            sp = math.sqrt(((a["count"] - 1) * a["std"] ** 2 + (b["count"] - 1) * b["std"] ** 2) / df)
            t = (a["mean"] - b["mean"]) / (sp * math.sqrt(1 / a["count"] + 1 / b["count"]))
            r = got[(a["config_name"], b["config_name"])]
            assert r.t_stat == pytest.approx(t, rel=1e-9)
            assert r.p_value == pytest.approx(dist.t_sf_two_sided(t, df), rel=1e-9)
            assert r.cohens_d == pytest.approx((a["mean"] - b["mean"]) / sp, rel=1e-9)
    board = {r.config_name: r for r in xp.experiment_report_job(spark, f).collect()}
    for _, s in stats.iterrows():
        r = board[s["config_name"]]
        assert r.mean_accuracy == pytest.approx(round(s["mean"], 4))
        half = dist.t_ppf(0.975, s["count"] - 1) * s["std"] / np.sqrt(s["count"])
        assert r.ci_low == pytest.approx(s["mean"] - half, rel=1e-9)
        assert r.power == pytest.approx(dist.one_sample_power(0.5, int(s["count"])), rel=1e-9)
    assert sorted(r.rank for r in board.values()) == list(range(1, len(board) + 1))
