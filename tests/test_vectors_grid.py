import numpy as np
import pytest
from tessera.plans import vectors
from tests.conftest import table_folder


def test_class_report_matches_numpy(spark):
    f = table_folder("sf0.01")
    pdf = vectors.predictions(spark, f).toPandas()
    got = {r.name: r for r in vectors.class_report(spark, f).collect()}
    classes = sorted(set(range(10)) | set(pdf.label) | set(pdf.predicted))
    f1s, sups, precs = [], [], []
    for c in classes:
        tp = ((pdf.label == c) & (pdf.predicted == c)).sum()
        pp = (pdf.predicted == c).sum()
        sup = (pdf.label == c).sum()
        p = tp / pp if pp else 0.0
        r = tp / sup if sup else 0.0
        f1 = 2 * p * r / (p + r) if p + r else 0.0
        assert got[str(c)].precision == pytest.approx(p)
        assert got[str(c)].recall == pytest.approx(r)
        assert got[str(c)].f1 == pytest.approx(f1)
        assert got[str(c)].support == sup
        f1s.append(f1)
        sups.append(sup)
        precs.append(p)
    assert got["accuracy"].precision == pytest.approx((pdf.label == pdf.predicted).mean())
    assert got["macro avg"].f1 == pytest.approx(np.mean(f1s))
    assert got["weighted avg"].precision == pytest.approx(np.average(precs, weights=sups))


def sweep_numpy(rows, sweeps=50, alpha=0.1, gamma=0.95):
    pairs = sorted({(s, a) for s, a, _, _, _ in rows})
    q = {p: 0.0 for p in pairs}
    for _ in range(sweeps):
        v = {}
        for (s, a), val in q.items():
            v[s] = max(v.get(s, -np.inf), val)
        tgt = {}
        for s, a, r, ns, done in rows:
            t = r + (0.0 if done else gamma * v.get(ns, 0.0))
            tgt.setdefault((s, a), []).append(t)
        q = {p: q[p] + alpha * (np.mean(tgt[p]) - q[p]) for p in pairs}
    return q
