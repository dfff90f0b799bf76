from datetime import datetime, timedelta

import numpy as np
import pytest

from tessera.operators.series import recent_activity
from tessera.plans import fraud
from tests.conftest import assert_matches_sql, table_folder

CASES = [
    (fraud.fraud_rule_score, fraud.FRAUD_RULE_SCORE_SQL),
    (fraud.log_cyclic_features, fraud.LOG_CYCLIC_FEATURES_SQL),
    (fraud.transaction_report_text, fraud.TRANSACTION_REPORT_TEXT_SQL),
    (fraud.binary_metrics, fraud.BINARY_METRICS_SQL),
    (fraud.roc_auc, fraud.ROC_AUC_SQL),
    (fraud.distinct_counts, fraud.DISTINCT_COUNTS_SQL),
    (fraud.value_counts, fraud.VALUE_COUNTS_SQL),
    (fraud.fraud_rate_by_dimension, fraud.FRAUD_RATE_BY_DIMENSION_SQL),
    (fraud.amount_histogram, fraud.AMOUNT_HISTOGRAM_SQL),
    (fraud.unseen_categories, fraud.UNSEEN_CATEGORIES_SQL),
    (fraud.txn_velocity, fraud.TXN_VELOCITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    f = table_folder(folder)
    assert_matches_sql(fn(spark, f), sql, f)


@pytest.mark.parametrize("slice_days", [1, 7])
def test_recent_activity_equals_brute_force(spark, slice_days):
    """One customer has most rows; rows lie on the spans' limits, on slice limits, before 1970 and at equal times."""
    rng = np.random.default_rng(3)
    start = datetime(1969, 12, 30)
    rows = [(i, 0 if i % 4 else int(rng.integers(1, 4)), start + timedelta(minutes=30 * int(rng.integers(0, 400))),
             [None, float("nan"), 0.1, 2.5][i % 7 % 4]) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, who long, at timestamp_ntz, amount double").repartition(5)
    got = {r["id"]: r for r in recent_activity(df, "id", "who", "at", "amount", {"h": 3_600, "d": 86_400}, slice_days).collect()}
    assert len(got) == len(rows)
    for i, who, at, _ in rows:
        earlier = [(t, a) for _, w, t, a in rows if w == who and t < at]
        assert got[i].seconds_since_previous == (min((at - t).total_seconds() for t, _ in earlier) if earlier else None)
        for name, span in (("h", timedelta(hours=1)), ("d", timedelta(days=1))):
            near = [a for t, a in earlier if at - t <= span]
            assert got[i][f"rows_{name}"] == len(near)
            assert got[i][f"amount_{name}"] == pytest.approx(sum(a for a in near if a is not None and a == a))
