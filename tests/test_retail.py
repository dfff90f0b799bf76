import pytest

from tessera.plans import retail
from tests.conftest import assert_matches_sql, table_folder

CASES = [
    (retail.rfm_table, retail.RFM_TABLE_SQL),
    (retail.rfm_scores, retail.RFM_SCORES_SQL),
    (retail.customer_value_slice, retail.CUSTOMER_VALUE_SLICE_SQL),
    (retail.top_customers, retail.TOP_CUSTOMERS_SQL),
    (retail.cohort_retention, retail.COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    f = table_folder(folder)
    assert_matches_sql(fn(spark, f), sql, f)
