import re

import pytest
from tessera.plans import detections, documents, prices, web
from tests.conftest import assert_matches_sql, table_folder

CASES = [
    (web.link_normalize, web.LINK_NORMALIZE_SQL),
    (web.route_by_keyword, web.ROUTE_BY_KEYWORD_SQL),
    (documents.word_frequency, documents.WORD_FREQUENCY_SQL),
    (documents.review_sentiment_job, documents.REVIEW_SENTIMENT_JOB_SQL),
    (prices.price_indicators, prices.PRICE_INDICATORS_SQL),
    (prices.lookback_sequences, prices.LOOKBACK_SEQUENCES_SQL),
    (prices.series_minmax_scale, prices.SERIES_MINMAX_SCALE_SQL),
    (detections.detection_report_job, detections.DETECTION_REPORT_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql, folder):
    f = table_folder(folder)
    assert_matches_sql(fn(spark, f), sql, f, rel=1e-6)


def test_page_records_edge_cases(spark):
    # made-up pages for the test
    pages = [(1, '<p><A HREF="/x?a=1&amp;b">Go &amp; <b>see</b>&#33;</A><a name="n">skip</a>'
                 '<!-- <a href="/c">hidden</a> --><a href=\'/y\'>  </a><a href=/z>z &#x41;</a><a href="/open">no end'),
             (2, '<script>var a = "<a href=/s>s</a>";</script><style>a{}</style>')]
    df = spark.createDataFrame(pages, "page_id long, html string")
    got = [(r.page_id, r.ordinal, r.href, r.text) for r in web.anchor_records(df).orderBy("page_id", "ordinal").collect()]
    assert got == [(1, 1, "/x?a=1&amp;b", "Go & see!"), (1, 2, "/z", "z A")]
