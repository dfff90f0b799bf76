"""Ranks, quantiles and AUC must not depend on whether their input is cached."""

from __future__ import annotations

import pytest
from tessera.plans import subscribers, web
from tests.conftest import table_folder


def test_anchor_without_href_hides_no_link(spark):
    pages = spark.createDataFrame([(1, '<a name="top"><a href="/x">Link</a>')], "page_id long, html string")
    assert [tuple(r) for r in web.anchor_records(pages).collect()] == [(1, 1, "/x", "Link")]


def test_one_hot_flags(spark):
    tables = subscribers.one_hot_tables(spark, table_folder())
    rows = tables["rows"].collect()
    columns = [n.rsplit("_", 1)[0] for n in tables["names"][4:]]
    assert {len(r["features"]) for r in rows} == {len(tables["names"])}
    assert all(sum(r["features"][4:]) == len(set(columns)) for r in rows)
