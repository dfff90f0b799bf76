"""Records of the repeated entries of listing pages. The pages are made up for the tests."""

from __future__ import annotations

from tessera.plans.web import listed_items

PAGE = """<ul><!-- <li><a href="/no">hidden</a></li> -->
<LI class="x"><a name="top">anchor</a><a class=t href='/title/1?ref=a'>The &amp; <b>Best</b></a>
 <span>(1999)</span><span>2 h</span> <strong> 8.1 </strong></li>
<li><a href="https://other.example/2">Second<li>no link here <strong>9</strong>
<li><a href="/empty"> </a></li>
</ul><table><tr><td><a href="/3#part">Third</a></td><td><strong>7<tr/><td><a href="">Fourth</a></table><link href="/x"><listing>"""


def test_entries_become_records(spark):
    pages = spark.createDataFrame([(1, PAGE, "a"), (2, None, "b"), (3, "", "c"), (4, "<p><a href='/x'>no entry</a>", "d")],
                                  "page_id long, html string, title string")
    got = [tuple(r) for r in listed_items(pages, "https://site.example").orderBy("page_id", "ordinal").collect()]
    assert got == [
        (1, 1, "The & Best", "1999", "8.1", "https://site.example/title/1"),
        (1, 2, "Second", "", "", "https://other.example/2"),
        (1, 3, "Third", "", "7", "https://site.example/3#part"),
        (1, 4, "Fourth", "", "", ""),
    ]


def test_repeated_entries_and_pages_are_kept(spark):
    page = "<li><a href='/a'>A</a>" * 300
    rows = listed_items(spark.createDataFrame([(7, page), (7, page)], "page_id long, html string")).collect()
    assert sorted(r.ordinal for r in rows) == list(range(1, 601))
    assert {r.title for r in rows} == {"A"}
