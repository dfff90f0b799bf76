"""Stored web pages and chat logs: canonical links, anchor records and keyword routing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import decode_entities
from tessera.sources.tables import read_table

DEFAULT_HOST = "https://www.example.org"


def canonical_link(url: F.Column, host: str = DEFAULT_HOST, suffix: str = "/reviews") -> F.Column:
    """URL cut before '?' or '#', trailing slashes removed, site-relative paths prefixed, plus a suffix."""
    base = F.regexp_replace(F.regexp_extract(url, r"^([^?#]*)", 1), r"/+$", "")
    base = F.when(url.startswith("/"), F.concat(F.lit(host), base)).otherwise(base)
    return F.when(url.isNotNull(), F.concat(base, F.lit(suffix)))


def link_normalize(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Each page's canonical review link derived from its URL."""
    p = read_table(spark, folder, "pages")
    return p.select("page_id", "url", canonical_link(F.col("url"), host).alias("review_url"))


HIDDEN = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
ANCHOR = r"(?is)(<a\s(?:[^>]*?\s)?href\s*=[^>]*>.*?</a\s*>)"
HREF = r"""(?is)^<a\s(?:[^>]*?\s)?href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""


def visible_text(inner: F.Column) -> F.Column:
    """Content of an element without tags, entities decoded and whitespace collapsed."""
    return F.trim(F.regexp_replace(decode_entities(F.regexp_replace(inner, r"<[^>]*>", "")), r"[ \t\n\r\f\x0B]+", " "))


def first_href(tag: F.Column) -> F.Column:
    """The href attribute of an anchor, as written."""
    return F.coalesce(F.nullif(F.regexp_extract(tag, HREF, 1), F.lit("")),
                      F.nullif(F.regexp_extract(tag, HREF, 2), F.lit("")),
                      F.regexp_extract(tag, HREF, 3))


def anchor_records(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, ordinal, href, text) for each anchor with an href and non-empty visible text.

    Script and style contents and comments are removed first; tags inside the anchor are
    dropped, entities decoded and whitespace collapsed. Extraction runs as Spark regular
    expressions; only entity decoding calls a small vectorized helper.
    """
    clean = F.regexp_replace(F.col(html), HIDDEN, "")
    ex = pages.select(key, F.posexplode(F.regexp_extract_all(clean, F.lit(ANCHOR), 1)).alias("pos", "a"))
    has_href = F.col("a").rlike(r"""(?is)^<a\s(?:[^>]*?\s)?href\s*=""")
    inner = F.regexp_extract("a", r"(?is)^<a(?:\s[^>]*)?>(.*)</a\s*>$", 1)
    ex = ex.where(has_href).select(key, "pos", first_href(F.col("a")).alias("href"), visible_text(inner).alias("text"))
    kept = ex.where(F.col("text") != "")
    w = Window.partitionBy(key).orderBy("pos")
    return kept.select(key, F.row_number().over(w).cast("int").alias("ordinal"), "href", "text")


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Link records (target, visible text, position) extracted from stored HTML pages."""
    return anchor_records(read_table(spark, folder, "pages"))


def pages_without_records(spark: SparkSession, folder: str) -> DataFrame:
    """Side summary: pages and how many of them give no record."""
    p = read_table(spark, folder, "pages").select("page_id")
    r = page_records(spark, folder).select("page_id").distinct()
    return p.join(r, "page_id", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("pages_without_records"))


ENTRY = r"(?is)<(?:li|tr)(?:[\s/][^>]*)?>(.*?)(?=</?(?:li|tr)[\s/>]|\z)"
ENTRY_LINK = r"(?is)(<a\s(?:[^>]*?\s)?href\s*=[^>]*>)(.*?)(?:</a\s*>|\z)"


def listed_items(pages: DataFrame, host: str = DEFAULT_HOST, key: str = "page_id", html: str = "html") -> DataFrame:
    """(key, ordinal, title, year, rating, link) for each list item or table row with a titled link.

    An entry ends where the next one starts, so nested lists give one record for each of their items. The title is the
    text of the entry's first link, the year that of its first span without the parentheses around it, and the rating that of
    its first strong element; the latter two are empty where the entry has none. Links lose their query, and those within the site get
    the ``host``. Pages without HTML give no record.
    """
    clean = F.regexp_replace(F.col(html), HIDDEN, "")
    entries = pages.select(key, F.posexplode(F.regexp_extract_all(clean, F.lit(ENTRY), 1)).alias("pos", "entry"))

    def first_text(tag: str) -> F.Column:
        return visible_text(F.regexp_extract("entry", rf"(?is)<{tag}(?:[\s/][^>]*)?>(.*?)(?:</{tag}\s*>|\z)", 1))

    path = F.substring_index(first_href(F.regexp_extract("entry", ENTRY_LINK, 1)), "?", 1)
    items = entries.where(F.col("entry").rlike(ENTRY_LINK)).select(
        key, "pos", visible_text(F.regexp_extract("entry", ENTRY_LINK, 2)).alias("title"),
        F.regexp_replace(first_text("span"), r"^[()]+|[()]+$", "").alias("year"), first_text("strong").alias("rating"),
        F.when(path.startswith("/"), F.concat(F.lit(host), path)).otherwise(path).alias("link"))
    order = Window.partitionBy(key).orderBy("pos", "title", "link", "year", "rating")
    return items.where(F.col("title") != "").select(
        key, F.row_number().over(order).cast("int").alias("ordinal"), "title", "year", "rating", "link")


def page_items(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Title, year, rating and link of every entry of the stored listing pages."""
    return listed_items(read_table(spark, folder, "pages"), host)


DEFAULT_ROUTES = [("calculate", "calculator"), ("search", "search")]


def keyword_route(text: F.Column, routes: Sequence[tuple[str, str]] = DEFAULT_ROUTES) -> F.Column:
    """The first tool whose keyword occurs in the text, ignoring case; NULL if none."""
    low = F.lower(text)
    expr = None
    for kw, tool in routes:
        cond = low.contains(kw.lower())
        expr = F.when(cond, tool) if expr is None else expr.when(cond, tool)
    return expr


def route_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Tag each user chat turn with the tool its keywords call for."""
    c = read_table(spark, folder, "conversations").where(F.col("role") == "user")
    return c.select("conv_id", "turn", "text", keyword_route(F.col("text")).alias("tool"))


# DuckDB statements giving the same results over the tables registered as views.
LINK_NORMALIZE_SQL = """
WITH b AS (SELECT page_id, url, regexp_replace(regexp_extract(url, '^([^?#]*)', 1), '/+$', '') AS base FROM pages)
SELECT page_id, url, CASE WHEN url IS NOT NULL THEN
  (CASE WHEN starts_with(url, '/') THEN 'https://www.example.org' || base ELSE base END) || '/reviews' END AS review_url
FROM b
"""

ROUTE_BY_KEYWORD_SQL = """
SELECT conv_id, turn, text, CASE WHEN contains(lower(text), 'calculate') THEN 'calculator'
  WHEN contains(lower(text), 'search') THEN 'search' END AS tool
FROM conversations WHERE role = 'user'
"""
