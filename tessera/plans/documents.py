"""Document analytics: word frequencies and per-item review sentiment roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_ws, words
from tessera.sources.tables import read_table


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and containing documents of every lower-cased whitespace word longer than 2 characters."""
    d = read_table(spark, folder, "documents")
    w = d.select("doc_id", F.explode(words(F.col("text"))).alias("word")).where(F.length("word") > 2)
    per_doc = w.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(F.sum("n").cast("bigint").alias("occurrences"),
                                       F.count(F.lit(1)).cast("bigint").alias("documents"))


def first_reviews(docs: DataFrame, item: str, order: str, first: int = 20, min_chars: int = 50) -> DataFrame:
    """The first ``first`` rows per item in order, then those whose trimmed text exceeds ``min_chars``.

    ``row_number() <= first`` is planned as a group limit, so each task keeps only its
    own top rows per item before the shuffle, even for an item with most rows.
    """
    w = Window.partitionBy(item).orderBy(order)
    top = docs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= first).drop("__rn")
    return top.where(F.length(strip_ws(F.col("text"))) > min_chars)


def sentiment_rollup(kept: DataFrame, item: str, label: str) -> DataFrame:
    """Per item: kept reviews, positive and negative counts, mean and population sigma of the
    0/1 labels (0 and 0 when none is labelled); unlabelled reviews count only in num_reviews."""
    g = kept.groupBy(item).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_reviews"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positive_reviews"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("negative_reviews"),
        F.avg(label).alias("avg_sentiment"), F.stddev_pop(label).alias("sentiment_std"))
    return g.withColumns({"avg_sentiment": F.coalesce("avg_sentiment", F.lit(0.0)),
                          "sentiment_std": F.coalesce("sentiment_std", F.lit(0.0))})


def review_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents").select("doc_id", F.col("source").alias("item"), "text")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("double").alias("sentiment"))
    kept = first_reviews(docs, "item", "doc_id").join(labels, "doc_id", "left")
    rollup = sentiment_rollup(kept, "item", "sentiment").withColumnRenamed("item", "rated")
    counts = {c: 0 for c in rollup.columns if c != "rated"}
    # items whose first reviews are all too short have counts of 0
    return docs.select("item").distinct().join(rollup, F.col("item").eqNullSafe(F.col("rated")), "left").drop("rated").fillna(counts)


def review_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: the first 20 reviews over 50 characters, their sentiment counts, mean and spread."""
    return review_sentiment(spark, folder).select(
        "item", "num_reviews", "positive_reviews", "negative_reviews", "avg_sentiment", "sentiment_std")


def sentiment_kpis(rollup: DataFrame) -> DataFrame:
    """Success rate (items with a labelled review), mean and sample sigma of item sentiment over those
    items, total reviews and the positive share."""
    labelled = F.col("positive_reviews") + F.col("negative_reviews") > 0
    return rollup.agg(
        F.avg(labelled.cast("double")).alias("success_rate"),
        F.avg(F.when(labelled, F.col("avg_sentiment"))).alias("mean_sentiment"),
        F.stddev_samp(F.when(labelled, F.col("avg_sentiment"))).alias("std_sentiment"),
        F.sum("num_reviews").cast("bigint").alias("total_reviews"),
        F.try_divide(F.sum("positive_reviews").cast("double"),
                     F.sum(F.col("positive_reviews") + F.col("negative_reviews"))).alias("positive_share"))


def write_review_sentiment(spark: SparkSession, folder: str, out_dir: str, run_id: str) -> None:
    """Write per-item results as CSV and JSON with run metadata, and the summary KPIs."""
    from tessera.sources.files import write_results
    res = review_sentiment_job(spark, folder)
    meta = {"run_id": run_id, "source": folder}
    write_results(res, f"{out_dir}/items_csv", "csv", metadata=meta)
    write_results(res, f"{out_dir}/items_json", "json", metadata=meta)
    write_results(sentiment_kpis(res), f"{out_dir}/kpis", "json", metadata=meta)


# DuckDB statements giving the same results over the tables registered as views.
_WS_CHARS = "".join(chr(c) for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                        0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
_WS_CLASS = f"[{_WS_CHARS}]"

WORD_FREQUENCY_SQL = f"""
WITH w AS (SELECT doc_id, unnest(regexp_split_to_array(lower(text), '{_WS_CLASS}+')) AS word FROM documents)
SELECT word, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT doc_id) AS BIGINT) AS documents
FROM w WHERE length(word) > 2 GROUP BY word
"""

REVIEW_SENTIMENT_JOB_SQL = f"""
WITH d AS (
  SELECT doc_id, source AS item, text, row_number() OVER (PARTITION BY source ORDER BY doc_id) AS rn FROM documents
), k AS (
  SELECT d.item AS rated, 1 AS kept, CAST(l.quality AS DOUBLE) AS s FROM d LEFT JOIN labels l USING (doc_id)
  WHERE rn <= 20 AND length(regexp_replace(text, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) > 50
)
SELECT item, CAST(count(k.kept) AS BIGINT) AS num_reviews, CAST(count(*) FILTER (s = 1) AS BIGINT) AS positive_reviews,
       CAST(count(*) FILTER (s = 0) AS BIGINT) AS negative_reviews, coalesce(avg(s), 0) AS avg_sentiment,
       coalesce(stddev_pop(s), 0) AS sentiment_std
FROM (SELECT DISTINCT item FROM d) LEFT JOIN k ON item IS NOT DISTINCT FROM rated GROUP BY item
"""
