"""Stored-vector analytics: logits to probabilities, confusion and class reports, losses, tensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import metrics as me
from tessera.operators import tensors as te
from tessera.sources.tables import read_table

CLASSES = 10


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings")


def logits(df: DataFrame, classes: int = CLASSES):
    return F.slice(F.col("embedding").cast("array<double>"), 1, classes)


def softmax_argmax(spark: SparkSession, folder: str) -> DataFrame:
    """Class probabilities, top class and its probability from the first ten stored values."""
    df = embeddings(spark, folder).select("vec_id", logits(embeddings(spark, folder)).alias("z"))
    probs = me.softmax(F.col("z"))
    return df.select("vec_id", probs.alias("probs"), me.argmax(F.col("z")).alias("predicted"),
                     F.array_max(probs).alias("max_prob"))


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    df = embeddings(spark, folder).where(F.col("embedding").isNotNull() & F.col("label").isNotNull())
    return df.select("vec_id", F.col("label").cast("int").alias("label"),
                     me.argmax(logits(df)).alias("predicted"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of true versus predicted class over the full class grid, zero cells included."""
    return me.confusion(predictions(spark, folder), "label", "predicted", list(range(CLASSES)))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and macro and weighted averages."""
    return me.class_report(confusion_matrix(spark, folder))


def cross_entropy(spark: SparkSession, folder: str, smoothings=(0.0, 0.1)) -> DataFrame:
    """Mean cross-entropy of the stored logits against labels, with and without label smoothing."""
    df = embeddings(spark, folder).where(F.col("embedding").isNotNull() & F.col("label").between(0, CLASSES - 1))
    z = logits(df)
    aggs = []
    for e in smoothings:
        aggs.append(F.struct(F.lit(float(e)).alias("smoothing"), F.count(F.lit(1)).cast("bigint").alias("rows"),
                             F.avg(me.cross_entropy(z, F.col("label"), e, CLASSES)).alias("loss")))
    return df.agg(F.array(*aggs).alias("r")).select(F.explode("r").alias("r")).select("r.*")


def normalize_tensors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as one 8 x 8 channel, normalized with the table-wide pixel mean and deviation."""
    df = embeddings(spark, folder).select("vec_id", F.col("embedding").cast("array<double>").alias("pixels"))
    return te.normalize_channels(df, "pixels", channels=1, height=8, width=8, scale=255.0)


def augment_tensors(spark: SparkSession, folder: str, copies: int = 4, seed: int = 42) -> DataFrame:
    """Each stored 8 x 8 tensor with ``copies`` flipped, shifted, rotated, sheared and recoloured copies.

    Copy 0 is the original; the copies' parameters come from seeded hashes of (vec_id, copy), so
    the output does not depend on partitioning. Rows without a full 64-value tensor are left out.
    """
    df = embeddings(spark, folder).where(F.size("embedding") == 64).select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("pixels"))
    return te.augment(df, "pixels", "vec_id", channels=1, height=8, width=8, copies=copies, seed=seed, mid=0.0)


# DuckDB statements giving the same results over the tables registered as views.
SOFTMAX_ARGMAX_SQL = """
WITH z AS (SELECT vec_id, CAST(embedding[1:10] AS DOUBLE[]) AS z FROM embeddings),
e AS (SELECT vec_id, z, list_transform(z, lambda x: exp(x - list_max(z))) AS ex FROM z)
SELECT vec_id, list_transform(ex, lambda x: x / list_sum(ex)) AS probs,
       CAST(list_position(z, list_max(z)) - 1 AS INTEGER) AS predicted, list_max(ex) / list_sum(ex) AS max_prob
FROM e
"""

CONFUSION_MATRIX_SQL = """
WITH p AS (
  SELECT vec_id, label, CAST(list_position(embedding[1:10], list_max(embedding[1:10])) - 1 AS INTEGER) AS predicted
  FROM embeddings WHERE embedding IS NOT NULL AND label IS NOT NULL
), c AS (SELECT DISTINCT x FROM (SELECT unnest(range(0, 10)) AS x UNION SELECT label FROM p UNION SELECT predicted FROM p)),
cells AS (SELECT label, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT CAST(a.x AS INTEGER) AS true_label, CAST(b.x AS INTEGER) AS predicted_label, CAST(coalesce(n, 0) AS BIGINT) AS count
FROM c a CROSS JOIN c b LEFT JOIN cells ON cells.label = a.x AND cells.predicted = b.x
"""

CROSS_ENTROPY_SQL = """
WITH z AS (SELECT label, CAST(embedding[1:10] AS DOUBLE[]) AS z FROM embeddings
           WHERE embedding IS NOT NULL AND label BETWEEN 0 AND 9),
l AS (SELECT label, list_transform(z, lambda x: x - (list_max(z) + ln(list_sum(list_transform(z, lambda y: exp(y - list_max(z))))))) AS ls FROM z),
s AS (SELECT unnest([0.0, 0.1]) AS e)
SELECT e AS smoothing, CAST(count(*) AS BIGINT) AS rows,
       avg(-((1 - e) * ls[label + 1] + e / 10.0 * list_sum(ls))) AS loss
FROM l, s GROUP BY e
"""

NORMALIZE_TENSORS_SQL = """
WITH p AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS px FROM embeddings),
st AS (SELECT avg(v / 255.0) AS m, CASE WHEN stddev_pop(v / 255.0) > 0 THEN stddev_pop(v / 255.0) ELSE 1 END AS s
       FROM (SELECT unnest(px) AS v FROM p))
SELECT vec_id, 1 AS channels, 8 AS height, 8 AS width, list_transform(px, lambda v: (v / 255.0 - m) / s) AS pixels
FROM p, st
"""
