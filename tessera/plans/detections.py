"""Stored object-detector output: confidence filtering, class names and per-frame summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.results import finish_job
from tessera.sources.tables import read_table

MIN_CONFIDENCE = 0.5


def box_area(d: Column) -> Column:
    b = d["bbox"]
    return (b[2] - b[0]) * (b[3] - b[1])


def _mean_std(values: Column) -> tuple[Column, Column]:
    """Mean and population sigma of the non-null entries of an array column (two passes)."""
    vals = F.filter(values, lambda x: x.isNotNull())
    n = F.size(vals)
    mean = F.when(n > 0, F.aggregate(vals, F.lit(0.0), lambda a, x: a + x) / n)
    ss = F.aggregate(vals, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
    return mean, F.when(n > 0, F.sqrt(ss / n))


def frame_summary(frames: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Per frame with a detection list: kept detections, distinct classes and the mean and
    population sigma of confidence and box area. Works row by row on the arrays, so no shuffle."""
    base = frames.where(F.col("detections").isNotNull()).select(
        "frame_id", "camera_id", F.filter("detections", lambda d: d["confidence"] >= min_confidence).alias("__kept"))
    kept = F.col("__kept")
    cm, cs = _mean_std(F.transform(kept, lambda d: d["confidence"]))
    am, as_ = _mean_std(F.transform(kept, box_area))
    return base.select(
        "frame_id", "camera_id", F.size(kept).cast("bigint").alias("detections"),
        F.size(F.array_distinct(F.filter(F.transform(kept, lambda d: d["class_id"]), lambda c: c.isNotNull())))
        .cast("bigint").alias("distinct_classes"),
        cm.alias("mean_confidence"), cs.alias("std_confidence"), am.alias("mean_area"), as_.alias("std_area"))


def detection_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Side tables: quarantined frames, kept detections with class names, counts per class and camera.

    The class list is a fixed small table, so it is broadcast to the detections.
    """
    frames = read_table(spark, folder, "frame_detections")
    classes = read_table(spark, folder, "object_classes").select("class_id", "class_name")
    quarantine = frames.where(F.col("detections").isNull()).select("frame_id", "camera_id", "frame_ts")
    kept = (frames.where(F.col("detections").isNotNull())
            .select("frame_id", "camera_id", F.posexplode("detections").alias("pos", "d"))
            .where(F.col("d.confidence") >= MIN_CONFIDENCE)
            .select("frame_id", "camera_id", "pos", F.col("d.class_id").alias("class_id"),
                    F.col("d.confidence").alias("confidence"), box_area(F.col("d")).alias("area"))
            .join(F.broadcast(classes), "class_id", "left"))
    per_class_camera = kept.groupBy("camera_id", "class_id", "class_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("detections"))
    return {"summary": frame_summary(frames), "quarantine": quarantine, "detections": kept,
            "per_class_camera": per_class_camera}


def detection_report_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per frame: detections at confidence >= 0.5, distinct classes, confidence and box-area statistics.

    Under ``path`` it saves this ``summary``, the ``quarantine`` of frames without a detection list, the
    kept ``detections`` and their number ``per_class_camera``.
    """
    return finish_job(spark, "detection-report-job", detection_tables(spark, folder), "summary", path)


# DuckDB statements giving the same results over the tables registered as views.
DETECTION_REPORT_JOB_SQL = """
WITH k AS (
  SELECT frame_id, camera_id, list_filter(detections, lambda d: d.confidence >= 0.5) AS kept
  FROM frame_detections WHERE detections IS NOT NULL
), v AS (
  SELECT frame_id, camera_id, kept,
    list_filter(list_transform(kept, lambda d: d.confidence), lambda x: x IS NOT NULL) AS c,
    list_filter(list_transform(kept, lambda d: (d.bbox[3] - d.bbox[1]) * (d.bbox[4] - d.bbox[2])), lambda x: x IS NOT NULL) AS a
  FROM k
)
SELECT frame_id, camera_id, CAST(len(kept) AS BIGINT) AS detections,
  CAST(len(list_distinct(list_filter(list_transform(kept, lambda d: d.class_id), lambda x: x IS NOT NULL))) AS BIGINT)
    AS distinct_classes,
  CASE WHEN len(c) > 0 THEN list_avg(c) END AS mean_confidence,
  CASE WHEN len(c) > 0 THEN sqrt(list_sum(list_transform(c, lambda x: (x - list_avg(c)) * (x - list_avg(c)))) / len(c)) END
    AS std_confidence,
  CASE WHEN len(a) > 0 THEN list_avg(a) END AS mean_area,
  CASE WHEN len(a) > 0 THEN sqrt(list_sum(list_transform(a, lambda x: (x - list_avg(a)) * (x - list_avg(a)))) / len(a)) END
    AS std_area
FROM v
"""
