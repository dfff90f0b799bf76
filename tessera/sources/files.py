"""File sources and sinks: CSV, JSON records, labelled text folders, raw files, result writers."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """CSV with a header; a declared schema is preferred, otherwise types are inferred."""
    r = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        return r.schema(schema).csv(path)
    return r.option("inferSchema", True).csv(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON records with nested arrays: JSON Lines by default, or one JSON array per file."""
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    df = r.json(path)
    if "_corrupt_record" in df.columns and len(df.columns) == 1:
        df = (schema and spark.read.schema(schema) or spark.read).option("multiLine", True).json(path)
    return df


def read_labelled_text(spark: SparkSession, root: str, positive: str = "pos", negative: str = "neg") -> DataFrame:
    """One row per ``.txt`` file under ``root/{positive|negative}/``: path, text and label 1 / 0."""
    df = (spark.read.option("wholetext", True).option("pathGlobFilter", "*.txt").option("recursiveFileLookup", True)
          .text(root).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    folder = F.element_at(F.split("path", "/"), -2)
    label = F.when(folder == positive, 1).when(folder == negative, 0)
    return df.withColumn("label", label.cast("int")).where(F.col("label").isNotNull())


def read_files(spark: SparkSession, root: str, extensions: list[str]) -> DataFrame:
    """Files selected by extension as (path, length, content) without decoding."""
    parts = []
    for ext in extensions:
        parts.append(spark.read.format("binaryFile").option("pathGlobFilter", f"*.{ext.lstrip('.')}")
                     .option("recursiveFileLookup", True).load(root).select("path", "length", "content"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_results(df: DataFrame, path: str, fmt: str = "json", partition_by: list[str] | None = None,
                  metadata: dict | None = None) -> str:
    """Write a result table as CSV, JSON or Parquet, optionally partitioned, with a one-row metadata table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)
    if metadata is not None:
        meta = dict(metadata)
        meta.setdefault("written_at", datetime.now(timezone.utc).isoformat())
        spark = df.sparkSession
        spark.createDataFrame([(json.dumps(meta, default=str),)], "metadata string").write.mode("overwrite").json(
            os.path.join(path.rstrip("/") + "_metadata"))
    return path


def append_metric_log(df_metrics: DataFrame, path: str, run_id: str, params: dict | None = None) -> None:
    """Append (run_id, logged_at, metric, value, params) rows to a metric log table."""
    out = df_metrics.select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("logged_at"), "metric",
        F.col("value").cast("double").alias("value"),
        F.lit(json.dumps(params or {}, sort_keys=True, default=str)).alias("params"))
    out.write.mode("append").parquet(path)
