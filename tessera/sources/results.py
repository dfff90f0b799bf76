"""Results of a job in one folder: its tables, fitted models and settings."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tessera.session import scratch_path


def save_results(spark: SparkSession, results: dict[str, Any], path: str) -> None:
    """Write every table as Parquet and every fitted model under its name, and all other values as one JSON row.

    An existing result makes this fail; nothing is replaced.
    """
    settings = {}
    for name, value in results.items():
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
        elif hasattr(value, "save"):
            value.save(f"{path}/{name}")
        else:
            settings[name] = value
    spark.createDataFrame([(json.dumps(settings, default=str),)], "value string").write.text(f"{path}/settings")


def read_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """The values that ``save_results`` wrote as JSON."""
    return json.loads(spark.read.text(f"{path}/settings").first()[0])


def finish_job(spark: SparkSession, job: str, results: dict[str, Any], table: str, path: str | None = None) -> DataFrame:
    """Save the results under ``path``, by default a new folder beside the checkpoints, and read back ``table``."""
    path = path or scratch_path(spark, job)
    save_results(spark, results, path)
    return spark.read.parquet(f"{path}/{table}")
