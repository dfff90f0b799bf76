"""Jobs save their tables and models; read back, these fit the result."""

import math
from pyspark.sql import functions as F
from tessera.plans import churn, detections, value
from tessera.session import scratch_path
from tests.conftest import table_folder


def test_training_run_job(spark):
    folder, path = table_folder("sf0.01"), scratch_path(spark, "test-training-run")
    got = dict(churn.training_run_job(spark, folder, path).collect())
    churn.training_run_job(spark, folder, path)
    log = spark.read.parquet(f"{path}/metric_log")
    runs = [r[0] for r in log.select("run_id").distinct().collect()]
    assert len(runs) == 2 and log.count() == 2 * len(got)
    assert got["accuracy"] >= max(got["0_support"], got["1_support"]) / (got["0_support"] + got["1_support"])
    people = churn.subscribers(spark, folder).where("churn IS NOT NULL")
    first, second = ({r[0]: r[1] for r in churn.churn_probability(people, f"{path}/{run}").collect()} for run in runs)
    assert first == second and len(first) == people.count()


def test_side_tables(spark):
    folder = table_folder("sf0.001")
    path = scratch_path(spark, "test-detections")
    frames = detections.detection_report_job(spark, folder, path)
    kept = frames.agg(F.sum("detections")).first()[0]
    assert spark.read.parquet(f"{path}/detections").count() == kept
    assert spark.read.parquet(f"{path}/per_class_camera").agg(F.sum("detections")).first()[0] == kept
    path = scratch_path(spark, "test-value")
    assert value.clv_bootstrap_job(spark, folder, path).count() == 4
    assert spark.read.parquet(f"{path}/predictions").count() == spark.read.parquet(f"{path}/rfm").count()
    path = scratch_path(spark, "test-churn")
    assert churn.churn_bootstrap_job(spark, folder, path).count() == 7
    assert spark.read.parquet(f"{path}/predictions").where("churn_probability BETWEEN 0 AND 1").count() > 0
