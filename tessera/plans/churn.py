"""Subscriber churn: bootstrap logistic inference and a tracked forest training run."""

from __future__ import annotations

import time
import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.operators import bootstrap as bs
from tessera.operators import metrics as me
from tessera.operators import models as mo
from tessera.operators import prep
from tessera.plans.subscribers import subscribers
from tessera.session import scratch_path
from tessera.sources.files import append_metric_log
from tessera.sources.results import finish_job, read_settings, save_results

NUMERIC_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"
BOOT_FEATURES = ["tenure", "monthly_charges", "total_charges", "contract", "internet_service", "payment_method"]


def require_target(df: DataFrame, col: str = "churn") -> None:
    if col not in df.columns:
        raise ValueError(f"target column '{col}' is missing")


def clean_subscribers(df: DataFrame) -> DataFrame:
    """Drop rows whose total charges are blank or not numeric, or whose churn is null; map churn
    Yes/No to 1/0 and parse total charges."""
    require_target(df)
    label = F.try_element_at(F.create_map(F.lit("Yes"), F.lit(1), F.lit("No"), F.lit(0)), F.col("churn"))
    ok = F.col("total_charges").rlike(NUMERIC_TEXT) & label.isNotNull()
    return df.where(ok).withColumn("churn", label.cast("int")).withColumn(
        "total_charges", F.trim("total_charges").cast("double"))


def text_codes(df: DataFrame, skip: tuple[str, ...] = ("customer_ref",)) -> dict[str, DataFrame]:
    """For each text column: the codes 0..k-1 of its values in sorted order."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]
    return {c: prep.fit_label_codes(df, c).cache() for c in names}


def code_text_columns(df: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Replace each text column by its code."""
    for name, values in codes.items():
        df = prep.apply_label_codes(df, name, values)
    return df


def churn_bootstrap_tables(spark: SparkSession, folder: str, seed: int = 42, replicates: int = 1000) -> dict:
    raw = subscribers(spark, folder)
    clean = clean_subscribers(raw).cache()
    dropped = raw.count() - clean.count()
    coded = code_text_columns(clean, text_codes(clean)).withColumn("key", F.xxhash64("customer_ref"))
    split = prep.split_random(coded, "customer_ref", seed).cache()
    train = split.where(~F.col("in_test"))
    stats = prep.standard_stats(train, BOOT_FEATURES)
    z = prep.standardize(split, stats).cache()
    coefs = bs.bootstrap_logistic(z.where(~F.col("in_test")), "key", BOOT_FEATURES, "churn", replicates, seed)
    names = ["intercept"] + BOOT_FEATURES
    summary = bs.summarize(spark, coefs, names)
    test = z.where("in_test").select("customer_ref", bs.mean_prediction(z, BOOT_FEATURES, coefs, 100, True)
                                     .alias("churn_probability"))
    return {"summary": summary, "cleaned": clean, "dropped_rows": dropped, "predictions": test,
            "coefficients": coefs.tolist()}


def churn_bootstrap_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Per coefficient of a bootstrapped L2 churn logistic regression: mean, sigma and 95% interval.

    Under ``path`` it saves this ``summary``, the ``cleaned`` subscribers, the number of dropped
    rows and the ``predictions`` for the test subscribers.
    """
    return finish_job(spark, "churn-bootstrap-job", churn_bootstrap_tables(spark, folder), "summary", path)


def with_charges(df: DataFrame) -> DataFrame:
    """Total charges as a number, null where the text is none."""
    number = F.when(F.col("total_charges").rlike(NUMERIC_TEXT), F.trim("total_charges").cast("double"))
    return df.withColumn("total_charges", number)


def churn_features(df: DataFrame, median: dict, codes: dict[str, DataFrame], features: list[str]) -> DataFrame:
    """Filled and coded features, also as one vector, beside the columns that are no features."""
    coded = code_text_columns(prep.impute(df, median), codes)
    other = [c for c in df.columns if c not in features]
    return mo.assemble(coded.select(*other, *[F.col(c).cast("double") for c in features]), features)


def training_run_tables(spark: SparkSession, folder: str, seed: int = 42) -> dict:
    raw = subscribers(spark, folder)
    require_target(raw)
    labels = [r[0] for r in raw.where(F.col("churn").isNotNull()).select("churn").distinct().collect()]
    if len(labels) != 2:
        raise ValueError(f"target needs two classes, found {sorted(labels)}")
    df = with_charges(raw.where(F.col("churn").isNotNull()).withColumn(
        "label", F.when(F.col("churn") == "Yes", 1.0).otherwise(0.0)).drop("churn"))
    split = prep.split_random(df, "customer_ref", seed).cache()
    train = split.where(~F.col("in_test"))
    median = prep.column_medians(train, ["total_charges"])
    codes = text_codes(train)
    features = [c for c in df.columns if c not in ("customer_ref", "label")]
    z = churn_features(split, median, codes, features).cache()
    model = mo.forest(z.where(~F.col("in_test")), "label", 100, 10, seed)
    pred = model.transform(z.where("in_test")).select(F.col("label").cast("int").alias("label"),
                                                      F.col("prediction").cast("int").alias("pred"))
    report = {r["name"]: r for r in me.class_report(me.confusion(pred, "label", "pred", [0, 1])).collect()}
    rows = [("accuracy", report["accuracy"]["precision"])]
    for c in ("0", "1"):
        r = report[c]
        rows += [(f"{c}_precision", r["precision"]), (f"{c}_recall", r["recall"]), (f"{c}_f1", r["f1"]),
                 (f"{c}_support", float(r["support"]))]
    for avg, name in (("macro avg", "macro"), ("weighted avg", "weighted")):
        r = report[avg]
        rows += [(f"{name}_precision", r["precision"]), (f"{name}_recall", r["recall"]), (f"{name}_f1", r["f1"])]
    metrics = spark.createDataFrame([(m, float(v)) for m, v in rows], "metric string, value double")
    params = {"trees": 100, "depth": 10, "seed": seed, "features": features, "median_total_charges": median}
    return {"metrics": metrics, "model": model, "params": params, "features": features, "prepared": z, "codes": codes}


def training_run_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Test accuracy and per-class and averaged precision, recall, F1 and support of a churn forest.

    The run adds its metrics to ``metric_log`` under ``path`` and saves its model in a folder
    named by the run id, from which ``churn_probability`` scores subscribers.
    """
    t = training_run_tables(spark, folder)
    path = path or scratch_path(spark, "training-runs")
    run_id = f"{int(time.time())}-{uuid.uuid4().hex[:8]}"
    append_metric_log(t["metrics"], f"{path}/metric_log", run_id, t["params"])
    save_results(spark, {"forest": t["model"], "coded": list(t["codes"]), **t["params"],
                         **{f"codes_{c}": values for c, values in t["codes"].items()}}, f"{path}/{run_id}")
    log = spark.read.parquet(f"{path}/metric_log")
    return log.where(F.col("run_id") == run_id).select("metric", "value")


def churn_probability(subscribers: DataFrame, path: str) -> DataFrame:
    """(customer_ref, churn_probability) from the model that a training run saved at ``path``."""
    spark = subscribers.sparkSession
    run = read_settings(spark, path)
    codes = {c: spark.read.parquet(f"{path}/codes_{c}") for c in run["coded"]}
    rows = with_charges(subscribers.select("customer_ref", *run["features"]))
    z = churn_features(rows, run["median_total_charges"], codes, run["features"])
    model = RandomForestClassificationModel.load(f"{path}/forest")
    return model.transform(z).select("customer_ref", mo.class1().alias("churn_probability"))
