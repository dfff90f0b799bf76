"""Shoppers placed into saved customer segments as their profiles arrive.

The stream has no state: each trigger places its profiles with the model that the segmentation job
saved and upserts one row per customer, so a later profile of a customer replaces the earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.plans.segments import assign_segments, segmentation_job
from tessera.plans.shoppers import shoppers
from tessera.session import scratch_path
from tessera.sources.tables import stream_files, stream_path
from tessera.streaming.sinks import KeyedSink, run_to_end

TIERS = ["value_tier", "risk_tier", "engagement_tier"]
SEGMENT_SCHEMA = "customer_id bigint, segment int, value_tier string, risk_tier string, engagement_tier string"


def segment_sink(path: str) -> KeyedSink:
    return KeyedSink(path, ["customer_id"], SEGMENT_SCHEMA)


def run_segments(spark: SparkSession, profiles_path: str, schema: StructType, model: str, sink: KeyedSink,
                 checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Place every profile available now by the model saved under ``model``; a later call resumes from ``checkpoint``."""
    tiers = spark.read.parquet(f"{model}/profiles").select("segment", *TIERS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        placed = assign_segments(batch.dropDuplicates(["customer_id"]), model)
        # one row per segment, so the tiers are small
        sink.upsert(placed.join(F.broadcast(tiers), "segment", "left"), batch_id)

    stream = stream_files(spark, profiles_path, schema, files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(upsert), checkpoint)


def stream_segments(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Segment and tiers of every shopper after streaming the whole profile table.

    ``model`` is the folder of a finished segmentation job; without one the job runs first.
    """
    base = scratch_path(spark, "stream-segments")
    if model is None:
        model = os.path.join(base, "model")
        segmentation_job(spark, folder, model)
    sink = segment_sink(os.path.join(base, "segments"))
    run_segments(spark, stream_path(folder, "shopper_profiles"), shoppers(spark, folder).schema, model, sink,
                 os.path.join(base, "checkpoint"))
    return sink.current(spark)
