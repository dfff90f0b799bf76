"""Reading the domain tables and removing redelivered copies."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BYTES_PER_TRIGGER = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``{folder}/{name}.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key where rows equal in the key are exact copies.

    Runs as a hash aggregate on the key with a map-side partial step, so each
    copy set collapses before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def card_txns(spark: SparkSession, folder: str) -> DataFrame:
    """Card transactions with redelivered copies removed."""
    return distinct_by(read_table(spark, folder, "card_txns"), "transaction_id")


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Telemetry readings with redelivered copies removed."""
    return distinct_by(read_table(spark, folder, "sensor_readings"), "reading_id")


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Daily bars with repeated (symbol, bar_date) bars removed."""
    return distinct_by(read_table(spark, folder, "price_bars"), "symbol", "bar_date")


def stream_files(spark: SparkSession, path: str, schema: StructType | str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files under ``path``.

    A trigger takes new files of about 1 GB together, however many they are: each trigger has its own cost,
    which a table of many small files would pay again and again. ``files_per_trigger`` sets their number instead.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_TRIGGER) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def stream_path(folder: str, name: str) -> str:
    """The path a file stream reads for table ``name``.

    A one-element brace glob names the table whether it is one file or a folder of files:
    the file source then lists the files it matches instead of treating the path as a base folder.
    """
    return os.path.join(folder, "{" + name + ".parquet}")
