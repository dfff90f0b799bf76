"""Per-key time-series operators over frames of rows or of time; long series are split into blocks."""

from __future__ import annotations

from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

MICROS = 1_000_000
#: Rows of a series that one task works on together.
BLOCK = 2048


def rows_frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def full_frame_avg(col: str, n: int, w: Window) -> Column:
    """Trailing n-row mean, NULL until the frame holds n non-null values."""
    f = rows_frame(w, n)
    return F.when(F.count(col).over(f) == n, F.avg(col).over(f))


def in_blocks(rows: DataFrame, key: str, ts: str, slice_days: int = 365) -> DataFrame:
    """Rows with ``at``, their place in the series of their key from 0, and ``block``, its number of ``BLOCK`` rows.

    Rows are counted within slices of time, and each slice starts from the count of those before it, so a long
    series is spread over as many tasks as it has slices. Times must be distinct within a key.
    """
    sliced = rows.withColumn("slice", F.floor(F.unix_micros(F.col(ts).cast("timestamp")) / (slice_days * 86_400 * MICROS)))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sliced.groupBy(key, "slice").count().select(
        F.col(key).alias("__key"), F.col("slice").alias("__slice"), F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    same = F.col(key).eqNullSafe(F.col("__key")) & F.col("slice").eqNullSafe(F.col("__slice"))
    place = F.row_number().over(Window.partitionBy(key, "slice").orderBy(ts)) - 1
    placed = sliced.withColumn("place", place).join(before, same).withColumn("at", F.col("before") + F.col("place"))
    return placed.withColumn("block", F.floor(F.col("at") / BLOCK)).drop("slice", "place", "before", "__key", "__slice")


def with_previous(rows: DataFrame, n: int) -> DataFrame:
    """Rows of ``in_blocks`` with the last ``n`` of each block also at the head of the next one, there with ``own`` false."""
    blocks = F.when(F.col("at") % BLOCK >= BLOCK - n, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return rows.withColumn("ahead", F.explode(blocks)).select(
        *[(F.col("block") + F.col("ahead")).alias(c) if c == "block" else c for c in rows.columns], (F.col("ahead") == 0).alias("own"))


def ewm_means(rows: DataFrame, key: str, means: Mapping[str, tuple[str, float]]) -> DataFrame:
    """Adjusted exponentially weighted means sum((1-a)^i x[t-i]) / sum((1-a)^i), a = 2 / (span + 1), over the whole history.

    ``rows`` come from ``in_blocks``; ``means`` gives the column and span (at least 7) of each new column. A missing value adds
    nothing to the sum above. Each block sums its own rows, and a scan over the blocks carries the sums from one to the next.
    """
    decay = {name: 1 - 2 / (span + 1) for name, (_, span) in means.items()}
    if min(decay.values()) < 0.75:
        raise ValueError("spans below 7 are too short for the weights of a block")
    place = F.col("at") % BLOCK
    ends = rows.groupBy(key, "block").agg(*[
        F.coalesce(F.sum(F.col(means[m][0]) * F.pow(F.lit(d), BLOCK - 1 - place)), F.lit(0.0)).alias(m) for m, d in decay.items()])

    def carry(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        for m, d in decay.items():
            total, whole = 0.0, d ** BLOCK
            blocks[m] = [total := total * whole + own for own in blocks[m]]
        return blocks.assign(block=blocks["block"] + 1)

    # a series of one block carries nothing
    several = ends.withColumn("last", F.max("block").over(Window.partitionBy(key))).where("block < last").drop("last")
    carried = several.groupBy(key).applyInPandas(carry, ends.schema).select(
        F.col(key).alias("__key"), F.col("block").alias("__block"), *[F.col(m).alias(f"__{m}") for m in means])
    joined = rows.join(carried, F.col(key).eqNullSafe(F.col("__key")) & (F.col("block") == F.col("__block")), "left")
    so_far = Window.partitionBy(key, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)

    def mean(m: str, d: float) -> Column:
        own = F.coalesce(F.sum(F.col(means[m][0]) * F.pow(F.lit(d), -place)).over(so_far), F.lit(0.0)) * F.pow(F.lit(d), place)
        total = own + F.coalesce(F.col(f"__{m}"), F.lit(0.0)) * F.pow(F.lit(d), place + 1)
        return total * (1 - d) / (1 - F.pow(F.lit(d), F.col("at") + 1))

    return joined.select(*rows.columns, *[mean(m, d).alias(m) for m, d in decay.items()])


def rsi(col: str, n: int, w: Window) -> Column:
    """Relative strength index with simple n-row means of gains and losses; the first difference counts 0."""
    diff = F.coalesce(F.col(col) - F.lag(col).over(w), F.lit(0.0))
    f = rows_frame(w, n)
    gain = F.avg(F.greatest(diff, F.lit(0.0))).over(f)
    loss = F.avg(F.greatest(-diff, F.lit(0.0))).over(f)
    full = F.count(F.lit(1)).over(f) == n
    val = (F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss))
           .when(gain > 0, F.lit(100.0)))
    return F.when(full, val)


def lookback(col: str, n: int, w: Window) -> Column:
    """The previous n values in order (rows t-n .. t-1)."""
    return F.collect_list(col).over(w.rowsBetween(-n, -1))


def indicators(bars: DataFrame, key: str = "symbol", ts: str = "bar_date") -> DataFrame:
    """20-row mean, 14-row RSI, MACD (12, 26) with its 9-row signal, Bollinger bands and volume ratio.

    Long series are worked on in blocks of rows, so one symbol with most of the rows keeps many tasks busy.
    """
    w = Window.partitionBy(key, "block").orderBy("at")
    f20 = rows_frame(w, 20)
    full20 = F.count(F.lit(1)).over(f20) == 20
    sma = F.when(full20, F.avg("close").over(f20))
    sd = F.stddev_samp("close").over(f20)
    vol_mean = F.avg("volume").over(f20)
    vol_ok = full20 & (F.count("volume").over(f20) == 20) & (vol_mean != 0)
    blocks = with_previous(in_blocks(bars.select(key, ts, "close", "volume"), key, ts), 20)
    framed = blocks.select(
        key, ts, "at", "block", "own", "close", sma.alias("sma_20"), rsi("close", 14, w).alias("rsi_14"),
        F.when(full20, F.avg("close").over(f20) + 2 * sd).alias("bb_upper"),
        F.when(full20, F.avg("close").over(f20) - 2 * sd).alias("bb_lower"),
        F.when(vol_ok, F.col("volume") / vol_mean).alias("volume_ratio")).where("own")
    # the means read these rows several times
    path = scratch_path(bars.sparkSession, "series")
    framed.write.parquet(path)
    framed = bars.sparkSession.read.parquet(path)
    macd = ewm_means(framed, key, {"fast": ("close", 12), "slow": ("close", 26)}).withColumn("macd", F.col("fast") - F.col("slow"))
    return ewm_means(macd, key, {"macd_signal": ("macd", 9)}).select(
        key, ts, "close", "sma_20", "rsi_14", "macd", "macd_signal", "bb_upper", "bb_lower", "volume_ratio")


def recent_activity(rows: DataFrame, key: str, by: str, time: str, amount: str, spans: Mapping[str, int],
                    slice_days: int = 7) -> DataFrame:
    """What each ``by`` did in the last ``spans`` (name: seconds) before each of its rows.

    Gives ``key``, ``by``, seconds_since_previous, and rows_{name} and amount_{name} per span. Only rows strictly earlier
    than a row count for it, back to the start of the span inclusive; amounts that are null or not finite count as 0.

    A row adds itself to the running totals at its time and takes itself out again when a span later it is too old, so
    each row is touched once per span, however many rows a span holds. The totals run within slices of ``slice_days``, and each slice
    starts from the sum of those before it. So one busy ``by`` is spread over as many tasks as it has slices.
    """
    width = slice_days * 86_400 * MICROS
    at = F.unix_micros(F.col(time).cast("timestamp"))
    value = F.coalesce(F.col(amount).try_cast("decimal(24,6)"), F.lit(0).cast("decimal(24,6)"))
    totals = [f"{kind}_{name}" for name in spans for kind in ("rows", "amount")]

    def event(when: Column, changed: Mapping[str, int], sign: int, enters: bool) -> Column:
        changes = [c for name in spans for c in (
            F.lit(sign if name in changed else 0).cast("long").alias(f"rows_{name}"),
            (value * (sign if name in changed else 0)).cast("decimal(38,6)").alias(f"amount_{name}"))]
        return F.struct(when.alias("at"), F.when(F.lit(enters), at).alias("last"), F.lit(enters).alias("own"), *changes)

    leaves = [event(at + seconds * MICROS, {name: seconds}, -1, False) for name, seconds in spans.items()]
    events = (rows.select(key, by, F.explode(F.array(event(at, spans, 1, True), *leaves)).alias("e")).select(key, by, "e.*")
              .withColumn("slice", F.col("at") - F.pmod("at", F.lit(width))))
    earlier = Window.partitionBy(by).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy(by, "slice").agg(F.max("last").alias("last"), *[F.sum(c).alias(c) for c in totals]).select(
        by, "slice", (F.col("slice") - 1).alias("at"), F.lit(False).alias("own"), F.max("last").over(earlier).alias("last"),
        *[F.sum(c).over(earlier).cast(events.schema[c].dataType).alias(c) for c in totals])
    before = Window.partitionBy(by, "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    done = events.unionByName(carried, allowMissingColumns=True).select(
        key, by, "own", ((F.col("at") - F.max("last").over(before)) / MICROS).alias("seconds_since_previous"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in totals])
    return done.where("own").select(key, by, "seconds_since_previous", *[
        F.col(c).cast("double" if c.startswith("amount") else "long").alias(c) for c in totals])
