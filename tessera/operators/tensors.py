"""Image tensors stored as flat arrays (channel-major, row-major): normalization and augmentation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform_hash


def normalize_channels(df: DataFrame, col: str, channels: int, height: int, width: int, scale: float = 255.0,
                       mean: list[float] | None = None, std: list[float] | None = None) -> DataFrame:
    """(pixel / scale - mean[c]) / std[c]; without given constants, per-channel mean and population
    sigma are aggregated over the whole table (sigma 0 taken as 1)."""
    plane = height * width
    if mean is None or std is None:
        px = df.select(F.posexplode(col).alias("i", "v")).select(
            (F.col("i") / plane).cast("int").alias("c"), (F.col("v") / scale).alias("v"))
        st = px.groupBy("c").agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s"))
        ms = st.select(F.sort_array(F.collect_list(F.struct("c", "m", "s"))).alias("a")).scalar()
        mean_cols = [ms.getItem(c)["m"] for c in range(channels)]
        std_cols = [F.when(ms.getItem(c)["s"] > 0, ms.getItem(c)["s"]).otherwise(F.lit(1.0)) for c in range(channels)]
    else:
        mean_cols = [F.lit(float(m)) for m in mean]
        std_cols = [F.lit(float(s) if s else 1.0) for s in std]
    consts = df.select("*", F.array(*mean_cols).alias("__m"), F.array(*std_cols).alias("__s"))
    out = consts.withColumn(
        "pixels",
        F.transform(F.col(col), lambda v, i: (v / F.lit(scale) - F.col("__m")[(i / plane).cast("int")])
                    / F.col("__s")[(i / plane).cast("int")]))
    return out.select(*[c for c in df.columns if c != col and c != "pixels"], F.lit(channels).alias("channels"),
                      F.lit(height).alias("height"), F.lit(width).alias("width"), "pixels")


def _pixel(arr, c, y, x, height, width):
    inside = (y >= 0) & (y < height) & (x >= 0) & (x < width)
    idx = c * (height * width) + y * width + x
    return F.when(inside, F.element_at(arr, (idx + 1).cast("int"))).otherwise(F.lit(0.0))


def augment(df: DataFrame, col: str, key: str, channels: int, height: int, width: int, copies: int = 4,
            seed: int = 42, pad: int = 2, max_rotate_deg: float = 15.0, max_shear: float = 0.1,
            brightness: float = 0.2, contrast: float = 0.2, mid: float = 0.5) -> DataFrame:
    """Expand a table of image tensors with ``copies`` augmented copies per row (copy 0 is the original).

    Each copy draws its parameters from seeded hashes of (key, copy): a horizontal flip,
    a shift within a ``pad``-pixel padded crop, a rotation and shear about the centre
    (nearest-neighbour sampling, zero fill), then a contrast factor about ``mid`` (the
    middle of the pixel range: 0.5 for [0, 1] pixels, 0 for zero-centred ones) and a
    brightness factor.
    All index arithmetic runs inside ``transform`` on the JVM.
    """
    ex = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies))).alias("copy"))

    def u(tag):
        return uniform_hash(seed, F.col(key), F.lit(tag), F.col("copy"))

    flip = u("flip") < 0.5
    dx = F.floor(u("dx") * (2 * pad + 1)) - pad
    dy = F.floor(u("dy") * (2 * pad + 1)) - pad
    theta = (u("rot") * 2 - 1) * math.radians(max_rotate_deg)
    shear = (u("shear") * 2 - 1) * max_shear
    bright = 1 + (u("bright") * 2 - 1) * brightness
    contr = 1 + (u("contrast") * 2 - 1) * contrast
    ex = ex.withColumns({"__flip": flip, "__dx": dx, "__dy": dy, "__cos": F.cos(theta), "__sin": F.sin(theta),
                         "__sh": shear, "__br": bright, "__ct": contr})
    plane = height * width
    cy, cx = (height - 1) / 2.0, (width - 1) / 2.0

    def sample(v, i):
        c = (i / plane).cast("int")
        y = ((i % plane) / width).cast("int")
        x = i % width
        xf = F.when(F.col("__flip"), F.lit(width - 1) - x).otherwise(x)
        yy = y - cy - F.col("__dy")
        xx = xf - cx - F.col("__dx")
        src_x = F.col("__cos") * xx + F.col("__sin") * yy + F.col("__sh") * yy + cx
        src_y = -F.col("__sin") * xx + F.col("__cos") * yy + cy
        val = _pixel(F.col(col), c, F.round(src_y).cast("int"), F.round(src_x).cast("int"), height, width)
        return ((val - F.lit(mid)) * F.col("__ct") + F.lit(mid)) * F.col("__br")

    aug = F.when(F.col("copy") == 0, F.col(col)).otherwise(F.transform(F.col(col), sample))
    return ex.withColumn(col, aug).drop("__flip", "__dx", "__dy", "__cos", "__sin", "__sh", "__br", "__ct")
