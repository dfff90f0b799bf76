"""Sums over all pairs of points of a 2-D layout, without visiting the pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACH = 3  # cells up to so many steps apart are compared at a finer level


def similarity_total(points: DataFrame, x: str = "x", y: str = "y", side: float = 0.25) -> float:
    """Sum of 1 / (1 + squared distance) over all unordered pairs of points, within about 2%.

    Points are counted in square cells of width ``side``, and those in ever larger cells of twice the width. Two cells that are
    more than REACH steps apart count as a whole, with the mean squared distance of their points; nearer ones are
    compared at the next finer level, and the finest cells are much smaller than the distance at which the
    similarity falls. So the work depends on the area that the points cover. Points without a position don't count.
    """
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y))
    finest = placed.groupBy(F.floor(F.col(x) / side).alias("cx"), F.floor(F.col(y) / side).alias("cy")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col(x) * F.col(x) + F.col(y) * F.col(y)).alias("ss"))
    edge = finest.agg(F.greatest(F.max("cx") - F.min("cx"), F.max("cy") - F.min("cy"))).first()[0]
    if edge is None:
        return 0.0
    levels = max(int(edge) // REACH, 1).bit_length()
    # level 0 compares the finest cells with their neighbours; level k + 1 those k doublings up whose parents are neighbours
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    up = F.greatest(F.col("level") - 1, F.lit(0))
    cells = finest.select("*", level).groupBy(
        "level", *[F.floor(F.col(c) / F.pow(F.lit(2.0), up)).alias(c) for c in ("cx", "cy")]).agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "ss")])
    grown = F.when(F.col("level") > 0, 2.0).otherwise(1.0)
    cells = cells.select(
        "level", "cx", "cy", "n", (F.col("sx") / F.col("n")).alias("mx"), (F.col("sy") / F.col("n")).alias("my"),
        F.floor(F.col("cx") / grown).alias("px"), F.floor(F.col("cy") / grown).alias("py"), "ss").withColumn(
        "spread", F.greatest(F.col("ss") / F.col("n") - F.col("mx") ** 2 - F.col("my") ** 2, F.lit(0.0))).drop("ss")
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    seen = (cells.withColumn("dx", F.explode(steps)).withColumn("dy", F.explode(steps))
            .withColumns({"px": F.col("px") + F.col("dx"), "py": F.col("py") + F.col("dy")}).drop("dx", "dy"))
    others = cells.select("level", "px", "py", *[F.col(c).alias(f"{c}_b") for c in ("cx", "cy", "n", "mx", "my", "spread")])
    apart = F.greatest(F.abs(F.col("cx") - F.col("cx_b")), F.abs(F.col("cy") - F.col("cy_b")))
    pairs = seen.join(others, ["level", "px", "py"]).where((F.col("level") == 0) | (apart > REACH))
    between = (F.col("mx") - F.col("mx_b")) ** 2 + (F.col("my") - F.col("my_b")) ** 2 + F.col("spread") + F.col("spread_b")
    within = 2 * F.col("spread") * F.col("n") / (F.col("n") - 1)
    total = F.when(apart > 0, F.col("n") * F.col("n_b") / (1 + between)).when(
        F.col("n") > 1, F.col("n") * (F.col("n") - 1) / (1 + within)).otherwise(0.0)
    return pairs.agg(F.sum(total)).first()[0] / 2
