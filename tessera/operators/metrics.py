"""Model-quality metrics as aggregates: binary and multi-class counts, ROC, regression errors, losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_dir


def running_totals(df: DataFrame, order_col: str, value_cols: Sequence[str], descending: bool = False,
                   parts: int | None = None) -> DataFrame:
    """Add ``{v}_before``: the sum of each value over all rows strictly earlier in the order.

    A distributed prefix sum: rows are range-partitioned on the order column,
    each partition's totals (one row per partition) give its offset, and a window
    inside the partition adds the local running sum. No task sees more than its
    own range, so long inputs with many distinct keys stay parallel. The order
    column must be unique (group by it first). The partitioned rows are stored in the
    checkpoint folder, so that offsets and rows come from the same ranges.
    """
    checkpoint_dir(df.sparkSession)
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.desc(order_col) if descending else F.asc(order_col)
    r = df.repartitionByRange(parts, key).withColumn("__rp", F.spark_partition_id()).checkpoint()
    totals = r.groupBy("__rp").agg(*[F.sum(v).alias(f"__t_{v}") for v in value_cols])
    wp = Window.orderBy("__rp").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__rp", *[F.coalesce(F.sum(f"__t_{v}").over(wp), F.lit(0)).alias(f"__o_{v}")
                                     for v in value_cols])
    wl = Window.partitionBy("__rp").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    out = r.join(F.broadcast(offsets), "__rp")
    out = out.withColumns({f"{v}_before": F.col(f"__o_{v}") + F.coalesce(F.sum(v).over(wl), F.lit(0))
                           for v in value_cols})
    return out.drop("__rp", *[f"__o_{v}" for v in value_cols])


def global_rank(df: DataFrame, order_cols: list[str], parts: int | None = None) -> DataFrame:
    """Add ``__rank`` (0-based) in a total order of ``order_cols`` without a single-task window:
    a range-partitioned sort, per-partition counts as offsets, a row number inside each partition.

    The partitioned rows are stored in the checkpoint folder: a second shuffle of a cached input
    would draw other range boundaries than the one that the offsets come from.
    """
    checkpoint_dir(df.sparkSession)
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = df.repartitionByRange(parts, *order_cols).withColumn("__p", F.spark_partition_id()).checkpoint()
    counts = r.groupBy("__p").agg(F.count(F.lit(1)).alias("__c"))
    # one row per partition, so one window over all of them is small
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offs = counts.select("__p", F.coalesce(F.sum("__c").over(before), F.lit(0)).alias("__off"))
    w = Window.partitionBy("__p").orderBy(*order_cols)
    return (r.join(F.broadcast(offs), "__p")
            .withColumn("__rank", F.col("__off") + F.row_number().over(w) - 1).drop("__p", "__off"))


def binary_counts(df: DataFrame, pred: Column, truth: Column) -> DataFrame:
    """rows, tp, fp, tn, fn, accuracy, precision, recall and F1 with guarded denominators."""
    c = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & truth).alias("tp"),
        F.count_if(pred & ~truth).alias("fp"),
        F.count_if(~pred & ~truth).alias("tn"),
        F.count_if(~pred & truth).alias("fn"),
    )
    p = F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))
    r = F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))
    return c.select(
        "rows", "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp") + F.col("tn"), F.col("rows")).alias("accuracy"),
        p.alias("precision"), r.alias("recall"),
        (F.lit(2.0) * p * r / F.greatest(p + r, F.lit(1e-8))).alias("f1"),
    )


def roc_points(df: DataFrame, score: str, truth: str) -> DataFrame:
    """One ROC / precision-recall point per distinct score used as threshold (positive when
    score >= threshold): threshold, tp, fp, fpr, tpr, precision, and the class totals."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(truth) == 1).alias("pos"), F.count_if(F.col(truth) != 1).alias("neg"))
    acc = running_totals(per, "threshold", ["pos", "neg"], descending=True)
    totals = df.select(F.struct(F.count_if(F.col(truth) == 1).alias("P"),
                                F.count_if(F.col(truth) != 1).alias("N"))).scalar()
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    return acc.select(
        "threshold", "pos", "neg", "pos_before", tp.alias("tp"), fp.alias("fp"),
        totals["P"].alias("positives"), totals["N"].alias("negatives"),
        F.try_divide(fp, totals["N"]).alias("fpr"), F.try_divide(tp, totals["P"]).alias("tpr"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )


def roc_auc(df: DataFrame, score: str, truth: str) -> DataFrame:
    """positives, negatives and the trapezoid area under the ROC curve (0.5 when a class is absent).

    Area = sum over distinct scores of neg * (positives above + pos / 2) / (P * N),
    which equals the trapezoid rule with tied scores as a diagonal segment.
    """
    pts = roc_points(df, score, truth)
    agg = pts.agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("neg") * (F.col("pos_before") + F.col("pos") / 2.0)).alias("area"),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.coalesce(F.col("positives"), F.lit(0)) == 0) | (F.coalesce(F.col("negatives"), F.lit(0)) == 0),
               F.lit(0.5)).otherwise(F.col("area") / (F.col("positives") * F.col("negatives"))).alias("auc"),
    )


def class_grid(df: DataFrame, truth: str, pred: str, base_classes: Sequence[int]) -> DataFrame:
    """All (true, predicted) pairs over the fixed classes plus every class seen on either axis."""
    seen = df.select(F.array_union(F.collect_set(truth), F.collect_set(pred)).alias("s"))
    base = F.array(*[F.lit(c) for c in base_classes])
    classes = seen.select(F.array_distinct(F.array_union(base, F.col("s"))).alias("c"))
    return classes.select(F.explode("c").alias("true_label"), F.col("c")).select(
        "true_label", F.explode("c").alias("predicted_label"))


def confusion(df: DataFrame, truth: str, pred: str, base_classes: Sequence[int]) -> DataFrame:
    """Counts by true and predicted class with zero cells."""
    cells = df.groupBy(F.col(truth).alias("true_label"), F.col(pred).alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("count"))
    grid = class_grid(df, truth, pred, base_classes)
    return grid.join(cells, ["true_label", "predicted_label"], "left").select(
        F.col("true_label").cast("int"), F.col("predicted_label").cast("int"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def class_report(cells: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support from confusion cells, plus accuracy and
    macro and weighted averages (a zero denominator gives 0)."""
    tp = cells.where(F.col("true_label") == F.col("predicted_label")).select(
        F.col("true_label").alias("cls"), F.col("count").alias("tp"))
    sup = cells.groupBy(F.col("true_label").alias("cls")).agg(F.sum("count").alias("support"))
    predn = cells.groupBy(F.col("predicted_label").alias("cls")).agg(F.sum("count").alias("predicted"))
    per = tp.join(sup, "cls").join(predn, "cls")
    prec = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    per = per.select("cls", prec.alias("precision"), rec.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
    rows = per.select(F.col("cls").cast("string").alias("name"), "precision", "recall", "f1",
                      F.col("support").cast("bigint").alias("support"))
    tot = per.agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("n"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp"), F.col("n")), F.lit(0.0))
    extra = tot.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("name"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("macro avg").alias("name"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support")),
        F.struct(F.lit("weighted avg").alias("name"),
                 F.coalesce(F.try_divide(F.col("wp"), F.col("n")), F.lit(0.0)).alias("precision"),
                 F.coalesce(F.try_divide(F.col("wr"), F.col("n")), F.lit(0.0)).alias("recall"),
                 F.coalesce(F.try_divide(F.col("wf"), F.col("n")), F.lit(0.0)).alias("f1"),
                 F.col("n").cast("bigint").alias("support")),
    )).alias("r")).select("r.*")
    return rows.unionByName(extra)


def regression_errors(df: DataFrame, pred: Column, actual: Column) -> DataFrame:
    """n, MSE, RMSE, MAE and R^2 = 1 - SSE/SST (NULL when SST = 0) in one aggregate."""
    e = pred - actual
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        (F.var_pop(actual) * F.count(actual)).alias("sst"),
    )
    return a.select(
        F.col("n").cast("bigint"), "mse", F.sqrt("mse").alias("rmse"), "mae",
        F.when(F.col("sst") > 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )


def softmax(logits: Column) -> Column:
    """Softmax of an array column, shifted by its maximum for stability."""
    m = F.array_max(logits)
    ex = F.transform(logits, lambda x: F.exp(x - m))
    s = F.aggregate(ex, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(ex, lambda x: x / s)


def argmax(arr: Column) -> Column:
    """0-based index of the largest entry (lowest index on ties)."""
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def log_softmax(logits: Column) -> Column:
    m = F.array_max(logits)
    lse = m + F.ln(F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - m)))
    return F.transform(logits, lambda x: x - lse)


def cross_entropy(logits: Column, label: Column, smoothing: float, classes: int) -> Column:
    """-sum_c q_c ln softmax_c with q = (1 - e) on the label plus e / classes on every class."""
    ls = log_softmax(logits)
    e = float(smoothing)
    return -F.aggregate(
        F.transform(ls, lambda x, i: x * (F.when(i == label, F.lit(1.0 - e)).otherwise(F.lit(0.0))
                                          + F.lit(e / classes))),
        F.lit(0.0), lambda acc, x: acc + x)
