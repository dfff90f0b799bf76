"""Shopper segmentation: k-means segments, k selection, personas and the full segmentation job."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cluster as cl
from tessera.operators import customers as cu
from tessera.operators import prep
from tessera.operators import quantiles as quant
from tessera.plans.points import micro_clusters, vectors
from tessera.plans.shoppers import shoppers
from tessera.sources.results import finish_job, read_settings

SEGMENT_FEATURES = ["age", "income", "spending_score", "purchase_frequency", "avg_order_value",
                    "days_since_last_purchase", "total_purchases", "online_visits"]


def feature_vectors(df: DataFrame, cols: list[str], key: str = "customer_id"):
    """Mean-impute and standardize (population sigma, zero as 1) the columns into one vector column."""
    num = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols])
    means = prep.column_means(num, cols)
    filled = prep.impute(num, means)
    stats = prep.standard_stats(filled, cols)
    return prep.standardize(filled, stats).select(key, F.array(*cols).alias("v")), means, stats


def kmeans_fit(spark: SparkSession, vecs: DataFrame, key: str, k: int, starts: int = 10, seed: int = 42):
    best = cl.multi_kmeans(vecs, "v", key, [k], starts, seed)[k]
    return best, cl.assign(vecs, "v", best["centres"])


def kmeans_segments_tables(spark: SparkSession, folder: str, k: int = 4, seed: int = 42):
    df = shoppers(spark, folder)
    vecs, means, stats = feature_vectors(df, SEGMENT_FEATURES)
    vecs = vecs.cache()
    best, labels = kmeans_fit(spark, vecs, "customer_id", k, 10, seed)
    rows = []
    for j, c in enumerate(best["centres"]):
        orig = [float(c[i] * stats[f][1] + stats[f][0]) for i, f in enumerate(SEGMENT_FEATURES)]
        rows.append((j, c.tolist(), orig, float(best["inertia"])))
    centres = spark.createDataFrame(rows, "cluster int, standardized array<double>, original array<double>, "
                                          "inertia double")
    return labels.select("customer_id", "cluster", "distance"), centres


def kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers partitioned into 4 k-means clusters of standardized profile features, best of 10 starts."""
    return kmeans_segments_tables(spark, folder)[0]


K_SCAN_SCHEMA = "k int, inertia double, silhouette double, calinski_harabasz double, best boolean"


def k_scan(spark: SparkSession, vecs: DataFrame, key: str, ks: list[int], starts: int = 10, seed: int = 42,
           squared: bool = False) -> tuple[list[dict], dict]:
    """Inertia, silhouette and Calinski-Harabasz of the best k-means run for every k, all runs together.

    ``squared`` takes the silhouette by squared distance, whose cost grows with the rows, not their square.
    """
    best = cl.multi_kmeans(vecs, "v", key, ks, starts, seed)
    lab = _all_labels(vecs, key, ks, best)
    sil = cl.squared_silhouettes(lab, "v", "labs") if squared else cl.silhouettes(lab, key, "v", "labs", None, seed)
    rows = []
    for i, k in enumerate(ks):
        m = cl.cluster_moments(lab.select("v", F.col("labs")[i].alias("c")), "v", "c")
        rows.append({"k": k, "inertia": float(best[k]["inertia"]), "silhouette": sil[i],
                     "calinski_harabasz": cl.calinski_harabasz(m)})
    top = max(r["silhouette"] for r in rows)
    first = next(r["k"] for r in rows if r["silhouette"] == top)
    for r in rows:
        r["best"] = r["k"] == first
    return rows, best


def _all_labels(vecs: DataFrame, key: str, ks: list[int], best: dict) -> DataFrame:
    """Vectors with an array of labels, one per k (nearest centre, ties to the lowest)."""
    cents = [best[k]["centres"] for k in ks]

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            out = pdf[[key, "v"]].copy()
            out["labs"] = list(cl.nearest_labels(x, cents))
            yield out

    return vecs.select(key, "v").mapInPandas(run, f"{key} long, v array<double>, labs array<long>").cache()


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    """k-means of the vectors for k = 2..10 scored by inertia, silhouette and Calinski-Harabasz."""
    vecs = vectors(spark, folder).select("vec_id", "v").cache()
    rows, _ = k_scan(spark, vecs, "vec_id", list(range(2, 11)))
    return spark.createDataFrame([tuple(r.values()) for r in rows], K_SCAN_SCHEMA)


PERSONA_FEATURES = SEGMENT_FEATURES + ["rfm_score"]


def persona(age, income, spending, visits) -> F.Column:
    a = F.when(age < 30, "Young customers").when(age < 50, "Middle-aged customers").otherwise("Senior customers")
    i = F.when(income > 70000, "High-income").when(income > 40000, "Middle-income").otherwise("Lower-income")
    s = F.when(spending > 60, "High spenders").when(spending > 40, "Moderate spenders").otherwise("Low spenders")
    v = F.when(visits > 20, "Highly engaged").when(visits > 10, "Moderately engaged").otherwise("Low engagement")
    return F.concat_ws(" | ", a, i, s, v)


def targeting(income) -> F.Column:
    return (F.when(income > 70000, "Premium segment").when(income > 40000, "Mid-market segment")
            .otherwise("Budget-conscious segment"))


# Offer, message and channels for each income tier; pass a table of your own to ``persona_tables``.
STRATEGIES = {
    "Premium segment": ("First access to new lines", "Made to last, chosen for you", "Account manager; Catalogue"),
    "Mid-market segment": ("Points on repeat orders", "More from every order", "Newsletter; App notices"),
    "Budget-conscious segment": ("Lower price from the second item on", "Plan ahead and pay less", "App notices; Receipts"),
}


def persona_tables(spark: SparkSession, folder: str, k: int = 4, seed: int = 42,
                   strategies: dict[str, tuple[str, str, str]] = STRATEGIES):
    df = shoppers(spark, folder)
    scored = df.join(cu.customer_scores(df).select("customer_id", "rfm_score"), "customer_id")
    vecs, _, _ = feature_vectors(scored, PERSONA_FEATURES)
    vecs = vecs.cache()
    best, labels = kmeans_fit(spark, vecs, "customer_id", k, 10, seed)
    assign = labels.select("customer_id", "cluster")
    j = df.join(assign, "customer_id")
    total = df.select(F.count(F.lit(1))).scalar()
    prof = j.groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("age").alias("mean_age"),
        F.avg("income").alias("mean_income"), F.avg("spending_score").alias("mean_spending"),
        F.avg("online_visits").alias("mean_visits"))
    prof = prof.select("cluster", "customers", (F.lit(100.0) * F.col("customers") / total).alias("pct"),
                       "mean_age", "mean_income", "mean_spending", "mean_visits",
                       persona(F.col("mean_age"), F.col("mean_income"), F.col("mean_spending"),
                               F.col("mean_visits")).alias("persona"),
                       targeting(F.col("mean_income")).alias("targeting"))
    strat = spark.createDataFrame([(t, o, m, c) for t, (o, m, c) in strategies.items()],
                                  "targeting string, offers string, messages string, channels string")
    return {"profiles": prof, "assignments": assign, "strategies": prof.join(F.broadcast(strat), "targeting"),
            "vectors": vecs}


def persona_segmentation_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Four shopper segments with size, share, mean attributes, persona and targeting.

    Under ``path`` it saves these ``profiles``, the ``assignments``, the ``strategies`` of each segment and
    the quality of ``k_scan`` for 2 to 10 segments.
    """
    t = persona_tables(spark, folder)
    rows, _ = k_scan(spark, t.pop("vectors"), "customer_id", list(range(2, 11)), squared=True)
    t["k_scan"] = spark.createDataFrame([tuple(r.values()) for r in rows], K_SCAN_SCHEMA)
    return finish_job(spark, "persona-job", t, "profiles", path)


def rfm_measures(df: DataFrame) -> DataFrame:
    """(customer_id, r, f, m): days since the last purchase, purchase frequency and total spend."""
    return df.select("customer_id", F.col("days_since_last_purchase").alias("r"),
                     F.col("purchase_frequency").cast("double").alias("f"),
                     (F.col("total_purchases") * F.col("avg_order_value")).alias("m"))


def segmentation_features(df: DataFrame, edges: dict[str, list[float] | None] | None = None) -> DataFrame:
    """Per shopper: clv, engagement, risk and the quintile RFM code, next to the raw attributes.

    ``edges`` are the quintile edges of ``rfm_measures``, by default those of ``df``. With given edges,
    a shopper's features depend on no other row.
    """
    scores = cu.customer_scores(df).select("customer_id", "clv", "engagement", "risk")
    codes = cu.rfm_codes(rfm_measures(df), "r", "f", "m", edges).select("customer_id", F.col("rfm_code").cast("double").alias("rfm_score"))
    return df.join(scores, "customer_id").join(codes, "customer_id")


CLUSTER_FEATURES = ["age", "income", "spending_score", "purchase_frequency", "avg_order_value", "total_purchases",
                    "online_visits", "mobile_app_usage", "customer_satisfaction", "rfm_score", "clv", "engagement",
                    "risk"]


def segmentation_tables(spark: SparkSession, folder: str, seed: int = 42, max_clusters: int = 8,
                        micro: int = 200) -> dict:
    """Run configuration: seed and max_clusters.

    Candidates are k-means for k = 2..max_clusters, and density-based and Ward groups of the centres
    of ``micro`` small clusters. The best silhouette over all customers wins, the first on ties.
    Each candidate is a list of centres with their segments, and so is the saved model.
    """
    df = shoppers(spark, folder)
    edges = cu.quintile_edges(rfm_measures(df), ["r", "f", "m"])
    feats = segmentation_features(df, edges).cache()
    num = feats.select("customer_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    means = prep.column_means(num, CLUSTER_FEATURES)
    filled = prep.impute(num, means)
    fences = prep.quartile_fences(filled, CLUSTER_FEATURES)
    stats = prep.standard_stats(prep.winsorize(filled, fences), CLUSTER_FEATURES)
    vecs = segment_vectors(feats, means, fences, stats).cache()
    ks = list(range(2, max_clusters + 1))
    km = cl.multi_kmeans(vecs, "v", "customer_id", ks, 10, seed)
    small = cl.multi_kmeans(vecs, "v", "customer_id", [micro], 1, seed)[micro]["centres"]
    weights = np.zeros(len(small))
    for r in cl.assign(vecs, "v", small, "micro").groupBy("micro").count().collect():
        weights[r["micro"]] = r["count"]
    small, weights = small[weights > 0], weights[weights > 0]
    merges = cl.ward_merges(small, weights)
    candidates = {f"kmeans_{k}": (km[k]["centres"], np.arange(len(km[k]["centres"]))) for k in ks}
    candidates["density"] = small, cl.density_groups(small)
    candidates |= {f"ward_{k}": (small, cl.cut_tree(len(small), merges, k)) for k in ks}
    lab = nearest_segments(vecs, list(candidates.values())).cache()
    scores = cl.squared_silhouettes(lab, "v", "segments")
    search = spark.createDataFrame([(n, float(s)) for n, s in zip(candidates, scores)], "candidate string, silhouette double")
    best = int(np.argmax(scores))
    winner = list(candidates)[best]
    seg = lab.select("customer_id", F.col("segments")[best].cast("int").alias("segment"))
    centres = spark.createDataFrame([(c.tolist(), int(s)) for c, s in zip(*candidates[winner])], "centre array<double>, segment int")
    return {"profiles": segment_profiles(feats.join(seg, "customer_id")), "assignments": seg, "search": search,
            "centres": centres, "winner": winner, "seed": seed, "max_clusters": max_clusters,
            "rfm_edges": edges, "means": means, "fences": fences, "stats": stats}


def segment_vectors(feats: DataFrame, means: dict, fences: dict, stats: dict) -> DataFrame:
    """(customer_id, v): features filled, clamped to their fences and standardized."""
    num = feats.select("customer_id", *[F.col(c).cast("double").alias(c) for c in CLUSTER_FEATURES])
    clamped = prep.winsorize(prep.impute(num, means), fences)
    return prep.standardize(clamped, stats).select("customer_id", F.array(*CLUSTER_FEATURES).alias("v"))


def nearest_segments(vecs: DataFrame, models: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(customer_id, v, segments): for each model the segment of the nearest centre."""
    def run(batches):
        for pdf in batches:
            x = np.stack(pdf["v"].to_numpy()) if len(pdf) else np.empty((0, len(CLUSTER_FEATURES)))
            nearest = cl.nearest_labels(x, [centres for centres, _ in models])
            found = [segments[nearest[:, i]] for i, (_, segments) in enumerate(models)]
            yield pdf.assign(segments=list(np.stack(found, axis=1).astype(np.int64)))

    return vecs.mapInPandas(run, "customer_id long, v array<double>, segments array<long>")


def assign_segments(df: DataFrame, path: str) -> DataFrame:
    """(customer_id, segment) of shopper profiles by the model that ``segmentation_job`` saved.

    A profile's segment depends on the profile and the model alone; missing values count as the saved means.
    A customer that the model wasn't fitted on gets the segment of the nearest centre, density-based ones included.
    """
    spark = df.sparkSession
    run = read_settings(spark, path)
    rows = spark.read.parquet(f"{path}/centres").collect()
    model = np.array([r["centre"] for r in rows]), np.array([r["segment"] for r in rows])
    vecs = segment_vectors(segmentation_features(df, run["rfm_edges"]), run["means"], run["fences"], run["stats"])
    return nearest_segments(vecs, [model]).select("customer_id", F.col("segments")[0].cast("int").alias("segment"))


def segment_profiles(j: DataFrame) -> DataFrame:
    total = j.select(F.count(F.lit(1))).scalar()

    # median and 75th percentile of each measure within its segment, from one ranked pass
    qs = quant.column_quantiles(j, ["clv", "risk", "engagement"], [0.5, 0.75], by=["segment"]).groupBy(
        "segment").agg(*[F.max(F.when(F.col("column_name") == c, F.col("q"))).alias(a)
                         for c, a in [("clv", "qc"), ("risk", "qr"), ("engagement", "qe")]])
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"), F.avg("clv").alias("mean_clv"),
        F.avg("engagement").alias("mean_engagement"), F.avg("risk").alias("mean_risk"),
        F.avg("loyalty_program").alias("loyalty_rate"), F.avg("premium_member").alias("premium_rate"),
    ).join(qs, "segment", "left")

    def label(mean, q):
        return F.when(F.col(mean) > F.col(q)[1], "high").when(F.col(mean) > F.col(q)[0], "medium").otherwise("low")

    return g.select("segment", "customers", (F.lit(100.0) * F.col("customers") / total).alias("pct_customers"),
                    "mean_clv", "mean_engagement", "mean_risk", "loyalty_rate", "premium_rate",
                    label("mean_clv", "qc").alias("value_tier"), label("mean_risk", "qr").alias("risk_tier"),
                    label("mean_engagement", "qe").alias("engagement_tier"))


def segmentation_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Customer segments with size, share, mean value, engagement, risk and their tiers.

    Under ``path`` it saves these ``profiles``, the ``assignments``, the ``search`` scores of all
    candidates, and the model with its preparation.
    """
    return finish_job(spark, "segmentation-job", segmentation_tables(spark, folder), "profiles", path)
