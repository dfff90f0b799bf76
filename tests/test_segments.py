import numpy as np
from pyspark.sql import functions as F
from tessera.plans import segments
from tessera.session import scratch_path
from tessera.streaming import segments as ss
from tests.conftest import table_folder


def test_kmeans_segments_laws(spark):
    f = table_folder("sf0.01")
    labels, centres = segments.kmeans_segments_tables(spark, f)
    got = labels.toPandas()
    vecs, _, _ = segments.feature_vectors(segments.shoppers(spark, f), segments.SEGMENT_FEATURES)
    x = vecs.toPandas().set_index("customer_id").loc[got.customer_id]
    x = np.stack(x.v.to_numpy())
    c = np.stack([np.array(r.standardized) for r in centres.orderBy("cluster").collect()])
    d = np.sqrt(((x[:, None, :] - c[None, :, :]) ** 2).sum(-1))
    assert (got.cluster.to_numpy() == np.argmin(d, axis=1)).all()
    assert np.allclose(got.distance.to_numpy(), d.min(axis=1))
    for j in range(4):
        members = x[got.cluster.to_numpy() == j]
        assert len(members) > 0
        assert np.abs(members.mean(axis=0) - c[j]).max() < 1e-4
    assert len(got) == segments.shoppers(spark, f).count()


def test_choose_k_has_one_best(spark):
    rows = segments.choose_k(spark, table_folder("sf0.01")).collect()
    assert [r.k for r in sorted(rows, key=lambda r: r.k)] == list(range(2, 11))
    assert sum(r.best for r in rows) == 1
    best = max(rows, key=lambda r: (r.silhouette, -r.k))
    assert best.best
    assert all(-1 <= r.silhouette <= 1 and r.inertia > 0 for r in rows)


def test_saved_segmentation_assigns_the_same_segments(spark):
    f, path = table_folder("sf0.01"), scratch_path(spark, "test-segments")
    rows = {r["segment"]: r for r in segments.segmentation_job(spark, f, path).collect()}
    feats = segments.segmentation_features(segments.shoppers(spark, f))
    saved = spark.read.parquet(f"{path}/assignments").toPandas().set_index("customer_id")["segment"]
    again = segments.assign_segments(segments.shoppers(spark, f), path).toPandas().set_index("customer_id")["segment"]
    assert (again.loc[saved.index] == saved).all() and len(again) == len(saved)
    few = saved.index[:3].tolist()
    for customer in few:
        alone = segments.shoppers(spark, f).where(F.col("customer_id") == customer)
        assert segments.assign_segments(alone, path).first()["segment"] == saved[customer]
    sink, checkpoint = ss.segment_sink(f"{path}-stream"), f"{path}-checkpoint"
    half = segments.shoppers(spark, f).withColumn("half", F.col("customer_id") % 2)
    incoming = f"{path}-incoming"
    for i in (0, 1):
        # the second run resumes after the first, and meets the first customers again
        part = half.where((F.col("half") == i) | F.col("customer_id").isin(few)).drop("half")
        part.coalesce(1).write.mode("append").parquet(incoming)
        ss.run_segments(spark, incoming, part.schema, path, sink, checkpoint)
    streamed = sink.current(spark).collect()
    assert {r.customer_id: r.segment for r in streamed} == saved.to_dict() and len(streamed) == len(saved)
    assert all(r[t] == rows[r.segment][t] for r in streamed for t in ss.TIERS)
    assert spark.read.parquet(f"{path}/search").count() == 15
    values = feats.select("customer_id", "clv", "engagement", "risk").toPandas().set_index("customer_id").astype(float)
    for segment, part in values.groupby(saved):
        for name, tier in (("clv", "value_tier"), ("engagement", "engagement_tier"), ("risk", "risk_tier")):
            half, high = part[name].quantile([0.5, 0.75])
            mean = part[name].mean()
            assert rows[segment][tier] == ("high" if mean > high else "medium" if mean > half else "low")


def test_segmentation_job_covers_every_customer(spark):
    f = table_folder("sf0.01")
    rows = segments.segmentation_job(spark, f).collect()
    assert sum(r.customers for r in rows) == segments.shoppers(spark, f).count()
    assert all(r.value_tier in ("high", "medium", "low") for r in rows)
    p = segments.persona_segmentation_job(spark, f).collect()
    assert len(p) == 4 and abs(sum(r.pct for r in p) - 100) < 1e-9
