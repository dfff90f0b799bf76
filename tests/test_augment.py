import numpy as np
from pyspark.sql import functions as F

from tessera.operators import tensors as te
from tessera.plans import vectors
from tests.conftest import table_folder


def test_copies_count_original_and_partition_independence(spark):
    folder = table_folder("odd")
    out = vectors.augment_tensors(spark, folder, copies=3)
    src = {r.vec_id: list(r.embedding) for r in vectors.embeddings(spark, folder).collect()
           if r.embedding is not None and len(r.embedding) == 64}
    rows = out.collect()
    assert len(rows) == 4 * len(src)
    assert {(r.vec_id, r.copy) for r in rows} == {(v, c) for v in src for c in range(4)}
    for r in rows:
        assert len(r.pixels) == 64 and all(np.isfinite(r.pixels))
        if r.copy == 0:
            assert np.allclose(r.pixels, src[r.vec_id])
    changed = sum(1 for r in rows if r.copy > 0 and not np.allclose(r.pixels, src[r.vec_id]))
    assert changed > 0.9 * 3 * len(src)
    again = {(r.vec_id, r.copy): list(r.pixels) for r in vectors.augment_tensors(spark, folder, copies=3).collect()}
    assert all(np.allclose(again[(r.vec_id, r.copy)], r.pixels) for r in rows)


def test_flip_only_is_an_exact_mirror(spark):
    img = np.arange(12, dtype=float)
    df = spark.createDataFrame([(i, img.tolist()) for i in range(40)], "k bigint, px array<double>")
    out = te.augment(df, "px", "k", channels=1, height=3, width=4, copies=2, pad=0, max_rotate_deg=0.0,
                     max_shear=0.0, brightness=0.0, contrast=0.0).where(F.col("copy") > 0).collect()
    mirror = img.reshape(3, 4)[:, ::-1].ravel()
    kinds = {"same" if np.allclose(r.px, img) else "mirror" if np.allclose(r.px, mirror) else "other" for r in out}
    assert kinds == {"same", "mirror"}
