import numpy as np

from tessera.llm.vector_search import top_k


def test_every_cell_is_searched_on_many_partitions(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(-60, 60, (400, 6)).astype(float)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<double>")
    # merged shuffle partitions would bring groups together that are dealt apart on larger tables
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_k(vectors, vectors.where("vec_id % 20 = 0")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = {}
    for q in range(0, len(x), 20):
        score = x @ x[q]
        order = [i for i in np.lexsort((np.arange(len(x)), -score)) if i != q][:5]
        expected |= {(q, rank): (i, score[i]) for rank, i in enumerate(order, 1)}
    assert got == expected
