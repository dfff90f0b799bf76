import os

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tessera.session import scratch_path
from tessera.sources.tables import read_table
from tessera.streaming import conversations as cv
from tests.conftest import assert_matches_sql, table_folder


def split_into_files(src: str, dest: str, parts: int) -> list[str]:
    """Cut one table into ``parts`` files in stored order; returns the file paths in order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def arrive(paths: list[str], folder: str) -> None:
    """Make files visible to the stream source one by one, in order."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_conversation_history_resumes_and_equals_whole_table(spark, tmp_path):
    folder = table_folder("odd")
    src = os.path.join(folder, "conversations.parquet")
    # shuffle the arrival order so that earlier turns often arrive after later ones
    table = pq.read_table(src)
    shuffled = str(tmp_path / "shuffled.parquet")
    pq.write_table(table.take(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows)), shuffled)
    parts = split_into_files(shuffled, str(tmp_path / "all"), 5)
    incoming = str(tmp_path / "incoming")
    base = scratch_path(spark, "test-conversations")
    sink = cv.history_sink(os.path.join(base, "history"))
    arrive(parts[:2], incoming)
    cv.run_conversations(spark, incoming, sink, os.path.join(base, "checkpoint"))
    arrive(parts[2:], incoming)
    cv.run_conversations(spark, incoming, sink, os.path.join(base, "checkpoint"))
    assert_matches_sql(sink.current(spark).select(*cv.KEYS, "history"), cv.HISTORY_SQL, folder)


def test_conversation_history_small_case(spark):
    rows = [(1, 2, "user", "b"), (1, 1, "user", "a"), (1, 1, "user", "a"), (1, 1, "assistant", "x"),
            (2, None, None, "z"), (2, 0, "user", None)]
    df = spark.createDataFrame(rows, cv.TURNS_SCHEMA)
    # run the state function directly over one batch per conversation
    out = {}
    for conv in (1, 2):
        pdf = df.where(F.col("conv_id") == conv).toPandas()

        class Fresh:
            exists = False
            get = None

            def update(self, v):
                self.v = v
        for got in cv.advance((conv,), iter([pdf]), Fresh()):
            for r in got.itertuples(index=False):
                out[(r.conv_id, None if pd.isna(r.turn) else int(r.turn), r.role, r.text)] = r.history
    assert out[(1, 1, "assistant", "x")] == ""
    assert out[(1, 1, "user", "a")] == "assistant: x"
    assert out[(1, 2, "user", "b")] == "assistant: x\nuser: a"
    assert out[(2, 0, "user", None)] == ""
    assert out[(2, None, None, "z")] == "user: "
