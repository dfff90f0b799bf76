"""Running transcripts of chat conversations, kept as turns arrive out of order.

Each conversation's distinct turns are buffered in per-conversation state, sorted by turn,
role and text (missing values last). When a batch adds turns to a conversation, every turn
at or after the first insertion point gets its history re-rendered and is upserted into the
sink, so the sink always equals the computation over everything seen so far. Work and state
are spread over conversations; one conversation's state is its own turns.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.session import scratch_path
from tessera.sources.tables import stream_files, stream_path
from tessera.streaming.sinks import KeyedSink, run_to_end

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HISTORY_SCHEMA = "conv_id bigint, turn bigint, role string, text string, history string"
STATE_SCHEMA = "turns string"
KEYS = ["conv_id", "turn", "role", "text"]

# The same transcripts computed over the whole table, for checking the stream.
HISTORY_SQL = """
WITH d AS (SELECT DISTINCT conv_id, turn, role, text FROM conversations)
SELECT conv_id, turn, role, text,
       coalesce(string_agg(coalesce(role, '') || ': ' || coalesce(text, ''), chr(10)
                ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST)
                OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS history
FROM d
"""


def _sort_key(row: tuple) -> tuple:
    turn, role, text = row
    return (turn is None, turn if turn is not None else 0, role is None, role or "", text is None, text or "")


def _render(row: tuple) -> str:
    return f"{row[1] or ''}: {row[2] or ''}"


def _none(v):
    return None if v is None or (isinstance(v, float) and v != v) else v


def advance(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Merge a conversation's new turns into its buffer and emit the rows whose history changed."""
    conv_id = key[0]
    known = [tuple(r) for r in json.loads(state.get[0])] if state.exists else []
    seen = set(known)
    fresh = []
    for pdf in batches:
        turns = [_none(v) for v in pdf["turn"].astype(object)]
        for t, r, x in zip(turns, pdf["role"].astype(object), pdf["text"].astype(object)):
            row = (None if t is None else int(t), _none(r), _none(x))
            if row not in seen:
                seen.add(row)
                fresh.append(row)
    if not fresh:
        return
    rows = sorted(known + fresh, key=_sort_key)
    first = min(rows.index(r) for r in fresh)
    rendered = [_render(r) for r in rows]
    history = "\n".join(rendered[:first])
    out = []
    for i in range(first, len(rows)):
        out.append((conv_id, rows[i][0], rows[i][1], rows[i][2], history))
        history = rendered[i] if i == 0 else history + "\n" + rendered[i]
    state.update((json.dumps(rows),))
    yield pd.DataFrame(out, columns=["conv_id", "turn", "role", "text", "history"]).astype({"turn": "Int64"})


def history_updates(turns: DataFrame) -> DataFrame:
    """Streaming frame of (conv_id, turn, role, text, history) rows changed by each trigger."""
    return turns.groupBy("conv_id").applyInPandasWithState(
        advance, HISTORY_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def history_sink(path: str) -> KeyedSink:
    return KeyedSink(path, KEYS, HISTORY_SCHEMA)


def run_conversations(spark: SparkSession, turns_path: str, sink: KeyedSink, checkpoint: str,
                      files_per_trigger: int | None = None) -> None:
    """Process every turn file available now; a later call resumes from ``checkpoint``."""
    stream = stream_files(spark, turns_path, TURNS_SCHEMA, files_per_trigger)
    run_to_end(history_updates(stream).writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint)


def stream_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Transcript history of every distinct turn after streaming the whole conversation table."""
    base = scratch_path(spark, "conversations")
    sink = history_sink(os.path.join(base, "history"))
    run_conversations(spark, stream_path(folder, "conversations"), sink, os.path.join(base, "checkpoint"))
    return sink.current(spark).select(*KEYS, F.col("history"))
