"""The prefix tree of conversations, peeled from its deepest turns to its root.

A node stands for all conversations that begin with the same turns. Peeling starts at the greatest depth: the
conversations that end there form its nodes. Each node then loses its last turn and meets, one level
higher, the other nodes with the same remaining turns and the conversations that end there. So every node is found
and summed up in one step, and each level handles only what still differs.

Most conversations share only their first turns. The first ``levels`` levels are regrouped by Spark one at a time,
so a beginning that many conversations share is summed up before it is shuffled. Turns below that are peeled inside
tasks, for each node at that depth by itself. A conversation that shares none of them needs no grouping at all.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path

LEVELS = 8
#: Most turns below one node that a task peels by itself; beyond it more levels are regrouped by Spark.
TASK_TURNS = 200_000
#: Conversation ids of one range of this size, as a power of two, are joined to one text before they are digested.
ID_BITS = 8
ROOT = bytes(16)
NO_ENDS = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_nodes(turns: DataFrame) -> DataFrame:
    """The node of every turn: a digest of the turn and the node before it, with the turn's depth and length."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "digest")
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), turn.alias("digest"), F.length(text).cast("long").alias("length"))
    rows = rows.select("conv_id", F.row_number().over(order).alias("depth"), F.lead("conv_id").over(order).isNull().alias("ends"), "digest", "length")

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node = ROOT
        for batch in batches:
            nodes, parents = [], []
            for depth, digest in zip(batch["depth"], batch["digest"]):
                parents.append(ROOT if depth == 1 else node)
                node = hashlib.blake2b(parents[-1] + digest, digest_size=16).digest()
                nodes.append(node)
            yield batch.drop(columns="digest").assign(node=nodes, parent=parents)

    return rows.sortWithinPartitions("conv_id", "depth").mapInPandas(chain, "conv_id long, depth int, ends boolean, length long, node binary, parent binary")


def ended_conversations(ends: DataFrame) -> DataFrame:
    """For each node at which conversations end: the smallest of them, how many, and a digest of their ids in ascending order."""
    block = F.shiftright("conv_id", ID_BITS)
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = ends.groupBy("node", "depth", block.alias("block")).agg(F.min("conv_id").alias("conv_id"), F.count("conv_id").alias("n_convs"), ids.alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, sha = None, None
        for batch in batches:
            done = []
            for node, depth, conv_id, n, ids in zip(*(batch[c] for c in ("node", "depth", "conv_id", "n_convs", "ids"))):
                if current is None or node != current[0]:
                    if current is not None:
                        done.append((*current, sha.hexdigest()))
                    current, sha = [node, depth, conv_id, n], hashlib.sha256(ids.encode())
                else:
                    current[3] += n
                    sha.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=columns)
        if current is not None:
            yield pd.DataFrame([(*current, sha.hexdigest())], columns=columns)

    columns = ["node", "depth", "conv_id", "n_convs", "ends_sha256"]
    return blocks.repartition("node").sortWithinPartitions("node", "block").mapInPandas(digest, "node binary, depth int, conv_id long, n_convs long, ends_sha256 string")


def _peel(turns: pd.DataFrame) -> pd.DataFrame:
    """All nodes below one node, from the turns of the conversations that pass it."""
    place = {(c, d): i for i, (c, d) in enumerate(zip(turns["conv_id"], turns["depth"]))}
    node, parent, length = (turns[c].tolist() for c in ("node", "parent", "length"))
    ended = defaultdict(list)
    for i, row in enumerate(zip(turns["depth"], turns["ends"], turns["conv_id"], turns["n_convs"], turns["ends_sha256"])):
        if row[1]:
            ended[row[0]].append((node[i], (row[2], row[3], 0, 0, 0, row[4])))
    done, alive = [], []
    for depth in range(int(turns["depth"].max()), int(turns["depth"].min()) - 1, -1):
        level: dict[bytes, tuple] = {}
        for key, new in (*alive, *ended[depth]):
            old = level.get(key)
            level[key] = new if old is None else (min(old[0], new[0]), *(a + b for a, b in zip(old[1:5], new[1:5])), old[5] or new[5])
        alive = []
        for key, (conv_id, n, children, leaves, saved, sha) in level.items():
            at = place[conv_id, depth]
            leaves, saved = leaves if children else 1, saved + (n - 1) * length[at]
            done.append((conv_id, depth, key, parent[at], n, children, leaves, saved, sha))
            alive.append((parent[at], (conv_id, n, 1, leaves, saved, None)))
    return pd.DataFrame(done, columns=["conv_id", "depth", "node", "parent", *SUMS, "ends_sha256"])


def _below(turns: DataFrame, ended: DataFrame, levels: int) -> tuple[DataFrame, DataFrame]:
    """Turns below the first ``levels``, one row for each turn of a group of equal conversations, and how many each node at that depth holds."""
    tops = turns.where(F.col("depth") == levels).select("conv_id", F.col("node").alias("top"))
    rows = turns.where(F.col("depth") > levels).join(ended.select("conv_id", "n_convs", "ends_sha256"), "conv_id").join(tops, "conv_id")
    held = rows.groupBy("top").agg(F.count("*").alias("turns"), F.sum(F.when(F.col("ends"), F.col("n_convs"))).alias("convs"))
    return rows, held


def _last(path: str, back: int) -> Column:
    return F.coalesce(F.try_element_at(path, F.lit(-back))["node"], F.lit(ROOT))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, levels: int = LEVELS, task_turns: int = TASK_TURNS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one at depth 0.

    Turns (conv_id, turn, role, text) are ordered by turn, nulls first; equal ones by role, then by a digest of the text.
    Turns are the same if role and text are; a null role or text is empty. Repeated rows are repeated turns. Rows
    without a conv_id are left out, and other columns have no effect. ``conversations`` may name conversations (conv_id) that have no turns.

    Returns conv_id, the smallest conversation that begins so; depth; parent_conv_id, null for the root; n_convs;
    n_children; n_leaves, the nodes without children at or below this one; saved_tokens, the characters of turns that need no
    second copy at or below it; ends_sha256, a digest of the ascending ids of the conversations that end here; and
    the keys ``node`` and ``parent``. Without conversations there are no rows.
    """
    spark, path = turns.sparkSession, scratch_path(turns.sparkSession, "conversation-tree")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    nodes = saved(turn_nodes(turns), "turns")
    ends = nodes.where("ends").select("conv_id", "node", "depth")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select("conv_id", F.lit(ROOT).alias("node"), F.lit(0).alias("depth")))
    ended = saved(ended_conversations(ends), "ended")

    deepest = ended.agg(F.max("depth")).first()[0] or 0
    while levels < deepest:
        below, held = _below(nodes, ended, levels)
        if not held.where((F.col("convs") > 1) & (F.col("turns") > task_turns)).head(1):
            break
        levels *= 2
    paths = nodes.where(F.col("depth") <= levels).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "node", "length"))).alias("path"))
    ended = saved(ended.join(paths, "conv_id", "left").withColumn("path", F.coalesce("path", F.array().cast(paths.schema["path"].dataType))), "paths")

    columns = ["conv_id", "depth", "node", "parent", *SUMS, "ends_sha256"]
    done, alive = [], None
    if levels < deepest:
        below = below.join(held.select("top", "convs"), "top")
        alone = below.where("convs = 1").select(
            "conv_id", "depth", "node", "parent", "n_convs", F.when(F.col("ends"), 0).otherwise(1).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("ends"), F.col("ends_sha256")).alias("ends_sha256"))
        schema = "conv_id long, depth int, node binary, parent binary, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
        shared = below.where("convs > 1").groupBy("top").applyInPandas(_peel, schema)
        done.append(saved(alone.unionByName(shared), "below"))
        alive = done[0].where(F.col("depth") == levels + 1).join(ended.select("conv_id", "path"), "conv_id")
    for depth in range(min(levels, deepest), -1, -1):
        level = ended.where(F.col("depth") == depth).select("path", "conv_id", "n_convs", *[F.lit(0).cast("long").alias(c) for c in SUMS[1:]], "ends_sha256")
        if alive is not None:
            rest = alive.select(F.slice("path", 1, depth).alias("path"), "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256"))
            level = level.unionByName(rest)
        level = level.groupBy(_last("path", 1).alias("node")).agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS], F.max("ends_sha256").alias("ends_sha256"))
        length = F.coalesce(F.try_element_at("path", F.lit(-1))["length"], F.lit(0))
        level = level.withColumn("n_leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves"))).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * length)
        alive = saved(level.withColumn("depth", F.lit(depth)).withColumn("parent", _last("path", 2)), f"level-{depth}")
        done.append(alive)

    tree = done[0].select(columns)
    for level in done[1:]:
        tree = tree.unionByName(level.select(columns))
    top = alive.first()
    parents = tree.where("n_children > 0 AND depth > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    # children of the root need no join; there may be very many of them
    joined = tree.where("depth > 1").join(parents, "parent", "left").unionByName(tree.where("depth <= 1").withColumn("above", F.when(F.col("depth") == 1, F.lit(top and top["conv_id"]).cast("long"))))
    return joined.select("conv_id", "depth", F.col("above").alias("parent_conv_id"), *SUMS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"), "node", "parent")
