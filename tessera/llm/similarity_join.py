"""Join of texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with the same words are one class of copies and take part once. MinHash bands find candidate
pairs. Bayesian pruning then compares the two signatures a few values at a time and drops a pair as
soon as the posterior probability that it reaches the threshold falls below a tolerance. The pairs
that are left are verified on their whole sets of shingles.

All pairs of a bucket are tried. Their number grows with the square of the bucket's size, so they are
never rows: a large bucket is dealt into parts, a task compares two parts at a time, and only the texts
that have a candidate, and later a link, leave it. A pair counts in the first band that it shares.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import find_words, mix
from tessera.session import scratch_path

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 30, 6  # two texts at the threshold share no band with a probability of 0.0001
STEP = 20
PART, PART_SHINGLES = 512, 4_000_000  # texts and shingles in a part of a bucket, about
PAIRS = 1 << 16  # signatures compared at once
TOLERANCE = 1e-6
SALTS = np.random.default_rng(1).integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pd.Series, size: int = SHINGLE) -> Iterator[tuple[int, bytes, np.ndarray]]:
    """(position, digest of the words, hashes of all shingles) of each text that has a word.

    A text of fewer than ``size`` words has one shingle, made of all its words.
    """
    for block in find_words(texts, lower=True):
        at, hashes = block.windows(size)
        word_ends = np.cumsum(block.per_text())
        window_ends = np.cumsum(np.bincount(block.doc[at], minlength=len(word_ends)))
        word, window = 0, 0
        for i, (word_end, window_end) in enumerate(zip(word_ends.tolist(), window_ends.tolist())):
            if word_end > word:
                digest = hashlib.blake2b(block.hash[word:word_end].tobytes(), digest_size=16).digest()
                yield block.first + i, digest, hashes[window:window_end] if window_end > window else np.frombuffer(digest[:8], np.uint64)
            word, window = word_end, window_end


def least_values(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of sets of hashes, 16 bits each.

    The least hash of a large set starts with zeros, so the bits are taken after mixing all 64.
    """
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([mix(np.minimum.reduceat(values * salt, starts)) >> np.uint64(48) for salt in SALTS], axis=1).astype(np.uint16)


def band_keys(least: np.ndarray) -> np.ndarray:
    """The key of each band of the signatures; texts with the same key share a bucket."""
    bands = np.zeros((len(least), BANDS), np.uint64)
    for i in range(ROWS):
        bands = mix(bands * np.uint64(31) + least[:, i::ROWS])
    return bands.astype(np.int64)


def signatures(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, ref, words, size, signature, bands) of each text: its hash, digest of its words, number of shingles, MinHash values and band keys."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            where, digests, sets = zip(*found) if (found := list(shingles(batch["text"]))) else ((), (), ())
            least = np.empty((len(sets), len(SALTS)), np.uint16)
            for first in range(0, len(sets), 256):
                least[first:first + 256] = least_values(sets[first:first + 256])
            sizes = np.zeros(len(batch), np.int64)
            sizes[list(where)] = [len(x) for x in sets]
            rows = batch[["key", "ref"]].assign(words=None, size=sizes, signature=None, bands=None)
            for name, column in (("words", digests), ("signature", [x.tobytes() for x in least]), ("bands", list(band_keys(least)))):
                rows.iloc[list(where), rows.columns.get_loc(name)] = pd.Series(column, dtype=object).to_numpy()
            yield rows

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("ref"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"key {rows.schema['key'].dataType.simpleString()}, ref long, words binary, size long, signature binary, bands array<long>")


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE, most: int = len(SALTS)) -> list[int]:
    """For 0 to ``most`` compared values: the fewest matches with which a pair is still a candidate.

    With a uniform prior, m matches of n give a posterior probability of P(Binomial(n + 1, t) <= m)
    that the similarity is at least t.
    """
    out = []
    for n in range(most + 1):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def still_possible(left: np.ndarray, right: np.ndarray, least: list[int]) -> np.ndarray:
    """Whether each pair of signatures survives all steps of the comparison."""
    alive, matches = np.arange(len(left)), np.zeros(len(left), np.int64)
    for start in range(0, left.shape[1], STEP):
        part = slice(start, start + STEP)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(1)
        alive = alive[matches[alive] >= least[min(start + STEP, left.shape[1])]]
    out = np.zeros(len(left), bool)
    out[alive] = True
    return out


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared folder and read again."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def shingle_sets(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(id, copies, set) for texts (id, key, words, copies): all distinct shingle hashes, sorted, from docs (key, text).

    Other texts may have the same key; only the one with these words counts.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["words"].tolist()
            found = [(i, np.unique(x).tobytes()) for i, digest, x in shingles(batch["text"]) if digest == words[i]]
            yield batch.iloc[[i for i, _ in found]][["id", "copies"]].assign(set=[x for _, x in found])

    whole = docs.join(texts, "key").select("id", "copies", "words", "text")
    return whole.mapInPandas(run, "id long, copies long, set binary").dropDuplicates(["id"])


def whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Batches sorted by ``meeting``, cut anew so that no meeting is split, with the start and end of each."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        if batch is None:
            whole = rest
        elif len(batch):
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rest["meeting"].to_numpy(), rest["meeting"].iloc[-1]))
            whole, rest = rest.iloc[:last], rest.iloc[last:]
        else:
            continue
        if whole is not None and len(whole):
            meeting = whole["meeting"].to_numpy()
            starts = np.flatnonzero(np.r_[True, meeting[1:] != meeting[:-1]])
            yield whole, starts, np.append(starts[1:], len(whole))


def meetings(members: DataFrame) -> DataFrame:
    """Each text once for every part of its bucket that it is compared with, under the hash of the two parts.

    members: id, size, band, bucket. ``role`` is 0 where a part meets itself, else 1 in one part and 2 in the other.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / PART, F.sum("size") / PART_SHINGLES))
    buckets = members.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"), parts.alias("parts")).where("n > 1")
    dealt = members.join(buckets, ["band", "bucket"]).withColumn("part", F.pmod(F.shiftright(F.xxhash64("id", "band"), 20), "parts"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    role = F.when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    return met.select("id", "band", role.alias("role"), F.xxhash64("band", "bucket", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))


def candidates(met: DataFrame, threshold: float) -> DataFrame:
    """(meeting, id, others) of the texts left after pruning; ``others`` packs the ids that a text is to be verified with.

    met: id, band, role, meeting, signature.
    """
    least = least_matches(threshold)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, starts, ends in whole_groups(batches):
            ids, band, role = (batch[c].to_numpy() for c in ("id", "band", "role"))
            values = np.frombuffer(b"".join(batch["signature"]), np.uint16).reshape(len(batch), len(SALTS))
            keys, row = band_keys(values), np.arange(len(batch))
            end, second = np.repeat(ends, ends - starts), np.repeat(starts + np.add.reduceat((role < 2).astype(np.int64), starts), ends - starts)
            first = np.where(role == 0, row + 1, second)
            n = np.where(role == 2, 0, end - first)
            pairs = [(row[:0], row[:0])]
            for rows in np.split(row, np.searchsorted(np.cumsum(n), np.arange(PAIRS, n.sum(), PAIRS))):
                left = np.repeat(rows, n[rows])
                right = np.arange(len(left)) + np.repeat(first[rows] - np.cumsum(n[rows]) + n[rows], n[rows])
                new = ~((keys[left] == keys[right]) & (np.arange(BANDS) < band[left][:, None])).any(1)
                left, right = left[new], right[new]
                likely = still_possible(values[left], values[right], least)
                pairs.append((left[likely], right[likely]))
            left, right = map(np.concatenate, zip(*pairs))
            kept = np.unique(np.concatenate([left, right]))
            cuts = np.searchsorted(left, kept, "right")
            others = [ids[right[a:b]].tobytes() for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
            yield pd.DataFrame({"meeting": batch["meeting"].to_numpy()[kept], "id": ids[kept], "others": others})

    return met.repartition("meeting").sortWithinPartitions("meeting", "role").mapInPandas(run, "meeting long, id long, others binary")


def confirmed(likely: DataFrame, threshold: float) -> DataFrame:
    """(a, b, linked) for texts with a link: b is a text of the same group, linked counts the rows of all texts linked to a.

    likely: meeting, id, others, copies, set. A text has a row for each meeting in which it has links.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch, starts, ends in whole_groups(batches):
            all_ids, all_copies, group, linked = batch["id"].to_numpy(), batch["copies"].to_numpy(), batch["id"].to_numpy().copy(), np.zeros(len(batch), np.int64)
            for start, end in zip(starts.tolist(), ends.tolist()):
                ids, copies, links = all_ids[start:end], all_copies[start:end], linked[start:end]
                sets = batch["set"].iloc[start:end]
                size = sets.str.len().to_numpy(np.int64) // 8
                distinct, codes = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True)
                codes, held = np.split(codes, np.cumsum(size)[:-1]), np.zeros(len(distinct), bool)
                order, root = np.argsort(ids), np.arange(len(ids))
                for i, others in enumerate(batch["others"].iloc[start:end]):
                    if others:
                        who = order[np.searchsorted(ids, np.frombuffer(others, np.int64), sorter=order)]
                        held[codes[i]] = True
                        both = np.array([np.count_nonzero(held[codes[j]]) for j in who.tolist()])
                        held[codes[i]] = False
                        good = who[both >= threshold * (size[i] + size[who] - both)]
                        if len(good):
                            links[i] += copies[good].sum()
                            links[good] += copies[i]
                            root[np.isin(root, root[[i, *good]])] = root[i]
                group[start:end] = ids[root]
            yield pd.DataFrame({"a": all_ids, "b": group, "linked": linked})[linked > 0]

    return likely.repartition("meeting").sortWithinPartitions("meeting").mapInPandas(run, "a long, b long, linked long")


def linked_groups(links: DataFrame) -> DataFrame:
    """(id, comp) for all ids in links (a, b): each connected group gets one of its ids.

    Each round merges every id into its smallest neighbour and keeps the links between what is left.
    Ids are hashes, so a round leaves a fraction of them.
    """
    links, groups = links.select("a", "b"), None
    while True:
        both = links.union(links.select("b", "a"))
        up = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("up")), "parents")
        if groups is None:
            groups = up.toDF("id", "comp")
        else:
            groups = groups.join(up.toDF("comp", "up"), "comp", "left").select("id", F.coalesce("up", "comp").alias("comp"))
        links = links.join(up.toDF("a", "x"), "a").join(up.toDF("b", "y"), "b").where("x != y")
        links = stored(links.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "group-links")
        if links.isEmpty():
            return stored(groups, "groups")


def classified(docs: DataFrame, threshold: float, key: str, text: str) -> DataFrame:
    """(key, ref, class_id, copy_id, n_links, leads) for every row of ``docs``; ``leads`` marks the text that stands for its class."""
    rows = stored(signatures(docs, key, text), "signatures")
    texts = stored(rows.where("words IS NOT NULL AND key IS NOT NULL").groupBy("words").agg(
        F.min(F.struct("key", "ref")).alias("lead"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"), F.first("signature").alias("signature"),
        F.first("bands").alias("bands")), "texts")
    texts = texts.withColumn("id", F.xxhash64("words")).withColumn("key", F.col("lead.key"))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    met = meetings(texts.select("id", "size", F.posexplode("bands").alias("band", "bucket")))
    likely = stored(candidates(met.join(texts.select("id", "signature"), "id"), threshold), "candidates")
    sets = shingle_sets(source, likely.select("id").distinct().join(texts.select("id", "key", "words", "copies"), "id"))
    links = stored(confirmed(likely.join(sets, "id"), threshold), "links")
    groups = linked_groups(links)
    linked = links.groupBy(F.col("a").alias("id")).agg(F.sum("linked").alias("linked"))
    classes = texts.select("id", "lead", "words", "copies").join(groups, "id", "left").join(linked, "id", "left").withColumn("comp", F.coalesce("comp", "id"))
    first = classes.groupBy("comp").agg(F.min("lead").alias("first"))
    classes = classes.join(first, "comp").select("words", "first", "lead", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"))
    return rows.select("key", "ref", "words").join(classes, "words", "left").select(
        "key", "ref", F.coalesce("first.key", "key").alias("class_id"), F.coalesce("lead.key", "key").alias("copy_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce((F.col("key") == F.col("first.key")) & (F.col("ref") == F.col("first.ref")), F.lit(False)).alias("leads"))


def similar_texts(docs: DataFrame, threshold: float = THRESHOLD, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, class_id, copy_id, n_links) for every row of ``docs``.

    ``copy_id`` is the smallest key among texts with the same words, ignoring A-Z case, ``class_id``
    the smallest among all texts that links connect. ``n_links`` counts the other rows that are
    similar: its copies, and the rows of linked texts. A text without words, or null, is a class of
    its own. Different texts with the same key are compared like any others, but their classes can get the same id.
    """
    return classified(docs, threshold, key, text).select(F.col("key").alias(key), "class_id", "copy_id", "n_links")


def keep_first(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row of each class of similar texts, one with the smallest doc_id, with all columns.

    Different texts with the same doc_id count as different documents. Rows without a doc_id or without words stay.
    """
    first = classified(docs, threshold, "doc_id", "text").where("leads").select(F.col("key").alias("doc_id"), F.col("ref").alias("_ref")).distinct()
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True)) | F.col("doc_id").isNull()
    order = F.row_number().over(Window.partitionBy("doc_id", "_ref").orderBy("text"))
    worded = docs.where(~wordless).withColumn("_ref", F.xxhash64("text")).join(first, ["doc_id", "_ref"], "left_semi").withColumn("_turn", order)
    return worded.where("_turn = 1").select(*[F.col(f"`{c}`") for c in docs.columns]).unionByName(docs.where(wordless))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return similar_texts(spark.read.parquet(f"{folder}/documents.parquet"))
