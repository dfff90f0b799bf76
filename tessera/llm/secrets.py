"""Secret scans with an incremental blob ledger.

A text is addressed by the SHA-256 of its content, so any number of paths and versions with the same
text are one blob. The ledger records which rules, each with a version, have been run on which blob
and what they found. A scan runs only the rules that a blob hasn't seen yet, writes their findings to
the ledger, and joins the findings back to every path. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_KEY_LINE = r"-----%s [A-Z ]{0,40}PRIVATE KEY-----"
#: A key's lines may be indented, quoted or joined by written-out line ends. Repetition is possessive, so long keys need no deep stack.
_KEY_LINES = (r"""(?:(?:[\s>#*|"',;]|\\[nrt])*+(?:(?:Proc-Type|DEK-Info|Comment|Version):[^\r\n\\]*+|[A-Za-z0-9+/]{16,}+=*+|[A-Za-z0-9+/]++=++"""
              r"""|[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n"'\\]|$))))*+""")
#: Secrets with a shape of their own. A private key runs to its last line, or over all lines that can belong to it where that is missing.
RULES = (
    *BASE_RULES,
    Rule("private_key", f"{_KEY_LINE % 'BEGIN'}(?:(?:[^-]++|-(?!----))*+{_KEY_LINE % 'END'}|{_KEY_LINES})", version=2),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)
FINDINGS = "array<struct<rule:string,start:long,end:long>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points, end exclusive, from what lies between and in them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(F.lit(rule.id).alias("rule"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(FINDINGS).alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step, lambda s: s["spans"])).otherwise(F.array().cast(FINDINGS))


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, created empty where there is none: a row for each blob and scan."""
    empty = spark.range(0).select(F.lit(None).cast("binary").alias("blob"), F.lit(None).cast("array<string>").alias("rules"),
                                  F.lit(None).cast(FINDINGS).alias("findings"))
    empty.write.mode("ignore").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def _blob(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def scan(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Run each rule on each text that hasn't seen it, and return the ledger.

    Equal texts are scanned once. A scan's rows are written in one job, so a failed scan leaves no
    part of itself and the next one repeats it.
    """
    known = open_ledger(docs.sparkSession, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    blobs = docs.select(_blob(text).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    blobs = blobs.join(known, "blob", "left").withColumn("todo", F.array_except(F.array(*[F.lit(r.id) for r in rules]), F.coalesce("seen", F.array().cast("array<string>"))))
    none = F.array().cast(FINDINGS)
    found = F.concat(*[F.when(F.array_contains("todo", r.id), find_spans(F.col("text"), r)).otherwise(none) for r in rules])
    blobs.where(F.size("todo") > 0).select("blob", F.col("todo").alias("rules"), found.alias("findings")).write.mode("append").parquet(ledger)
    return open_ledger(docs.sparkSession, ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text", into: str = "findings") -> DataFrame:
    """``docs`` with a column ``into``: kind, start and end of every secret, by start, then rule.

    A null text counts as empty. Rows with the same text get the same findings; findings of rules
    that aren't asked for, or of other versions of them, stay in the ledger. A column of ``docs``
    named ``into`` is replaced.
    """
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.id), F.struct(F.lit(i).alias("i"), F.lit(r.kind).alias("kind")))])
    ledgered = scan(docs, ledger, rules, text).where(F.size("findings") > 0).groupBy("blob").agg(F.flatten(F.collect_list("findings")).alias("found"))
    asked = F.filter("found", lambda x: x["rule"].isin([r.id for r in rules]))
    ranked = F.array_sort(F.transform(asked, lambda x: F.struct(x["start"].alias("start"), order[x["rule"]]["i"].alias("i"), x["end"].alias("end"), order[x["rule"]]["kind"].alias("kind"))))
    found = ledgered.select(F.col("blob").alias("_secret_blob"), F.transform(ranked, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("_secret_found"))
    empty = F.array().cast("array<struct<kind:string,start:long,end:long>>")
    return (docs.withColumn("_secret_blob", _blob(text)).join(found, "_secret_blob", "left")
            .withColumn(into, F.coalesce("_secret_found", empty)).drop("_secret_blob", "_secret_found"))


def redact_secrets(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mask``; overlapping secrets by one.

    All rows and columns stay, and texts without secrets are unchanged.
    """
    def step(state: Column, x: Column) -> Column:
        parts = F.array(F.substring(F.col("text"), state["at"].cast("int") + 1, (x["start"] - state["at"]).cast("int")), F.lit(mask))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"),
                        F.when(x["start"] >= state["at"], F.concat(state["parts"], parts)).otherwise(state["parts"]).alias("parts"))

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(F.col("text"), state["at"].cast("int") + 1, F.length("text")))

    spans = "_secret_spans"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(F.col("text"))
    return find_secrets(docs, ledger, rules, into=spans).withColumn("text", clean).select(*[F.col(f"`{c}`") for c in docs.columns])


def _joined(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a ledger of its own that starts empty."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, scratch_path(spark, "secret-ledger"))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(r.kind)).cast("long").alias(f"n_{r.kind}") for r in BASE_RULES]
    base = _joined(of(*[r.kind for r in BASE_RULES]))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), _joined(F.col("findings")).alias("spans"))
