"""Personal data in texts: patterns propose spans, checksums confirm them, and words near them adjust the score.

Every detector has a score of its own. Words that usually stand beside such data raise it, words that
stand beside other numbers lower it, and a span counts if its score reaches the threshold. All work is done by
DataFrame functions in one pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a bank account number by country.
ACCOUNT_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21, "CR": 22, "CY": 28, "CZ": 24,
    "DE": 22, "DK": 18, "DO": 28, "EE": 20, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28,
    "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20, "LV": 21,
    "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29,
    "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}
#: Characters before a span, and after it, in which context words count.
BEFORE, AFTER = 48, 24
NOT_PERSONAL = r"(?i)\b(isbn|issn|version|serial|invoice|order|article|item|part)\b"
THRESHOLD = 0.5


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def has_digits(least: int, most: int) -> Callable[[Column], Column]:
    """A check for the number of digits in a match."""
    return lambda match: F.length(_digits(match)).between(least, most)


def passes_luhn(least: int, most: int) -> Callable[[Column], Column]:
    """A check for the number of digits and their Luhn checksum."""
    return lambda match: has_digits(least, most)(match) & F.call_function("luhn_check", _digits(match))


def is_address(match: Column) -> Column:
    """No part of an IPv4 address is above 255."""
    part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return match.rlike(rf"^{part}(\.{part}){{3}}$")


def passes_mod_97(match: Column) -> Column:
    """The remainder of a bank account number, its first four characters moved to the end and letters counted from 10, is 1."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _account_pattern() -> str:
    by_length: dict[int, list[str]] = {}
    for country, length in ACCOUNT_LENGTHS.items():
        by_length.setdefault(length, []).append(country)
    kinds = "|".join(rf"(?:{'|'.join(c)})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in sorted(by_length.items()))
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{kinds})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Detector:
    """Leftmost non-overlapping matches of ``pattern`` that pass ``check``.

    A match has ``score``, 0.3 more if ``context`` matches near it, and 0.3 less near words of other numbers.
    A ``firm`` detector's score never falls below its own.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    score: float
    context: str
    firm: bool = False


#: In a pattern, a run is tried from its first character alone: later ones can't match where that doesn't. So the time grows with the text.
BASE_DETECTORS = (
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), 0.7, r"(?i)mail|contact|write|@", True),
    Detector("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}+", is_address, 0.5, r"(?i)\b(ip|host|server|address|login|from)\b", True),
    Detector("card", r"[0-9](?:[\x20-]?+[0-9]){15,}+", passes_luhn(16, 19), 0.6, r"(?i)card|visa|credit|debit|payment", True),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", has_digits(8, 15), 0.6, r"(?i)phone|tel|call|mobile|fax|whatsapp", True),
)
#: Bank accounts count by their checksum; shorter card numbers, phone numbers without a country and social security numbers only with a context word.
DETECTORS = (
    *BASE_DETECTORS,
    Detector("bank_account", _account_pattern(), passes_mod_97, 0.8, r"(?i)iban|account|konto|cuenta|compte"),
    Detector("short_card", r"(?<![0-9][\x20-]?)[0-9](?:[\x20-]?+[0-9]){12,14}+(?![\x20-]?[0-9])", passes_luhn(13, 15), 0.3, r"(?i)card|visa|amex|credit|debit"),
    Detector("local_phone", r"(?<![0-9A-Za-z+(.-])(?<!\+[0-9]{1,3}[\x20.-]{1,2})(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9A-Za-z-])",
             lambda m: F.lit(True), 0.3, r"(?i)phone|\btel|call|mobile|fax|whatsapp"),
    Detector("social_security", r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])",
             lambda m: F.lit(True), 0.3, r"(?i)\bssn\b|social security"),
)
SPANS = "array<struct<kind:string,start:long,end:long,score:double>>"
#: Matches that are handled together, so that lists of spans grow in short steps.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def detect(text: Column, detector: Detector, threshold: float = THRESHOLD) -> Column:
    """Spans of one detector in code points, end exclusive, with their scores, by start."""
    pattern = F.lit(detector.pattern)

    def parts(gaps: Column) -> Column:
        return F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"), F.slice(gaps, 2, F.size(gaps)).alias("next"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        before = F.right(F.concat(state["tail"], F.right(x["gap"], F.lit(BEFORE))), F.lit(BEFORE))
        near = F.concat_ws(" ", before, F.left(x["next"], F.lit(AFTER)))
        raised = F.when(near.rlike(detector.context), 0.3).otherwise(0.0)
        lowered = F.lit(0.0) if detector.firm else F.when(near.rlike(NOT_PERSONAL), 0.3).otherwise(0.0)
        score = F.round(F.least(F.lit(detector.score) + raised - lowered, F.lit(1.0)), 2)
        span = F.struct(F.lit(detector.kind).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
        counts = x["match"].isNotNull() & detector.check(x["match"]) & (score >= threshold)
        return F.struct(end.alias("at"), before.alias("tail"), F.when(counts, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def block(found: Column, state: Column, i: Column) -> Column:
        first = F.struct(state["at"].alias("at"), state["tail"].alias("tail"), F.array().cast(SPANS).alias("spans"))
        done = F.aggregate(F.slice(found, i * BLOCK + 1, F.lit(BLOCK)), first, step)
        return F.struct(done["at"].alias("at"), done["tail"].alias("tail"), F.array_append(state["blocks"], done["spans"]).alias("blocks"))

    def spans(found: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
        return F.flatten(F.aggregate(blocks, start, lambda state, i: block(found, state, i), lambda state: state["blocks"]))

    return F.when(text.rlike(detector.pattern), _let(_let(F.split(text, pattern, -1), parts), spans)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, threshold: float = THRESHOLD,
                       text: str = "text", into: str = "personal_data") -> DataFrame:
    """``docs`` with a column ``into``: kind, start, end and score of all personal data, by detector, then start.

    A null text counts as empty and has none. Repeated rows stay, each with its findings. Spans of different
    detectors may overlap. A column of ``docs`` named ``into`` is replaced.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    return docs.withColumn(into, F.concat(*[detect(whole, d, threshold) for d in detectors]))


def mask_personal_data(docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; of overlapping spans, the first one's kind.

    All rows and columns stay, and texts without personal data are unchanged.
    """
    spans = "_personal_spans"

    def step(state: Column, x: Column) -> Column:
        gap = F.substr(F.col("text"), (state["at"] + 1).cast("int"), (x["start"] - state["at"]).cast("int"))
        parts = F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), x["kind"], F.lit("]"))))
        return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(x["start"] >= state["at"], parts).otherwise(state["parts"]).alias("parts"))

    def rest(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substr(F.col("text"), (state["at"] + 1).cast("int")))

    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.when(F.size(spans) > 0, F.aggregate(ordered, start, step, rest)).otherwise(F.col("text"))
    return find_personal_data(docs, detectors, threshold, into=spans).withColumn("text", masked).drop(spans)


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans of the base detectors, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))

    def of(*kinds: str) -> Column:
        return F.filter("personal_data", lambda x: x["kind"].isin(*kinds))

    kinds = [d.kind for d in BASE_DETECTORS]
    counts = [F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_joined(of(*kinds)), 256).alias("base_sha256"), _joined(F.col("personal_data")).alias("spans"))
