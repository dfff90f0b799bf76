"""Personal data against a plain search with Python's regular expressions.

All addresses and numbers here are made up for the tests or are well-known sample numbers.
"""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import personal_data as finder


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_search(text: str | None) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    rules = (("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.group().split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15))
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m)]


def spans(frame):
    return {r["doc_id"]: [tuple(x)[:3] for x in r["personal_data"]] for r in frame.collect()}


def test_base_detectors_equal_plain_search(spark):
    rng = random.Random(1)
    alphabets = ["0123.", "a.@-1", "0 -", "+0123 ().-", "a@.b_+%é", "0123456789 -+.@a(😀"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 120))) for _ in range(3000)]
    texts += [None, "", "4111 1111 1111 1111", "é 10.0.0.1", "x@y.example, +1 (555) 555-0100", "a@b.c_d@e.f"]
    got = spans(finder.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), finder.BASE_DETECTORS))
    assert [got[i] for i in range(len(texts))] == [plain_search(t) for t in texts]


@pytest.mark.parametrize(("text", "kinds"), [
    ("pay to DE89 3704 0044 0532 0130 00 IS MY", ["bank_account"]), ("GB82WEST12345698765432.", ["bank_account"]), ("DE89370400440532013001", []),
    ("call 743-555-0123 today", ["local_phone"]), ("item 743-555-0123", []), ("amex card 378282246310005", ["short_card"]), ("378282246310005", []),
    ("SSN: 123-45-6789", ["social_security"]), ("123-45-6789", []),
])
def test_checksums_and_context(spark, text, kinds):
    found = finder.find_personal_data(spark.createDataFrame([(text,)], "text string")).first()["personal_data"]
    assert [x["kind"] for x in found] == kinds


def test_long_texts_clashing_columns_and_masks(spark):
    rows = [(1, "ab.c@d.example " * 3000, "a", "x"), (1, "ab.c@d.example " * 3000, "a", "x"), (2, "1" * 300_000, None, None), (3, "see a@b.example or +1 555 555 0100!", "b", None), (4, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `personal_data` string, kind string")
    found = finder.find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "personal_data", "kind"] and found.count() == 5
    assert spans(found)[1] == [("email", 15 * i, 15 * i + 14) for i in range(3000)]
    masked = finder.mask_personal_data(docs)
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert masked.columns == docs.columns and texts[3] == "see [email] or [phone]!" and texts[2] == rows[2][1] and texts[4] is None
    assert finder.find_personal_data(docs.limit(0)).count() == 0
