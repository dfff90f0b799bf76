"""Phrases against a brute-force count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tessera.llm.phrases import find_phrases


def brute_force(rows, least, top=2000, covered=50):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {q for p, a in phrases.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= covered * count[q]}
        best = []
        for p in phrases.keys() - inner:
            score, k = min((1_000_000 * count[p] ** 2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["New", "york", "CITY", "é", "hot", "dog", "a", "of", "\x01x", "漢", "Ä"]
    texts = [("".join(rng.choice(words) + rng.choice([" "] * 9 + ["  ", "\t", ". ", ", ", "\n", "-"]) for _ in range(rng.randint(0, 60))), rng.choice(["en", "de", None, "und", "a\tb"])) for _ in range(800)]
    texts += [(None, "en"), ("", None), ("...", "fr"), ("New York City " * 5000, "en")] + [("one row many times", "en")] * 12
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in texts], "text string, lang string, n int, phrase string")
    for least, top, bits in ((10, 2000, 26), (3, 7, 16)):  # few slots let all pairs through
        assert sorted(map(tuple, find_phrases(docs, least, top, slot_bits=bits).collect())) == brute_force(texts, least, top)
    assert find_phrases(docs.limit(0)).count() == 0


def test_large_counts_are_exact(spark):
    from tessera.llm.phrases import _score

    n, left, right = 3_000_000_019, 3_000_000_000_000_037, 5_000_000_029
    got = spark.createDataFrame([(n, left, right)], "n long, l long, r long").select(_score("l", "r")).first()[0]
    assert got == 1_000_000 * n * n // (left * right)
