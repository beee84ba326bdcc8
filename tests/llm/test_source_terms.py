"""Source comparison against one that holds all texts in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from starling.llm import source_terms

SCHEMA = "doc_id long, text string, lang string, source string, grp string, term string"
WORDS = ["Stone", "stone", "stone,", "(stone)", "sea-sea", "sea", "ÉTÉ", "été", "a1b", "b", "1984", "--", "日本 日本", "x y"]


def brute_force(rows, least, top):
    texts, uses, groups = defaultdict(Counter), defaultdict(Counter), set()
    lower = {i: i + 32 for i in range(65, 91)}
    for text, lang, source in rows:
        counts = Counter(re.findall(source_terms.TERM, (text or "").translate(lower)))
        groups.add((lang or "", source or ""))
        texts[lang or ""].update(counts.keys())
        uses[lang or "", source or ""].update(counts)
    out = set()

    def shares(counts, kept):
        size = sum(counts[t] for t in kept) + 5 * len(kept)
        return {t: 1 + 10**9 * (counts[t] + 5) // size for t in kept}

    for lang, source in groups:
        kept = [t for t, n in texts[lang].items() if n >= least]
        others = {s: shares(uses[lang, s], kept) for k, s in groups if k == lang}
        own, whole = others.pop(source), shares(sum((uses[g] for g in groups if g[0] == lang), Counter()), kept)
        pairs = [(sum(abs(own[t] - q[t]) for t in kept), s) for s, q in others.items()]
        terms = [(own[t] - whole[t], t) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:None if part == "pair" else top]
            out |= {(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("least,part_bytes", [(1, 1 << 25), (9, 1 << 25), (12, 100), (500, 1 << 25)])
def test_comparison_equals_brute_force(spark, monkeypatch, least, part_bytes):
    monkeypatch.setattr(source_terms, "PART_BYTES", part_bytes)
    monkeypatch.setattr(source_terms, "BLOCK_TERMS", 3)
    rng = random.Random(least)
    rows = [(" ".join(rng.choices(WORDS, k=rng.randrange(9))), rng.choice(["en", "fr", None, ""]),
             rng.choice(["web", "web", "book", None])) for _ in range(120)]
    rows += [(None, "en", "silent"), ("", None, None), ("stone " * 5000, "fr", "long"), *rows[:9]]
    docs = spark.createDataFrame([(i % 50, *r, "own", "own") for i, r in enumerate(rows)], SCHEMA).repartition(3)
    got = source_terms.compare_sources(docs, least, top=4)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, least, 4)


def test_no_documents(spark):
    assert source_terms.compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0
