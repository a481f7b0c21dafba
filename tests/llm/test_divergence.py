"""Source comparison against a direct count in Python; texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from berthwise.llm import divergence

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text: str | None) -> list[str]:
    return [w.translate(LOWER) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def expected(rows: list[tuple], min_documents: int, top: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(terms(text))
        documents[lang or ""].update(set(terms(text)))

    def share(count: int, total: int) -> int:
        return 1 + 1_000_000_000 * (count + 2) // total

    def apart(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = [s for known, s in counts if known == lang]
        total = {s: sum(counts[lang, s][t] for t in kept) + 2 * len(kept) for s in sources}
        p = {s: {t: share(counts[lang, s][t], total[s]) for t in kept} for s in sources}
        words = sum(counts[lang, s][t] for s in sources for t in kept)
        q = {t: share(sum(counts[lang, s][t] for s in sources), words + 2 * len(kept)) for t in kept}
        for s in sources:
            pairs = {o: sum(apart(p[s][t], p[o][t]) for t in kept) for o in sources if o != s}
            own = {t: apart(p[s][t], q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]}
            for part, values, limit in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(values, key=lambda x: (-values[x], x.encode()))[:limit]
                out |= {(lang, s, part, x, values[x], i + 1) for i, x in enumerate(ranked)}
    return out


def made_up() -> list[tuple]:
    rng = random.Random(4)
    words = ["Haus", "haus", "hausboot", "été", "ÉTÉ", "a", "b", "x" * 700, "x" * 701, "x" * 700 + "y", "don't", "über-all", "12th"]
    rows = [
        (" ".join(rng.choices(words, k=rng.choice((0, 1, 5, 30)))), rng.choice(("de", "fr")), f"s{rng.randrange(5)}")
        for _ in range(120)
    ]
    return [*rows, *rows[:20], (None, "de", "s1"), ("", "xx", "s1"), ("Haus", "xx", None), ("only once", None, "s9"), ("Haus", None, None)]


def test_scores_equal_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_CELLS", 12)
    rows = made_up()
    documents = spark.createDataFrame([(*r, 1, "?") for r in rows], "text string, lang string, source string, rank int, term string")
    got = divergence.audit_sources(documents.repartition(4), min_documents=4, top_terms=3)
    assert got.count() == len({tuple(r) for r in got.collect()})
    assert {tuple(r) for r in got.collect()} == expected(rows, 4, 3)
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_words_sort_as_bytes_and_equal_ones_keep_their_order():
    rng = random.Random(1)
    words = [bytes(rng.choices(b"ab", k=rng.choice((1, 7, 8, 9, 16, 17, 300)))) for _ in range(500)]
    words += [b"a" * 256, b"a" * 257, b"a" * 256, b"a" * 600, b"a" * 600 + b"b"]
    ends = np.cumsum([len(w) for w in words])
    order, runs = divergence.sort_words(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    assert order.tolist() == sorted(range(len(words)), key=lambda i: words[i])
    assert len(runs) - 1 == len(set(words))


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 1, 10**14 + 7, 8 * 10**15]), 8 * 10**15 + 13
    assert divergence.shares(counts, np.array([total])).tolist() == [1 + 10**9 * int(c) // total for c in counts]
