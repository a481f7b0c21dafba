"""Fill-in-the-middle texts against a direct construction, and their way back; texts are made up."""

from __future__ import annotations

import hashlib
import random

from berthwise.llm import fill_middle


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, plain, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    if not text or plain % 100 >= 90 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(text), "plain", None, None, text
    prefix, suffix = "<P>" + text[:a], "<S>" + text[b:]
    form = "spm" if order % 100 < 20 else "psm"
    return len(text), form, a, b - a, (suffix + prefix if form == "spm" else prefix + suffix) + "<M>" + text[a:b]


def sha(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_training_texts_and_their_way_back(spark, monkeypatch):
    monkeypatch.setattr(fill_middle, "PIECE_CHARS", 7)
    rng = random.Random(2)
    texts = ["".join(rng.choice("ab <>PSMé😀\n") for _ in range(rng.choice((1, 2, 9, 80)))) for _ in range(150)]
    texts += [None, "", "has <S> inside", "x" * 40_000, texts[3], texts[3]]
    rows = [(i, t, "psm") for i, t in enumerate(texts)] + [(None, "no id", "?"), (None, "no id", "?"), (3, texts[3], "?")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)

    pieces = fill_middle.training_pieces(documents, partitions=4)
    written = sorted(tuple(r) for r in fill_middle.training_texts(pieces).fillna(-1).collect())
    want = [(doc_id, *expected(doc_id, text)) for doc_id, text, _ in rows]
    assert written == sorted(tuple(-1 if x is None else x for x in r) for r in want)

    digests = fill_middle.round_trip_digests(pieces).collect()
    got = sorted((-1 if r["doc_id"] is None else r["doc_id"], r["output_sha256"], r["restored_sha256"]) for r in digests)
    assert got == sorted((-1 if i is None else i, sha(expected(i, t)[-1]), sha(t)) for i, t, _ in rows)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    pieces = fill_middle.training_pieces(nothing)
    assert fill_middle.training_texts(pieces).count() == 0
    assert fill_middle.round_trip_digests(pieces).count() == 0
