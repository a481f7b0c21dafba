"""Personal data against a plain scan with Python's regular expressions; all data is made up."""

from __future__ import annotations

import random
import re

import pytest

from berthwise.llm import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SCHEMA = "doc_id long, text string, row long, hits string"


def right_check_digit(digits: str) -> bool:
    doubled = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str | None) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and right_check_digit(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((kind, *m.span()))
    return found


def spans(rows) -> list[list[tuple]]:
    return [[tuple(s) for s in r["spans"]] for r in rows]


def random_texts() -> list[str]:
    """Texts in which addresses and numbers touch, break off and run into each other."""
    rng = random.Random(5)
    parts = ["a", "x_y", "@", ".", "+", "-", " ", "  ", "(", ")", "\n", "é", "😀", "7", "25", "255", "256", "0001"]
    parts += ["me@mail.example", "10.0.0.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49"]
    return ["".join(rng.choice(parts) for _ in range(rng.choice((3, 12, 60)))) for _ in range(400)]


def test_strict_spans_equal_a_plain_scan(spark):
    texts = [
        *random_texts(),
        None,
        "",
        "a@b.com_x@y.z",
        "x" * 30_000 + "1" * 30_000,
        "1 2 " * 10_000,
        "12 345 " * 10_000,
        "a@" + "b." * 20_000 + "c",
        "+1" + " (" * 10_000,
    ]
    documents = spark.createDataFrame([(i, t, 1, "?") for i, t in enumerate(texts)], SCHEMA)
    found = personal_data.find_personal_data(documents).orderBy("doc_id").collect()
    strict = [[s[:3] for s in row if s[3]] for row in spans(found)]
    assert strict == [plain_spans(t) for t in texts]


@pytest.fixture(scope="module")
def letters(spark):
    texts = [
        "Please call (555) 010-2485 today",
        "Contact: john.doe (at) mail dot com soon",
        "write to jane [at] example [dot] org",
        "Tel 0171 555 12345",
        "Dear Dr. Maria Example, we",
        "look at example.com now",
        "order 2023-0101-12345 was sent",
        "Licensed under the Apache License, see the General Public License",
    ]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").orderBy("doc_id")


def test_classifier_adds_what_labelers_agree_on(letters):
    found = personal_data.find_personal_data(letters).orderBy("doc_id").collect()
    kinds = [[s["kind"] for s in r["spans"]] for r in found]
    assert kinds == [["phone"], ["email"], ["email"], ["phone"], ["name"], [], [], []]
    assert found[0]["spans"][0]["start"] == 12 and found[0]["spans"][0]["end"] == 26


def test_many_candidates_of_one_sort_do_not_turn_the_labelers(spark):
    texts = ["Licensed under the Apache License"] * 500 + ["mail me@mail.example"] * 20
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [len(s) for s in spans(personal_data.find_personal_data(documents).orderBy("doc_id").collect())] == [0] * 500 + [1] * 20


def test_rows_without_id_and_repeated_rows_keep_their_own_spans(spark):
    rows = [(None, "at 10.0.0.1"), (None, "at 10.0.0.1"), (7, "none here"), (7, "10.0.0.2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, len(r["spans"])) for r in personal_data.find_personal_data(documents).collect())
    assert found == [(0, 1), (0, 1), (7, 0), (7, 1)]
    assert personal_data.find_personal_data(documents.limit(0)).count() == 0
