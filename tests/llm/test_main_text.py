"""Main text extraction on held-out made-up layouts and on odd markup."""

from __future__ import annotations

import random

import pytest

from berthwise.llm import main_text
from berthwise.llm.dom import Page


@pytest.fixture(scope="module")
def trees(spark, small_dir):
    return main_text.fit_extractor(spark.read.parquet(f"{small_dir}/pages.parquet"), 60)


def test_held_out_layouts(trees):
    rng = random.Random(11)
    texts = [f"{'Some plain words to read here. ' * n}Number {n}." for n in range(1, 12)]
    right = 0
    for _ in range(100):
        page = Page(main_text.training_page(texts, rng))
        kept = main_text.decode(page.parents, trees.score(page.features()).tolist())
        right += all(k == want for k, want, text in zip(kept, page.keep, page.texts, strict=True) if text)
    assert right >= 90


def test_odd_pages(spark, trees):
    page = (
        "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First\n  part.<p>Second <b>part<br>ends</b>."
        "<script>if (a < b) '</p>'</script></article><div class='comments'><p>I disagree with all of this.</p></div></body>"
    )
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "plain text, no markup at all"), (1, "u", page)]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), trees).collect()
    text = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 5
    assert text[1] == "A & B\n\nFirst part.\n\nSecond part ends."
    assert (text[2], text[3]) == ("", "")
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def test_nothing_is_kept_inside_a_dropped_element():
    assert main_text.decode([-1, 0, 1, 1, 0], [1.0, -5.0, 2.0, 2.0, -1.0]) == [True, False, False, False, False]
    assert main_text.decode([-1, 0, 1, 1, 0], [1.0, -3.0, 2.0, 2.0, -1.0]) == [True, True, True, True, False]


def test_class_names_of_the_whole_page_say_nothing_about_its_parts(trees):
    words = "The harbour took in forty ships this week, more than ever before. " * 4
    article = f"<nav><a href=/>Home</a></nav><article><h1>Ships</h1><p>{words}</p><p>{words}</p></article>"
    plain, named = (Page(f"<html><body{names}>{article}</body></html>") for names in ("", " class='has-sidebar menu-open header-fixed'"))
    assert (plain.features() == named.features()).all()
    kept = main_text.decode(named.parents, trees.score(named.features()).tolist())
    assert [t.strip() for t, k in zip(named.texts, kept, strict=True) if t and k] == ["Ships", words.strip(), words.strip()]
