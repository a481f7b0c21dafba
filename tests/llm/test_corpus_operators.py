"""Corpus operators against brute-force versions on small made-up texts with odd rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from berthwise.llm import contamination, dom, language, mixing, near_sets, passages, quality, sharding, site_lines, substrings

SCHEMA = "doc_id long, text string, lang string, source string, size string, key string, shard string"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so") for b in ("", "dan", "fel", "gor", "His", "jup", "t,")]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    made = [" ".join(rng.choice(VOCABULARY) for _ in range(rng.choice((1, 4, 40, 90, 200)))) for _ in range(60)]
    made += [None, "", " \n\t ", "é" * 150, "same " * 120, "x" * 5000, made[5], made[5]]
    for _ in range(20):  # near copies, and passages carried into other texts
        copy = rng.choice(made[:60]).split()
        copy[rng.randrange(len(copy))] = "altered"
        made.append(" ".join(copy))
        made.append(" ".join([*made[rng.randrange(60)].split()[:30], *rng.choice(made[:60]).split()[:50]]))
    return made


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ("ab", "cd", None)[i % 3], ("s1", "s2", None, "s3")[i % 4], "?", "?", "?") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(documents, nothing, texts):
    count = Counter(tuple(w[i : i + 35]) for w in map(words, texts) for i in range(len(w) - 34))
    got = {r["doc_id"]: r for r in passages.remove_repeated_passages(documents).collect()}
    for doc_id, text in enumerate(texts):
        w = words(text)
        gone = {j for i in range(len(w) - 34) if count[tuple(w[i : i + 35])] > 1 for j in range(i, i + 35)}
        assert got[doc_id]["n_removed"] == len(gone)
        assert got[doc_id]["text"] == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_what_differs_amid_a_refrain_is_kept(spark):
    made = []
    for i in range(12):
        refrain = " ".join(f"w{i}x{j}" for j in range(9))
        made += [" ".join([refrain] * 6 + [f"only{i}{side}"] + [refrain] * 6) for side in "ab"]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs).collect()}
    assert got == {i: t.split()[54] for i, t in enumerate(made)}


def test_passages_may_have_more_words_than_there_are_characters():
    passage = np.arange(1, 1_200_001)
    numbers, first = np.concatenate([passage, [0], passage, [0]]), np.array([0, len(passage), 2 * len(passage) + 2])
    removed = np.arange(len(numbers)) < len(passage)
    assert (passages._occurrences(numbers, first, removed) == (numbers > 0)).all()


def test_repeated_strings_equal_brute_force(documents, nothing, texts):
    got = {r["doc_id"]: r for r in substrings.remove_repeated_strings(documents).collect()}
    seen: set[bytes] = set()
    for doc_id, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        assert got[doc_id]["n_removed"] == len(gone)
        assert bytes(got[doc_id]["kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert got[doc_id]["n_spans"] == sum(i - 1 not in gone for i in gone)
    assert substrings.remove_repeated_strings(nothing).count() == 0


def test_the_text_of_equal_regions_is_moved_once(spark):
    text = " ".join(VOCABULARY)
    docs = spark.createDataFrame([(i, text, i) for i in range(50)], "doc_id long, text string, key long")
    moved = substrings._regions_by_phrase(docs).where("length(region) > 0")
    assert [r["doc_id"] for r in moved.select("doc_id").distinct().collect()] == [0]


def test_merged_transforms_tell_equal_strings_apart(monkeypatch):
    monkeypatch.setattr(substrings, "_SHARD_BYTES", 300)
    rng = random.Random(1)
    parts = ["".join(rng.choice("ab") for _ in range(60)) for _ in range(4)]
    strings = sorted({"".join(rng.choice(parts) for _ in range(4)).encode() for _ in range(12)})
    classes, first = substrings.repeated_classes(strings)
    by_class: dict[int, set[bytes]] = {}
    for at, string in zip(first, strings, strict=True):
        for i in range(len(string) - 99):
            by_class.setdefault(int(classes[at + i]), set()).add(string[i : i + 100])
    assert all(len(x) == 1 for x in by_class.values())
    assert len(by_class) == len({s[i : i + 100] for s in strings for i in range(len(s) - 99)})


def test_near_duplicate_groups_equal_brute_force(documents, nothing, texts):
    sets = []
    for text in texts:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words(text)]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_sets.near_components(documents).collect()}
    assert got == {i: (len(x), g) for i, (x, g) in enumerate(zip(sets, group, strict=True))}
    assert near_sets.near_components(nothing).count() == 0


def test_shared_signatures_are_found_with_one_shuffle(spark):
    signed = spark.createDataFrame([(1, 7), (2, 7), (3, 7), (1, 8), (3, 9), (2, 9)], "set_key long, signature long")
    shared = near_sets.shared_signatures(signed)
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, shared.collect())) == [(1, 7, 1, 3), (2, 7, 1, 3), (2, 9, 2, 3), (3, 7, 1, 3), (3, 9, 2, 3)]


def groups_of(spark, made: list[str]) -> list[int]:
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    return [r["component_id"] for r in near_sets.near_components(rows).orderBy("doc_id").collect()]


def test_short_texts_at_the_threshold_are_linked(spark):
    made = []
    for i in range(400):  # three of four shingles in common
        text = [f"w{i}x{k}" for k in range(8)]
        made += [" ".join(text[:7]), " ".join(text)]
    assert groups_of(spark, made) == [i - i % 2 for i in range(len(made))]


def test_a_text_cut_short_by_a_quarter_is_linked(spark):
    # Of the 64 lowest shingle hashes these two have unusually few in common.
    text = [f"74.{k}" for k in range(1204)]
    assert groups_of(spark, [" ".join(text), " ".join(text[:904])]) == [0, 0]


def test_copies_like_few_of_a_large_family_join_it(spark):
    rng = random.Random(5)
    base = [f"b{k}" for k in range(204)]

    def altered(text: list[str], places: list[int], name: str) -> list[str]:
        return [f"{name}.{k}" if k in places else x for k, x in enumerate(text)]

    # A member differs from the base in 10 of 200 shingles, and a copy in 25; the copy is like those
    # few members that are altered in the same places, and shares no shingle with them alone.
    spots = list(range(5, 199, 5))
    made = []
    for i in range(300):
        places = rng.sample(spots, 5)
        made += [" ".join(altered(base, places[:2], f"m{i}")), " ".join(altered(base, places, f"c{i}"))]
    assert set(groups_of(spark, made)) == {0}


def test_benchmark_passages_equal_brute_force(spark, documents, nothing, texts):
    items = [("7", texts[2]), ("10", texts[3]), ("x", "kadan  LOFEL!"), ("e", ""), (None, "ka"), ("n", None), ("7", texts[2])]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def cut(t):
        return split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    phrases: dict[tuple[str, ...], set[str]] = {}
    for item, text in items:
        w = cut(text)
        for i in range(max(1, len(w) - 12)) if w and item else ():
            phrases.setdefault(tuple(w[i : i + 13]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (10**9, 100):  # one block of items, and several
        got = {r["doc_id"]: r for r in contamination.benchmark_hits(documents, benchmark, block).collect()}
        for doc_id, text in enumerate(texts):
            w, hit, found = cut(text), set(), set()
            for phrase, names in phrases.items():
                for i in range(len(w) - len(phrase) + 1):
                    if tuple(w[i : i + len(phrase)]) == phrase:
                        hit.update(range(i, i + len(phrase)))
                        found |= names
            row = got[doc_id]
            assert {j for s in row["spans"] or [] for j in range(s["start"], s["stop"])} == hit
            assert (row["n_words"], row["items"] or []) == (len(w), sorted(found))
    assert contamination.contamination(nothing, benchmark).count() == 0
    assert contamination.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_ledger_policies_and_ablations(spark, nothing):
    good = " ".join(f"word{i} and" for i in range(60))
    rows = [(1, good), (2, None), (3, "#one " * 80), (4, good.upper()), (5, good + "\n" + "a b c\n" * 2 + "a b c"), (5, good)]
    ledger = quality.quality_ledger(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    kept = {r["doc_id"] for r in ledger.where(quality.passes("web-1")).collect()}
    assert kept == {1, 5}
    repeated = ledger.where("doc_id = 5 and n_dup_lines = 2").first()
    assert repeated["n_repeat_words"] == 9
    cost = {r["rule"]: (r["failed"], r["only"]) for r in quality.ablations(ledger, "web-1").collect()}
    assert cost == {"few_words": (1, 1), "repeated_phrases": (1, 0), "symbols": (1, 0), "capitals": (1, 1)}
    assert quality.quality_ledger(nothing).count() == 0


def test_mix_meets_targets_and_repeats(documents, nothing, texts):
    rows = mixing.mix(documents).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(documents.repartition(5)).collect()))
    sizes = {i: len(words(t)) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == sizes
    targets = {r["source_size"]: r["target"] for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source_size, target in targets.items():
        mine = [r for r in rows if r["source_size"] == source_size]
        taken = sum(r["size"] * r["copies"] for r in mine)
        assert abs(taken - target) <= max(r["size"] for r in mine)
        assert max(r["copies"] for r in mine) <= 2 and target <= 2 * source_size + 1e-6
    assert mixing.mixed_documents(documents).count() == sum(r["copies"] for r in rows)
    assert mixing.mix(nothing).count() == 0


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark, nothing):
    rng = random.Random(2)
    rows = [(i, rng.choice(VOCABULARY) * rng.randint(1, 20) if i % 9 else "often seen") for i in range(3000)]
    rows += [(-1, None), (-2, ""), (1, "twice"), (1, "twice")]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0.02).collect()
    assert len(placed) == len(rows)
    total = sum(r["size"] for r in placed)
    assert total == sum(len((t or "").encode()) + 1 for _, t in rows)
    for shard in range(4):
        mine = [r for r in placed if r["shard"] == shard]
        assert abs(sum(r["size"] for r in mine) - total / 4) <= 0.05 * total / 4
        assert sorted(r["slot"] for r in mine) == list(range(len(mine)))
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_lines_of_many_sites_are_removed(spark, nothing):
    rows = [(i, f"own {i}\n shared by all \n\nkept", f"s{i}") for i in range(4)]
    rows += [(8, "own 8\ntwo sites", "s1"), (9, "two sites\ntwo sites", "s2"), (10, None, "s1"), (11, "", None), (12, "shared by all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in site_lines.remove_shared_lines(docs, min_sites=5).collect()}
    assert got[0] == ("own 0\n shared by all \n\nkept", 0)
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in site_lines.remove_shared_lines(docs).collect()}
    assert got[2] == ("own 2\n", 2)
    assert got[9] == ("two sites\ntwo sites", 0)
    assert (got[10], got[11], got[12]) == ((None, 0), ("", 0), ("", 1))
    assert site_lines.remove_shared_lines(nothing).count() == 0


def test_languages_are_told_apart_and_strangers_rejected(spark, nothing):
    rng = random.Random(4)
    kinds = {"aa": ["talo", "vesi", "kuusi", "metsä", "järvi"], "bb": ["straat", "gracht", "fiets", "brug", "huis"]}
    rows = [(i, " ".join(rng.choices(kinds[x], k=30)), x) for i, x in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_languages(docs)
    odd = [(1, "Kuusi talo, järvi"), (2, "fiets"), (3, None), (4, "12 + 3"), (5, "zzqqxx wvwvqz " * 20), (6, "")]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(odd, "doc_id long, text string"), models).collect()}
    assert [got[i]["lang_pred"] for i in (1, 2, 3, 4, 6)] == ["aa", "bb", "und", "und", "und"]
    assert [got[i]["accepted"] for i in range(1, 7)] == [True, True, False, False, False, False]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["lang_pred"] for r in language.identify(docs, language.fit_languages(nothing)).collect()} == {"und"}
    assert all(m.score(m.grams[-1]).max() < 0 for m in models.values())


def test_marks_and_emoji_are_no_letters_but_rare_letters_are(spark):
    models = language.fit_languages(spark.createDataFrame([("the ship", "en"), ("das Schiff", "de")], "text string, lang string"))
    texts = ["❤️", "\U0001f3f4\U000e0067\U000e0062\U000e007f", "́ 12", "\U00030000", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["lang_pred"] for r in language.identify(docs, models).orderBy("doc_id").collect()]
    assert found[:3] == ["und"] * 3 and found[3] in ("de", "en") and found[4] == "en"


def test_shared_lines_may_differ_in_white_space_around_them(spark):
    texts = [("\tAll rights reserved\nown one", "a"), ("own two\n All rights reserved\r", "b"), ("All rights reserved", "c")]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, source string")
    found = [r["text"] for r in site_lines.remove_shared_lines(docs).orderBy("doc_id").collect()]
    assert found == ["own one", "own two", ""]


def test_a_page_with_a_broken_declaration_is_still_parsed():
    assert "kept" in dom.Page("<p>kept</p><![foo]><p>too</p>").texts
