"""Operators that compare documents with each other, against brute force on small and odd rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from idlescope.llm import decontamination, jaccard_join, line_dedup, substring_dedup, url_filter
from idlescope.llm.url_filter import Rule

SCHEMA = "doc_id LONG, text STRING, key STRING, n_words STRING, component_id STRING"


def changed(words: list[str], rng: random.Random, edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: groups of near copies, tiny texts, shared passages, nulls and copies."""
    rng = random.Random(3)
    out: list[str | None] = [None, "", " \n ", "one", "ONE", "a b c", "A b  c", "a b c d"]
    for size in (7, 9, 12, 30, 80, 150):
        base = [f"w{rng.randrange(400)}" for _ in range(size)]
        out += [" ".join(base)] * 2 + [changed(base, rng, e) for e in (1, 1, 1, 2, 3, 4, 5)]
        out.append(" ".join(base[: size - 1]))
    passage = " ".join(f"p{i}" for i in range(50))
    out += [f"{changed(['x'] * 40, rng, 40)} {passage} {changed(['y'] * 30, rng, 30)}" for _ in range(6)]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, "clash", "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], rows[20]], SCHEMA).repartition(3)


def shingles(text: str | None) -> frozenset:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
    size = min(5, len(words))
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


def test_similarity_groups_equal_brute_force(documents, texts):
    sets = [shingles(x) for x in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = jaccard_join.similarity_groups(documents).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        assert (r["n_shingles"], r["component_id"], r["key"]) == (len(sets[r["doc_id"]]), group[r["doc_id"]], "clash")
    assert jaccard_join.similarity_groups(documents.limit(0)).count() == 0


def test_light_and_heavy_sets_meet():
    for length in (0.0, 1.0, 30.0, 1e6):
        light = jaccard_join.heaviest_light(length)
        assert light >= 1
    assert jaccard_join.subset_sizes(4) == [4] and jaccard_join.subset_sizes(5) == [4, 5]


def test_repeated_passages_equal_brute_force(documents, texts):
    rows = [*texts, texts[20], texts[20]]
    words = [(x or "").split() for x in rows]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(words[: len(texts)]):
        gone = {j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(k, k + 35)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    got = substring_dedup.remove_repeats(documents).collect()
    assert len(got) == len(rows)
    assert all((r["n_words"], r["n_removed"], r["kept_text"]) == expected[r["doc_id"]] for r in got)
    assert substring_dedup.remove_repeats(documents.limit(0)).count() == 0


def test_repeated_chunks_stay_once(spark):
    block = "\n".join(f"shared line {i}" for i in range(30))
    rows = [(i, f"own {i}\nother {i}\n{block}\nlast {i}") for i in range(4)] + [(9, None), (10, ""), (11, "one line"), (12, "one line"), (None, f"{block}\nx")]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING").withColumn("n_removed_lines", F.lit("clash"))
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(df).collect()}
    assert got[0]["text"] == rows[0][1] and got[0]["n_removed_lines"] == 0
    for i in (1, 2, 3, None):
        lines = got[i]["text"].split("\n")
        assert got[i]["n_removed_lines"] == 30
        if i:
            assert lines[0] == f"own {i}" and lines[-1] == f"last {i}" and len(lines) == 33 - got[i]["n_removed_lines"]
    assert [got[i]["text"] for i in (9, 10, 11, 12)] == [None, "", "one line", "one line"]
    assert line_dedup.remove_repeated_chunks(df.limit(0)).count() == 0


def test_short_passages_amid_other_lines_go_whole(spark):
    own = lambda i, side: "\n".join(f"{side} {i} {k}" for k in range(4))
    rows, expected = [], {}
    for n in range(2, 7):
        for i in range(100 * n, 100 * n + 20):
            block = "\n".join(f"passage {i} {k}" for k in range(n))
            first, later = f"{own(i, 'above')}\n{block}\n{own(i, 'below')}", f"{own(-i, 'above')}\n{block}\n\n{own(-i, 'below')}"
            rows += [(i, first), (1000 + i, later)]
            expected |= {i: (first, 0), 1000 + i: (f"{own(-i, 'above')}\n\n{own(-i, 'below')}", n)}
    rows += [(1, "a\na\na"), (2, "b\nb\nb\nb\nc"), (3, "x\nb\n\nc\ny"), (4, "x\nc\nb\ny")]
    expected |= {1: ("a\na\na", 0), 2: ("b\nb\nc", 2), 3: ("x\ny", 2), 4: ("x\nc\nb\ny", 0)}
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(3)
    assert {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in line_dedup.remove_repeated_chunks(df).collect()} == expected


def test_later_copies_of_several_lines_become_empty(spark):
    whole = "a first line\n\na second line\na third"
    rows = [(3, whole), (1, whole), (1, whole), (None, whole), (4, "one line\n"), (5, "one line\n"), (6, None), (7, None)]
    df = spark.createDataFrame(rows, "doc_id LONG, text STRING").repartition(3)
    got = sorted(map(tuple, line_dedup.remove_repeated_chunks(df).collect()), key=str)
    assert got == sorted([(1, whole, 0), (1, whole, 0), (3, "", 3), (None, "", 3), (4, "one line\n", 0), (5, "one line\n", 0), (6, None, 0), (7, None, 0)], key=str)


def test_leaked_items_are_found_in_long_and_short_documents(spark, monkeypatch):
    rng = random.Random(1)
    word = lambda: rng.choice("the of and to in a".split()) if rng.random() < 0.4 else f"t{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(rng.randrange(8, 40))), " ".join(word() for _ in range(4))) for i in range(60)]
    filler = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, f"{filler(rng.randrange(0, 300))} {items[i][1].upper()}, {items[i][2]}! {filler(rng.randrange(0, 300))}") for i in range(0, 60, 3)]
    rows += [(100 + i, filler(200)) for i in range(40)] + [(200, items[1][1]), (201, None), (202, "")]
    documents = spark.createDataFrame(rows, "doc_id LONG, text STRING").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([*items, (98, None, None), (99, "", "")], "item_id LONG, question STRING, answer STRING")
    expected = [(i, i) for i in range(0, 60, 3)]
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.contaminated(documents, benchmark).collect()) == expected
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 25)
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.contaminated(documents, benchmark).collect()) == expected
    assert decontamination.contaminated(documents, benchmark.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_many_items_are_taken_at_once(spark, monkeypatch):
    rng = random.Random(6)
    words = lambda n: " ".join(f"t{int(rng.paretovariate(0.5)) % 500}" for _ in range(n))
    items = [(i, words(rng.randrange(5, 40)), None) for i in range(40)]
    documents = spark.createDataFrame([(i, " ".join(text.split()[: -1 - i % 4])) for i, text, _ in items], "doc_id LONG, text STRING")
    benchmark = spark.createDataFrame(items, "item_id LONG, question STRING, answer STRING")
    found = lambda: sorted((r["doc_id"], r["item_id"], round(r["score"], 9)) for r in decontamination.contaminated(documents, benchmark).collect())
    at_once = found()
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 15)
    assert len(at_once) > 20 and found() == at_once


def test_url_rules_and_models(spark):
    rules = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"))
    urls = [None, "no scheme", "https://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://net", "http://notexample.net/en/", "ftp://x.org?q=/en/"]
    urls += [f"http://good{i}.example.net/en/fine" for i in range(60)] + [f"http://bad{i}.other.net/spam/pills" for i in range(60)]
    urls += ["http://good.example.org/en/fine", "http://bad.other.org/spam/pills", "http://good.example.org/en/fine"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id INT, url STRING").withColumn("host", F.lit("clash"))
    got = {r["page_id"]: r for r in url_filter.judge(df, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(7)] == [
        ("", "", None), ("", "", None), ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"),
        ("net", "", None), ("notexample.net", "/en/", "net/"), ("x.org", "", None)]
    assert [got[len(urls) - i]["verdict"] for i in (3, 2, 1)] == ["allow", "block", "allow"]
    assert url_filter.judge(df.limit(0), rules).count() == 0
