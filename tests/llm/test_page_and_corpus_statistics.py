"""Main texts, collocations and filter interactions against plain Python, on small and odd rows."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idlescope.llm import collocations, filter_audit, jobs, term_matrix, text_arrays
from idlescope.llm.main_text import article, main_text

SAID = "A fox jumps over the lazy dog and then it rests for a long while in the shade."
# Made-up pages, each with the main text it should give.
PAGES = {
    "null": (None, ""),
    "empty": ("", ""),
    "no markup": ("Hello  big\n world", "Hello big world"),
    "menu only": ("<nav><a href=/>Home</a></nav>", ""),
    "article": (
        f"<html><head><title>T</title><script>var a='</p>';</script></head><body class=has-sidebar><header><h1>Site</h1></header>"
        f"<nav>Menu</nav><article><header><h1>Title</h1></header><p><b>{SAID}<br><p>More &amp; more&nbsp;caf&eacute;</p><form>Mail</form>"
        f"<ul><li>one<li>two</ul><div class='ad'>Buy</div><section id=comments><p>{SAID * 5}</p></section></article><aside>x</aside><footer>f</footer>",
        f"Title\n{SAID}\nMore & more café\none\ntwo",
    ),
    "no names": (
        f"<div><a href=1>one thing</a> <a href=2>another thing</a></div><div><h2>Title</h2><div><p>{SAID}</p><p>Short.</p></div></div>"
        "<div><ul><li><a href=3>read this next</a><li><a href=4>and read that</a></ul></div>",
        f"Title\n{SAID}\nShort.",
    ),
    "sections": (f"<div><div><h2>A</h2><p>{SAID}</p></div><div><h2>B</h2><p>{SAID}</p><p>{SAID}</p></div></div>", f"A\n{SAID}\nB\n{SAID}\n{SAID}"),
    "notices": (f"<div class='cookie-notice'>{SAID * 9}</div><main><p>{SAID}</p></main><div hidden>{SAID}</div>", SAID),
    "cut off": ("<article><p>text <a hre", "text"),
    "open comment": ("<article><p>text<!-- never ends <p>more", "text"),
    "signs": ("<article><p>1 < 2 &lt;b&gt; AT&T</article>", "1 < 2 <b> AT&T"),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, expected = PAGES[name]
    assert article(html) == expected


def test_main_text_of_long_and_hostile_pages(spark):
    long = "word &amp; " * 500_000
    pages = [f"<article><p>{long}", "<b>" * 50_000 + "x", "<a " * 100_000, "<ul><li>x" * 20_000, "<div>" * 50_000 + "y"]
    rows = spark.createDataFrame([(i, page, "clash") for i, page in enumerate(pages)], "page_id LONG, html STRING, text STRING")
    got = {r["page_id"]: r["found"] for r in rows.select("page_id", main_text(F.col("html")).alias("found")).collect()}
    assert got[0] == " ".join(["word &"] * 500_000) and got[1] == "x" and got[2] == "" and got[3] == "\n".join("x" * 20_000) and got[4] == "y"
    assert rows.limit(0).select(main_text(F.col("html"))).count() == 0


# Made-up texts: phrases often and seldom said, breaks, capitals, tabs, nulls and a very long text.
TEXTS = (
    [("en", "New York is big. new\tyork, New York is a big city")] * 12 + [("en", "york new! is\nbig city"), (None, "new york " * 40), ("de", None)]
    + [("de", "der große Hund und der große  Hund")] * 17 + [("en", "a b c d " * 30_000), ("", ""), ("x y", "a b " * 31)]
)


def phrases(texts, support, most):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(own)
            for size in range(1, 5):
                counts[lang].update(" ".join(own[i : i + size]) for i in range(len(own) - size + 1))
    rows = []
    for lang, said in counts.items():
        found = {p: a for p, a in said.items() if " " in p and a >= support}
        scored = []
        for phrase, a in found.items():
            if any(f" {phrase} " in f" {longer} " and longer != phrase and 100 * n >= 80 * a for longer, n in found.items()):
                continue
            own = phrase.split(" ")
            cuts = [(said[" ".join(own[:k])], said[" ".join(own[k:])]) for k in range(1, len(own))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, phrase.encode(), left, right))
        rows += [(lang, i, p.decode(), -a, left, right, words[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(rows)


@pytest.mark.parametrize("support, most", [(30, 2000), (5, 3), (1, 2000)])
def test_collocations(spark, support, most):
    rows = spark.createDataFrame([(*row, 1) for row in TEXTS], "lang STRING, text STRING, n INT").repartition(5)
    got = collocations.collocations(rows, support=support, most=most)
    assert sorted(tuple(row) for row in got.collect()) == phrases(TEXTS, support, most)


def test_few_rare_phrases_pass_the_filter(spark):
    hashes = text_arrays.mix(np.arange(1, 1_500_001, dtype=np.uint64))
    own, others = hashes[:500_000], hashes[500_000:]
    bits = collocations._shared_filter(spark.createDataFrame(pa.table({"key": own.view(np.int64)}))).value
    assert collocations._found(own, bits).all()
    assert collocations._found(others, bits).mean() < 0.001


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang STRING, text STRING")).count() == 0


# Made-up documents: doc_id, text, lang. Some fail several filters, some are copies, one has no id.
DOCUMENTS = [
    (1, " ".join(f"w{i}" for i in range(120)), "en"), (2, "word " * 150, "en"), (3, "word " * 150, "de"), (4, None, "en"), (5, "", None),
    (6, "LOUD WORDS & symbols", "en"), (7, " ".join(f"w{i}" for i in range(120)), None), (None, "word " * 150, "en"), (8, "é" * 300_000, "de"),
    (9, " ".join(f"w{i}" for i in range(120)) + " $", "en"), (2, "word " * 150, "en"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (6, 1, 1), (6, 0, 0), (7, 1, None), (99, 1, 1)]


def interactions(documents, labels):
    marks, first, parts = defaultdict(lambda: (0, 0)), {}, defaultdict(list)
    for key, good, toxic in labels:
        marks[key] = max(marks[key][0], good or 0), max(marks[key][1], toxic or 0)
    for key, text, _ in documents:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    for key, text, lang in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 re.search(r"[#$%&*|]", text), first.get(text, key) != key)
        parts[lang or ""].append(("".join(x for x, test in zip("ABCDE", tests) if test), *marks[key]))
    rows = {}
    for part, all_rows in parts.items():
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            kept, gone = all_rows, []
            for step, own in enumerate(order, 1):
                here = [row for row in kept if own in row[0]]
                kept = [row for row in kept if own not in row[0]]
                redundant = sum(own in row[0] for row in gone)
                gone = gone + here
                total[own] += len(here)
                rows[part, "".join(order), step] = (len(kept), len(here), redundant, sum(row[0] == own for row in all_rows),
                                                    sum(row[1] == 1 for row in here), sum(row[2] == 1 for row in here))
        for (p, order, step), row in rows.items():
            if p == part:
                rows[p, order, step] = (*row, total[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_filter_interactions(spark):
    documents = spark.createDataFrame([(*row, "clash") for row in DOCUMENTS], "doc_id LONG, text STRING, lang STRING, n_words STRING").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id LONG, quality INT, toxic INT")
    got = filter_audit.interactions(filter_audit.failures(documents, labels))
    columns = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = [tuple(row) for row in got.select(columns).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == interactions(DOCUMENTS, LABELS)
    assert filter_audit.interactions(filter_audit.failures(documents.limit(0), labels)).count() == 0


def test_term_matrix_gives_back_every_word(spark, monkeypatch):
    texts = ["b a b", None, " \t", "c\x0bé  a", "x " * 5000]
    documents = spark.createDataFrame(list(enumerate(texts)), "id INT, text STRING").repartition(2)
    matrix, dictionary = term_matrix.term_matrix(documents)
    words = {row["term"]: row["word"] for row in dictionary.collect()}
    assert sorted(words.values()) == sorted({"a", "b", "c", "é", "x"})
    got = {}
    for shard in matrix.collect():
        for i, row in enumerate(shard["rows"]):
            own = slice(shard["starts"][i], shard["starts"][i + 1])
            got[row["id"]] = {words[shard["terms"][place]]: n for place, n in zip(shard["places"][own], shard["counts"][own])}
    assert got == {i: dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, text in enumerate(texts)}


def test_queries_over_the_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    pages = jobs.article_texts(spark, folder)
    assert pages.columns == ["page_id", "url", "text", "n_chars"] and pages.count() == jobs.read(spark, folder, "pages").count()
    documents = [tuple(row) for row in jobs.read(spark, folder, "documents").select("lang", "text").collect()]
    assert sorted(tuple(row) for row in jobs.best_collocations(spark, folder).collect()) == phrases(documents, 30, 2000)
