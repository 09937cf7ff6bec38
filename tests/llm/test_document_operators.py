"""Operators that judge or encode one text at a time, on small and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from idlescope.llm import byte_bpe, chat_format, language_id, license_scan, repetition_rules

RANKS = "byte_bpe_multi_50k.tiktoken"
# Made-up texts: null, empty, white space only, control characters, one endless word, repeated rows.
ODD = [None, "", " \n\t ", "a", "it's 12 o'clock\r\n\r\n  über 東京 😀 <|endoftext|>", "x" * 250_000, " " * 250_000 + "end", "ab 1 " * 60_000, "a", "a"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "clash") for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id LONG, text STRING, score STRING").repartition(3)


def test_tokens_equal_the_plain_encoder_and_decode_exactly(spark, odd):
    ranks = byte_bpe.rank_file(RANKS)
    ids = odd.withColumn("ids", byte_bpe.encode(F.col("text"), ranks))
    got = {r["doc_id"]: r for r in ids.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("back")).collect()}
    plain = byte_bpe.encoding(ranks)
    for i, text in enumerate(ODD):
        assert bytes(got[i]["back"]) == (text or "").encode()
        if len(text or "") < 300_000 and i != 6:
            assert np.frombuffer(got[i]["ids"], "<u4").tolist() == plain.encode_ordinary(text or "")


def test_long_texts_are_cut_only_where_the_pattern_cuts():
    plain = byte_bpe.encoding(byte_bpe.rank_file(RANKS))
    text = "They'll  re-do 3rd\n\n\n test's　 42abc !?  " * 20
    for most in (1, 2, 3, 5, 8, 13):
        parts = list(byte_bpe.safe_parts(text, most))
        assert "".join(parts) == text and len(parts) > 1
        assert [x for part in parts for x in plain.encode_ordinary(part)] == plain.encode_ordinary(text)


def test_languages_are_told_apart_on_held_out_texts(spark, odd):
    english = "the cat sat on the mat and the dog was with them when they thought of this thing "
    german = "der hund und die katze sind nicht auf dem dach sondern in der kueche und schlafen "
    texts = [(lang, " ".join(words[i:] + words[:i])) for lang, words in (("en", english.split()), ("de", german.split())) for i in range(12)]
    labelled = spark.createDataFrame([*texts, (None, "zzz"), ("fr", None)], "lang STRING, text STRING")
    profiles = language_id.learn(labelled)
    assert profiles.languages == ["de", "en"]
    assert language_id.nearest("they thought that the dog was there", profiles)[0] == "en"
    assert language_id.nearest("die katze und der hund schlafen nicht", profiles)[0] == "de"
    got = {r["doc_id"]: r["p"] for r in odd.select("doc_id", language_id.identify(F.col("text"), profiles).alias("p")).collect()}
    assert [got[i]["lang"] for i in range(3)] == ["und"] * 3
    assert all(0 <= p["score"] <= 1 for p in got.values())
    nothing = language_id.learn(labelled.limit(0))
    assert language_id.nearest("text", nothing) == ("und", 0.0)


def test_licence_expressions():
    evaluate = license_scan.evaluate
    assert evaluate("(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */") == ({"mit", "gpl", "bsd"}, True)
    assert evaluate("MIT OR GPL-3.0-or-later AND Apache-2.0") == ({"mit", "gpl", "apache"}, True)
    assert evaluate("(MIT OR Apache-2.0) AND GPL-3.0-only") == ({"mit", "apache", "gpl"}, False)
    for broken in ("", "MIT AND", "OR MIT", "(MIT", ")"):
        assert evaluate(broken) is None


def test_licence_phrases_are_located_by_words(spark, odd):
    texts = ["Under the MIT-License; the mit license.", "GNU Lesser General Public License", "submit licenses",
             "// SPDX-License-Identifier: Apache-2.0 OR GPL-2.0-only\ncode", "mit license mit license"]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, text STRING")
    got = {r["i"]: r["s"] for r in df.select("i", license_scan.scan(F.col("text")).alias("s")).collect()}
    assert (got[0]["n_words"], got[0]["n_phrases"], got[0]["first_word"], got[0]["last_word"]) == (7, 2, 2, 5)
    assert (got[1]["phrase_labels"], got[1]["labels"], got[1]["first_word"]) == (["gpl"], ["gpl", "lgpl"], 2)
    assert (got[2]["n_phrases"], got[2]["first_word"], got[2]["score"]) == (0, None, 0)
    assert (got[3]["labels"], got[3]["permitted"]) == (["apache", "gpl"], True)
    assert (got[4]["first_word"], got[4]["last_word"]) == (0, 2)
    assert odd.select(license_scan.scan(F.col("text")).alias("s")).filter("s.n_phrases = 0").count() == len(ODD)


def slow_repeats(words: list) -> list[int]:
    n, out = len(words), []
    for i in range(n):
        best = 0
        for j in range(n):
            k = 0
            while i != j and max(i, j) + k < n and words[i + k] == words[j + k]:
                k += 1
            best = max(best, k)
        out.append(best)
    return out


def test_suffix_array_finds_the_longest_repeats():
    random = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 17, 60):
        for letters in (1, 2, 4, 50):
            words = random.integers(0, letters, n).astype(np.uint64)
            assert repetition_rules.repeat_lengths(words).tolist() == slow_repeats(words.tolist())


def test_repetition_counts_against_plain_python(spark, odd):
    line = "one two three four five six seven eight nine ten eleven"
    texts = [f"{line}\n{line}\n\n \n#$ é", " ".join(f"w{i}" for i in range(200)), "a b", f"{line} end"]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, text STRING")
    got = {r["i"]: r["m"] for r in df.select("i", repetition_rules.measure(F.col("text")).alias("m")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), len(twice))
    assert (got[0]["n_symbols"], got[0]["n_dup_lines"], got[0]["base_failed"], got[0]["kept"]) == (2, 1, True, False)
    assert (got[0]["longest_repeat"], got[0]["repeat_share"]) == (11, 22 / 24)
    assert [got[i]["kept"] for i in (1, 2, 3)] == [True, False, True]
    nulls = odd.filter("text IS NULL").select(repetition_rules.measure(F.col("text")).alias("m")).first()["m"]
    assert (nulls["n_words"], nulls["base_failed"], nulls["kept"]) == (0, True, False)


def test_short_repeats_that_cover_a_text_are_rejected(spark):
    # Made-up stutter: no window of five words occurs twice, but runs of four do everywhere.
    texts = [" ".join(f"w{i}" for i in range(10) for _ in range(5)), " ".join([*(f"w{i}" for i in range(60)), *["w"] * 5])]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, text STRING")
    got = {r["i"]: r["m"] for r in df.select("i", repetition_rules.measure(F.col("text")).alias("m")).collect()}
    assert [(got[i]["base_failed"], got[i]["kept"]) for i in (0, 1)] == [(False, False), (False, True)]
    assert (got[0]["repeat_share"], got[0]["longest_repeat"]) == (1.0, 4)


def test_layouts_become_the_same_turns(spark):
    # Made-up chat records in several layouts.
    records = [
        '{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}], "id": 7}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yo"}]}',
        '{"prompt": "hi", "response": "yo"}', '{"output": "yo", "instruction": "hi"}', '{"instruction": "hi", "input": "", "output": "yo"}',
        '{"something": "else"}', "no json", None,
    ]
    df = spark.createDataFrame(list(enumerate(records)), "i INT, record STRING")
    got = {r["i"]: r["t"] for r in df.select("i", chat_format.canonical_turns(F.col("record")).alias("t")).collect()}
    assert all([tuple(t) for t in got[i]] == [("user", "hi"), ("assistant", "yo")] for i in range(5))
    assert [got[i] for i in (5, 6, 7)] == [None] * 3


def test_chat_template_reads_back_exactly(spark):
    # Made-up turns with control strings, escapes and odd roles.
    texts = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x", "<\\\\|<|", "<", "|>", "", "a\n\nb é😀", "$1 \\$"]
    turns = [[(role, text) for text in texts for role in ("user", "assistant", "tool one\n")], []]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(turns)], f"i INT, turns {chat_format.TURNS}")
    out = df.withColumn("f", chat_format.format_turns(F.col("turns"))).withColumn("s", chat_format.loss_spans(F.col("turns")))
    got = {r["i"]: r for r in out.select("i", chat_format.read_turns(F.col("f")).alias("t"), chat_format.masked_text(F.col("f"), F.col("s")).alias("m")).collect()}
    assert [[tuple(t) for t in got[i]["t"]] for i in (0, 1)] == turns
    assert (got[0]["m"], got[1]["m"]) == ("".join(texts), "")


def test_conversations_with_very_long_texts_read_back(spark):
    from idlescope.llm.jobs import chat_digests

    long = "long <|im_end|> " * 1_400_000  # 22 million characters
    rows = spark.createDataFrame([(1, 1, "assistant", "ok"), (2, 0, "user", "hi")], "conv_id LONG, turn INT, role STRING, text STRING").unionByName(
        spark.range(1).selectExpr("1L AS conv_id", "0 AS turn", "'user' AS role", "repeat('long <|im_end|> ', 1400000) AS text"))
    got = {row["conv_id"]: row for row in chat_digests(rows).collect()}
    import hashlib

    assert got[1]["n_turns"] == 2 and got[1]["loss_chars"] == 2 and got[2]["n_turns"] == 1
    assert got[1]["turns_sha256"] == hashlib.sha256(f"user\n{long}\nassistant\nok\n".encode()).hexdigest()


@pytest.mark.parametrize("text, labels", [
    ("Shared under CC BY-NC 4.0", ["cc-by-nc"]),
    ("CC BY-NC for photos, CC BY for text", ["cc-by", "cc-by-nc"]),
    ("CC BY, then CC BY-SA, public domain", ["cc-by", "cc-by-sa", "public-domain"]),
    ("GNU Lesser General Public License", ["gpl", "lgpl"]),
    ("cc bye", []),
])
def test_longest_licence_phrase_wins(text, labels):
    phrases = license_scan.automaton(license_scan.PHRASES, license_scan.MORE_PHRASES)
    assert license_scan.scan_text(text, phrases)[5] == labels
