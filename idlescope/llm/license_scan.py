"""Licence scans: notice phrases and identifier tags in texts, with licence expressions evaluated.

An Aho-Corasick automaton finds all notice phrases and the words of identifier tags in one pass
over a text's words. The expression after a tag, such as `(MIT OR GPL-2.0-only WITH
Classpath-exception-2.0) AND BSD-3-Clause`, is parsed by the shunting-yard algorithm and evaluated
against the licences that the user accepts.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Notice phrases that are counted and located, with the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further phrases that only add a label.
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "public domain": "public-domain",
}

#: Licence families that a licence expression may rest on.
ACCEPTED = ("mit", "apache", "bsd", "isc", "cc0", "cc-by", "unlicense", "zlib")

_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
_TAG_WORDS = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier\s*:([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_FAMILY = re.compile(r"[a-z]+[0-9]*(?:-[a-z]+)*")
_VERSION_WORDS = re.compile(r"(-(or-later|only|clause))+$")
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(identifier: str) -> str:
    """`gpl-3.0-or-later` and `GPL-2.0` to `gpl`, `bsd-3-clause` to `bsd`."""
    found = _FAMILY.match(identifier.lower())
    return _VERSION_WORDS.sub("", found[0]) if found else identifier.lower()


def evaluate(expression: str, accepted: tuple[str, ...] = ACCEPTED) -> tuple[set[str], bool] | None:
    """The licence families in an expression, and whether accepted ones satisfy it.

    `or` needs one side, `and` both; `with` adds an exception to a licence and changes neither its
    family nor the outcome. None if the expression is malformed. Text after a complete expression,
    such as the end of a comment, ends it.
    """
    values: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], left[1] or right[1] if operator == "or" else left[1] and right[1]))

    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token != ")" and token not in _BINDS:
            own = family(token)
            values.append(({own}, own in accepted))
            operand_next = False
        elif operand_next:
            return None
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return values[0]


def automaton(phrases: dict[str, str], more: dict[str, str]) -> ahocorasick.Automaton:
    """All phrases, framed by spaces so that they match whole words only."""
    found = ahocorasick.Automaton()
    texts = dict.fromkeys([*phrases, *more, _TAG_WORDS])
    for phrase in texts:
        found.add_word(f" {phrase} ", (phrase, phrases.get(phrase), more.get(phrase)))
    found.make_automaton()
    return found


def scan_text(text: str | None, phrases: ahocorasick.Automaton, accepted: tuple[str, ...] = ACCEPTED) -> tuple:
    """n_words, n_phrases, first_word, last_word, phrase_labels, labels, permitted and score of a text."""
    lower = (text or "").encode("utf-8", "replace").lower().decode()
    words = _WORD.findall(lower)
    line = f" {' '.join(words)} "
    n = pieces = at = word = 0
    first = last = None
    own: set[str] = set()
    labels: set[str] = set()
    tagged = False
    starts = []
    longest = None  # start, end and label of the last further phrase that no longer one holds
    for end, (phrase, label, more) in phrases.iter(line):
        pieces += 1
        if label:
            own.add(label)
            starts.append(end - len(phrase) - 1)
        elif more:
            start = end - len(phrase)
            if longest and (end == longest[1] or start <= longest[0]):
                pieces -= 1
            elif longest:
                labels.add(longest[2])
            if not longest or end > longest[1]:
                longest = start, end, more
        else:
            tagged = True
            pieces -= 1
    if longest:
        labels.add(longest[2])
    for start in sorted(starts):
        word += line.count(" ", at, start)
        at, n = start, n + 1
        first, last = word if first is None else first, word
    permitted = None
    for expression in _TAG.findall(lower) if tagged else ():
        if value := evaluate(expression, accepted):
            labels |= value[0]
            permitted = value[1] and permitted is not False
            pieces += 2
    return len(words), n, first, last, sorted(own), sorted(own | labels), permitted, 1 - 0.5**pieces


def scan(text: Column, phrases: dict[str, str] = PHRASES, more: dict[str, str] = MORE_PHRASES,
         accepted: tuple[str, ...] = ACCEPTED) -> Column:
    """What each whole text says about its licence; a null text counts as empty.

    n_words; n_phrases, first_word, last_word and phrase_labels for the located phrases (words
    counted from 0, null without a place); labels with those of further phrases (the longest where one holds
    another, so `CC BY-NC` is not `cc-by`) and of tags;
    permitted: whether every tag's expression is met by accepted licences, null without a tag;
    score from 0 (no evidence) towards 1: each phrase halves the doubt, each tag quarters it.
    """
    found = []

    @F.pandas_udf(
        "n_words long, n_phrases long, first_word long, last_word long, phrase_labels array<string>, "
        "labels array<string>, permitted boolean, score double"
    )
    def scanned(texts: pd.Series) -> pd.DataFrame:
        if not found:
            found.append(automaton(phrases, more))
        columns = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "permitted", "score"]
        rows = pd.DataFrame([scan_text(x, found[0], accepted) for x in texts], columns=columns)
        return rows.astype({"first_word": "Int64", "last_word": "Int64", "permitted": "boolean"})

    return scanned(text)
