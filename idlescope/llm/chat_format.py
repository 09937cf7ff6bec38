"""Chat formatting: records of many layouts to one chat template, and back.

A record is a JSON object. The paths of its fields, hashed, are its fingerprint; each known
fingerprint selects a declarative mapping to canonical turns. Turns are written between control
strings. Control strings inside a text are escaped, so the output reads back exactly. Everything is
a DataFrame expression.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """How a record holds its turns.

    Either `turns` names the list of messages and `role` and `text` the fields of each, or `parts`
    gives the roles in order, each with the fields that make up its text.
    """

    turns: str = ""
    role: str = ""
    text: str = ""
    parts: tuple[tuple[str, tuple[str, ...]], ...] = ()

    def paths(self) -> list[str]:
        if self.turns:
            return sorted([self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"])
        return sorted(field for _, fields in self.parts for field in fields)


def _pair(ask: tuple[str, ...], reply: str) -> Layout:
    return Layout(parts=(("user", ask), ("assistant", (reply,))))


LAYOUTS = (
    Layout("messages", "role", "content"),
    Layout("conversations", "from", "value"),
    _pair(("prompt",), "response"),
    _pair(("prompt",), "completion"),
    _pair(("question",), "answer"),
    _pair(("instruction",), "output"),
    _pair(("instruction", "input"), "output"),
    Layout(parts=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
)

#: Texts in records may have any length; by default Spark's reader gives up at 20 million characters.
READING = {"maxStringLen": str(2**31 - 1)}

#: Other names under which layouts hold the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _messages(fields: Column, name: str) -> Column:
    return F.from_json(F.try_element_at(fields, F.lit(name)), "array<map<string,string>>", READING)


def fingerprint(fields: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """A hash of the sorted paths of a record's fields, of those that any layout uses."""
    known = F.lit(sorted({path for layout in layouts for path in layout.paths()}))

    def below(name: str) -> Column:
        keys = F.flatten(F.transform(_messages(fields, name), F.map_keys))
        return F.transform(keys, lambda key: F.concat(F.lit(f"{name}[]."), key))

    nested = [below(name) for name in sorted({layout.turns for layout in layouts} - {""})]
    paths = [F.map_keys(fields), *(F.coalesce(x, F.array().cast("array<string>")) for x in nested)]
    return _hash(F.array_sort(F.array_distinct(F.array_intersect(F.flatten(F.array(*paths)), known))))


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, "\n"))


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a JSON record as TURNS; null if no layout has its fingerprint.

    Texts that are null or missing are empty. The fields of one turn are joined by a blank line,
    empty ones left out. Known other names of roles become the usual ones.
    """
    fields = F.from_json(record, "map<string,string>", READING)
    own = fingerprint(fields, layouts)
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        turns = F.when(own == _hash(F.lit(layout.paths())), _mapped(fields, layout)).otherwise(turns)
    return turns


def _mapped(fields: Column, layout: Layout) -> Column:
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))

    def text_of(holder: Column, name: str) -> Column:
        return F.coalesce(F.try_element_at(holder, F.lit(name)), F.lit(""))

    def turn(message: Column) -> Column:
        role = text_of(message, layout.role)
        return _turn(F.coalesce(F.try_element_at(names, role), role), text_of(message, layout.text))

    if layout.turns:
        return F.transform(_messages(fields, layout.turns), turn)
    joined = [(role, F.concat_ws("\n\n", *(F.nullif(text_of(fields, x), F.lit("")) for x in own))) for role, own in layout.parts]
    return F.array(*(_turn(F.lit(role), text) for role, text in joined))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """Put a backslash before the bar of every `<|`, and one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """The inverse of escape()."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _head(turn: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n"))


def format_turns(turns: Column) -> Column:
    """Turns in the chat template. Roles are URL-encoded, which leaves the usual ones as they are."""
    written = F.transform(turns, lambda t: F.concat(_head(t), escape(t["text"]), F.lit(f"{END}\n")))
    return F.array_join(written, "")


def read_turns(formatted: Column) -> Column:
    """The turns, as TURNS, that format_turns() wrote."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")

    def read(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(START) + 1))
        line = F.instr(body, "\n")
        return _turn(F.url_decode(F.substr(body, F.lit(1), line - 1)), unescape(F.substr(body, line + 1)))

    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), read)


def loss_spans(turns: Column, role: str = "assistant") -> Column:
    """Where the texts of a role stand in the formatted turns: (start, end) in characters, from 0."""
    spans = "array<struct<start: int, end: int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(escape(turn["text"]))
        own = F.when(turn["role"] == role, F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast(spans))
        return F.struct((end + len(END) + 1).alias("at"), F.concat(done["spans"], own).cast(spans).alias("spans"))

    return F.aggregate(turns, begin, add, lambda done: done["spans"])


def masked_text(formatted: Column, spans: Column) -> Column:
    """The original text under a loss mask, span after span."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
