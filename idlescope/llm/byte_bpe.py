"""Byte-level BPE: texts to packed token ids and back to the exact bytes.

Ids are packed as little-endian unsigned 32-bit integers, the layout in which token files are
usually written for training. The merge ranks are read once by the caller's process and sent to
the tasks (a few MB at most), so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How texts are cut before merging; the pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this are cut at safe boundaries first.
LONG_TEXT = 100_000

#: A match never spans these places, whatever stands around them: from other characters to white
#: space, from a letter to a digit and back, and before the last white space of a longer run.
_SAFE = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})|(?<=\p{White_Space})(?=\p{White_Space}\P{White_Space})")
_SPACE_RUN = regex.compile(r"\p{White_Space}+")


def rank_file(name: str, folder: str | None = None) -> bytes:
    """The bytes of a rank file in a tokenizer folder; by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """An encoder for the lines `base64-token rank` of a rank file, without special tokens."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines() if ranks else [])}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges, special_tokens={})


def safe_parts(text: str, most: int = LONG_TEXT) -> Iterator[str]:
    """Parts of a long text, cut where the split pattern always cuts.

    A part is longer than `most` only where no safe place follows, as in one endless word.
    """
    at = 0
    while len(text) - at > most:
        found = _SAFE.search(text, at + most)
        if not found:
            break
        yield text[at : found.start()]
        at = found.start()
    yield text[at:]


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text, as encode_ordinary gives them, for texts of any length."""
    if len(text) <= LONG_TEXT:
        return encoder.encode_ordinary(text)
    ids: list[int] = []
    for part in safe_parts(text):
        if len(part) > LONG_TEXT and _SPACE_RUN.fullmatch(part):
            ids += encoder._encode_single_piece(part)  # one match; the splitter would run out of stack
        else:
            ids += encoder.encode_ordinary(part)
    return ids


def encode(text: Column, ranks: bytes) -> Column:
    """Packed token ids of each text; a null or empty text gives an empty value."""

    @F.arrow_udf("binary")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoding(ranks)
        for texts in batches:
            yield pa.array((np.array(encode_text(encoder, x.as_py()), "<u4").tobytes() for x in texts), pa.binary(), size=len(texts))

    return encoded(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that packed token ids stand for; they need not be valid UTF-8."""

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        for packed in batches:
            texts = (b"".join(map(tokens.__getitem__, np.frombuffer(x.as_buffer(), "<u4").tolist())) for x in packed)
            yield pa.array(texts, pa.binary(), size=len(packed))

    return decoded(F.coalesce(ids, F.lit(b"")))


def token_count(ids: Column) -> Column:
    """How many ids a packed value holds."""
    return (F.octet_length(ids) / 4).cast("long")
