"""Secrets in texts: passwords and keys by how they are written, tokens also by their checksum.

One Aho-Corasick automaton looks for the words that secrets start with or follow. It reads the text
in a reduced alphabet: letters in lower case, and every hexadecimal digit as ``0``. So a long run of
digits is a keyword like the others, and one pass finds candidates of every kind. Regular
expressions are tried only at the candidates, anchored there. Tokens that carry a checksum count
only if it is right.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import sha256
from typing import NamedTuple
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lotstats.llm.batches import append_columns

REDUCED = bytes(0x30 if chr(b) in "0123456789abcdefABCDEF" else ord(chr(b).lower()) if b < 0x80 else b for b in range(256))
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = b"123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_base62(token: bytes) -> bool:
    """The last six characters are the CRC-32 of those between the prefix and them, in base 62."""
    body, check = token[4:-6], 0
    for c in token[-6:]:
        check = check * 62 + BASE62.index(c)
    return crc32(body) == check


def base58_check(token: bytes) -> bool:
    """The last four decoded bytes are the start of the double SHA-256 of those before them."""
    number = 0
    for c in token:
        number = number * 58 + BASE58.index(c)
    raw = number.to_bytes((number.bit_length() + 7) // 8, "big")
    return sha256(sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


class Kind(NamedTuple):
    """``pattern`` is matched where a keyword starts; of its matches, those that ``accept`` refuses aren't secrets."""

    name: str
    keywords: list[str]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


#: In the order in which kinds of the same place are listed.
KINDS = [
    Kind("assign", ["password", "passwd", "secret", "token", "apikey", "api_key"],
         re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    Kind("access", ["akia"], re.compile(rb"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    Kind("hex", ["0" * 24], re.compile(rb"(?<![0-9a-f])[0-9a-f]{24,}"), lambda m: True),
    Kind("github", ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"], re.compile(rb"(?<![A-Za-z0-9_])gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9_])"), lambda m: crc_base62(m[0])),
    Kind("npm", ["npm_"], re.compile(rb"(?<![A-Za-z0-9_])npm_[A-Za-z0-9]{36}(?![A-Za-z0-9_])"), lambda m: crc_base62(m[0])),
    Kind("wallet", ["xprv"], re.compile(rb"(?<![A-Za-z0-9])xprv[1-9A-HJ-NP-Za-km-z]{107}(?![A-Za-z0-9])"), lambda m: base58_check(m[0])),
]


def keyword_automaton() -> ahocorasick.Automaton:
    """Reduced keyword -> its length and the number of its kind."""
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword.encode().translate(REDUCED).decode("latin-1"), (len(keyword), number))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret by place, in characters; those of one kind don't overlap.

    A match that isn't accepted still takes its place, as it would in a search over the whole text.
    """
    if not text:
        return []
    raw = text.encode("utf-8", "replace")
    after, found = [0] * len(KINDS), []
    starts = sorted((end - length + 1, kind) for end, (length, kind) in automaton.iter(raw.translate(REDUCED).decode("latin-1")))
    for start, kind in starts:
        if start >= after[kind] and (match := KINDS[kind].pattern.match(raw, start)):
            after[kind] = match.end()
            if KINDS[kind].accept(match):
                found.append((start, kind, match.end()))
    if not found:
        return []
    if len(raw) > len(text):
        chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
        return [(KINDS[kind].name, int(chars[start]), int(chars[end])) for start, kind, end in found]
    return [(KINDS[kind].name, start, end) for start, kind, end in found]


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` (with a ``text``) plus ``secrets``: kind, start and end of each, by start and then kind.

    Start and end are character offsets into the text, the end exclusive. For an assignment they
    include the name before the value. Every row comes back once, repeated rows too; a null or empty
    text has no secrets. A column ``secrets`` is replaced.
    """
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def start():
        automaton = keyword_automaton()
        return lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in scan_text(t.as_py(), automaton)] for t in texts], arrow)]

    return append_columns(documents, ["text"], [T.StructField("secrets", T.ArrayType(span))], start)
