"""Finding credentials in texts.

One Aho-Corasick pass over the lower-cased text finds the keywords that every
credential with a keyword begins with. Regular expressions then run anchored at
those places only. Token formats that embed a checksum are reported only if it
is right, which tells them from look-alikes. Long hexadecimal runs have no
keyword, so their pattern scans the text itself.

A null text counts as empty and has no spans. Offsets are code points, ends
exclusive.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in reporting order.
KINDS = ("assign", "access", "hex", "checked")
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """CRC-32 of a token's random part as six base-62 digits, as the token's last six characters hold it."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = DIGITS[digit] + digits
    return digits


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return checksum(match[1]) == match[2]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) by start, then kind; those of one kind never overlap."""
    patterns = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}
    # bytes.lower() changes ASCII letters only, so offsets stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    hits = sorted((end - size + 1, kind) for end, (kind, size) in _automaton().iter(lowered))
    spans, free = [("hex", m.start(), m.end()) for m in HEX.finditer(text)], dict.fromkeys(patterns, 0)
    for start, kind in hits:
        if start >= free[kind] and (match := patterns[kind].match(text, start)):
            free[kind] = match.end()
            if _accepted(kind, match):
                spans.append((kind, start, match.end()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(text or "")] for text in batch],
                        dtype=object)


def _redact(texts: pd.Series, marker: pd.Series) -> pd.Series:
    return pd.Series([redacted(text, mark) for text, mark in zip(texts, marker)], dtype=object)


def redacted(text: str | None, marker: str) -> str | None:
    """The text with each secret replaced by the marker; overlapping ones by a single marker."""
    if not text:
        return text
    pieces, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], marker]
        at = max(at, end)
    return "".join(pieces) + text[at:]


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """The rows with an array column of secret spans."""
    return docs.withColumn(into, F.pandas_udf(_scan, SPANS)(F.col(text)))


def redact(text: Column, marker: str = "[SECRET]") -> Column:
    """The text without its secrets; null stays null."""
    return F.pandas_udf(_redact, "string")(text, F.lit(marker))
