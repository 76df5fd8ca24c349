"""Document fingerprints as Merkle trees.

A text's sections are its lines and its paragraphs are short runs of words that
end after a punctuation mark or at certain word endings. As the text itself sets
these boundaries, an edit changes the paragraphs it touches and leaves the others
as they were. Each paragraph is hashed, each section hashes its paragraphs' hashes,
and the root hashes the sections'. Roots tell whether two texts are equal;
branches that differ tell where they do.

A fingerprint is `root|section paragraph ...|section paragraph ...`, hashes in
hexadecimal, those below the root shortened. Everything is built from column
functions. A null text counts as empty, and an empty text has a fingerprint too. Equal rows
get equal fingerprints, and an empty table gives an empty result. A column that has the
result's name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_DIGITS, PARAGRAPH_DIGITS = 8, 6

# Zero-width places after a line break, and after the space that follows a mark or one of these letters. Scripts written
# without spaces have them after their marks, and after the letters of a few ranges that come up every dozen letters or so;
# a first look at the letter's number alone keeps the others quick.
SECTION_ENDS = r"(?<=\n)"
PARAGRAPH_ENDS = r"(?<=[.,;:!?ea][\x20\t])|(?<=[^\x00-\u0dff])(?<=[\u3001\u3002\uff0c\uff1a\uff1b\uff01\uff1f\u0e00-\u0e0f\u3040-\u304f\u30a0-\u30af\u4e00-\u4fff\u5b00-\u5bff\u6000-\u60ff\u6700-\u67ff\u7500-\u75ff\u8300-\u83ff\u9500-\u95ff])"


def _joined(hashes: Column) -> Column:
    return F.md5(F.array_join(hashes, ""))


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """The rows with the fingerprint of a text column."""
    sections = F.split(F.coalesce(F.col(text), F.lit("")), SECTION_ENDS)
    leaves = F.transform(sections, lambda section: F.transform(
        F.split(section, PARAGRAPH_ENDS), lambda paragraph: F.md5(paragraph)))
    # The leaves are a column of their own, as the root and the branches both need them.
    staged = docs.select(F.struct("*").alias("row"), leaves.alias("leaves"))
    root = _joined(F.transform("leaves", _joined))
    branches = F.transform("leaves", lambda section: F.concat_ws(
        " ", F.substring(_joined(section), 1, SECTION_DIGITS),
        F.array_join(F.transform(section, lambda leaf: F.substring(leaf, 1, PARAGRAPH_DIGITS)), " ")))
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name != into]
    return staged.select(*kept, F.concat_ws("|", root, F.array_join(branches, "|")).alias(into))


def _nodes(fingerprint: Column) -> Column:
    return F.array_distinct(F.split(fingerprint, r"[| ]"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the larger tree's nodes that both fingerprints have: 1 for equal texts, 0 for nothing in common."""
    shared = F.size(F.array_intersect(_nodes(one), _nodes(other)))
    return shared / F.greatest(F.size(_nodes(one)), F.size(_nodes(other)))


def differing_sections(one: Column, other: Column) -> Column:
    """Numbers, from 0, of the first fingerprint's sections that the second one lacks."""
    branches = F.slice(F.split(one, r"\|"), F.lit(2), F.size(F.split(one, r"\|")) - 1)
    known = F.split(other, r"\|")
    numbered = F.transform(branches, lambda branch, i: F.when(~F.array_contains(known, branch), i))
    return F.filter(numbered, lambda i: i.isNotNull())
