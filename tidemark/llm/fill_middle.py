"""Fill-in-the-middle examples as piece tables.

A document is a list of descriptors (buffer, start, length) over two buffers that
never change: the document's text and the marks. Cutting a text at line ends splits its
descriptor in three. An arrangement puts the parts, each behind its mark, in another
order; the inverse permutation restores the text from a written example. Texts are
hashed and written by following the descriptors, so parts are never copied about.

Where a document is cut, and how its parts are arranged, follows from its id and a seed
alone. Empty texts stay plain, and so do texts that hold a mark, because such an
example could not be read back. A null text counts as empty and a missing id as empty
text; rows with equal ids are cut alike. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.texts import replacing

PREFIX, MIDDLE, SUFFIX = range(3)
MARKS = {PREFIX: "<P>", MIDDLE: "<M>", SUFFIX: "<S>"}
# The order in which an example of each form shows the parts of its text.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PLAIN = "plain"

TEXT, MARK = range(2)
MARK_BUFFER = "".join(MARKS.values())
Piece = tuple[int, int, int]

EXAMPLE = ("n_lines long, form string, prefix_chars long, middle_chars long, "
           "pieces array<struct<buffer:int,start:int,length:int>>, example string, example_sha256 string")


def cut(piece: Piece, places: list[int]) -> list[Piece]:
    """The piece split at places counted from its start."""
    buffer, start, length = piece
    return [(buffer, start + a, b - a) for a, b in zip([0, *places], [*places, length])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of a form, each behind its mark."""
    return [piece for part in FORMS[form]
            for piece in ((MARK, MARK_BUFFER.index(MARKS[part]), len(MARKS[part])), parts[part])]


def restore(example: str, form: str) -> list[Piece]:
    """Pieces of a written example that give its text again."""
    if form == PLAIN:
        return [(TEXT, 0, len(example))]
    order, starts, at = FORMS[form], [], 0
    for part in order:
        at = example.index(MARKS[part], at) + len(MARKS[part])
        starts.append(at)
    ends = [start - len(MARKS[part]) for start, part in zip(starts[1:], order[1:])] + [len(example)]
    found = {part: (TEXT, start, end - start) for part, start, end in zip(order, starts, ends)}
    return [found[part] for part in (PREFIX, MIDDLE, SUFFIX)]


def read(pieces: list[Piece], text: str) -> Iterator[str]:
    buffers = (text, MARK_BUFFER)
    return (buffers[buffer][start:start + length] for buffer, start, length in pieces)


def digest(pieces: list[Piece], text: str) -> str:
    """SHA-256 of what the pieces spell, in UTF-8."""
    sha = hashlib.sha256()
    for part in read(pieces, text):
        sha.update(part.encode())
    return sha.hexdigest()


def line_ends(text: str) -> list[int]:
    """Places where the text can be cut: its start and the end of every line."""
    lines = text.split("\n")
    ends = [0, *accumulate(len(line) + 1 for line in lines[:-1])]
    return ends if not lines[-1] else [*ends, len(text)]


def example_of(key: str, text: str, seed: int, share: int, suffix_first: int) -> tuple[int, str, list[Piece]]:
    """Number of lines, form and pieces of one document's example."""
    places = line_ends(text)
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, whether, which = (int(drawn[i:i + 8], 16) for i in range(0, 32, 8))
    whole = (TEXT, 0, len(text))
    if not text or whether % 100 >= share or any(mark in text for mark in MARKS.values()):
        return len(places) - 1, PLAIN, [whole]
    form = "spm" if which % 100 < suffix_first else "psm"
    parts = cut(whole, sorted(places[draw % len(places)] for draw in (first, second)))
    return len(places) - 1, form, arrange(parts, form)


def with_examples(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, written: bool = True) -> DataFrame:
    """The rows with their examples: the columns of EXAMPLE, in place of columns of the same name.

    Reads doc_id and text. `share` percent of the texts are cut, `suffix_first` percent
    of those show the suffix before the prefix. Without `written`, `example` is null;
    `pieces` and `example_sha256` describe it all the same.
    """
    def make(keys: pd.Series, bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for key, text in zip(keys, bodies):
            text = text or ""
            n, form, pieces = example_of(key or "", text, seed, share, suffix_first)
            sizes = {part: pieces[2 * place + 1][2] for place, part in enumerate(FORMS.get(form, ()))}
            rows.append((n, form, sizes.get(PREFIX), sizes.get(MIDDLE),
                         [dict(zip(("buffer", "start", "length"), piece)) for piece in pieces],
                         "".join(read(pieces, text)) if written else None, digest(pieces, text)))
        names = [column.split()[0] for column in EXAMPLE.split(", ")]
        return pd.DataFrame(rows, columns=names).astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = F.pandas_udf(make, EXAMPLE)(F.col("row.doc_id").cast("string"), "row.text")
    names = [column.split()[0] for column in EXAMPLE.split(", ")]
    return docs.select(F.struct("*").alias("row")).withColumn("made", made).select(
        *replacing("row", docs.columns, F.col("made"), names))


def restored(example: Column, form: Column) -> Column:
    """The text that an example was made of."""
    def back(examples: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series(["".join(read(restore(example, form), example)) for example, form in zip(examples, forms)], dtype=object)

    return F.pandas_udf(back, "string")(example, form)
