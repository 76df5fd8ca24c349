"""Tries, web archives and fill-in-the-middle examples, against plain Python on made-up rows."""

import base64
import hashlib
import io
import random
import re

import pytest
import zstandard
from pyspark.sql import functions as F

from tidemark.llm import fill_middle, warc
from tidemark.llm.prefix_trie import prefix_trie
from tidemark.llm.running import counted, least, summed, with_before, xored

rng = random.Random(11)


def test_running_aggregates_in_blocks(spark):
    rows = [(rng.choice("ab"), rng.randint(-9, 30), i, rng.getrandbits(40)) for i in range(300)]
    found = with_before(spark.createDataFrame(rows, "k string, at long, tie long, v long"), ["k"], "at", {
        "n": counted(), "total": summed(F.col("v")), "mixed": xored(F.col("v")), "low": least(F.col("v"))}, ties=("tie",), bits=2)
    assert found.count() == len(rows)
    for row in found.collect():
        before = [v for k, at, tie, v in rows if k == row.k and (at, tie) < (row["at"], row.tie)]
        mixed = 0
        for v in before:
            mixed ^= v
        want = (len(before), sum(before), mixed, min(before)) if before else (None,) * 4
        assert (row.n, row.total, row.mixed, row.low) == want


def trie_of(conversations):
    """The trie by brute force: (least id, depth) and its facts."""
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    found = {}
    for path, keys in members.items():
        below = [other for other in members if other[:len(path)] == path]
        children = [other for other in below if len(other) == len(path) + 1]
        ends = sorted(key for key in keys if len(conversations[key]) == len(path))
        found[min(keys), len(path)] = (
            min(members[path[:-1]]) if path else None, len(keys), len(children),
            sum(not any(len(more) == len(other) + 1 and more[:-1] == other for more in below) for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
    return found


@pytest.mark.parametrize("seed", range(3))
def test_prefix_trie(spark, seed):
    # Made-up turns from few texts, so that prefixes are shared; some conversations are equal, one is long, one is empty.
    drawn = random.Random(seed)
    texts = ["", "a", "ab", "é\n"]
    conversations = {drawn.randrange(-50, 10**12): [(drawn.choice(["user", ""]), drawn.choice(texts)) for _ in range(drawn.randint(1, 6))] for _ in range(40)}
    conversations |= {10**13 + i: [("user", "a")] * 3 for i in range(30)} | {5: [("user", "a")] * 60}
    rows = [(key, None if i == 0 else i, role or None, text or None, "clash") for key, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "a", "clash")]
    drawn.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    conversations[-77] = []
    found = prefix_trie(turns, spark.createDataFrame([(-77,), (5,)], "conv_id long"))
    assert {(row[0], row[1]): tuple(row[2:]) for row in found.collect()} == trie_of(conversations)
    assert prefix_trie(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def pages():
    """Made-up pages: equal, empty, missing and very long payloads, odd addresses, a page twice and one without an id."""
    long = "ä\r\n\r\n" * 40_000
    found = [(i, f"https://example.org/{i % 5}", rng.choice(["<p>a</p>", "", None, long, f"page {i}"])) for i in range(60)]
    return found + [(60, "https://example.org/ä b\r\nWARC-Type: x", "odd"), (61, None, "odd"), (7, found[7][1], found[7][2]), (None, "", "odd"), (None, "", "alone")]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_web_archive(spark, tmp_path, pages, least_bytes):
    table = spark.createDataFrame([(*page, "clash") for page in pages], "page_id long, url string, html string, payload string")
    folder = str(tmp_path / "archive")
    warc.write_archive(table, folder, least_bytes, frame_bytes=3000, bundle_bytes=9000)
    found = sorted(((r.page_id if r.page_id is not None else -1), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to,
                    None if r.payload is None else bytes(r.payload)) for r in warc.read_archive(spark, folder).collect())
    want = []
    for key, _, html in pages:
        raw = (html or "").encode()
        same = [other for other, _, text in pages if (text or "") == (html or "") and other is not None]
        first = min(same, default=None) if len(raw) >= least_bytes else None
        first = None if first == key else first
        want.append((key if key is not None else -1, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                     "response" if first is None else "revisit", first, raw if first is None else None))
    assert found == sorted(want)
    places = warc.index(spark, folder)
    assert places.select("bundle").distinct().count() > 1
    assert sorted(r.page_id for r in warc.find_records(spark, places, [3, 60, 999]).collect()) == [3, 60]
    assert warc.find_records(spark, places, [999]).count() == 0
    # Any reader of Zstandard sees plain WARC files.
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True).read()
                     for path in (tmp_path / "archive").glob("part-*"))
    assert plain.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)


def test_damaged_and_empty_archives(spark, tmp_path, pages):
    record = warc.write_record(1, "u", b"payload", base64.b32encode(hashlib.sha1(b"payload").digest()).decode(), None, "d")
    assert len(list(warc.read_records(record * 2))) == 2
    with pytest.raises(ValueError):
        list(warc.read_records(record.replace(b"payload", b"damaged")))
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(empty, str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


# Made-up texts; some hold the marks of an example or parts of them.
TEXTS = ["", None, "one line", "a\nb\nc", "a\n", "\n\n\n", "<P", "<S>", "x<P>\ny", "<\n<P\n>S>", "é𝄞\r\nß\n" * 50, "line\n" * 20_000]


def test_fill_in_the_middle(spark):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS * 30)] + [(None, "a\nb\nc", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    found = fill_middle.with_examples(docs).withColumn("back", fill_middle.restored(F.col("example"), F.col("form"))).collect()
    assert len(found) == len(rows) and {row.form for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text = row.text or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        hexed = hashlib.sha256(f"7:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        h = [int(hexed[i:i + 8], 16) for i in range(0, 32, 8)]
        low, top = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        p, m, s = ("".join(part) for part in (units[:low], units[low:top], units[top:]))
        plain = not text or re.search("<[PSM]>", text)
        form = "plain" if plain else "spm" if h[3] % 100 < 50 else "psm"
        want = {"plain": text, "psm": f"<P>{p}<S>{s}<M>{m}", "spm": f"<S>{s}<P>{p}<M>{m}"}[form]
        assert (row.n_lines, row.form, row.example, row.back) == (len(units), form, want, text)
        assert row.example_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (row.prefix_chars, row.middle_chars) == ((None, None) if plain else (len(p), len(m)))
    assert fill_middle.with_examples(docs.limit(0)).count() == 0
    assert {row.form for row in fill_middle.with_examples(docs, share=0).select("form").distinct().collect()} == {"plain"}
    assert fill_middle.with_examples(docs, written=False).where("example is not null").count() == 0
