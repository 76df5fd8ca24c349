"""Operators that look at one text at a time, against plain-Python computations."""

import bisect
import itertools
import os
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm import byte_bpe, merkle, packing, quality_rules, secret_scan, token_counts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made up for the tests: odd texts, among them credentials that nobody uses.
ODD = [None, "", " ", "\n\n", "word", "a b c d e f g h " * 4, "Same line\nSame line\n\nother é中\n" * 3,
       "x" * 50_000, "it's  'sabc 're'll \t'd", "password: abcdefghijkl12 AKIA" + "A1" * 9 + " 0123456789abcdef0",
       "secret=short token = \"aaaaaaaaaaaa\" api_key:bbbbbbbbbbbbbbb"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, "x", "y") for i, text in enumerate(ODD)] + [(1, "", "x", "y")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, m string")


@pytest.fixture(scope="module")
def codec():
    with open(RANKS, "rb") as lines:
        return byte_bpe.Codec(byte_bpe.parse_ranks(lines.read()))


@pytest.fixture(scope="module")
def reference(codec):
    return tiktoken.Encoding("t", pat_str=token_counts.PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab st'lrevmd  \n\t19.,!é中　́"), max_size=40), min_size=1, max_size=4))
def test_bpe_equals_the_pattern_and_decodes_back(codec, reference, texts):
    for text, (ids, ends) in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()
        assert not text or ends[-1] == len(text)


def test_letters_are_those_of_the_tokenizer_library(codec, reference):
    """Texts of letters and numbers that other Unicode versions class otherwise, and of any code points."""
    drawn = random.Random(4)
    newer = [chr(c) for c in np.flatnonzero(byte_bpe._classes() != byte_bpe.OTHER).tolist() if unicodedata.category(chr(c)) == "Cn"]
    assert newer
    anything = [chr(c) for c in drawn.sample([*range(0xD800), *range(0xE000, 0x110000)], 20_000)]
    for letters in (newer, anything):
        texts = ["".join(drawn.choice(letters) + drawn.choice(["", "", " ", "a", "'s", "1"]) for _ in range(60)) for _ in range(150)]
        for text, (ids, _) in zip(texts, codec.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)


def test_bpe_round_trip_of_odd_rows(odd):
    coded = byte_bpe.encode(odd, RANKS)
    rows = byte_bpe.decode(coded.select("text", "tokens.ids"), RANKS).collect()
    assert len(rows) == len(ODD) + 1
    assert all(bytes(row.decoded) == (row.text or "").encode() for row in rows)
    assert byte_bpe.encode(odd.limit(0), RANKS).count() == 0


def test_words_are_encoded_as_whole_texts_are():
    tokenizer = Tokenizer.from_file(WORDS)
    tokenizer.encode_special_tokens = True
    texts = [text or "" for text in ODD] + ["Ab, cd.. e, don't x's. İstanbul ΑΣ. ́x <|endoftext|> a."]
    for text, ids in zip(texts, packing.WordEncoder(WORDS).encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_section_counts_add_up(odd, reference):
    rows = token_counts.section_counts(odd.where("doc_id <> 1"), RANKS).collect()
    totals = Counter()
    for row in rows:
        totals[row.doc_id] += row.n_tokens
    for i, text in enumerate(ODD):
        if i != 1:
            assert totals[i] == len(reference.encode_ordinary(text or ""))
            assert max(r.end for r in rows if r.doc_id == i) == len(text or "")


def test_sections_own_the_tokens_that_begin_in_them(odd, reference):
    found = {(r.doc_id, r.section): (r.n_tokens, r.n_crossing) for r in token_counts.section_counts(odd.where("doc_id <> 1"), RANKS).collect()}
    want = {}
    for i, text in enumerate(ODD):
        lines = [line.encode() for line in (text or "").splitlines(keepends=True)] or [b""]
        ends, at = list(itertools.accumulate(map(len, lines))), 0
        counts = [[0, 0] for _ in lines]
        for token in reference.encode_ordinary(text or ""):
            last = at + len(reference.decode_single_token_bytes(token)) - 1
            first, reach = (bisect.bisect_right(ends, place) for place in (at, last))
            counts[first][0] += 1
            counts[first][1] += reach > first
            at = last + 1
        want |= {(i, section): tuple(count) for section, count in enumerate(counts) if i != 1}
    assert found == want


def test_crossing_tokens_go_by_rule():
    tokens, sections = np.array([2, 7, 9]), np.array([3, 9])
    assert [c.tolist() for c in token_counts.attribute(tokens, sections, "first")] == [[2, 1], [1, 0]]
    assert [c.tolist() for c in token_counts.attribute(tokens, sections, "most")] == [[1, 2], [0, 1]]


def test_quality_measures(odd):
    for row in quality_rules.rule_ledger(odd).select("row.text", "m.*", "failed").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert bool(row.failed & 1) == (len(words) < 20)


def test_policies_and_ablation(odd):
    ledger = quality_rules.rule_ledger(odd)
    assert quality_rules.apply_policy(ledger).columns == odd.columns
    by_rule = {row.rule: row for row in quality_rules.ablation(ledger, "length-and-repeats").collect()}
    assert by_rule["few_words"].rejected == ledger.where("failed & 1 <> 0").count()
    assert by_rule["repeated_windows"].only == ledger.where("failed & 3 = 2").count()
    assert quality_rules.apply_policy(quality_rules.rule_ledger(odd.limit(0))).count() == 0


def test_secrets_of_base_kinds_and_checksums():
    body = "a1B2" * 7 + "xy"
    right, wrong = f"ghp_{body}{secret_scan.checksum(body)}", f"ghp_{body}000000"
    assert [s[0] for s in secret_scan.find_secrets(f"é {right} {wrong}")] == ["checked"]
    patterns = {"assign": secret_scan.ASSIGN, "access": secret_scan.ACCESS, "hex": re.compile("[0-9a-f]+")}
    long_enough = {"assign": lambda m: len(m[2]) >= 12, "access": lambda m: len(m[0]) >= 18, "hex": lambda m: len(m[0]) >= 16}
    for text in ODD:
        expected = sorted(((kind, m.start(), m.end()) for kind, p in patterns.items() for m in p.finditer(text or "")
                           if long_enough[kind](m)), key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))
        assert secret_scan.find_secrets(text or "") == expected


def test_redaction(odd):
    rows = odd.select("text", secret_scan.redact(F.col("text")).alias("clean")).collect()
    assert all(row.clean == row.text for row in rows if not row.text or not secret_scan.find_secrets(row.text))
    assert not any(secret_scan.find_secrets(row.clean or "") for row in rows)


def test_fingerprints(spark):
    text = "".join(f"Line {i}, with words {i * 7}. And more {i}\n" for i in range(20))
    edited = text.replace("words 70.", "words 71.")
    rows = spark.createDataFrame([(text, text), (text, edited), (text, "Nothing at all in common"), (None, "")], "a string, b string")
    marked = merkle.with_fingerprint(merkle.with_fingerprint(rows, "a", "fa"), "b", "fb")
    same, near, far, empty = marked.select(
        merkle.likeness(F.col("fa"), F.col("fb")).alias("near"), (F.col("fa") == F.col("fb")).alias("equal"),
        merkle.differing_sections(F.col("fa"), F.col("fb")).alias("where")).collect()
    assert (same.near, same.equal, same["where"]) == (1.0, True, [])
    assert 0.9 < near.near < 1 and near["where"] == [10]
    assert far.near < 0.1 and not far.equal and empty.equal


def test_fingerprints_without_spaces_and_with_clashing_names(spark):
    """Made-up texts in a script without spaces: a character more leaves most of the tree."""
    drawn = random.Random(2)
    text = "".join(chr(drawn.randrange(0x4E00, 0x9FA5)) for _ in range(400))
    rows = spark.createDataFrame([(text, text[:200] + "中" + text[200:], "clash")], "a string, b string, fingerprint string")
    marked = merkle.with_fingerprint(merkle.with_fingerprint(rows, "a"), "b", "other")
    assert marked.columns == ["a", "b", "fingerprint", "other"]
    assert 0.8 < marked.select(merkle.likeness(F.col("fingerprint"), F.col("other"))).first()[0] < 1
    assert merkle.with_fingerprint(rows.limit(0), "a").count() == 0
