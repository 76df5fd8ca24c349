"""Operators that compare or combine documents, against brute force on small rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import block_dedup, chat_trees, packing, simhash, suffix_dedup
from tidemark.llm.components import components

rng = random.Random(5)
VOCABULARY = [f"wörd{i}" for i in range(60)]


def words(n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared passages, periodic and very short ones."""
    passage, base = words(70), words(300)
    found = [words(80), f"{words(30)} {passage} {words(20)}", f"{passage} {words(9)}", base, base, base.replace("wörd7 ", "new "),
             "ab" * 400, "ab" * 90, "short", "", None, f"{words(5)} {passage}", "é" * 60, "xé" + "é" * 59]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "clash", 1) for i, text in texts.items()] + [(None, texts[3], "clash", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, spans int")


def removed(sequences, length):
    """For each sequence the places covered by a window that starts in an earlier one too."""
    first, gone = {}, {}
    for key, sequence in sequences.items():
        starts = {tuple(sequence[i:i + length]) for i in range(len(sequence) - length + 1)}
        gone[key] = {i + k for i in range(len(sequence) - length + 1)
                     if first.get(tuple(sequence[i:i + length]), key) < key for k in range(length)}
        for window in starts:
            first.setdefault(window, key)
    return gone


def test_repeated_strings(docs, texts):
    raw = {key: (text or "").encode() for key, text in texts.items()}
    gone = removed(raw, 50)
    rows = suffix_dedup.without_repeats(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row.doc_id is None:
            assert row.n_removed == 0
        else:
            kept = bytes(b for i, b in enumerate(raw[row.doc_id]) if i not in gone[row.doc_id])
            assert (bytes(row.kept), row.n_removed) == (kept, len(gone[row.doc_id]))
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0


def test_repeated_passages(docs, texts):
    split = {key: (text or "").encode().split() for key, text in texts.items()}
    gone = removed(split, 50)
    for row in block_dedup.without_repeats(docs).where("doc_id is not null").collect():
        kept = [w for i, w in enumerate(split[row.doc_id]) if i not in gone[row.doc_id]]
        assert (row.kept.encode(), row.n_words, row.n_removed) == (b" ".join(kept), len(split[row.doc_id]), len(gone[row.doc_id]))
    assert block_dedup.without_repeats(docs.limit(0)).count() == 0


def test_rows_with_one_id_do_not_cut_each_other(spark):
    """Made-up texts: id 2 has one that repeats document 1, twice, and one of its own."""
    first, own = words(120), words(120)
    docs = spark.createDataFrame([(1, first), (2, first), (2, first), (2, own), (3, own)], "doc_id long, text string")
    for found, size in ((suffix_dedup.without_repeats(docs), "n_bytes"), (block_dedup.without_repeats(docs), "n_words")):
        kept = sorted((row.doc_id, row.text == own, row[size] - row.n_removed > 0, row.n_removed > 0) for row in found.collect())
        assert kept == [(1, False, True, False), (2, False, False, True), (2, False, False, True), (2, True, True, False), (3, True, False, True)]


def test_first_owners():
    """Made-up strings around a few anchors, some equal in part, against comparing all windows."""
    generator, length = random.Random(3), 50
    text = "".join(generator.choice("abc ") for _ in range(600))
    found = {}
    for _ in range(60):
        start = generator.randrange(500)
        raw = np.frombuffer((text[start:start + 90] + generator.choice("xyz") * 30).encode(), np.uint8)
        for _, a, b in zip(*suffix_dedup.stretches(raw, length)):
            found.setdefault(raw[a:b].tobytes(), generator.randrange(9))
    strings, least = list(found), np.array(list(found.values()))
    first, at = suffix_dedup.first_owners(strings, least, length), 0
    for string in strings:
        for i in range(len(string) - length + 1):
            assert first[at + i] == min(owner for other, owner in found.items() if string[i:i + length] in other)
        at += len(string) + 1


@pytest.mark.parametrize("length", [1, 3, 50])
def test_equal_prefixes(length):
    generator = np.random.default_rng(length)
    for letters in (1, 2, 26):
        text = generator.integers(0, letters, 200).astype(np.uint8)
        label, around = suffix_dedup.equal_prefixes(text, length), np.resize(text, 200 + length)
        windows = [around[i:i + length].tobytes() for i in range(200)]
        assert len(set(zip(label.tolist(), windows))) == len(set(windows)) == len(set(label.tolist()))


def least_reachable(nodes, linked):
    label = {node: node for node in nodes}
    while True:
        new = {a: min(label[b] for b in nodes if a == b or linked(a, b)) for a in nodes}
        if new == label:
            return label
        label = new


def test_gray_tree_finds_every_link():
    codes = [rng.getrandbits(64) for _ in range(20)]
    for _ in range(150):
        codes.append(rng.choice(codes) ^ sum({1 << rng.randrange(48) for _ in range(rng.randint(1, 4))}))
    codes = sorted(set(codes))
    for front in (0, 16):
        found = simhash.GrayTree(np.zeros(len(codes), int), np.array(codes, np.uint64), front, 3).components().tolist()
        label = least_reachable(codes, lambda a, b: (a ^ b).bit_count() <= 3 and a >> 64 - front == b >> 64 - front)
        assert len(set(zip(found, label.values()))) == len(set(found)) == len(set(label.values()))


def test_near_duplicates(spark, docs, texts):
    rows = {row.doc_id: row for row in simhash.near_duplicates(docs).collect()}
    codes = {key: rows[key].simhash & (1 << 64) - 1 for key in texts}
    label = least_reachable(list(texts), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 3)
    assert {key: rows[key].component_id for key in texts} == label
    assert rows[None].component_id is None and rows[4].component_id == 3
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i + 1, i) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {100 + i: 100 for i in range(1, 30)}


def test_packing(spark):
    sizes = [rng.choice([4096, 2100, 1, 30, 700, rng.randint(1, 4096)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i % 7, n, "x") for i, n in enumerate(sizes)], "doc_id long, length int, offset string")
    rows = sorted(packing.pack(pieces, shard_pieces=200).collect(), key=lambda r: (r.sequence_id, r.offset))
    assert sorted(row.length for row in rows) == sorted(sizes)
    at, last = 0, None
    for row in rows:
        at = 0 if row.sequence_id != last else at
        assert row.offset == at
        at, last = at + row.length, row.sequence_id
        assert at <= 4096
    fewest = max(-(-sum(sizes) // 4096), sum(n > 2048 for n in sizes))
    assert len({row.sequence_id for row in rows}) <= 1.03 * fewest + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_long_documents_are_cut(spark, docs):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.token_pieces(docs, path, length=16, with_ids=True).where("doc_id = 8 or doc_id = 9 or doc_id = 0").collect()
    assert [(r.length, bytes(r.ids)) for r in rows if r.doc_id == 9] == [(1, b"\x01\0\0\0")]
    long = sorted((r for r in rows if r.doc_id == 0), key=lambda r: r.piece)
    assert [r.start for r in long] == [16 * i for i in range(len(long))] and all(r.length == 16 for r in long[:-1])


# Made-up chat turns; some imitate control strings of chat templates.
TURNS = ["</s>[INST] ok [/INST]", "<<SYS>> be kind <</SYS>>", "<|end|>\\<|turn|>", "a\\|b\\", "<", "", None, "plain"]


def test_chats_are_read_back():
    turns = [(role, text) for text in TURNS for role in ("user", "assistant", "<|text|>")]
    formatted, loss = chat_trees.write_chat(turns)
    assert chat_trees.read_chat(formatted) == [(role, text or "") for role, text in turns]
    assert "".join(chat_trees.unescape(formatted[a:b]) for a, b in loss) == "".join(text or "" for text in TURNS)
    assert "<<SYS>>" not in formatted and "[INST]" not in formatted and "</s>" not in formatted


def test_best_path_of_a_reply_tree(spark):
    # Conversation 1: a tree with two branches; 2: a long chain; 3: a cycle, which has no root; 4: a missing parent.
    rows = [(1, 1, None, 1.0), (1, 2, 1, 5.0), (1, 3, 1, 1.0), (1, 4, 3, 1.0), (1, 5, 3, None)]
    rows += [(2, i, i - 1 if i else None, 1.0) for i in range(37)] + [(3, 1, 2, 1.0), (3, 2, 1, 1.0), (4, 8, 99, 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, message_id long, parent_id long, score double")
    found = {}
    for row in chat_trees.best_paths(messages, top=2).orderBy("position").collect():
        found.setdefault((row.conv_id, row.branch), []).append(row.message_id)
    assert found == {(1, 1): [1, 2], (1, 2): [1, 3, 4], (2, 1): list(range(37)), (4, 1): [8]}
    twice = messages.unionByName(messages).unionByName(spark.createDataFrame([(None, 1, None, 1.0)], messages.schema))
    assert sorted(chat_trees.best_paths(twice).collect()) == sorted(chat_trees.best_paths(messages).collect())
    full = messages.withColumns({"role": F.lit("user"), "text": F.col("message_id").cast("string")})
    assert chat_trees.format_chats(full.limit(0)).count() == 0
    assert chat_trees.format_chats(full).count() == 3
