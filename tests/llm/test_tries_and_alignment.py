"""Conversation tries, token alignment and packing without padding, against brute-force versions over small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fxlake.llm import byte_tokens, combination_packing, conversation_trie, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

# Made-up texts: null, empty, odd spaces, control characters, special strings, a character that one tokenizer writes as a space, long ones.
TEXTS = [
    None, "", " ", "one", "  two  three\n\n four ", "it's 12,345 tests!!", "naïve 中文 😀\x00", "a▁b", "</s> <|endoftext|>", "x" * 3000,
    " \n" * 4000 + "end", " ".join(f"word{i % 700}" for i in range(6000)), "one", "tab\tand\x1c \x85 more",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").repartition(3)


def test_a_spilling_queue_gives_items_in_order():
    queue, items = conversation_trie.SpillingQueue(room=7), [(i % 10, i) for i in range(200)]
    random.Random(1).shuffle(items)
    for item in items:
        queue.push(item)
    assert len(queue.runs) > 10
    assert [sorted(queue.take((address,))) for address in range(10)] == [[(a, i) for i in range(a, 200, 10)] for a in range(10)]


def trie_by_hand(conversations):
    members = {}
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(key)
    leaves, saved, rows = Counter(), Counter(), set()
    for node in sorted(members, key=len, reverse=True):
        children = [other for other in members if other and other[:-1] == node]
        leaves[node] = sum(leaves[c] for c in children) or 1
        saved[node] = sum(saved[c] for c in children) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1, 4, 10_000])
def test_trie_nodes_match_a_trie_built_by_hand(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "BLOCK", 3)
    rng = random.Random(2)
    # Made-up chats: few different turns, so most starts are shared; copies, one that goes on for long, null roles, texts and turns.
    rows = [(c, turn, rng.choice(["user", None]), rng.choice(["hi", "é", None])) for c in range(60) for turn in [None, *range(rng.randint(0, 5))]]
    rows += [(c, turn, "user", "same") for c in (90, 7_000_000_000) for turn in range(20)] + [(91, 1, "user", "same")] * 3
    conversations = {}
    for key, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        conversations.setdefault(key, []).append((role or "", text or ""))
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, depth string").repartition(5)
    got = conversation_trie.trie(conversation_trie.numbered(turns), shard=shard).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == trie_by_hand(conversations)
    if shard == 1:
        assert conversation_trie.trie(conversation_trie.numbered(turns.limit(0))).count() == 0


def test_aligned_groups_and_links_match_a_plain_comparison(docs, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 100)
    a, b = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    characters = byte_tokens.byte_characters()
    links, groups, sizes = {}, {}, {}
    for i, text in enumerate(TEXTS):
        spelled = " " + (text or "")
        a_ids, b_ids = (a.encode(spelled, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        a_tokens = [bytes(characters[c] for c in a.id_to_token(t)) for t in a_ids]
        b_tokens = [bytes([int(p[1:-1], 16)]) if b.is_byte(t) else p.replace("▁", " ").encode() for t, p in zip(b_ids, map(b.id_to_piece, b_ids))]
        if b"".join(b_tokens) != spelled.encode():
            a_ids = b_ids = []
        ends = [np.cumsum([len(t) for t in tokens[: len(ids)]], dtype=int).tolist() for tokens, ids in ((a_tokens, a_ids), (b_tokens, b_ids))]
        common = sorted(set(ends[0]) & set(ends[1]))
        part = lambda ids, its, low, high: ",".join(str(t) for t, end in zip(ids, its) if low < end <= high)
        cuts = list(zip([0, *common], common)) if len(common) < 500 else []
        groups[i] = ";".join(part(a_ids, ends[0], *cut) + "|" + part(b_ids, ends[1], *cut) for cut in cuts) if cuts or not common else None
        owner = [np.repeat(np.arange(len(e)), np.diff([0, *e])) for e in ends]  # the token of each byte
        links[i] = [(a_ids[x], b_ids[y]) for x, y in sorted(set(zip(*map(np.ndarray.tolist, owner))))]
        sizes[i] = len(a_ids), len(b_ids), len(common), len(links[i])
    count = Counter(link for each in links.values() for link in each)
    most = {y: max(n for (_, other), n in count.items() if other == y) for y in {y for _, y in count}}
    got = token_alignment.align(docs, BYTES, PIECES, keep_groups=True).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(TEXTS)))
    for r in got:
        mine = links[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == sizes[r.doc_id]
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in mine), sum(count[x] for x in mine))
        assert groups[r.doc_id] in (None, r.groups)
        assert r.groups_sha256 == (hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "")


def test_every_token_is_packed_once_without_padding(docs):
    library, found = Tokenizer.from_file(BYTES), {}
    rows = combination_packing.pack(docs, BYTES).collect()
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.array(library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert found.get(r.doc_id, 0) == r.start and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        found[r.doc_id] = r.start + r.length
    assert found == {r.doc_id: r.doc_tokens for r in rows} and len(found) == len(TEXTS)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled[r.sequence_id] == r.offset
        filled[r.sequence_id] += r.length
    assert all(size <= 1024 and size & (size - 1) == 0 for size in filled.values())
    assert combination_packing.pack(docs.limit(0), BYTES).count() == 0


def test_lengths_that_fit_together_are_not_cut():
    plan = combination_packing.plan({700: 1000, 324: 600, 200: 400, 124: 400})
    assert plan.tokens == 0 and plan.sequences == 1000
