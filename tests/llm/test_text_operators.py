"""Operators on texts, against brute-force versions over small rows that hold odd cases."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import fxlake.llm.components as graph
from fxlake.llm import bpe, language_id, language_model, license_scan, near_duplicates, packing, quality_model, quality_rules

# Invented texts: null, empty, blank, short, repeated, very long, and words beyond ASCII.
WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)
TEXTS = [
    None, "", " \n\t ", "one", "One  two\n\nthree", BASE, BASE, BASE.upper(), BASE.replace("w30", "other"), " ".join(WORDS[:30]),
    "Released under the MIT License. MIT license!", "under the GNU General Public License, version 3", "é ñ <|endoftext|> 中文 ½",
    "***a*** |b| " * 40, " ".join(f"x{i}" for i in range(20_000)), "a b \x1c c",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en", "extra", 0) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, length int").repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_license_phrases_match_a_word_search(spark, docs):
    got = by_id(license_scan.scan(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        want = [
            (label, at) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        assert got[i].n_words == len(words)
        assert sorted((s.label, s.first_word) for s in got[i].spans if s.exact) == sorted(want)
    assert license_scan.scan(docs.limit(0)).count() == 0


def test_license_notice_with_a_changed_word_is_found(spark):
    text = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software and associated documentation files"
    spans = license_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert {s.label for s in spans} == {"mit-notice"}


def repeated_words(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_quality_measures_match_direct_counts(docs):
    got = by_id(quality_rules.ledger(docs))
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        entry = got[i].ledger
        assert (entry.n_words, entry.word_chars) == (len(words), sum(map(len, words)))
        assert entry.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert entry.n_repeat_words == repeated_words(words)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and {5, 14} <= set(by_id(kept)) and 13 not in by_id(kept)


def test_scripts_without_spaces_pass_the_word_length_rule(spark):
    # Invented texts: ten long Chinese and Thai sentences, and ten long words in Latin letters.
    texts = ["".join(map(chr, range(0x4E00, 0x4E28))), "".join(map(chr, range(0xE01, 0xE2B))), "é" * 40]
    rows = [(i, " ".join(f"{text}{k}" for k in range(10))) for i, text in enumerate(texts)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(by_id(kept)) == {0, 1}


def test_additive_model_learns_an_interaction():
    random = np.random.default_rng(1)
    x = random.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = quality_model.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality_model.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_match_all_pairs(docs):
    sets = [shingles(text) for text in TEXTS]
    component = list(range(len(TEXTS)))
    for a, b in itertools.combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            component = [min(component[a], component[b]) if c in (component[a], component[b]) else c for c in component]
    got = by_id(near_duplicates.groups(docs))
    assert [got[i].component_id for i in range(len(TEXTS))] == component
    assert [got[i].n_shingles for i in range(len(TEXTS))] == [len(s) for s in sets]
    assert near_duplicates.keep_one(docs).count() == len(set(component))


def test_copies_with_repeated_or_missing_ids_are_removed(spark):
    rows = [(7, BASE), (7, BASE), (None, BASE), (None, BASE.upper()), (3, BASE), (None, "alone"), (7, "apart")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(tuple, kept.collect()), key=str) == [(3, BASE), (7, "apart"), (None, "alone")]


def test_large_family_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rows = [(i, " ".join(WORDS[:i] + ["new"] + WORDS[i + 1 :])) for i in range(0, 40, 2)] + [(99, BASE)]
    got = near_duplicates.groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_family_of_several_groups_loses_no_link(spark, monkeypatch):
    """Four chains of texts, each linked only to the next one, and texts without a partner, all taken for one family."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "SEEN_BY_ALL", 2)
    chains = {(c, i): " ".join(f"c{c}w{k}" for k in range(6 * i, 6 * i + 100)) for c in range(4) for i in range(3 + 5 * c)}
    alone = {(9 + i, 0): " ".join(f"a{i}w{k}" for k in range(20)) for i in range(5)}
    texts = chains | alone
    ids = {key: (7 * at) % len(texts) for at, key in enumerate(texts)}
    assert len(set(ids.values())) == len(texts)
    docs = spark.createDataFrame([(ids[key], text) for key, text in texts.items()], "doc_id long, text string")
    found = near_duplicates.links(docs, docs.selectExpr("doc_id", "0L AS family"), 85)
    got = {r.node: r.component for r in near_duplicates.components(found).collect()}
    want = {c: min(i for (d, _), i in ids.items() if d == c) for c, _ in texts}
    assert {key: got.get(i, i) for key, i in ids.items()} == {key: want[key[0]] for key in ids}


def test_encoding_equals_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, got = Tokenizer.from_file(path), by_id(bpe.encode(docs, path))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == " ".join(map(str, ids)) and got[i].n_tokens == len(ids)
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_packed_pieces_give_back_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack(docs, path, keep_ids=True).collect()
    for i, text in enumerate(TEXTS):
        parts = sorted((r.piece, r.start, r.ids) for r in rows if r.doc_id == i)
        ids = [x for _, _, part in parts for x in part]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= packing.LENGTH


def test_sequences_are_filled_exactly_where_possible():
    assert sum(times for times, _ in packing.plan({600: 10, 424: 10, 300: 4, 124: 4})) == 12
    assert packing.plan({}) == []


def test_languages_are_told_apart(spark):
    # Invented words of two made-up languages, and rows that teach nothing.
    known = [(i, t, lang) for i, (t, lang) in enumerate([("balo ruma balo kiru", "aa"), ("thrent wolsk thrent", "bb"), (None, "aa"), ("balo", None)] * 3)]
    model = language_id.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    asked = [(1, "balo xx"), (2, "wolsk"), (3, "rumabal"), (4, "123 !"), (5, None), (6, ""), (7, "balo " * 50_000)]
    got = by_id(language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model))
    assert [got[i].lang_pred for i in range(1, 8)] == ["aa", "bb", "aa", "und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_words_and_pieces_keep_their_evidence(spark):
    """What goes to every executor changes how words are looked up, not the result."""
    # Invented words of two made-up languages; the second has few texts and only rare words.
    known = [(i, "balo ruma kiru balo", "aa") for i in range(20)] + [(90, "thrent balok wolsk", "bb"), (91, "zumpf", "bb")]
    known = spark.createDataFrame(known, "doc_id long, text string, lang string")
    asked = [(1, "balok"), (2, "wolsk balo"), (3, "zumpfen"), (4, "kirumpf ruma"), (5, "qqq"), (6, "balok " * 3 + "thr")]
    asked = spark.createDataFrame(asked, "doc_id long, text string")
    whole, small = (by_id(language_id.identify(asked, language_id.train(known, *bounds))) for bounds in ((1000, 1000), (2, 3)))
    assert [small[i].lang_pred for i in (1, 3)] == ["bb", "bb"]
    for i in whole:
        assert small[i].lang_pred == whole[i].lang_pred and small[i].score == pytest.approx(whole[i].score)


def test_language_model_counts_and_sums_to_one(docs, monkeypatch):
    model = language_model.train(docs, own_words=20, frequent_words=40)
    tokens = [[*(t or "").encode().lower().split(), b"\n"] for t in TEXTS]
    counts = Counter(w for words in tokens for w in words)
    total, distinct = sum(counts.values()), len(counts)
    got = by_id(language_model.score(docs, model))
    for i, words in enumerate(tokens):
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert got[i].base_score == pytest.approx(want) and got[i].n_known == got[i].n_tokens == len(words)
    network = model.network
    at = np.zeros(1, int)
    scores = network.context(at, at) @ network.targets.T + network.bias - network.log_norms(at, at)[:, None]
    assert np.exp(scores).sum() == pytest.approx(1, abs=1e-3)


def test_training_goes_through_every_triple(monkeypatch):
    monkeypatch.setattr(language_model, "BATCH", 1)
    n = 1000
    share = np.full(n, 1 / n)
    before, after = language_model.LogBilinear.start(share), language_model.LogBilinear.start(share)
    triples = np.stack([np.arange(n), np.zeros(n, int), np.ones(n, int)], 1)
    after.improve(triples, np.where(np.arange(n) == 5, 100_000, 1), share, 0.1, 0)
    assert (before.vectors != after.vectors).any(1).all()


def test_tables_that_grow_with_the_documents_are_not_broadcast(spark, docs, monkeypatch):
    plans, store = [], near_duplicates.stored

    def watched(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return store(df)

    for module in (near_duplicates, graph):
        monkeypatch.setattr(module, "stored", watched)
    near_duplicates.keep_one(docs)
    # Only the few rows that go to the texts may be sent everywhere, after they are counted.
    without_texts = [plan for plan in plans if "FlatMapGroupsInPandas" not in plan]
    assert any("SortMergeJoin" in plan for plan in without_texts)
    assert not any("BroadcastHashJoin" in plan for plan in without_texts)
