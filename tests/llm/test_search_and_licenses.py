"""Lexical search, periodic runs and licence notices against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from math import floor, log

import pytest

from coinstream.llm import lexical_search, licenses, periodic_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = "doc_id bigint, text string, item bigint, row string, terms int"  # the last three clash with names in the jobs


def _words(text):
    return WORD.findall((text or "").translate(LOWER))


def _ranked(documents, queries, best):
    counts = [(doc_id, Counter(_words(text))) for doc_id, text, *_ in documents]
    filled = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    total = sum(n for _, _, n in filled)
    held = Counter(term for _, c, _ in filled for term in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(_words(text))
    out = []
    for item, terms in asked.items():
        scores = []
        for doc_id, c, n in filled:
            m = 50 + 50 * n * len(filled) // total
            score = sum(floor(1000 * log((2 * len(filled) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in terms if t in c)
            scores += [(-score, doc_id is not None, doc_id)] if score else []
        out += [(item, i + 1, s[2], -s[0]) for i, s in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:best])]
    return sorted(out, key=repr)


@pytest.mark.parametrize("blocks", [4096, 16])
def test_rankings_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", blocks)
    monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", 4)
    rng = random.Random(3)
    text = lambda n: " ".join(f"W{int(rng.paretovariate(0.6)) % 500}é," for _ in range(n))
    texts = [text(rng.choice([1, 5, 60, 200])) for _ in range(150)]
    documents = [(i, t, 1, "r", 2) for i, t in enumerate([*texts, *texts[:9], "", None, "...", text(20_000)])]
    documents += [documents[3], (None, texts[4], None, None, None)]
    queries = [(i, text(30)) for i in range(12)] + [(3, "w1é w2é"), (None, "W5é w7é"), (50, None), (51, ""), (52, "unknown")]
    got = lexical_search.rank_documents(
        spark.createDataFrame(documents, COLUMNS).repartition(3), spark.createDataFrame(queries, "item_id bigint, text string"), best=7)
    assert sorted(map(tuple, got.collect()), key=repr) == _ranked(documents, queries, 7)


def test_search_of_empty_tables_is_empty(spark):
    some = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.rank_documents(some.limit(0), items).count() == 0
    assert lexical_search.rank_documents(some, items.limit(0)).count() == 0


def _runs(text, least):
    found = {}
    for period in range(1, len(text) // 2 + 1):
        same = [a == b for a, b in zip(text, text[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(least, 2 * period):
                    found.setdefault((start, i - start + period), period)  # the smallest comes first
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(600):
        text = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
        text += text[-rng.randrange(1, 8):] * rng.randrange(4)
        for least in (2, 12):
            assert periodic_runs.runs(text, least) == _runs(text, least)


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(6)
    texts = ["", None, " \n", "a", "x " * 40, "one two three " * 9 + "end", "é\tü  " * 30]
    for _ in range(80):
        words = [f"w{rng.randrange(40)}é" for _ in range(rng.randrange(1, 60))]
        texts.append("  ".join(words + words[-rng.randrange(1, 20):] * rng.randrange(5) + words[:9]))
    texts.append(" ".join(f"w{i % 7000}" for i in range(30_000)))
    rows = [(i, t, 1, "r", 2) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame([*rows, rows[5]], COLUMNS).repartition(2)).collect()}
    for i, text in enumerate(texts[:-1]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words, 12)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].n_words == len(words)
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(0, 30_000, 7000)]
    assert periodic_runs.collapse_runs(spark.createDataFrame([], COLUMNS)).count() == 0


def test_licence_notices_are_found(spark):
    filler = [f"some words of text number w{i} about a file" for i in range(60)]
    quoted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = {
        100: ("Intro.\nReleased under the MIT License.", ["mit"], 1), 101: (quoted + " (the Software)", ["mit"], 0),
        102: ("Permission is now hereby granted free of charge to any other person obtaining a copy of this software and its associated documentation files", [], 0),
        103: ("GNU General Public License, general PUBLIC license", ["gpl"], 2), 104: ("This work is licensed under CC BY-NC 4.0.", ["cc-by-nc"], 0),
        105: ("obtaining a charge, associated with documentation, hereby", [], 0), 106: ("mit", [], 0), 107: (None, [], 0), 108: ("", [], 0),
        109: ("word " * 20_000 + quoted + " word" * 20_000 + " Apache License", ["apache", "mit"], 1), 110: ("the worK of mit licenSe", ["mit"], 1),
    }
    rows = [(i, t, 1, "r", 2) for i, t in enumerate(filler)] + [(i, t, 1, "r", 2) for i, (t, *_) in texts.items()]
    got = licenses.find_licenses(spark.createDataFrame([*rows, rows[60]], COLUMNS)).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        text, labels, named = texts.get(r.doc_id) or (filler[r.doc_id], [], 0)
        assert (r.labels, len(r.names), r.n_words) == (labels, named, len(_words(text))), r.doc_id
        assert 0 <= r.score <= 1 and bool(labels) == (r.score > 0)
    assert licenses.find_licenses(spark.createDataFrame([], COLUMNS)).count() == 0
