"""Ranked search against scoring every document, on small made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from ledgerflow.llm import ranked_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = [f"{a}{b}" for a in ("ka", "Lo", "mï", "nu", "pe", "ra") for b in ("ban", "cet", "dor", "fim", "gul")]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(TERM, text or "")]


def brute_force(docs, items, results):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in items:
        found = []
        for doc_id, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            found.append((-score, doc_id is None, doc_id or 0, doc_id))
        best = [f for f in sorted(found, key=lambda f: f[:3]) if f[0]][:results]
        out += [(item_id, rank, f[3], -f[0]) for rank, f in enumerate(best, 1)]
    return sorted(out, key=str)


def rows_of(seed, n):
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(WORDS, rng.integers(1, 60), p=np.arange(30, 0, -1) / 465)) for _ in range(n)]


def found(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_best_documents_match_scoring_all(spark, monkeypatch):
    texts = rows_of(1, 400)
    docs = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(1000 + i, texts[7], 0, "x") for i in range(60)]
    docs += [(None, texts[7], 0, None), (3, texts[3], 0, None), (501, None, 0, None), (502, "", 0, None), (503, "-- !", 0, None), (504, "ka-ban " * 3000, 0, None)]
    items = [(i, t) for i, t in enumerate(rows_of(2, 30))] + [(30, "kaban KABAN kaban"), (31, None), (32, "?"), (33, "unknown"), (None, "pedor"), (5, "pedor"), (5, "pedor")]
    frames = spark.createDataFrame(docs, "doc_id int, text string, score int, rank string").repartition(3), spark.createDataFrame(items, "item_id int, text string")
    expected = brute_force(docs, items, 20)
    assert found(ranked_search.search(*frames)) == expected
    # Few cells make many terms share one; small blocks of queries ask for several passes.
    for name, value in (("CELLS", 4), ("QUERIES_AT_ONCE", 10)):
        monkeypatch.setattr(ranked_search, name, value)
    assert found(ranked_search.search(*frames)) == expected
    assert found(ranked_search.search(*frames, results=3)) == brute_force(docs, items, 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert found(ranked_search.search(docs.limit(0), items)) == []
    assert found(ranked_search.search(docs, items.limit(0))) == []
    assert found(ranked_search.search(docs, items)) == brute_force([(1, "a b")], [(1, "a")], 20)


def test_bounds_never_fall_below_scores():
    texts = ranked_search._terms(next(ranked_search.blocks(ranked_search.pa.array(rows_of(3, 50))))[1])
    queries = ranked_search.Queries(rows_of(4, 20))
    queries.weigh(50, np.full(len(queries.vocabulary), 10))
    impacts = ranked_search.Impacts(texts, queries, 50, int(texts.n_words.sum()))
    document, query = (x.ravel() for x in np.meshgrid(np.arange(50), np.arange(20), indexing="ij"))
    assert (impacts.bounds(0, 50)[document, query] >= impacts.scores(document, query)).all()
