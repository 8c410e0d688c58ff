"""The filter audit against filtering in each order, on small made-up rows."""

from __future__ import annotations

import re
from itertools import permutations

from ledgerflow.llm import filter_audit

DOCS = "doc_id bigint, text string, lang string, mask int, words string"
LABELS = "doc_id bigint, quality int, toxic int"


def fails(rows, i):
    """The filters that row i fails, by their definitions."""
    doc_id, text, *_ = rows[i]
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = [r for r in rows if (r[1] or "") == text and r[0] is not None and (doc_id is None or r[0] < doc_id)]
    tests = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
        "E": bool(earlier),
    }
    return {name for name, failed in tests.items() if failed}


def brute_force(rows, labels):
    marks = {doc_id: (quality == 1, toxic == 1) for doc_id, quality, toxic in labels}
    failed = [fails(rows, i) for i in range(len(rows))]
    out = {}
    for part in {r[2] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(mine)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in failed[i]}
                before = sum(name in failed[i] for i in mine) - len(gone)
                left -= gone
                removed_by[name] += len(gone)
                lost = [sum(marks.get(rows[i][0], (False, False))[k] for i in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), before, sum(failed[i] == {name} for i in mine), *lost]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in out.items()}


def test_all_orders_match_filtering_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long + " end", "short", "SHORT #1", " ".join(["same"] * 150), " ".join(["SAME"] * 150), long + " |", long.upper() + " X" * 40, None, "", "é" * 9, long, "short"]
    rows = [(i, t, ("en", "de", None, "")[i % 4], 7, "x") for i, t in enumerate(texts * 3)]
    rows += [(5, "SAME twice", "en", 0, None), (5, "SAME twice", "en", 0, None), (6, "SAME twice", "en", 0, None), (None, "short", "en", 0, None), (None, "alone", "de", 0, None), (None, "alone", "de", 0, None)]
    labels = [(i, i % 2, i % 3 % 2) for i in range(0, 30, 2)] + [(99, 1, 1)]
    got = filter_audit.audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in [(r.part, r.filter_order, r.step, *r[3:]) for r in got]} == brute_force(rows, labels)
    assert len(got) == 3 * 600


def test_no_documents_or_labels(spark):
    none, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)
    assert filter_audit.audit_filters(none, labels).count() == 0
    one = filter_audit.audit_filters(spark.createDataFrame([(1, "a", "en", 0, "")], DOCS), labels).collect()
    assert len(one) == 600 and {r.good_lost for r in one} == {0} and sum(r.removed for r in one) == 120


def test_intervals_cover_each_order_once():
    covered = {mask: [0] * 24 for mask in range(1, 16)}
    for mask, _, start, stop in filter_audit.removal_intervals(4):
        for rank in range(start, stop):
            covered[mask][rank] += 1
    assert all(n == 1 for ranks in covered.values() for n in ranks)
