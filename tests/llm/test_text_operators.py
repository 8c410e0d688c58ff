"""The text operators on small made-up rows, against brute force or known answers."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm import decontamination, language_id, main_text, near_duplicates, quality_rules, repeated_lines, secret_scan, source_mix, text_scoring, url_filter
from ledgerflow.llm.components import components
from ledgerflow.llm.words import blocks
from ledgerflow.session import checkpoint_dir

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra", "so", "tu", "vi", "zo") for b in ("ban", "cet", "dor", "fim", "gul", "hax")]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


ODD = [(90, None), (91, ""), (92, " \n\t"), (93, "one"), (93, "one"), (None, "two words")]


def test_components_build_on_a_result(spark):
    def tables():
        return {p.name for p in Path(checkpoint_dir(spark).removeprefix("file:")).glob("saved-*")}

    chain = [(i, i + 1) for i in range(1, 40)] + [(70, 60), (60, 80), (60, 60)]
    found = components(frame(spark, chain, "a bigint, b bigint"))
    assert sorted(map(tuple, found.collect())) == [(i, 1) for i in range(2, 41)] + [(70, 60), (80, 60)]
    before = tables()
    again = components(frame(spark, [(90, 91)], "a bigint, b bigint").union(found))
    assert sorted(map(tuple, again.collect())) == [(i, 1) for i in range(2, 41)] + [(70, 60), (80, 60), (91, 90)]
    assert len(tables() - before) == 1, "settled groups take no further step"
    joined = components(frame(spark, [(80, 40)], "a bigint, b bigint").union(found))
    assert sorted(map(tuple, joined.collect())) == [(i, 1) for i in [*range(2, 41), 60, 70, 80]]
    assert components(frame(spark, [], "a bigint, b bigint")).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = prose(1, 60).split()
    rows = [(i, " ".join([*base[: i * 3], f"new{i}", *base[i * 3 + 1 :]])) for i in range(12)] + [(20 + i, prose(i + 5, 40)) for i in range(5)] + ODD
    sets = [{tuple(w)} if 0 < len(w) < 5 else {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in ((t or "").split() for _, t in rows)]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [min((rows[j][0] for j in range(len(rows)) if group[j] == g and rows[j][0] is not None), default=None) for g in group]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(((r[0], len(s), i) for r, s, i in zip(rows, sets, ids, strict=True)), key=str)
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_a_large_group_and_a_common_passage(spark):
    base, passage = prose(1, 120).split(), prose(2, 45)
    # Near copies of one text, each with a word of its own, and texts that share a passage but are not similar enough.
    copies = [(i, " ".join([*base[: i % 99], f"x{i}", *base[i % 99 + 1 :]])) for i in range(5000)]
    others = [(10_000 + i, f"{passage} {prose(i + 3, 40)}") for i in range(1500)]
    got = near_duplicates.near_duplicates(frame(spark, copies + others)).collect()
    assert {r.component_id for r in got if r.doc_id < 10_000} == {0}
    assert all(r.component_id == r.doc_id for r in got if r.doc_id >= 10_000)


def test_repeated_lines_up_to_two_edits(spark):
    line = "all rights are reserved by the owners of this page"
    rows = [(1, f"first\n{line}"), (2, f"{line[:10]}X{line[11:]}\nsecond"), (3, f"{line}ed\n\n"), (4, "first\nthird"), (5, line[:20] + "####" + line[20:]), (6, None)]
    got = repeated_lines.repeated_lines(frame(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [(2, 0, 1, 1), (3, 0, 1, 1), (4, 0, 1, 0)]


def test_blank_lines_never_repeat(spark):
    rows = [(1, "one\r\n\r\n\t\r\n\r\ntwo"), (2, "\r\n \x0b\n\r")]
    assert repeated_lines.repeated_lines(frame(spark, rows)).count() == 0


def test_hubs_of_large_tiles_need_no_window(spark):
    met = frame(spark, [(1, n, n % 2 == 0) for n in range(50)] + [(2, 7, True), (3, 7, False), (3, 8, False)], "tile bigint, node bigint, indexed boolean")
    found = repeated_lines._with_hubs(met)
    got = found.collect()
    assert {(r.tile, r.node) for r in got} == {(1, n) for n in range(50)} and len({r.hub for r in got}) == 1 and got[0].hub % 2 == 0
    assert "Window" not in found._jdf.queryExecution().toString()


def test_quality_counts_and_cutoffs(spark):
    again = " ".join(WORDS[:10])
    rows = [(1, f"{again}\n{again}\n{prose(3, 30)} ## é"), *ODD]
    got = {r.doc_id: r for r in quality_rules.apply_quality_rules(frame(spark, rows), frame(spark, [], "doc_id bigint, quality int")).collect()}
    assert (got[1].n_words, got[1].n_symbols, got[1].n_dup_lines, got[1].n_repeat_words, got[1].base_failed) == (52, 2, 1, 20, True)
    assert not got[90].kept and got[90].n_words == 0
    assert quality_rules.binomial_tail(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.choose_cutoff([0, 1, 400], [5, 9, 90], 5000, 0.01, 0.05) == 1
    assert quality_rules.choose_cutoff([0], [5], 10, 0.01, 0.05) is None


def test_few_labels_suffice_to_reject_junk(spark):
    # Made-up texts: the junk ones have a symbol after every word.
    rows = [(i, prose(i, 40 + 40 * (i % 3))) for i in range(500)] + [(1000 + i, prose(i, 40 + 40 * (i % 3)).replace(" ", " # ")) for i in range(60)]
    for labelled in (rows, rows[:400] + rows[500:530]):
        labels = frame(spark, [(i, int(i < 1000)) for i, _ in labelled], "doc_id bigint, quality int")
        got = quality_rules.apply_quality_rules(frame(spark, rows), labels).collect()
        assert {r.doc_id for r in got if not r.kept} == set(range(1000, 1060))
    assert quality_rules.merge_bands([371, 1446, 1213, 272], 0.01, 0.05) == [[0, 1], [2, 3]]


def test_language_network_learns_by_backpropagation():
    rng = np.random.default_rng(0)
    texts = [(" ".join(rng.choice(words, 40)), lang) for lang, words in (("x", WORDS[:30]), ("y", WORDS[30:])) for _ in range(40)]
    model = language_id.train([t for t, _ in texts[::2]], [lang for _, lang in texts[::2]], steps=60)
    p = np.stack([model.label_bytes(np.frombuffer(t.encode()[:64], np.uint8)[None])[0].mean(axis=0) for t, _ in texts[1::2]])
    assert np.mean([model.languages[i] == lang for i, (_, lang) in zip(p.argmax(axis=1), texts[1::2], strict=True)]) > 0.9


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice"><p>We use cookies.</p></div>
    <div class="content"><h1>Head &amp; tail</h1><p>One
    two&nbsp;three<p>Last <b>bold</b> words<div class="ad">Buy now</div></div><section id="comments"><p>Nice!</p></section><footer>(c)</footer></body></html>"""
    assert main_text.main_text(page, main_text.default_model()) == "Head & tail\nOne two three\nLast bold words"
    assert [main_text.main_text(p, main_text.default_model()) for p in (None, "", "<script>x")] == ["", "", ""]


def test_inline_elements_are_judged_on_their_own():
    page = """<article><p>One <span class="ad">Buy <span>it</span> now</span> two <em class="x">three <b>four</b></em></p><p><a href="/a" id="promo">Deal</a></p><p>Fi<i>ve</i></p></article>"""
    assert main_text.main_text(page, main_text.default_model()) == "One two three four\nFive"
    start = time.perf_counter()
    main_text.main_text("<span class=x>" * 20_000 + "</b></div>" * 20_000 + "end", main_text.default_model())
    assert time.perf_counter() - start < 5


def test_broken_markup_is_read_in_linear_time():
    tag = "<div " + " ".join(f'data-{i}="x y"' for i in range(1000))
    start = time.perf_counter()
    assert main_text.main_text(f"<article><p>Some text</p></article>{tag}", main_text.default_model()).startswith("Some text")
    assert time.perf_counter() - start < 5
    assert main_text.main_text("""<article><p class="a>b">One</p><p title='it"s'>Two</p><p id="x>Three</p></article>""", main_text.default_model()) == "One\nTwo\nThree"


def test_items_with_small_ids_are_found(spark):
    found = decontamination.find_benchmark_items(frame(spark, [(1, prose(100, 30)), (2, prose(5, 90))]), frame(spark, [(7, prose(100, 30))], "item_id int, text string"))
    assert [(r.doc_id, r.item_id) for r in found.collect()] == [(1, 7)]


def test_benchmark_items_without_words(spark):
    docs = frame(spark, [(1, prose(1, 40)), (2, None), (3, "")])
    assert decontamination.find_benchmark_items(docs, frame(spark, [(1, None), (2, " \n")], "item_id bigint, text string")).count() == 0


def test_planted_benchmark_items_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(4)]
    docs = [(i, f"{prose(i, 50)} {items[i % 4][1]} {prose(i + 50, 50)}") for i in range(8)] + [(20 + i, prose(200 + i, 150)) for i in range(20)]
    reworded = items[0][1].split()
    reworded[5] = reworded[17] = "other"
    got = decontamination.find_benchmark_items(frame(spark, [*docs, (50, " ".join(reworded)), *ODD]), frame(spark, [*items, (9, None)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(i, i % 4) for i in range(8)} | {(50, 0)}
    assert decontamination.common_words(decontamination.word_places(np.array([1, 2, 3, 4])), 4, [2, 9, 4, 1]) == 2


def test_scores_add_up_and_favour_known_text(spark):
    train = frame(spark, [(i, prose(i, 80)) for i in range(30)])
    got = {r.doc_id: r for r in text_scoring.score_texts(frame(spark, [(1, prose(77, 50)), (2, prose(77, 50)[::-1]), (3, None)]), train).collect()}
    assert got[1].score > got[2].score and got[1].n_known == got[1].n_tokens == 51
    assert got[3].n_tokens == 1 and got[1].train_tokens == 30 * 81


def test_model_counts_capitals_as_small_letters(spark):
    rows = [(i, prose(i, 40)) for i in range(4)]
    small, capital = (text_scoring.fit_model(frame(spark, r)).counts for r in (rows, [(i, t.upper()) for i, t in rows]))
    assert small.sum() and (small == capital).all()


def test_mixer_is_fitted_to_every_byte(spark):
    # One text is much longer than the others and changes its words on the way.
    texts = [prose(i, 30) for i in range(5)] + [prose(9, 300) + prose(10, 600)[::-1].replace("a", "qx")]
    model = text_scoring.fit_model(frame(spark, list(enumerate(texts))))
    start = text_scoring._new_model(model.counts).weights
    slope, size = start - model.weights, np.zeros(start.shape)
    for _, block in blocks(pa.array(texts), fold_case=True):
        runs = text_scoring.byte_runs(block)
        for depth, node, bit in text_scoring._bits(runs):
            odds, gates = model._inputs(runs, depth, node, bit)
            part = (bit - model._probability(odds, gates, node)[0])[:, None] * odds
            np.add.at(slope, gates, part)
            np.add.at(size, gates, np.abs(part))
    # At the best weights the errors of all bytes cancel out.
    assert (np.abs(slope) <= 0.02 * size + 0.5).all()


def test_longest_url_rule_wins(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://b.org/", "http://b.org", "http://x.com/de/", "none", None, "http://notexample.org/es/"]
    for per_range in (500_000, 3):
        got = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(frame(spark, list(enumerate(urls)), "page_id bigint, url string"), url_filter.RULES, urls_per_range=per_range).collect()}
        assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"), 4: ("com/de/", "block"), 5: (None, "allow"), 6: (None, "allow"), 7: ("org/", "allow")}


def test_urls_in_several_ranges_match_trying_every_rule(spark):
    hosts = ["a.example.org", "example.org", "org", "b.com", "shop.b.com", "net", "x.net"]
    urls = [(i % 50 if i % 9 else None, f"https://{hosts[i % 7]}{('/es/1', '/en/12', '/fr/', '/de/x', '/')[i % 5]}?{i % 40}") for i in range(300)]
    # Rules for hosts beyond all URLs fall into ranges that hold none.
    rules = [*url_filter.RULES, ("zzz.zz", "/", "block"), ("a.aa", "/", "block"), ("shop.b.com", "/", "block")]

    def judged(url):
        host, path = url.split("://")[1].split("?")[0].split("/", 1)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and f"/{path}".startswith(p)]
        return max(fits)[1:] if fits else (None, "allow")

    pages = frame(spark, urls, "page_id bigint, url string")
    got = url_filter.filter_urls(pages, rules, urls_per_range=20).collect()
    assert sorted(((r.page_id, r.rule, r.verdict) for r in got), key=str) == sorted(((i, *judged(u)) for i, u in urls), key=str)
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_a_long_secret_is_linked_where_it_ends(spark):
    # Invented credentials and address.
    token = "token=" + "q7" * 700
    near = secret_scan.scan_secrets(frame(spark, [(1, f"{token} https://api.example.org/v1")])).first()
    short = secret_scan.scan_secrets(frame(spark, [(1, "token=q7q7q7q7 https://api.example.org/v1")])).first()
    assert len(near.linked) == len(short.linked) == 1


def test_secret_parts_count_only_together(spark):
    # Invented credentials.
    access, key = "AKIA" + "Q7" * 8, "aB3/" * 10
    rows = [(1, f"é id {access} then {key} end"), (2, f"only {key} here"), (3, "Password: 'hunter22' token=abc"), (4, None)]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(frame(spark, rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].strong + got[1].linked] == [("access", 5, 25), ("key", 31, 71)]
    assert not got[2].strong and not got[2].linked and not got[4].strong
    assert [(s.kind, s.start, s.end) for s in got[3].strong] == [("assign", 0, 19)]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, prose(i, 40 + i % 60), None if i % 5 == 0 else f"s{i % 5 // 2}") for i in range(600)] + [(-1, None, "s0")]
    got = source_mix.words_taken(frame(spark, rows, "doc_id bigint, text string, source string")).toPandas()
    assert len(got) == len(rows) and (got.taken <= 2 * got["size"]).all()
    per_source = got.groupby(["source_size", "target"])["taken"].sum()
    for (_, target), taken in per_source.items():
        assert abs(taken - target) <= 3 * source_mix.BLOCK_WORDS
    assert sum(t for _, t in per_source.index) == pytest.approx(1.5 * got["size"].sum())
