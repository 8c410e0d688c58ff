"""Quality rules whose cutoffs come with a guarantee.

Each rule rejects a document when one of its statistics lies above a cutoff. All rules are tightened together, in one
order for each length band: first the cutoffs that reject the most bad documents for what they reject of all others.
Good labels take no part in that order. Following it, a step is accepted while an exact binomial test on them shows that
the rules together reject no more than the permitted share of good documents. Testing in a fixed order and splitting the
error probability over the bands keeps the chance that any accepted step breaks the limit below ``ERROR``. Neighbouring
bands with too few good labels for a proof are merged, and the limit then holds for the merged band.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import saved
from ledgerflow.llm.words import Texts, map_texts, mix, windows
from ledgerflow.sources.tables import table_path

#: Share of good documents that all rules together may reject in a band, and the chance that a limit is broken.
FALSE_REJECTION = 0.01
ERROR = 0.05
MIN_WORDS = 20
REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
#: Length bands, by their smallest number of words.
BANDS = (0, 100, 300, 1000)
#: Each statistic, higher for worse text, with the cutoffs tried from loose to strict.
RULES = {
    "symbols": ("n_symbols / word_chars", [c / 100 for c in range(50, 0, -2)]),
    "repeated lines": ("n_dup_lines / n_lines", [c / 100 for c in range(95, 0, -5)]),
    "repeated words": ("n_repeat_words / n_words", [c / 100 for c in range(30, 0, -2)]),
    "capitals": ("n_capitals / word_chars", [c / 100 for c in range(95, 5, -5)]),
    "marks": ("n_marks / word_chars", [c / 100 for c in range(60, 4, -4)]),
    "few different words": ("1 - n_distinct / n_words", [c / 100 for c in range(98, 30, -2)]),
}
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_capitals bigint, n_marks bigint, n_distinct bigint"


def _bytes(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOLS = _bytes("#*$%&|<>")
_CAPITALS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_MARKS = _bytes("!?;:_=+~^/\\{}[]()@\"")


def _distinct_per_text(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different values each text has."""
    keys = values ^ mix(text.astype(np.uint64) + np.uint64(1))
    _, at = np.unique(keys, return_index=True)
    return np.bincount(text[at], minlength=n)


def text_statistics(texts: Texts) -> list[np.ndarray]:
    """The counts named in ``STATISTICS`` for each text of a block."""
    n, text = len(texts), texts.text_of_word()
    words = texts.word_hashes()
    runs, at = windows(words, texts.first, REPEAT_WINDOW)
    keys = runs ^ mix(text[at].astype(np.uint64) + np.uint64(1))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    repeated = np.zeros(len(words) + REPEAT_WINDOW, bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(REPEAT_WINDOW):
            repeated[found + k] = True
    line_ends = np.union1d(np.flatnonzero(texts.data == 10), texts.bounds[1:] - 1)
    line_starts = np.concatenate(([0], line_ends[:-1] + 1))
    filled = np.searchsorted(texts.starts, line_starts) < np.searchsorted(texts.starts, line_ends)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(texts.bounds, line_starts, "right") - 1
    n_lines = np.bincount(line_text, minlength=n)
    return [
        texts.n_words,
        texts.count(~texts.separator & ((texts.data & 0xC0) != 0x80)),
        texts.count(_SYMBOLS[texts.data]),
        n_lines - _distinct_per_text(texts.hashes(line_starts, line_ends), line_text, n),
        np.bincount(text[repeated[: len(words)]], minlength=n),
        n_lines,
        texts.count(_CAPITALS[texts.data]),
        texts.count(_MARKS[texts.data]),
        _distinct_per_text(words, text, n),
    ]


def binomial_tail(k: int, n: int, p: float) -> float:
    """The exact probability of at most ``k`` successes in ``n`` trials."""
    log = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(log)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in log))


def choose_cutoff(good: list[int], bad: list[int], n_good: int, limit: float, error: float) -> int | None:
    """The position of the cutoff to use, or None if none can be accepted.

    ``good`` and ``bad`` count the labelled documents that each cutoff rejects, from loose to strict. Of the accepted
    cutoffs, the loosest of those that reject the most bad documents is used.
    """
    accepted = 0
    while accepted < len(good) and good[accepted] <= limit * n_good and binomial_tail(good[accepted], n_good, limit) <= error:
        accepted += 1
    return bad.index(max(bad[:accepted])) if accepted and max(bad[:accepted]) else None


def merge_bands(n_good: list[int], limit: float, error: float) -> list[list[int]]:
    """Neighbouring bands in groups, each with enough good labels to prove a cutoff that rejects none of them, if possible."""
    groups, sizes = [[band] for band in range(len(n_good))], list(n_good)
    while len(groups) > 1 and (1 - limit) ** min(sizes) > error / len(groups):
        least = sizes.index(min(sizes))
        low = min(least, min((i for i in (least - 1, least + 1) if 0 <= i < len(sizes)), key=sizes.__getitem__))
        groups[low : low + 2], sizes[low : low + 2] = [groups[low] + groups[low + 1]], [sizes[low] + sizes[low + 1]]
    return groups


def tightening_order(bad: dict[str, list[int]], others: dict[str, list[int]]) -> list[tuple[str, int]]:
    """The cutoffs of all rules, as rule and position, in the order in which they are to be tried.

    ``bad`` and ``others`` count the documents that each cutoff of a rule rejects and its looser ones do not.
    """
    order, done = [], dict.fromkeys(bad, 0)
    while True:
        stretches = []
        for name, start in done.items():
            n_bad = n_others = 0
            for end in range(start, len(bad[name])):
                n_bad, n_others = n_bad + bad[name][end], n_others + others[name][end]
                stretches.append((n_bad / (n_bad + n_others + 1), name, end + 1))
        share, name, end = max(stretches, default=(0, "", 0))
        if not share:
            return order
        order += [(name, i) for i in range(done[name], end)]
        done[name] = end


def _band() -> F.Column:
    return sum((F.col("n_words") >= low).cast("int") for low in BANDS[1:])


def choose_cutoffs(statistics: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> dict[tuple[int, str], float]:
    """Cutoffs by band and rule. Counts are aggregated in Spark; some thousand of them at most reach the driver."""
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    # The number of cutoffs, from loose to strict, that reject the document.
    hits = [F.expr(f"size(filter(array({', '.join(f'{c}D' for c in cutoffs)}), c -> {rule} > c))").alias(name) for name, (rule, cutoffs) in RULES.items()]
    judged = statistics.where("not base_failed").join(labels, "doc_id", "left").select(_band().alias("band"), "good", (F.xxhash64("doc_id") % 5 == 0).alias("aside"), *hits)
    by_rule = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("hits")) for name in RULES]))
    counts = judged.select("band", "good", "aside", by_rule.alias("r")).groupBy("band", "good", "aside", "r.rule", "r.hits").count().collect()
    once = [r for r in counts if r["rule"] == next(iter(RULES))]
    # Documents without a label show what a cutoff rejects besides bad ones. Where they are few, a fifth of the good ones do.
    spare = 4 * sum(r["count"] for r in once if r["good"] is None) < sum(r["count"] for r in once if r["good"])
    tested = F.col("good") & ~F.col("aside") if spare else F.col("good")
    n_good = [sum(r["count"] for r in once if r["band"] == band and r["good"] and not (spare and r["aside"])) for band in range(len(BANDS))]
    groups = merge_bands(n_good, false_rejection, error)
    orders, steps = [], []
    for group in groups:
        bad, others = ({name: [0] * len(cutoffs) for name, (_, cutoffs) in RULES.items()} for _ in range(2))
        for r in counts:
            # A document above a loose cutoff is above all stricter ones, so the loosest that rejects it is the one before its hits.
            if r["band"] in group and r["hits"] and (r["good"] is not True or (spare and r["aside"])):
                (bad if r["good"] is False else others)[r["rule"]][-r["hits"]] += r["count"]
        orders.append(tightening_order(bad, others))
        place = {step: i for i, step in enumerate(orders[-1])}
        first = [F.get(F.array(*[F.lit(place.get((name, len(cutoffs) - h))).cast("int") for h in range(len(cutoffs) + 1)]), F.col(name)) for name, (_, cutoffs) in RULES.items()]
        steps.append(F.when(F.col("band").isin(group), F.least(*first)))
    rejected = judged.where(tested | ~F.col("good")).groupBy("band", "good", F.coalesce(*steps).alias("step")).count().where("step is not null").collect()
    chosen = {}
    for group, order in zip(groups, orders, strict=True):
        good, bad = (np.cumsum([sum(r["count"] for r in rejected if r["band"] in group and r["good"] == kind and r["step"] == i) for i in range(len(order))]).tolist() for kind in (True, False))
        at = choose_cutoff(good, bad, sum(n_good[band] for band in group), false_rejection, error / len(groups))
        if at is not None:
            # Later cutoffs of a rule are stricter and replace earlier ones.
            chosen |= {(band, name): RULES[name][1][i] for name, i in order[: at + 1] for band in group}
    return chosen


def apply_quality_rules(docs: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Judge every document by fixed base limits and by the calibrated rules.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality`` (1 for good). Returns ``doc_id``, the
    word count, four base counts, ``base_failed`` (under 20 words, or over 30% of words in repeated runs of eight), ``kept``
    and ``failed_rules``, the names of the calibrated rules that reject it. A null or empty text has no words and fails.
    Only if all bands together have too few good labels for a proof (about 300, or 375 if nearly all texts are labelled), no calibrated rule is applied. Of
    contradicting labels the lower counts.
    """
    counted = map_texts(docs, ["doc_id"], STATISTICS, text_statistics)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    counted = saved(counted.withColumn("base_failed", failed))
    cutoffs = choose_cutoffs(counted, labels.select("doc_id", "quality"), false_rejection, error)
    rejects = [F.when(~F.col("base_failed") & (_band() == band) & (F.expr(RULES[name][0]) > c), F.lit(name)) for (band, name), c in cutoffs.items()]
    named = F.array_compact(F.array(*rejects)) if rejects else F.array().cast("array<string>")
    judged = counted.withColumn("failed_rules", named)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules",
    )


def judged_documents(spark: SparkSession, path: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table under ``path``, calibrated on its ``labels``."""
    return apply_quality_rules(spark.read.parquet(table_path(path, "documents")), spark.read.parquet(table_path(path, "labels")))
