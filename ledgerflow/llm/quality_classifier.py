"""Score the quality of texts with a sparse ensemble of rules.

A random forest of shallow trees is fitted to labelled documents. Each path from a root to a node is a rule: a few statistics
of the text, each above or below a cutoff. A logistic regression with a lasso penalty then weighs all rules together and leaves
most of them at zero. The rest, with their weights, are compiled into one Spark column, which scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import saved
from ledgerflow.llm.quality_rules import STATISTICS, text_statistics
from ledgerflow.llm.words import map_texts
from ledgerflow.sources.tables import table_path

#: What rules may test. Shares of nothing are 0.
FEATURES = {
    "words": "n_words",
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, word_chars)",
    "marks": "try_divide(n_marks, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "different_words": "try_divide(n_distinct, n_words)",
    "line_words": "try_divide(n_words, n_lines)",
}
TREES = 30
DEPTH = 3
PENALTY = 0.001
#: Learn from about this many labelled documents at most, chosen by a hash of their id.
LEARN_FROM = 1_000_000
LEAST_SCORE = 0.3


@dataclass(frozen=True)
class Rule:
    """``above`` and ``upto`` hold the lower and upper cutoffs of features; a text fits if all hold."""

    above: frozenset[tuple[str, float]] = frozenset()
    upto: frozenset[tuple[str, float]] = frozenset()

    def column(self) -> Column:
        tests = [F.col(name) > cutoff for name, cutoff in sorted(self.above)] + [F.col(name) <= cutoff for name, cutoff in sorted(self.upto)]
        fits = tests[0]
        for test in tests[1:]:
            fits = fits & test
        return fits.cast("double")

    def tightened(self, name: str, cutoff: float, above: bool) -> Rule:
        """The rule with one more test; of two like tests of a feature, the stricter one stays."""
        old = dict(self.above if above else self.upto)
        old[name] = (max if above else min)(cutoff, old.get(name, cutoff))
        return Rule(frozenset(old.items()), self.upto) if above else Rule(self.above, frozenset(old.items()))


@dataclass
class RuleEnsemble:
    """Weighted rules; ``intercept`` is the log odds of a text that fits none."""

    intercept: float = 0.0
    weights: dict[Rule, float] = field(default_factory=dict)

    def score(self) -> Column:
        """The probability of good quality, over the columns of :func:`text_features`."""
        odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            odds = odds + rule.column() * weight
        return 1 / (1 + F.exp(-odds))


def tree_rules(tree, names: list[str]) -> set[Rule]:
    """The path to each node of a fitted tree, as a rule."""
    found, waiting = set(), [(tree._call_java("rootNode"), Rule())]
    while waiting:
        node, rule = waiting.pop()
        if rule != Rule():
            found.add(rule)
        if node.subtreeDepth():
            name, cutoff = names[node.split().featureIndex()], node.split().threshold()
            waiting += [(node.leftChild(), rule.tightened(name, cutoff, above=False)), (node.rightChild(), rule.tightened(name, cutoff, above=True))]
    return found


def text_features(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``FEATURES`` of each text."""
    counted = map_texts(docs, ["doc_id"], STATISTICS, text_statistics)
    return counted.select("doc_id", *[F.expr(f"coalesce(cast({rule} as double), 0D)").alias(name) for name, rule in FEATURES.items()])


def fit_rules(features: DataFrame, labels: DataFrame, penalty: float = PENALTY, learn_from: int = LEARN_FROM) -> RuleEnsemble:
    """Learn a rule ensemble from the labelled rows of ``features``.

    ``labels`` has ``doc_id`` and ``quality``; of contradicting labels the lower counts. If labels name one quality only, or are missing, every text
    gets the same score: near 1 or 0, or one half.
    """
    good = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).cast("double").alias("label"))
    share = learn_from / max(learn_from, good.count())
    chosen = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    names = list(FEATURES)
    rows = saved(features.join(chosen, "doc_id").select("label", *names))
    n, n_good = rows.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < n_good < n:
        return RuleEnsemble(0.0 if not n else 5.0 if n_good else -5.0)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="onethird", subsamplingRate=0.7, seed=7)
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows)).trees
    rules = sorted(set().union(*(tree_rules(tree, names) for tree in trees)), key=lambda rule: (sorted(rule.above), sorted(rule.upto)))
    if not rules:
        return RuleEnsemble(0.0)
    fits = saved(rows.select("label", F.array(*[rule.column() for rule in rules]).alias("fits"))).select("label", array_to_vector("fits").alias("features"))
    model = LogisticRegression(regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=100).fit(fits)
    return RuleEnsemble(model.intercept, {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray(), strict=True) if w})


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, least_score: float = LEAST_SCORE) -> DataFrame:
    """Score every text, learning from the labels of documents that are not ``held_out``.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a condition on ``doc_id``. Returns ``doc_id, held_out, score, predicted``: the score is the
    probability of good quality, and ``predicted`` is 1 from ``least_score`` up. Null and empty texts are scored like texts without words.
    Each row is scored by itself, so repeated rows get equal scores. Rows without an id are scored, but not learned from.
    """
    features = saved(text_features(docs))
    rules = fit_rules(features, labels.where(~held_out))
    scored = features.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), rules.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= least_score).cast("int"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality scores of the ``documents`` table under ``path``, holding out a fifth of its ``labels`` by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(spark.read.parquet(table_path(path, "documents")), spark.read.parquet(table_path(path, "labels")), held_out)
