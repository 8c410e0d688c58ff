"""Score texts with a context-mixing language model, next to a word-frequency baseline.

The model predicts a text bit by bit. Predictors for the last one to four bytes keep counts in hashed tables; a gated
logistic mixer combines them, and an adaptive map refines the result. Counts, mixer and map are all learned from every byte
of the training texts. The probability of a byte depends on the four before it, so the mixer is fitted on the distinct
runs of five bytes, weighted by how often each occurs, and a task computes it once for each run that it meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import saved
from ledgerflow.llm.language_id import held_out
from ledgerflow.llm.words import Texts, blocks, count_values, map_texts, mix
from ledgerflow.sources.tables import table_path

ORDERS = (1, 2, 3, 4)
SLOT_BITS = 19
#: The mixer is fitted once a further pass over the training runs would lower their loss by less than this share of it.
LEAST_GAIN = 1e-6
MOST_PASSES = 25
#: A word with at least this share of all words is scored where its text is read; there are at most 1 / share of them.
FREQUENT = 1 / 50_000
_MEMO_BITS = 20


def byte_runs(texts: Texts) -> np.ndarray:
    """For each byte, itself and the four before it in its text, as one number; before the start there are zeros."""
    data = texts.data.astype(np.uint64)
    runs = data.copy()
    for k in ORDERS:
        earlier = np.concatenate((np.zeros(k, np.uint64), data[:-k])) if len(data) > k else np.zeros(len(data), np.uint64)
        for j in range(k):
            at = texts.bounds[:-1] + j
            earlier[at[at < texts.bounds[1:]]] = 0
        runs |= earlier << np.uint64(8 * k)
    return runs


def _slots(runs: np.ndarray, order: int, node: np.ndarray) -> np.ndarray:
    """The table slot for the last ``order`` bytes and the bits of the current byte seen so far."""
    context = (runs >> np.uint64(8)) & np.uint64((1 << 8 * order) - 1)
    return (mix((context << np.uint64(8)) | node) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _bits(runs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each bit of the current bytes, highest first, with the bits before it behind a leading one."""
    byte = runs & np.uint64(255)
    for depth in range(8):
        node = (byte | np.uint64(256)) >> np.uint64(8 - depth)
        yield depth, node, ((byte >> np.uint64(7 - depth)) & np.uint64(1)).astype(np.int64)


def count_bits(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Counters of zeros and ones by order and slot."""
    table = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.float32)
    for _, node, bit in _bits(runs):
        for i, order in enumerate(ORDERS):
            table[i] += np.bincount(2 * _slots(runs, order, node) + bit, weights, 2 << SLOT_BITS).astype(np.float32)
    return table


@dataclass
class MixingModel:
    """Bit counters, mixer weights by gate (bit position and how much the longest context is known) and the final map."""

    counts: np.ndarray
    weights: np.ndarray
    refined: np.ndarray

    def _inputs(self, runs: np.ndarray, depth: int, node: np.ndarray, seen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of a one by each predictor, and the gates. ``seen`` takes the bit itself out of the counts."""
        odds = np.ones((len(runs), len(ORDERS) + 1), np.float32)
        known = None
        for i, order in enumerate(ORDERS):
            at = 2 * _slots(runs, order, node)
            zeros, ones = self.counts[i][at], self.counts[i][at + 1]
            if seen is not None:
                zeros, ones = np.maximum(zeros - (1 - seen), 0), np.maximum(ones - seen, 0)
            odds[:, i] = np.log((ones + 0.05) / (zeros + 0.05))
            known = zeros + ones
        return odds, 4 * depth + np.digitize(known, (1, 8, 100))

    def _probability(self, odds: np.ndarray, gates: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = np.clip((odds * self.weights[gates]).sum(axis=1), -12, 12)
        cell = np.rint(mixed + 12).astype(np.int64) + 25 * node.astype(np.int64)
        p = 1 / (1 + np.exp(-mixed))
        return p, np.clip(0.75 * p + 0.25 * self.refined.reshape(-1)[cell], 1e-6, 1 - 1e-6), cell

    def sums(self, runs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What the fit needs to know of these training bytes, each of which occurs ``times`` times.

        For each gate the loss, its slope and its curvature by the weights; then for each cell of the final map its bits and its ones.
        """
        size = self.weights.shape[1]
        by_gate, by_cell = np.zeros((len(self.weights), 1 + size + size * size)), np.zeros((2, self.refined.size))
        for depth, node, bit in _bits(runs):
            odds, gates = self._inputs(runs, depth, node, bit)
            p, _, cell = self._probability(odds, gates, node)
            for gate in np.unique(gates):
                at = gates == gate
                x, q, n, one = odds[at].astype(float), p[at], times[at], bit[at]
                loss = -n @ np.log(np.where(one == 1, q, 1 - q))
                by_gate[gate] += np.concatenate(([loss], (n * (q - one)) @ x, ((x.T * (n * q * (1 - q))) @ x).reshape(-1)))
            by_cell += [np.bincount(cell, times, self.refined.size), np.bincount(cell, times * bit, self.refined.size)]
        return np.concatenate((by_gate.reshape(-1), by_cell.reshape(-1)))

    def log10(self, runs: np.ndarray) -> np.ndarray:
        """The log10 probability of each current byte after the bytes before it."""
        total = np.zeros(len(runs))
        for depth, node, bit in _bits(runs):
            p = self._probability(*self._inputs(runs, depth, node), node)[1]
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return total


def _new_model(counts: np.ndarray) -> MixingModel:
    weights = np.tile(np.array([0.1, 0.2, 0.3, 0.4, 0.0], np.float32), (32, 1))
    return MixingModel(counts, weights, np.tile(1 / (1 + np.exp(12 - np.arange(25.0))), (256, 1)))


def _fit_mixer(model: MixingModel, runs: DataFrame) -> None:
    """Fit the weights of each gate by Newton's method and the final map, by passes over all training runs (``value, n``).

    A weak pull to the starting weights, as strong as a single bit, settles gates that training hardly reaches.
    """
    start, prior = model.weights.astype(float), model.refined.reshape(-1)
    gates, size = start.shape
    counts = runs.sparkSession.sparkContext.broadcast(model.counts)

    def pass_over(weights: np.ndarray) -> np.ndarray:
        refined = model.refined

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            now, total = MixingModel(counts.value, weights, refined), 0
            for batch in batches:
                total = total + now.sums(batch["value"].to_numpy().view(np.uint64), batch["n"].to_numpy(float))
            at = np.flatnonzero(total)
            yield pd.DataFrame({"place": at, "part": total[at] if len(at) else np.zeros(0)})

        found = np.zeros(gates * (1 + size + size * size) + 2 * refined.size)
        for place, part in runs.mapInPandas(sums, "place bigint, part double").groupBy("place").agg(F.sum("part")).collect():
            found[place] = part
        return found

    best, lowest, move = start, np.full(gates, np.inf), np.zeros_like(start)
    for _ in range(MOST_PASSES):
        weights = best + move
        found = pass_over(weights)
        by_gate, (bits, ones) = found[: -2 * len(prior)].reshape(gates, -1), found[-2 * len(prior) :].reshape(2, -1)
        pull = weights - start
        loss = by_gate[:, 0] + (pull**2).sum(axis=1) / 2
        better = loss <= lowest * (1 + LEAST_GAIN)
        slope, curve = by_gate[:, 1 : 1 + size] + pull, by_gate[:, 1 + size :].reshape(gates, size, size) + np.eye(size)
        step = -np.linalg.solve(curve, slope[..., None])[..., 0]
        # A gate that overshot goes half the way instead.
        best, lowest = np.where(better[:, None], weights, best), np.minimum(loss, lowest)
        move = np.where(better[:, None], step, move / 2)
        if better.all() and -(slope * step).sum() / 2 <= LEAST_GAIN * loss.sum():
            break
    counts.destroy()
    # Rounding hides that sums depend on the order of their parts, so that reruns agree.
    model.weights = np.round(best, 6)
    model.refined = np.clip(np.round((ones + prior) / (bits + 1), 6), 1e-4, 1 - 1e-4).reshape(model.refined.shape)


def fit_model(training: DataFrame) -> MixingModel:
    """Count the bits of all training texts, then fit the mixer and the final map on all of them."""

    def tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.float32)
        for batch in batches:
            total += count_bits(batch["value"].to_numpy().view(np.uint64), batch["n"].to_numpy())
        yield pd.DataFrame({"table": [total.tobytes()]})

    runs = saved(count_values(training, lambda texts: byte_runs(lowered(texts))))
    counts = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.float32)
    for row in runs.coalesce(6).mapInPandas(tables, "table binary").toLocalIterator():
        counts += np.frombuffer(row[0], np.float32).reshape(counts.shape)
    model = _new_model(counts)
    _fit_mixer(model, runs)
    return model


def lowered(texts: Texts) -> Texts:
    """The same texts with A to Z in lower case."""
    capital = (texts.data >= 65) & (texts.data <= 90)
    return Texts(texts.data + 32 * capital.astype(np.uint8), texts.bounds, False)


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text by the model and by word frequencies, both learned from ``training``.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Letters A to Z are lower-cased. Tokens are the
    words and one end of text. ``n_known`` counts tokens that occur in training, ``base_score`` sums the log10 of their
    smoothed frequencies, and ``score`` is the model's log10 probability of the whole text, its end read as a space. A null
    text is empty. Repeated rows get equal scores. Without training texts all words are unknown.
    """
    docs, training = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), training.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = saved(count_values(training, Texts.word_hashes))
    ends = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    total, scale = n_words + ends, np.log10(n_words + ends + 0.1 * (distinct + bool(ends) + 1))
    frequent = sorted(map(tuple, words.where(F.col("n") >= max(2, n_words * FREQUENT)).collect()))
    known = np.array([w for w, _ in frequent], np.int64)
    known_score = np.log10(np.array([n for _, n in frequent], float) + 0.1) - scale
    model = fit_model(training)
    memo: dict[str, np.ndarray] = {}

    def by_model(texts: Texts) -> np.ndarray:
        """Sum the log probabilities of the bytes, looking up runs that were met before."""
        if not memo:
            memo.update(run=np.full(1 << _MEMO_BITS, 2**63, np.uint64), score=np.zeros(1 << _MEMO_BITS))
        runs = byte_runs(lowered(texts))
        place = (mix(runs) >> np.uint64(64 - _MEMO_BITS)).astype(np.int64)
        scores, missing = memo["score"][place], np.flatnonzero(memo["run"][place] != runs)
        if len(missing):
            new, at = np.unique(runs[missing], return_inverse=True)
            found = np.concatenate([model.log10(new[i : i + 65536]) for i in range(0, len(new), 65536)])
            scores[missing] = found[at]
            memo["run"][place[missing]], memo["score"][place[missing]] = runs[missing], found[at]
        return np.add.reduceat(scores, texts.bounds[:-1])

    def kernel(texts: Texts) -> list:
        hashes, text = texts.word_hashes().view(np.int64), texts.text_of_word()
        at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
        hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
        rare, rare_text = hashes[~hit], text[~hit]
        order = np.argsort(rare, kind="stable")
        order = order[np.argsort(rare_text[order], kind="stable")]
        rare, rare_text = rare[order], rare_text[order]
        new = np.concatenate(([True], (rare[1:] != rare[:-1]) | (rare_text[1:] != rare_text[:-1])))[: len(rare)]
        first = np.flatnonzero(new)
        times = np.diff(np.append(first, len(rare)))
        offsets = np.searchsorted(rare_text[first], np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.astype(np.int64))) for x in (rare[first], times)]
        base = np.bincount(text[hit], known_score[at[hit]], len(texts)).astype(float) if len(known) else np.zeros(len(texts))
        return [texts.n_words, np.bincount(text[hit], minlength=len(texts)), base, by_model(texts), *lists]

    scored = map_texts(docs.withColumn("text_key", F.xxhash64("text")), ["doc_id", "text_key"], "n_words bigint, hits bigint, base double, score double, rare array<bigint>, times array<bigint>", kernel, fold_case=True)
    scored = saved(scored)
    rare = scored.select("text_key", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("text_key", F.col("r.rare").alias("value"), F.col("r.times").alias("times"))
    found = rare.join(words, "value").groupBy("text_key").agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * (F.log10(F.col("n") + 0.1) - F.log10(F.lit(0.1)))).alias("gain"))
    # Equal texts were added up together.
    copies = scored.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"))
    found = found.join(copies, "text_key").select("text_key", (F.col("rare_known") / F.col("copies")).cast("bigint").alias("rare_known"), (F.col("gain") / F.col("copies")).alias("gain"))
    unknown = float(np.log10(0.1) - scale)
    end = float(np.log10(ends + 0.1) - scale)
    both = scored.join(found, "text_key", "left")
    return both.select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"), (F.col("hits") + F.coalesce("rare_known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + (F.col("n_words") - F.col("hits")) * unknown + F.coalesce("gain", F.lit(0.0)) + end).alias("base_score"), "score",
    )


def document_scores(spark: SparkSession, path: str) -> DataFrame:
    """Scores of the ``documents`` table under ``path``; a tenth of it is kept from training."""
    docs = spark.read.parquet(table_path(path, "documents"))
    scores = score_texts(docs, docs.where(~held_out(10, 0)))
    return scores.select("doc_id", held_out(10, 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
