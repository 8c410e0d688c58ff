"""Language identification with a bidirectional gated recurrent network over bytes.

The network labels every byte of a text from its neighbourhood in both directions; a document's probabilities are the
means over its bytes. Texts are read whole, in segments that run through the network side by side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerflow.llm.words import Texts, map_texts
from ledgerflow.sources.tables import table_path

HIDDEN = 8
SEGMENT = 64
#: Training documents a language, at most, and characters taken of each from a random place.
SAMPLE_PER_LANGUAGE = 800
SAMPLE_CHARS = 160
STEPS = 240
BATCH = 256
RATE = 0.02
_ROWS = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Direction:
    """One gated recurrent layer: byte weights and state weights for the update gate, reset gate and candidate."""

    table: np.ndarray
    state: np.ndarray

    def run(self, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after each step of ``steps`` (time by rows), and what training needs of the way there."""
        n, h = self.state.shape[0], np.zeros((steps.shape[1], self.state.shape[0]), np.float32)
        states, trace = np.empty((*steps.shape, n), np.float32), []
        for t, codes in enumerate(steps):
            x, s = self.table[codes], h @ self.state
            gates = _sigmoid(x[:, : 2 * n] + s[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            candidate = np.tanh(x[:, 2 * n :] + reset * s[:, 2 * n :])
            if keep:
                trace.append((codes, h, s[:, 2 * n :], update, reset, candidate))
            h = h + update * (candidate - h)
            states[t] = h
        return states, trace

    def gradients(self, trace: list, from_output: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, from the gradient at each state to those of the weights."""
        table, state, later = np.zeros_like(self.table), np.zeros_like(self.state), np.zeros_like(from_output[0])
        for t in range(len(trace) - 1, -1, -1):
            codes, h, s, update, reset, candidate = trace[t]
            d = from_output[t] + later
            d_candidate = d * update * (1 - candidate**2)
            d_update = d * (candidate - h) * update * (1 - update)
            d_reset = d_candidate * s * reset * (1 - reset)
            np.add.at(table, codes, np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_state = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            state += h.T @ d_state
            later = d * (1 - update) + d_state @ self.state.T
        return [table, state]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    output: np.ndarray
    bias: np.ndarray
    moments: list = field(default_factory=list, repr=False)

    @classmethod
    def new(cls, languages: list[str], seed: int = 7) -> LanguageModel:
        rng = np.random.default_rng(seed)
        layer = lambda: Direction(rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32), rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)).astype(np.float32))
        return cls(languages, layer(), layer(), rng.normal(0, 0.3, (2 * HIDDEN, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32))

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.output + self.bias
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def label_bytes(self, segments: np.ndarray) -> np.ndarray:
        """The probability of each language at each byte, for rows of bytes."""
        steps = segments.T
        ahead, back = self.forward.run(steps)[0], self.backward.run(steps[::-1])[0][::-1]
        return self._probabilities(np.concatenate([ahead, back], axis=2)).transpose(1, 0, 2)

    def learn(self, segments: np.ndarray, targets: np.ndarray, step: int) -> float:
        """One optimiser step (Adam) on the mean cross-entropy over all bytes; returns the loss."""
        steps = segments.T
        ahead, trace = self.forward.run(steps, keep=True)
        back, back_trace = self.backward.run(steps[::-1], keep=True)
        states = np.concatenate([ahead, back[::-1]], axis=2)
        p = self._probabilities(states)
        rows = np.arange(len(targets))
        loss = float(-np.log(p[:, rows, targets] + 1e-9).mean())
        p[:, rows, targets] -= 1
        p /= p.shape[0] * p.shape[1]
        d_states = p @ self.output.T
        gradients = self.forward.gradients(trace, d_states[:, :, :HIDDEN]) + self.backward.gradients(back_trace, d_states[::-1, :, HIDDEN:])
        gradients += [np.einsum("tbh,tbl->hl", states, p), p.sum(axis=(0, 1))]
        weights = [self.forward.table, self.forward.state, self.backward.table, self.backward.state, self.output, self.bias]
        self.moments = self.moments or [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for w, g, (mean, square) in zip(weights, gradients, self.moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        return loss


def train(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> LanguageModel:
    """Fit a model to labelled texts. Each is cut into segments; batches draw the languages evenly."""
    names = sorted(set(languages))
    model, rng = LanguageModel.new(names, seed), np.random.default_rng(seed)
    rows: list[list[np.ndarray]] = [[] for _ in names]
    for text, language in zip(texts, languages, strict=True):
        data = np.frombuffer(text.encode(), np.uint8)
        for at in range(0, max(1, len(data) - SEGMENT // 2), SEGMENT):
            piece = data[at : at + SEGMENT]
            rows[names.index(language)].append(np.concatenate([piece, np.full(SEGMENT - len(piece), 32, np.uint8)]))
    segments = [np.stack(r) for r in rows]
    for step in range(1, steps + 1):
        targets = rng.integers(len(names), size=BATCH)
        model.learn(np.stack([segments[t][rng.integers(len(segments[t]))] for t in targets]), targets, step)
    model.moments = []
    return model


def document_probabilities(model: LanguageModel, texts: Texts) -> np.ndarray:
    """The mean over each text's bytes of their language probabilities."""
    sizes = np.diff(texts.bounds)
    n_segments = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), n_segments)
    starts = texts.bounds[owner] + SEGMENT * (np.arange(len(owner)) - np.repeat(np.cumsum(n_segments) - n_segments, n_segments))
    total = np.zeros((len(texts), len(model.languages)))
    for i in range(0, len(owner), _ROWS):
        at = starts[i : i + _ROWS, None] + np.arange(SEGMENT)
        inside = at < texts.bounds[owner[i : i + _ROWS] + 1][:, None]
        p = model.label_bytes(np.where(inside, texts.data[np.minimum(at, len(texts.data) - 1)], 32))
        np.add.at(total, owner[i : i + _ROWS], (p * inside[:, :, None]).sum(axis=1))
    return total / sizes[:, None]


def training_sample(docs: DataFrame) -> DataFrame:
    """Up to ``SAMPLE_PER_LANGUAGE`` labelled documents of each language, as a piece of text from a random place."""
    order = F.xxhash64("doc_id", "text")
    place = 1 + F.pmod(order, F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS))
    pieces = docs.where("lang is not null").select("lang", order.alias("order"), F.substring("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("piece")).where(F.col("piece").rlike(r"\p{L}"))
    return pieces.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy("order", "piece"))).where(F.col("rank") <= SAMPLE_PER_LANGUAGE).select("lang", "piece")


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, keep: str = "doc_id") -> DataFrame:
    """The ``keep`` column, ``lang_pred`` and ``score`` for each document, from its text alone.

    ``score`` is the probability of the predicted language. A text that is null or has no letters is ``und`` with score 0, as
    is every text if there is no model.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("readable")
    if model is None:
        return docs.select(keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))

    def kernel(texts: Texts) -> list:
        p = document_probabilities(model, texts)
        return [np.array(model.languages)[p.argmax(axis=1)].tolist(), np.clip(p.max(axis=1), 0, 1)]

    found = map_texts(docs.select(keep, "text", readable), [keep, "readable"], "lang_pred string, score double", kernel)
    return found.select(keep, F.when(F.col("readable"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score"))


def learn_languages(docs: DataFrame) -> LanguageModel | None:
    """A model of the languages labelled in ``docs``; None if there are no labelled texts."""
    sample = sorted(map(tuple, training_sample(docs).collect()))
    return train([piece for _, piece in sample], [lang for lang, _ in sample]) if sample else None


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predicted languages for the ``documents`` table under ``path``; a quarter of it is kept from training."""
    docs = spark.read.parquet(table_path(path, "documents"))
    model = learn_languages(docs.where(~held_out(4, 2)))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
