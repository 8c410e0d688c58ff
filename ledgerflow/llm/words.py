"""Words, lines and shingles of whole texts as NumPy arrays.

A word is a run of characters other than the space and the control characters tab to carriage return. Texts arrive
as Arrow columns and are worked on in blocks of a few megabytes, so memory does not grow with the size of a
batch; only a single text is never split. Equality of words, lines and shingles is equality of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
_MERGE_ROWS = 3_000_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = 0xD1342543DE82EF95
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_powers: dict[str, np.ndarray] = {}


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if n > len(_powers.get("up", ())):
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK_BYTES * 5 // 4), base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


class Texts:
    """A block of texts as bytes; every text is followed by one space, which belongs to no word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool):
        self.data, self.bounds = data, bounds
        self.separator = _SEPARATOR[data]
        before = np.empty_like(self.separator)
        before[:1], before[1:] = True, self.separator[:-1]
        self.starts = np.flatnonzero(~self.separator & before)
        self.ends = np.flatnonzero(self.separator & ~before)
        self.first = np.searchsorted(self.starts, bounds)
        self._codes = _CODES[_LOWER] if fold_case else _CODES
        self._prefix: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of the marked bytes it has."""
        running = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return np.diff(running[self.bounds])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each byte range."""
        up, down = _powers_of_base(len(self.data))
        if self._prefix is None:
            self._prefix = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self._codes[self.data] * up, dtype=np.uint64)))
        return mix((self._prefix[ends] - self._prefix[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.n_words)


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words within one text, and the word each run starts at."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total += values[k : k + n] * np.uint64(pow(_SHINGLE_BASE, k, 1 << 64))
    inside = np.arange(n) + size <= np.repeat(first[1:], np.diff(first))[:n]
    return mix(total[inside]), np.flatnonzero(inside)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole word sequence as one shingle; one without words has none.
    """
    words, first = texts.word_hashes(), texts.first
    runs, at = windows(words, first, size)
    run_first = np.searchsorted(at, first)
    for i in range(len(texts)):
        n = first[i + 1] - first[i]
        if n >= size:
            yield np.unique(runs[run_first[i] : run_first[i + 1]])
        elif n:
            short = np.concatenate((words[first[i] : first[i + 1]], np.zeros(size - n, np.uint64)))
            yield windows(short, np.array([0, size]), size)[0]
        else:
            yield np.zeros(0, np.uint64)


def blocks(column: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow column in blocks, each with the row it starts at; a null text counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    start = 0
    while start < len(column):
        sizes = column.slice(start)
        offsets = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
        n = max(1, int(np.searchsorted(offsets, offsets[0] + block_bytes, "right")) - 1)
        block = pc.binary_join_element_wise(column.slice(start, n), pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        bounds = np.frombuffer(block.buffers()[1], np.int64)[block.offset : block.offset + n + 1]
        data = np.frombuffer(block.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
        yield start, Texts(data, bounds - bounds[0], fold_case)
        start += n


def list_column(rows: Sequence[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array a row."""
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64) if flat.dtype == np.uint64 else flat, kind))


def map_texts(
    docs: DataFrame, keep: Sequence[str], schema: str, kernel: Callable[[Texts], list], fold_case: bool = False, text: str = "text"
) -> DataFrame:
    """One row per document: the ``keep`` columns, then what ``kernel`` computes from a block of texts.

    ``schema`` names and types the computed columns; ``kernel`` returns them in that order, as arrays.
    """
    kept = docs.select(*keep)
    n = len(kept.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in blocks(batch.column(n), fold_case):
                computed = [x if isinstance(x, pa.Array) else pa.array(x) for x in kernel(texts)]
                columns = [batch.column(i).slice(start, len(texts)) for i in range(n)] + computed
                yield pa.RecordBatch.from_arrays(columns, names=names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    out = f"{fields}, {schema}" if n else schema
    names = [*kept.columns, *(part.split()[0] for part in schema.split(", "))]
    return docs.select(*keep, docs[text].alias("__text")).mapInArrow(run, out)


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)


def count_values(docs: DataFrame, values: Callable[[Texts], np.ndarray]) -> DataFrame:
    """``value, n``: how often each value occurs in all texts. Counts are added up within a task before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = [], []

        def emit() -> pa.RecordBatch:
            found, n = _merged(keys, counts)
            keys.clear(), counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["value", "n"])

        for batch in batches:
            for _, texts in blocks(batch.column(0), fold_case=True):
                found, n = np.unique(values(texts), return_counts=True)
                keys.append(found), counts.append(n)
                if sum(map(len, keys)) > _MERGE_ROWS:
                    keys[:], counts[:] = ([x] for x in _merged(keys, counts))
                    if len(keys[0]) > _MERGE_ROWS // 2:
                        yield emit()
        if keys:
            yield emit()

    return docs.select("text").mapInArrow(run, "value bigint, n bigint").groupBy("value").agg(F.sum("n").alias("n"))
