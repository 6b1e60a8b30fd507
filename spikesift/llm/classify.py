"""What the text classifiers share: sparse rows of hashed features, samples to learn from, and folds of the corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikesift.llm.quality_rules import sampled
from spikesift.llm.tables import batch, lists
from spikesift.llm.text import Block, blocks


class Sparse:
    """Rows of (feature, count) pairs: flat arrays and the row offsets into them."""

    def __init__(self, features: np.ndarray, counts: np.ndarray, at: np.ndarray):
        self.features, self.counts, self.at = features, counts.astype(np.float32), at
        self.rows = at.size - 1

    @classmethod
    def counted(cls, features: np.ndarray, row: np.ndarray, rows: int, size: int) -> Sparse:
        """Counts each row's features, which are numbers below ``size``."""
        keys, counts = np.unique(row * size + features, return_counts=True)
        return cls(keys % size, counts, np.searchsorted(keys, np.arange(rows + 1) * size))

    def take(self, rows: np.ndarray) -> Sparse:
        sizes = np.diff(self.at)[rows]
        at = np.append(0, np.cumsum(sizes))
        flat = np.arange(at[-1]) + np.repeat(self.at[rows] - at[:-1], sizes)
        return Sparse(self.features[flat], self.counts[flat], at)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums per row of one value, or one vector, per pair."""
        out = np.zeros((self.rows, *values.shape[1:]), values.dtype)
        full = np.flatnonzero(np.diff(self.at))
        if full.size:
            out[full] = np.add.reduceat(values, self.at[:-1][full])
        return out


def fold(doc_id: Column, n: int) -> Column:
    """A fixed part of the corpus, 0 to n - 1, for each document id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % n


def learn_from(labels: DataFrame, docs: DataFrame, n: int, features: Callable[[Block], tuple[Sparse, np.ndarray]]) -> tuple[np.ndarray, Sparse, np.ndarray]:
    """Labels, sparse rows and further numbers of up to ``n`` labelled texts, in an order that doesn't depend on the cluster.

    ``labels`` has the columns doc_id and ``label``, a string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["text"]):
                sparse, dense = features(block)
                yield batch("label string, features array<long>, counts array<long>, dense array<double>", rows["label"].slice(block.first, block.rows), lists(sparse.features, sparse.at), lists(sparse.counts.astype(np.int64), sparse.at), lists(dense.ravel(), np.arange(block.rows + 1) * dense.shape[1]))

    known = sampled(labels, docs, n).mapInArrow(run, "label string, features array<long>, counts array<long>, dense array<double>").toArrow().combine_chunks()
    if not known.num_rows:
        return np.zeros(0, object), Sparse(np.zeros(0, np.int64), np.zeros(0), np.zeros(1, np.int64)), np.zeros((0, 0))
    label = np.array(known["label"].to_pylist(), object)
    column = [known[c].combine_chunks() for c in ("features", "counts", "dense")]
    column = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in column]
    at = np.append(0, np.cumsum(column[0].value_lengths().to_numpy()))
    sparse = Sparse(column[0].flatten().to_numpy(), column[1].flatten().to_numpy(), at)
    dense = column[2].flatten().to_numpy().reshape(len(label), -1)
    order = np.lexsort((sparse.sums(sparse.features % 65521 * sparse.counts.astype(np.int64)), np.diff(at), label.astype(str)))
    return label[order], sparse.take(order), dense[order]


def steps(rows: int, epochs: int, size: int, seed: int = 1) -> Iterator[np.ndarray]:
    """Random batches of row numbers for stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(rows)
        yield from (order[i : i + size] for i in range(0, rows, size))


class Adagrad:
    """Gradient steps scaled by each parameter's past gradients; sparse updates touch only their rows."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.past = value, rate, np.full(value.shape, 1e-6, np.float32)

    def step(self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)) -> None:
        self.past[rows] += gradient**2
        self.value[rows] -= self.rate * gradient / np.sqrt(self.past[rows])
