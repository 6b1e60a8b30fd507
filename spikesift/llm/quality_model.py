"""Learned text quality: a factorisation machine over hashed words, structure statistics and text length.

Besides a weight, each feature has a short vector; the product of two features' vectors weighs their
appearing together, so words and structure are judged in combination. All pairs are summed in time linear
in the features, as half the square of the sum less half the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.classify import Adagrad, Sparse, fold, learn_from, steps
from spikesift.llm.quality_rules import ratios, statistics
from spikesift.llm.tables import batch, corpus_table, wider
from spikesift.llm.text import Block, U, blocks, row_of

TABLE = 1 << 15
RANK = 8
SAMPLE_ROWS = 8000


def features(block: Block) -> tuple[Sparse, np.ndarray]:
    """Hashed word counts, and per text its structure statistics and the logarithm of its length."""
    starts, ends, at = block.words()
    words = (block.hashes(starts, ends) & U(TABLE - 1)).astype(np.int64)
    size = np.log1p(np.diff(block.offsets))[:, None]
    return Sparse.counted(words, row_of(at), block.rows, TABLE), np.hstack([ratios(statistics(block)), size])


class FactorisationMachine:
    """Logistic regression with pairwise interactions of low rank; words weigh by their share of a text's word vector."""

    def __init__(self, y: np.ndarray, words: Sparse, dense: np.ndarray, epochs: int = 6):
        self.mean, self.scale = dense.mean(0), dense.std(0) + 1e-3
        rng = np.random.default_rng(4)
        n = TABLE + dense.shape[1] + 1
        weights = Adagrad(np.zeros(n, np.float32), 0.05)
        vectors = Adagrad(rng.normal(0, 0.02, (n, RANK)).astype(np.float32), 0.02)
        self.weights, self.vectors = weights.value, vectors.value
        for some in steps(len(y), epochs, 32):
            x = self._joined(words.take(some), dense[some])
            score, total = self._score(x)
            off = ((1 / (1 + np.exp(-score)) - y[some]) / some.size).astype(np.float32)
            off = np.repeat(off, np.diff(x.at)) * x.counts
            pull = (np.repeat(total, np.diff(x.at), axis=0) - self.vectors[x.features] * x.counts[:, None]) * off[:, None]
            used, which = np.unique(x.features, return_inverse=True)
            gradient = np.zeros((used.size, RANK + 1), np.float32)
            np.add.at(gradient, which, np.column_stack([off, pull]))
            weights.step(gradient[:, 0], used)
            vectors.step(gradient[:, 1:] + 1e-5 * self.vectors[used], used)

    def _joined(self, words: Sparse, dense: np.ndarray) -> Sparse:
        """One sparse row per text: its words scaled to length one, its standardised numbers and a constant."""
        norm = np.sqrt(np.maximum(words.sums(words.counts**2), 1))
        n = np.diff(words.at)
        more = np.column_stack([np.clip((dense - self.mean) / self.scale, -4, 4), np.ones(words.rows)]).astype(np.float32)
        k = more.shape[1]
        at = words.at + k * np.arange(words.rows + 1)
        features, values = np.empty(at[-1], np.int64), np.empty(at[-1], np.float32)
        own = np.arange(words.features.size) + np.repeat(np.arange(words.rows) * k, n)
        features[own], values[own] = words.features, words.counts / np.repeat(norm, n)
        rest = at[1:, None] - k + np.arange(k)
        features[rest], values[rest] = TABLE + np.arange(k), more
        return Sparse(features, values, at)

    def _score(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        v = self.vectors[x.features] * x.counts[:, None]
        total = x.sums(v)
        pairs = (total**2 - x.sums(v**2)).sum(axis=1) / 2
        return np.clip(x.sums(self.weights[x.features] * x.counts) + pairs, -30, 30), total

    def predict(self, words: Sparse, dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._score(self._joined(words, dense))[0].astype(float)))


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Adds ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from 0.5 on) to ``docs``, replacing columns of those names.

    ``labels`` has doc_id and ``quality`` (0 or 1); the model learns from up to ``sample_rows`` of its rows. Null and empty texts are scored by their numbers alone. With no
    labels every score is 0.5. Rows are scored one by one, repeated or without id.
    """
    marked = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("string").alias("label"))
    y, words, dense = learn_from(marked, docs, sample_rows, features)
    model = FactorisationMachine((y == "1").astype(np.float32), words, dense) if len(y) else None
    docs = docs.drop("score", "predicted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["text"]):
                score = model.predict(*features(block)) if model else np.full(block.rows, 0.5)
                yield pa.RecordBatch.from_arrays([*rows.slice(block.first, block.rows).columns, *batch("s double, p int", score, (score >= 0.5).astype(np.int32)).columns], names=[*rows.schema.names, "score", "predicted"])

    return docs.mapInArrow(run, wider(docs, "score double, predicted int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A learned quality score for every document of the corpus; ``held_out`` marks those whose labels weren't used."""
    held_out = fold(F.col("doc_id"), 3) == 1
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    out = score_quality(docs, corpus_table(spark, folder, "labels").where(~held_out))
    return out.select("doc_id", held_out.alias("held_out"), "score", "predicted")
