"""Language identification by averaged embeddings of hashed subwords with a linear softmax on top.

Three-byte subwords, word edges included, are hashed to rows of a small embedding table. A text is the mean of
its subwords' embeddings. Table and softmax are learned together by stochastic gradient descent. Since
all is linear up to the softmax, scoring needs only the product of both: one short row per subword.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.classify import Adagrad, Sparse, fold, learn_from, steps
from spikesift.llm.tables import corpus_table, wider, with_others
from spikesift.llm.text import Block, U, blocks

SUBWORD = 3
TABLE = 1 << 14
WIDTH = 16
SAMPLE_ROWS = 4000
UNKNOWN = "und"


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The table row of each subword, and each text's offsets into them."""
    left = np.maximum(np.diff(block.offsets) - SUBWORD + 1, 0)
    at = np.append(0, np.cumsum(left))
    starts = np.arange(at[-1]) + np.repeat(block.offsets[:-1] - at[:-1], left)
    return (block.hashes(starts, starts + SUBWORD) & U(TABLE - 1)).astype(np.int64), at


def counted(block: Block) -> tuple[Sparse, np.ndarray]:
    rows, at = subwords(block)
    return Sparse.counted(rows, np.repeat(np.arange(block.rows), np.diff(at)), block.rows, TABLE), np.zeros((block.rows, 1))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class LanguageModel:
    """Fitted on sparse subword counts; ``least`` is the score under which a guess is not to be trusted.

    A fifth of the rows is kept aside to set ``least``, so that one in a hundred right guesses falls below it.
    """

    def __init__(self, labels: np.ndarray, texts: Sparse, epochs: int = 8):
        self.languages, y = np.unique(labels.astype(str), return_inverse=True)
        aside = np.arange(len(y)) % 5 == 4 if len(y) >= 50 else np.zeros(len(y), bool)
        own = np.flatnonzero(~aside)
        rng = np.random.default_rng(2)
        table = Adagrad(rng.normal(0, 0.1, (TABLE, WIDTH)).astype(np.float32), 0.1)
        out = Adagrad(np.zeros((WIDTH, self.languages.size), np.float32), 0.1)
        for some in steps(own.size, epochs, 32):
            x = texts.take(own[some])
            share = x.counts / np.repeat(np.maximum(x.sums(x.counts), 1), np.diff(x.at))
            mean = x.sums(table.value[x.features] * share[:, None])
            off = softmax(mean @ out.value)
            off[np.arange(some.size), y[own[some]]] -= 1
            back = np.repeat(off @ out.value.T, np.diff(x.at), axis=0) * share[:, None]
            out.step(mean.T @ off / some.size)
            used, which = np.unique(x.features, return_inverse=True)
            gradient = np.zeros((used.size, WIDTH), np.float32)
            np.add.at(gradient, which, back)
            table.step(gradient / some.size, used)
        self.scores = table.value @ out.value
        self.least = 0.0
        if aside.any():
            x = texts.take(np.flatnonzero(aside))
            p = softmax(x.sums(self.scores[x.features] * x.counts[:, None]) / np.maximum(x.sums(x.counts), 1)[:, None])
            right = p.argmax(axis=1) == y[aside]
            self.least = float(np.quantile(p.max(axis=1)[right], 0.01)) if right.any() else 1.0

    def predict(self, block: Block) -> np.ndarray:
        rows, at = subwords(block)
        sums = Sparse(rows, np.ones(0), at).sums(self.scores[rows])
        return softmax(sums / np.maximum(np.diff(at), 1)[:, None])


def identify_language(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``certain`` to the columns of ``docs``, replacing columns of those names.

    ``labelled`` has doc_id, text and lang; the model learns from up to ``sample_rows`` of its rows. A text that
    is null or has no letter gets ``und`` with score 0, as does every text if nothing is labelled. ``certain``
    is false for guesses below the calibrated score. Rows are judged one by one, repeated or without id.
    """
    labels, texts, _ = learn_from(labelled.where("lang IS NOT NULL").select("doc_id", F.col("lang").alias("label")), labelled, sample_rows, counted)
    model = LanguageModel(labels, texts) if len(labels) else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            has_letter = rows["letter"].to_numpy(zero_copy_only=False)
            for block in blocks(rows["text"]):
                has = has_letter[block.first : block.first + block.rows] & (model is not None)
                p = model.predict(block) if model else np.zeros((block.rows, 1))
                best = p.max(axis=1).astype(float)
                names = np.where(has, model.languages[p.argmax(axis=1)], UNKNOWN) if model else np.full(block.rows, UNKNOWN)
                more = [pa.array(names.astype(object), pa.string()), pa.array(np.where(has, best, 0.0)), pa.array(has & (best >= (model.least if model else 1)))]
                yield pa.RecordBatch.from_arrays([*rows.slice(block.first, block.rows).columns[:-1], *more], names=[*rows.schema.names[:-1], "lang_pred", "score", "certain"])

    def judged(own: DataFrame) -> DataFrame:
        letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
        return own.select("*", letter).mapInArrow(run, wider(own, "lang_pred string, score double, certain boolean"))

    return with_others(docs.drop("lang_pred", "score", "certain"), ["text"], judged)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the corpus, learned from two thirds of it; ``held_out`` marks the rest."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    out = identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return out.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
