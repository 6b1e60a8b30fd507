"""Rule-based quality filter: plain text statistics, judged together by an isolation forest.

Fixed rules reject texts that are very short or mostly repeat themselves. The forest catches the rest: random
splits over the statistics of a sample isolate unusual texts after few steps. The path length below which
a text is rejected is set on labelled rows, so that nearly all clean ones stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.tables import batch, corpus_table, wider
from spikesift.llm.text import Block, U, blocks, mix, row_of

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
MARKS = np.isin(np.arange(256), list(b"!?@{}[]=_~^\\/"))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SAMPLE_ROWS = 20_000
TREES = 200
TREE_ROWS = 256
CLEAN_LOST = 0.001


def statistics(block: Block) -> np.ndarray:
    """Per row: the columns of STATS, then lines with a word, upper-case letters, other marks and digits."""
    starts, ends, at = block.words()
    row, n = row_of(at), np.diff(at)
    chars = block.points()
    count = lambda mask: np.diff(np.append(0, np.cumsum(mask))[block.offsets])
    per_row = lambda values, rows: np.bincount(rows, values, block.rows).astype(np.int64)

    h = block.hashes(starts, ends, fold=False)
    window = np.flatnonzero(np.arange(h.size) < (at[1:] - 2)[row]) if h.size else np.zeros(0, np.int64)
    key = mix(h[window] + h[window + 1] * U(3) + h[window + 2] * U(5) + row[window].astype(np.uint64) * U(7))
    _, which, times = np.unique(key, return_inverse=True, return_counts=True)
    again = window[times[which] > 1]
    repeated = np.zeros(h.size, bool)
    for k in range(3):
        repeated[again + k] = True

    line_start, line_end, line_at = block.lines()
    full = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_row = row_of(line_at)[full]
    lines = mix(block.hashes(line_start[full], line_end[full], fold=False) + line_row.astype(np.uint64) * U(7))
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_row, minlength=block.rows)
    return np.column_stack([n, per_row(chars[ends] - chars[starts], row), count(SYMBOLS[block.data]), n_lines - np.bincount(line_row[first], minlength=block.rows), per_row(repeated, row), n_lines, count(UPPER[block.data]), count(MARKS[block.data]), count(DIGITS[block.data])])


def ratios(stats: np.ndarray) -> np.ndarray:
    """Statistics that don't depend on the length of a text, on scales where ordinary texts lie close together."""
    n, chars, symbols, dup_lines, repeats, lines, upper, marks, digits = np.maximum(stats, 0).astype(float).T
    words = np.maximum(n, 1)
    # Shares near zero are noise in short texts: a few words' worth is added below each. Logarithms tell none from some.
    shares = [symbols / (words + 20), dup_lines / (lines + 5), repeats / (words + 20), upper / (chars + 50), marks / (words + 20), digits / (chars + 50)]
    return np.column_stack([chars / words, *(np.log(0.02 + x) for x in shares)])


class IsolationForest:
    """Random trees over clean rows; ``depth`` is the mean number of splits after which a row is alone.

    Splits fall anywhere in the range that ``all_rows`` span and not only between clean rows, so a text
    unlike all clean ones soon stands alone, also by a statistic that never varies among them.
    """

    def __init__(self, rows: np.ndarray, all_rows: np.ndarray, trees: int = TREES, size: int = TREE_ROWS, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.limit = 10
        shape = (trees, 2 ** (self.limit + 1))
        self.column, self.split, self.length = np.full(shape, -1, np.int8), np.zeros(shape), np.zeros(shape)
        for t in range(trees):
            todo = [(0, 0, rows[rng.choice(len(rows), min(size, len(rows)), replace=False)], all_rows.min(0), all_rows.max(0))]
            while todo:
                node, depth, part, low, high = todo.pop()
                if depth == self.limit or not len(part) or not (high > low).any():
                    self.length[t, node] = depth + np.log2(1 + len(part))
                    continue
                c = rng.choice(np.flatnonzero(high > low))
                cut = rng.uniform(low[c], high[c])
                self.column[t, node], self.split[t, node] = c, cut
                edge = np.where(np.arange(low.size) == c, cut, high), np.where(np.arange(low.size) == c, cut, low)
                todo += [(2 * node + 1, depth + 1, part[part[:, c] < cut], low, edge[0]), (2 * node + 2, depth + 1, part[part[:, c] >= cut], edge[1], high)]

    def depth(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, split, length in zip(self.column, self.split, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.limit):
                c = column[node]
                node = np.where(c < 0, node, 2 * node + 1 + (rows[every, c] >= split[node]))
            total += length[node]
        return total / len(self.column)


def base_failed(stats: np.ndarray) -> np.ndarray:
    """The fixed rules: fewer than 50 words, or over half of them in repeated three-word runs."""
    return (stats[:, 0] < 50) | (100 * stats[:, 4] > 50 * stats[:, 0])


def fit_forest(stats: np.ndarray, good: np.ndarray, clean_lost: float = CLEAN_LOST) -> tuple[IsolationForest, float] | None:
    """A forest over ordinary texts and the least depth that a text needs; None without enough clean rows.

    The depth is set so that a share ``clean_lost`` of the clean rows, at most, falls below it.
    """
    rows = ratios(stats)[good & ~base_failed(stats)]
    if len(rows) < 20:
        return None
    forest = IsolationForest(rows, ratios(stats))
    return forest, float(np.quantile(forest.depth(rows), clean_lost, method="lower"))


def sampled(labels: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """Up to n rows of ``labels`` (doc_id and a label), chosen by a hash of the id, with their texts."""
    chosen = labels.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def judge_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Adds the statistics, ``base_failed`` and ``kept`` to the columns of ``docs``, replacing columns of those names.

    ``labels`` holds doc_id and ``quality`` (1 for clean texts); the forest is fitted on up to
    ``sample_rows`` of its rows. Without enough labelled rows only the fixed rules judge. A null text has no
    words and fails them. Rows are judged one by one, also when they repeat or have no doc_id.
    """
    marked = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").cast("long").alias("quality"))
    wide = ", ".join(f"s{i} long" for i in range(len(STATS) + 4))
    known = sampled(marked, docs, sample_rows).mapInArrow(_labelled, "quality long, " + wide).toPandas().sort_values(["quality", *(f"s{i}" for i in range(9))]).to_numpy(np.int64)
    fitted = fit_forest(known[:, 1:], known[:, 0] == 1)
    more = ", ".join(f"{c} long" for c in STATS) + ", base_failed boolean, kept boolean"
    docs = docs.drop(*STATS, "base_failed", "kept")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for block in blocks(rows["text"]):
                stats = statistics(block)
                failed = base_failed(stats)
                kept = ~failed if fitted is None else ~failed & (fitted[0].depth(ratios(stats)) >= fitted[1])
                yield pa.RecordBatch.from_arrays([*rows.slice(block.first, block.rows).columns, *batch(more, *stats.T[: len(STATS)], failed, kept).columns], names=[*rows.schema.names, *STATS, "base_failed", "kept"])

    return docs.mapInArrow(run, wider(docs, more))


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for block in blocks(rows["text"]):
            stats = statistics(block)
            yield pa.RecordBatch.from_arrays([rows["quality"].slice(block.first, block.rows), *(pa.array(c) for c in stats.T)], names=["quality", *(f"s{i}" for i in range(stats.shape[1]))])


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document of the corpus, with the statistics behind it."""
    out = judge_quality(corpus_table(spark, folder, "documents").select("doc_id", "text"), corpus_table(spark, folder, "labels"))
    return out.drop("text")
