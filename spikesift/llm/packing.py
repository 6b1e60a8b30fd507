"""Best-fit packing of tokenized documents into training sequences of fixed capacity.

Only the number of pieces of each length matters for how well they fit, and there are no more lengths than
a sequence has tokens. So the plan is made from that histogram, and the pieces, however many, are then
placed by their length and their number within it. Pieces above a third of the capacity come at most two to
a sequence: each, the longest first, is matched with the longest that still fits beside it. Shorter
pieces, the longest first, go where the least room is left.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikesift.llm.tables import batch, corpus_table
from spikesift.llm.text import blocks, row_of
from spikesift.llm.tokens import coder, tokenizer_path
from spikesift.session import staged

CAPACITY = 2048
END = 0
BUCKET_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first number, first sequence, pieces per sequence, offset).

    The pieces of a length are numbered from 0; a row holds from its first number to the next row's of that
    length. Sequences with equal contents are handled together, so the work and the rows depend on the
    number of different lengths and not on the number of pieces.
    """
    left, next_number = dict(counts), dict.fromkeys(counts, 0)
    rows: list[tuple[int, ...]] = []
    room: dict[int, list[tuple[int, int]]] = {}  # space left: runs of sequences (first, number)
    gaps: list[int] = []
    sequences = 0

    def put(length: int, first: int, n: int, each: int, gap: int) -> None:
        """Adds ``each`` pieces to n sequences from ``first`` on that have ``gap`` left."""
        rows.append((length, next_number[length], first, each, capacity - gap))
        next_number[length] += n * each
        left[length] -= n * each

    def leave(first: int, n: int, gap: int) -> None:
        if n and gap:
            if gap not in room:
                bisect.insort(gaps, gap)
            room.setdefault(gap, []).append((first, n))

    large = sorted(x for x in counts if 3 * x > capacity)
    while large:
        a = large[-1]
        i = bisect.bisect_right(large, capacity - a) - 1
        b = large[i] if i >= 0 else 0
        if b == a and left[a] == 1:
            b = large[i - 1] if i else 0
        n = min(left[a], left[b]) if b and b != a else left[a] // 2 if b else left[a]
        put(a, sequences, n, 1, capacity)
        if b:
            put(b, sequences, n, 1, capacity - a)
        leave(sequences, n, capacity - a - b)
        sequences += n
        large = [x for x in large if left[x]]
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            i = bisect.bisect_left(gaps, length)
            gap = gaps[i] if i < len(gaps) else capacity
            each = gap // length
            if i < len(gaps):
                first, n = room[gap].pop()
                if not room[gap]:
                    del room[gap], gaps[i]
            else:
                first, n = sequences, -(-left[length] // each)
                sequences += n
            full = min(n, left[length] // each)
            rest = left[length] - full * each if full < n else 0
            if full:
                put(length, first, full, each, gap)
                leave(first, full, gap - each * length)
            if rest:
                put(length, first + full, 1, rest, gap)
                leave(first + full, 1, gap - rest * length)
            leave(first + full + bool(rest), n - full - bool(rest), gap)
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, path: str | None = None) -> DataFrame:
    """Places every document's tokens, ended by id 0, in as few sequences of ``capacity`` tokens as it can.

    Only documents longer than a sequence are cut, into full pieces and a last one. Returns per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it), ``length``, ``ids_crc32``
    (of its ids as little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place there; a
    sequence has no gaps). A null or empty text is one piece with the end id alone. Each row of ``docs`` is
    packed by itself, also when it repeats or has no doc_id.
    """
    path = tokenizer_path(path)
    pieces = staged(docs.select("doc_id", "text").mapInArrow(lambda b: _pieces(b, capacity, path), PIECES), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    placed = plan(counts, capacity)

    parts = 1 + max(counts.values(), default=0) // BUCKET_PIECES
    dealt = pieces.withColumn("_part", F.expr(f"pmod(xxhash64(doc_id, piece), {parts})"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = dealt.withColumn("_row", F.row_number().over(within)).join(sizes.drop("_n"), ["length", "_part"])
    numbered = numbered.select(*pieces.columns, (F.col("_before") + F.col("_row") - 1).alias("number"))
    return numbered.mapInArrow(lambda b: _places(b, placed), PIECES + ", sequence_id long, offset long")


def _pieces(batches: Iterator[pa.RecordBatch], capacity: int, path: str) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for block in blocks(rows["text"]):
            ids, at = coder(path).encode(block)
            ended = np.insert(ids, at[1:], END).astype("<u4")
            at = at + np.arange(block.rows + 1)
            n = -(-np.diff(at) // capacity)
            cuts = np.concatenate([[0], np.cumsum(n)])
            row = row_of(cuts)
            piece = np.arange(cuts[-1]) - cuts[row]
            start = piece * capacity
            length = np.minimum(at[row + 1] - at[row] - start, capacity)
            sums = np.array([zlib.crc32(ended[i : i + k].data) for i, k in zip(at[row] + start, length, strict=True)], np.int64)
            yield batch(PIECES, rows["doc_id"].slice(block.first, block.rows).take(pa.array(row)), piece.astype(np.int32), start, length, sums)


def _places(batches: Iterator[pa.RecordBatch], placed: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (placed[:, 0] << 48) + placed[:, 1]
    for rows in batches:
        length, number = rows["length"].to_numpy(), rows["number"].to_numpy()
        _, first, sequence, each, offset = placed[np.searchsorted(keys, (length << 48) + number, "right") - 1].T
        k = number - first
        yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(sequence + k // each), pa.array(offset + k % each * length)], names=[*rows.schema.names[:-1], "sequence_id", "offset"])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The whole corpus packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"))
