"""Near-duplicate documents by b-bit MinHash, confirmed on their full sets of word shingles.

One pass over the texts keeps a small sketch per document: the low bits of its shingle minima, packed,
and a few band keys made from the whole minima. Documents that share a band key are candidates; the count
of equal low bits, corrected for chance collisions, estimates their similarity and drops most of them.
What is left is compared on full shingle sets. Documents with equal sets are one item throughout, large
groups are cut into pairs of blocks, and tasks pass on a spanning forest of the links they find, so a
large group of copies neither meets in one task nor turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.graph import components, forest, in_blocks
from spikesift.llm.tables import batch, corpus_table, in_groups, lists, packed
from spikesift.llm.text import Block, U, blocks, mix, row_of
from spikesift.session import staged

SHINGLE = 5
BANDS, BAND_ROWS = 24, 5
MINIMA = 128
BITS = 4
BLOCK_ITEMS = 512
BLOCK_SETS = 128
WIDTH = 1024
_rng = np.random.default_rng(17)
_flip = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32)
_turn = _rng.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_place = _rng.integers(0, 2**63, max(SHINGLE, BAND_ROWS), dtype=np.uint64) * U(2) + U(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles as sorted 52-bit hashes, and the row offsets into them.

    A text of fewer words than a shingle has all of them as its one shingle; a text without words has none.
    """
    starts, ends, at = block.words()
    h = block.hashes(starts, ends)
    n = np.diff(at)
    row = row_of(at)
    full = np.maximum(n - SHINGLE + 1, 0)
    begin = np.flatnonzero(np.arange(h.size) < (at[1:] - SHINGLE + 1)[row])
    value = np.zeros(begin.size, np.uint64)
    for k in range(SHINGLE):
        value += h[begin + k] * _place[k]
    short = np.flatnonzero((n > 0) & (full == 0))
    rest = n[short].astype(np.uint64)
    for k in range(SHINGLE - 1):
        has = n[short] > k
        rest[has] += h[at[short[has]] + k] * _place[k]
    rows = np.concatenate([row[begin], short]).astype(np.uint64)
    found = np.unique((rows << U(52)) | (mix(np.concatenate([value, rest])) >> U(12)))
    return found & U(2**52 - 1), np.searchsorted(found >> U(52), np.arange(block.rows + 1, dtype=np.uint64))


def sketch(sets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every non-empty set: its row, two hashes of the whole set, packed low bits and band keys."""
    rows = np.flatnonzero(np.diff(at))
    if not rows.size:
        return rows, np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, MINIMA * BITS // 64), np.uint64), np.zeros((0, BANDS), np.uint64)
    starts = at[:-1][rows]
    whole = [np.add.reduceat(mix(sets * U(k)), starts) for k in (3, 5)]
    low = (mix(sets) >> U(32)).astype(np.uint32)
    minima = np.empty((rows.size, MINIMA), np.uint32)
    for k in range(MINIMA):
        minima[:, k] = np.minimum.reduceat((low ^ _flip[k]) * _turn[k], starts)
    bands = np.zeros((rows.size, BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands += minima[:, k : BANDS * BAND_ROWS : BAND_ROWS] * _place[k]
    bands = mix(bands + np.arange(BANDS, dtype=np.uint64) * U(0x9E3779B97F4A7C15))
    # The top bits of a minimum are near zero for large sets; mixed, every bit is an even draw.
    kept = mix(minima.astype(np.uint64)) & U(2**BITS - 1)
    per = 64 // BITS
    bits = np.zeros((rows.size, MINIMA // per), np.uint64)
    for k in range(per):
        bits |= kept[:, k::per] << U(BITS * k)
    return rows, *whole, bits, bands


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed sketches: the share of equal minima, corrected for low bits that agree by chance."""
    x = a ^ b
    for k in range(1, BITS):
        x = x | ((a ^ b) >> U(k))
    unequal = np.bitwise_count(x & U(sum(1 << (BITS * k) for k in range(64 // BITS)))).sum(axis=-1)
    chance = 2.0**-BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``similarity`` per cent.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links reach) and ``kept`` (whether that is the document itself). Null, empty or blank texts link
    with nothing. Rows that repeat a doc_id are one document with the links of all its texts. A row
    without doc_id links with nothing, has no component and is kept.
    """
    schema = "doc_id long, n_shingles long, s long, t long, bits binary, bands array<long>"
    sketches = staged(docs.select("doc_id", "text").mapInArrow(_sketches, schema), "sketches")
    equal = staged(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("s", "t").agg(F.min("doc_id").alias("item")), "equal-sets")
    copies = sketches.select("doc_id", "s", "t").where("doc_id IS NOT NULL").join(equal, ["s", "t"]).where("doc_id != item").select(F.col("doc_id").alias("a"), F.col("item").alias("b"))
    items = equal.join(sketches.withColumnRenamed("doc_id", "item"), ["item", "s", "t"])

    banded = items.select("item", "bits", F.explode("bands").alias("band"))
    near = in_groups(in_blocks(banded, "band", "item", BLOCK_ITEMS), ["band", "part"], lambda rows, at: _candidates(rows, at, similarity / 100), "a long, b long")
    groups = components(near)

    texts = docs.select("doc_id", "text").join(groups, docs["doc_id"] == groups["node"]).select("doc_id", "component", "text")
    sets = texts.mapInArrow(_sets, "doc_id long, component long, shingles binary")
    links = in_groups(in_blocks(sets, "component", "doc_id", BLOCK_SETS), ["component", "part"], lambda rows, at: _confirmed(rows, at, similarity), "a long, b long")
    found = components(links.union(copies))
    out = sketches.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), F.expr("coalesce(component IS NULL OR doc_id = component, true)").alias("kept"))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for block in blocks(rows["text"]):
            sets, at = shingle_sets(block)
            has, s, t, bits, bands = sketch(sets, at)
            wide = [np.zeros((block.rows, *x.shape[1:]), np.uint64) for x in (s, t, bits, bands)]
            for to, x in zip(wide, (s, t, bits, bands), strict=True):
                to[has] = x
            s, t, bits, bands = (x.view(np.int64) for x in wide)
            yield batch("doc_id long, n_shingles long, s long, t long, bits binary, bands array<long>", rows["doc_id"].slice(block.first, block.rows), np.diff(at), s, t, packed(bits), lists(bands.ravel(), np.arange(block.rows + 1) * BANDS))


def _pairs(at: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within each group, some groups at a time."""
    a, b, n = [], [], 0
    shapes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for start, size in zip(at[:-1], np.diff(at), strict=True):
        if size not in shapes:
            shapes[size] = np.triu_indices(size, 1)
        i, j = shapes[size]
        a.append(i + start)
        b.append(j + start)
        n += i.size
        if n >= limit:
            yield np.concatenate(a), np.concatenate(b)
            a, b, n = [], [], 0
    if n:
        yield np.concatenate(a), np.concatenate(b)


def _candidates(rows: pa.Table, at: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimate is within five standard errors of the limit, as a forest."""
    items = rows["item"].to_numpy()
    column = rows["bits"].combine_chunks()
    bits = np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(items), -1)
    chance = 2.0**-BITS
    agree = similarity + (1 - similarity) * chance
    least = similarity - 5 * (agree * (1 - agree) / MINIMA) ** 0.5 / (1 - chance)
    found = [np.zeros((2, 0), np.int64)]
    for a, b in _pairs(at):
        near = estimate(bits[a], bits[b]) >= least
        found.append(np.array(forest(items[a[near]], items[b[near]])))
    yield batch("a long, b long", *forest(*np.concatenate(found, axis=1)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        for block in blocks(rows["text"]):
            sets, at = shingle_sets(block)
            raw = sets.tobytes()
            shingles = pa.array([raw[8 * i : 8 * j] for i, j in zip(at[:-1], at[1:], strict=True)], pa.binary())
            part = rows.slice(block.first, block.rows)
            yield batch("doc_id long, component long, shingles binary", part["doc_id"], part["component"], shingles)


def _confirmed(rows: pa.Table, at: np.ndarray, similarity: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough, as a forest. Shared shingles are counted by matrix products."""
    ids, column = rows["doc_id"].to_numpy(), rows["shingles"]
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, j in zip(at[:-1], at[1:], strict=True):
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in column[i:j]]
        sizes = np.array([x.size for x in sets])
        owner = np.repeat(np.arange(j - i), sizes)
        _, column_of, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        common = np.flatnonzero(n[column_of] > 1)
        common = common[np.argsort(column_of[common], kind="stable")]
        owner, (_, column_of) = owner[common], np.unique(column_of[common], return_inverse=True)
        both = np.zeros((j - i, j - i))
        for first in range(0, int(column_of[-1]) + 1 if column_of.size else 0, WIDTH):
            some = slice(*np.searchsorted(column_of, [first, first + WIDTH]))
            dense = np.zeros((j - i, WIDTH), np.float32)
            dense[owner[some], column_of[some] - first] = 1
            both += dense @ dense.T
        linked = np.triu(100 * both >= similarity * (sizes[:, None] + sizes[None, :] - both), 1)
        x, y = np.nonzero(linked)
        x, y = forest(ids[i + x], ids[i + y])
        a.append(x)
        b.append(y)
    yield batch("a long, b long", *forest(np.concatenate(a), np.concatenate(b)))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole corpus; one document of each group is kept."""
    return near_duplicates(corpus_table(spark, folder, "documents"))
