"""Removal of lines that many documents repeat, such as menus, notices and licence texts.

Every distinct line hash that more than one document holds gets a slot in a minimal perfect hash, cut
into shards of bounded size. A shard is a few flat arrays: 64-bit fingerprints, document counts and the
largest document id per slot. Documents send only their line hashes to the arrays; no line text is
shuffled or joined. Salts spread the probes of one shard over many tasks, so a line that a third of all
documents repeat doesn't bind one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.tables import batch, corpus_table, in_groups, wider, with_others
from spikesift.llm.text import Block, U, blocks, mix, row_of
from spikesift.session import staged

SHARD_LINES = 250_000
SALT_DOCS = 10_000


class PerfectHash:
    """Maps n distinct pairs of 64-bit hashes to 0..n-1, in a few bits per pair.

    Level by level, the pairs that fall on a bit of their own take it; the others go on to the next,
    smaller level. A pair's number is the count of bits set before its own.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        base = 0
        while a.size:
            at = self._place(a, b, len(self.levels), size := 2 * a.size + 1)
            bits = np.bincount(at, minlength=size) == 1
            self.levels.append((bits, (base + np.cumsum(bits) - 1).astype(np.int32)))
            base += int(bits.sum())
            a, b = a[~bits[at]], b[~bits[at]]
        self.size = base

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a + b * U(2 * level + 1) + U(level)) % U(size)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair; a pair that was not in the set gets any number, or -1."""
        out = np.full(a.size, -1, np.int64)
        left = np.arange(a.size)
        for k, (bits, rank) in enumerate(self.levels):
            at = self._place(a[left], b[left], k, bits.size)
            out[left[bits[at]]] = rank[at[bits[at]]]
            left = left[~bits[at]]
        return out


def keyed_lines(block: Block, min_chars: int) -> tuple[np.ndarray, ...]:
    """Lines of a block: start, end, row offsets, two hashes of the key, and whether the key is long enough.

    A line's key runs from its first to its last character that isn't ASCII white space, A-Z lower-cased.
    """
    starts, ends, at = block.lines()
    word_start, word_end, _ = block.words()
    i, j = np.searchsorted(word_start, starts), np.searchsorted(word_start, ends)
    full = np.flatnonzero(j > i)
    a, b, points = word_start[i[full]], word_end[j[full] - 1], block.points()
    keep = points[b] - points[a] >= min_chars
    full, a, b = full[keep], a[keep], b[keep]
    long = np.zeros(starts.size, bool)
    long[full] = True
    return starts, ends, at, block.hashes(a, b), block.hashes(a, b, which=1), long


def dedup_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drops lines that at least ``min_docs`` documents hold, except from the largest doc_id that holds them.

    Returns the columns of ``docs`` with ``text`` rewritten, then ``n_lines`` (before dropping) and
    ``n_dropped``; columns of those names in ``docs`` are replaced. Only keys of ``min_chars`` code points
    or more count. A null text stays null and has one empty line. A row without doc_id is returned
    unchanged and doesn't count as a holder. Rows that repeat a doc_id count as further documents, but the
    largest id keeps the line in all its rows.
    """
    return with_others(docs.drop("n_lines", "n_dropped"), ["doc_id", "text"], lambda own: _deduped(own, min_docs, min_chars))


def _deduped(docs: DataFrame, min_docs: int, min_chars: int) -> DataFrame:
    held = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(lambda batches: _held(batches, min_chars), "a long, b long, doc_id long")
    shared = staged(held.groupBy("a", "b").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where("n > 1"), "shared-lines")
    total = held.agg(F.count("*")).first()[0]
    shard = F.pmod(F.col("a"), F.lit(1 + total // SHARD_LINES)).alias("shard")
    salts = shared.groupBy(shard).agg(F.ceil(F.max("n") / SALT_DOCS).alias("salts"))
    arrays = shared.select(shard, "a", "b", "n", F.col("last").alias("doc_id")).join(salts, "shard").withColumn("salt", F.explode(F.expr("sequence(0L, salts - 1)")))
    probes = held.select(shard, "a", "b", F.lit(0).cast("long").alias("n"), "doc_id").join(salts, "shard").withColumn("salt", F.expr("pmod(xxhash64(doc_id), salts)"))
    found = in_groups(arrays.unionByName(probes).drop("salts"), ["shard", "salt"], lambda rows, at: _probe(rows, at, min_docs), "doc_id long, a long")
    drops = found.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("a").alias("_drop"))
    joined = docs.join(drops, docs["doc_id"] == drops["_id"], "left").drop("_id")
    return joined.mapInArrow(lambda batches: _rewrite(batches, min_chars), wider(docs, "n_lines long, n_dropped long"))


def _held(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Each document's distinct long lines, as two hashes and its id."""
    for rows in batches:
        ids = rows["doc_id"].to_numpy()
        for block in blocks(rows["text"]):
            _, _, at, a, b, long = keyed_lines(block, min_chars)
            row = row_of(at)[long]
            _, first = np.unique(mix(a + row.astype(np.uint64) * U(3)), return_index=True)
            yield batch("a long, b long, doc_id long", a[first].view(np.int64), b[first].view(np.int64), ids[block.first + row[first]])


def _probe(rows: pa.Table, at: np.ndarray, min_docs: int) -> Iterator[pa.RecordBatch]:
    """Builds each shard's arrays and looks up the documents' lines in them."""
    a, b, n, ids = (rows[c].to_numpy() for c in ("a", "b", "n", "doc_id"))
    a, b = a.view(np.uint64), b.view(np.uint64)
    for i, j in zip(at[:-1], at[1:], strict=True):
        known = np.flatnonzero(n[i:j] > 0) + i
        asked = np.flatnonzero(n[i:j] == 0) + i
        index = PerfectHash(a[known], b[known])
        place = index(a[known], b[known])
        prints, counts, last = np.empty(index.size, np.uint64), np.empty(index.size, np.int64), np.empty(index.size, np.int64)
        prints[place], counts[place], last[place] = b[known], n[known], ids[known]
        slot = index(a[asked], b[asked])
        asked, slot = asked[slot >= 0], slot[slot >= 0]
        drop = asked[(prints[slot] == b[asked]) & (counts[slot] >= min_docs) & (last[slot] != ids[asked])]
        yield batch("doc_id long, a long", ids[drop], a[drop].view(np.int64))


def _rewrite(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        drops, texts = rows["_drop"], rows["text"]
        new: dict[int, str] = {}
        n_lines, n_dropped = np.ones(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        for block in blocks(texts):
            starts, ends, at, a, _, long = keyed_lines(block, min_chars)
            n_lines[block.first : block.first + block.rows] = np.diff(at)
            key = np.zeros(starts.size, np.int64)
            key[long] = a.view(np.int64)
            for r in range(block.rows):
                if not (drop := drops[block.first + r]).is_valid:
                    continue
                lines = slice(at[r], at[r + 1])
                keep = ~(long[lines] & np.isin(key[lines], drop.values.to_numpy()))
                n_dropped[block.first + r] = (~keep).sum()
                raw = block.data.data
                new[block.first + r] = b"\n".join(bytes(raw[s:e]) for s, e in zip(starts[lines][keep], ends[lines][keep], strict=True)).decode()
        if new:
            mask = np.zeros(rows.num_rows, bool)
            mask[list(new)] = True
            texts = pa.compute.replace_with_mask(texts, pa.array(mask), pa.array([new[k] for k in sorted(new)], texts.type))
        columns = [texts if c == "text" else rows[c] for c in rows.schema.names if c != "_drop"]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines), pa.array(n_dropped)], names=[*(c for c in rows.schema.names if c != "_drop"), "n_lines", "n_dropped"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its lines, how many were dropped as repeated, and a digest of what is left."""
    out = dedup_lines(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
