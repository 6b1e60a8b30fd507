"""Removal of passages that an earlier document has too, exact to the byte.

Every string of LENGTH bytes holds an anchor: the 16-byte piece in it with the least hash. Equal strings have
equal anchors, so only texts around anchors that several documents share need comparing, and the anchor
tells which shard they meet in. Where all surroundings of an anchor are equal, or an earlier document has
the same ones, its whole neighbourhood is repeated. The rest, mostly edges of passages, goes into a suffix
array per shard: suffixes are sorted by their first eight bytes, ties are refined by the ranks of the suffixes
8, 16, 32 and 64 bytes on, and common prefixes of neighbours follow from text order, each at most one shorter
than the one before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.graph import in_blocks
from spikesift.llm.tables import batch, corpus_table, in_groups, packed, wider, with_others
from spikesift.llm.text import Block, U, blocks, mix
from spikesift.session import staged

LENGTH = 50
ANCHOR = 16
REACH = LENGTH - ANCHOR
WIDTH = REACH + LENGTH
PAD = 0xFF  # no byte of UTF-8
SHARD_BYTES = 16 << 20
BLOCK_SNIPPETS = 20_000
FOUND = "doc_id long, print long, at int, anchor long, variants int"


def slide(x: np.ndarray, width: int, f: np.ufunc) -> np.ndarray:
    """``f`` (minimum or maximum) over every run of ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        x, n = f(x[:-n], x[n:]), 2 * n
    return f(x[: x.size - width + n], x[width - n :]) if width > n else x


def anchors(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a block: position, row, hash, and a hash of the text that strings around the anchor can reach."""
    n = block.data.size
    none = np.zeros(0, np.int64)
    if n < LENGTH:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    at = np.arange(n - ANCHOR + 1)
    eight = np.ndarray(n - 7, "<u8", np.ascontiguousarray(block.data), strides=(1,))  # the eight bytes from each position on
    h = mix(mix(eight[:-8]) + eight[8:]) | U(1)
    least = slide(h, REACH + 1, np.minimum)
    end = np.repeat(block.offsets[1:], np.diff(block.offsets))[: least.size]
    around = np.zeros(least.size + 2 * REACH, np.uint64)
    around[REACH:-REACH] = np.where(end - at[: least.size] >= LENGTH, least, U(0))
    at = np.flatnonzero(slide(around, REACH + 1, np.maximum) == h)
    row = np.searchsorted(block.offsets, at, "right") - 1
    start, end = np.maximum(at - REACH, block.offsets[row]), np.minimum(at + LENGTH, block.offsets[row + 1])
    return at, row, h[at], block.hashes(start, end, fold=False, which=1) + (at - start).astype(np.uint64)


def suffix_array(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts all suffixes of the rows of a byte array; returns their order and the eight bytes at each position.

    Rows count as going on with PAD forever; suffixes that are equal then keep the order of their places.
    """
    n, width = texts.shape
    wide = np.concatenate([texts, np.full((n, 8), PAD, np.uint8)], axis=1).astype(np.uint64)
    head = np.zeros((n, width), np.uint64)
    for k in range(8):
        head = (head << U(8)) | wide[:, k : k + width]
    head = head.ravel()
    order = np.argsort(head, kind="stable")
    rank = np.empty(order.size, np.int64)
    new = np.append(True, head[order[1:]] != head[order[:-1]])
    column = np.arange(order.size) % width
    depth = 8
    while True:
        first = np.flatnonzero(new)
        rank[order] = np.repeat(first, np.diff(np.append(first, order.size)))
        # Only suffixes that still tie are sorted again, each within the places its ties hold.
        alone = new & np.append(new[1:], True)
        places = np.flatnonzero(~alone)
        if depth >= width or not places.size:
            return order, head
        tied = order[places]
        # Nothing sorts after PAD, so a suffix of PAD alone, if there is one, is among the last.
        end = first[-1] if (texts[:, -1] == PAD).any() else rank.size
        on = np.where(column[tied] + depth < width, rank[np.minimum(tied + depth, rank.size - 1)], end)
        key = rank[tied] * (rank.size + 1) + on
        again = np.argsort(key, kind="stable")
        order[places] = tied[again]
        key = key[again]
        new[places[1:]] |= key[1:] != key[:-1]
        depth *= 2


def common_prefixes(order: np.ndarray, head: np.ndarray, width: int, until: int) -> np.ndarray:
    """How many bytes, LENGTH at most, each suffix that starts in the first ``until`` columns shares with the one sorted before it.

    All rows advance together. A suffix shares at least one byte less with its neighbour than the suffix one
    byte before it did, so no byte is compared again.
    """
    n = order.size // width
    before = np.empty(order.size, np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    out = np.zeros((n, width), np.int64)
    shared = np.zeros(n, np.int64)
    for column in range(until):
        here = np.arange(n) * width + column
        other = before[here]
        shared = np.where(other < 0, 0, np.maximum(shared - 1, 0))
        open_ = np.flatnonzero(other >= 0)
        while open_.size:
            i, j = here[open_] + shared[open_], other[open_] + shared[open_]
            inside = (column + shared[open_] < width) & (other[open_] % width + shared[open_] < width)
            x = np.where(inside, head[np.minimum(i, head.size - 1)] ^ head[np.minimum(j, head.size - 1)], U(2**64 - 1))
            same = sum((x < U(1 << (64 - 8 * k))).astype(np.int64) for k in range(1, 8)) + (x == 0)
            shared[open_] = np.minimum(shared[open_] + same, LENGTH)
            open_ = open_[(same == 8) & (shared[open_] < LENGTH)]
        out[:, column] = shared
    return out.ravel()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Removes every byte that lies in a string of 50 bytes which also starts in a document with a smaller doc_id.

    Strings are compared as they stand in ``docs``, not in what is left, and never cross documents. Returns
    the columns of ``docs`` except ``text``, then ``kept`` (the bytes left; a cut may split a character),
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed); columns of those names are replaced. A null text
    counts as empty. Rows that repeat a doc_id don't remove from one another; rows without one are left whole.
    """
    return with_others(docs.drop("kept", "n_bytes", "n_removed", "n_spans"), ["doc_id", "text"], _without_repeats)


def _without_repeats(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("print"), text.alias("text")).where("doc_id IS NOT NULL")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    dealt = texts.mapInArrow(lambda b: _anchors(b, shards), "shard long, n long, hash binary, around binary, doc_id binary, print binary, at binary")
    found = in_groups(dealt, ["shard"], _shared, FOUND)
    closer = F.when(F.col("variants") > 0, F.struct("at", "anchor", "variants"))
    marks = found.groupBy("doc_id", "print").agg(F.collect_list(F.when(F.col("variants") == 0, F.col("at"))).alias("whole"), F.collect_list(closer).alias("edges"))
    marks = staged(marks.select("doc_id", "print", "whole", F.col("edges.at").alias("edge"), F.col("edges.anchor").alias("anchor"), F.col("edges.variants").alias("variants")), "passages")

    packed_texts = texts.mapInArrow(_compressed, "doc_id long, print long, _size long, _text binary")
    edges = packed_texts.join(marks.where("size(edge) > 0").drop("whole"), ["doc_id", "print"])
    snippets = edges.mapInArrow(_snippets, "doc_id long, print long, at long, anchor long, variants long, snippet binary")
    cut = in_blocks(snippets, "anchor", "doc_id", BLOCK_SNIPPETS, counted="variants")
    spans = in_groups(cut, ["anchor", "part"], _repeated, "doc_id long, print long, start int, end int")
    spans = spans.groupBy("doc_id", "print").agg(F.collect_list("start").alias("_start"), F.collect_list("end").alias("_end"))
    all_marks = marks.select("doc_id", "print", F.col("whole").alias("_whole")).join(spans, ["doc_id", "print"], "full")
    all_marks = all_marks.withColumnsRenamed({"doc_id": "_id", "print": "_print"})

    names = [c for c in docs.columns if c != "text"]
    out = docs.select(*names, F.xxhash64(text).alias("_own"), text.alias("text")).mapInArrow(_compressed, wider(docs.select(*names), "_own long, _size long, _text binary"))
    out = out.join(all_marks, (F.col("doc_id") == F.col("_id")) & (F.col("_own") == F.col("_print")), "left")
    out = out.select(*names, "_size", "_text", "_whole", "_start", "_end")
    return out.mapInArrow(_cut, wider(docs.select(*names), "kept binary, n_bytes long, n_removed long, n_spans long"))


def _anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """A block's anchors, one row per shard with its columns as packed arrays."""
    for rows in batches:
        ids, prints = rows["doc_id"].to_numpy(), rows["print"].to_numpy()
        for block in blocks(rows["text"]):
            at, row, h, around = anchors(block)
            shard = (h >> U(32)) % U(shards)
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(shards + 1))
            has = np.flatnonzero(np.diff(cuts))
            row = row[order]
            columns = [(h[order] & U(2**32 - 1)).astype(np.uint32), around[order], ids[block.first + row], prints[block.first + row], (at[order] - block.offsets[row]).astype(np.int32)]
            slices = [pa.array([c[cuts[k] : cuts[k + 1]].tobytes() for k in has], pa.binary()) for c in columns]
            yield batch("shard long, n long, hash binary, around binary, doc_id binary, print binary, at binary", has, np.diff(cuts)[has], *slices)


def _shared(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Anchors whose whole surroundings an earlier document has, and, with their number of variants, those to look at more closely."""
    for i, j in zip(offsets[:-1], offsets[1:], strict=True):
        kinds = {"hash": np.uint32, "around": np.uint64, "doc_id": np.int64, "print": np.int64, "at": np.int32}
        h, around, ids, prints, at = (np.frombuffer(b"".join(x.as_py() for x in rows[c][i:j]), kind) for c, kind in kinds.items())
        order = np.lexsort((ids, around, h))
        h, around, ids, prints, at = (x[order] for x in (h, around, ids, prints, at))
        new = np.append(True, h[1:] != h[:-1])
        variant = new | np.append(True, around[1:] != around[:-1])
        group, kind = np.cumsum(new) - 1, np.cumsum(variant) - 1
        heads = np.flatnonzero(new)
        shared = (np.minimum.reduceat(ids, heads) < np.maximum.reduceat(ids, heads))[group]
        first = ids[np.flatnonzero(variant)][kind]
        whole = shared & (ids > first)
        kinds_of = np.bincount(group[variant])[group]
        # One row of each variant stands for it; repeats of its document hold the same text there.
        edge = shared & (ids == first) & (kinds_of > 1)
        n = np.bincount(group[edge], minlength=group[-1] + 1)[group]
        keep = np.flatnonzero(whole | edge)
        anchor = (rows["shard"][int(i)].as_py() << 32) | h[keep].astype(np.int64)
        yield batch(FOUND, ids[keep], prints[keep], at[keep], anchor, np.where(edge, n, 0)[keep].astype(np.int32))


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, ``text``, by its size in bytes and the compressed bytes, which shuffle in less space."""
    codec = pa.Codec("zstd", 1)
    for rows in batches:
        texts = [x.as_buffer() for x in rows["text"].cast(pa.binary())]
        more = [pa.array([x.size for x in texts], pa.int64()), pa.array([codec.compress(x, asbytes=True) for x in texts], pa.binary())]
        yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *more], names=[*rows.schema.names[:-1], "_size", "_text"])


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor, in a row of fixed width with the anchor always in the same column."""
    codec = pa.Codec("zstd")
    for rows in batches:
        for r in range(0, rows.num_rows, 256):
            part = rows.slice(r, 256)
            sizes = part["_size"].to_numpy()
            n = part["edge"].value_lengths().to_numpy()
            fill = np.full(WIDTH, PAD, np.uint8)
            texts = [np.frombuffer(codec.decompress(x.as_buffer(), int(k)), np.uint8) for x, k in zip(part["_text"], sizes, strict=True)]
            data = np.concatenate([x for t in texts for x in (fill, t)] + [fill])
            begin = np.cumsum(sizes + WIDTH) - sizes
            row = np.repeat(np.arange(part.num_rows), n)
            at = part["edge"].flatten().to_numpy()
            snippets = data[(begin[row] + at - REACH)[:, None] + np.arange(WIDTH)]
            take = pa.array(row)
            yield batch("doc_id long, print long, at long, anchor long, variants long, snippet binary", part["doc_id"].take(take), part["print"].take(take), at.astype(np.int64), part["anchor"].flatten(), part["variants"].flatten().cast(pa.int64()), packed(snippets))


def _repeated(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans of strings that a document with a smaller id in the same shard has too."""
    snippets = np.frombuffer(b"".join(x.as_buffer() for x in rows["snippet"]), np.uint8).reshape(-1, WIDTH)
    ids, prints, at = (rows[c].to_numpy() for c in ("doc_id", "print", "at"))
    i = 0
    while i < len(offsets) - 1:
        # Whole groups, some thousands of snippets at a time.
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + 4096, "right")) - 1)
        lo, hi = offsets[i], offsets[j]
        i = j
        order, head = suffix_array(snippets[lo:hi])
        shared = common_prefixes(order, head, WIDTH, REACH + 1)
        # A string of full length has no padding; none but such can share LENGTH bytes with one.
        row, column = order // WIDTH, order % WIDTH
        real = column <= REACH
        row, column, shared = row[real] + lo, column[real], shared[order][real]
        full = (snippets[row, column] != PAD) & (snippets[row, column + LENGTH - 1] != PAD)
        row, column, shared = row[full], column[full], shared[full]
        if not row.size:
            continue
        heads = np.flatnonzero(np.append(True, shared[1:] < LENGTH))
        least = np.repeat(np.minimum.reduceat(ids[row], heads), np.diff(np.append(heads, row.size)))
        hit = least < ids[row]
        place = np.sort(row[hit] * WIDTH + column[hit])
        row, column = place // WIDTH, place % WIDTH
        new = np.append(True, np.diff(place) != 1) if place.size else np.zeros(0, bool)
        new[1:] |= row[1:] != row[:-1]
        last = np.append(new[1:], True)[: new.size]
        start = at[row] - REACH + column
        yield batch("doc_id long, print long, start int, end int", ids[row[new]], prints[row[new]], start[new].astype(np.int32), (start[last] + LENGTH).astype(np.int32))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for rows in batches:
        kept, removed, spans = [], np.zeros(rows.num_rows, np.int64), np.zeros(rows.num_rows, np.int64)
        sizes = rows["_size"].to_numpy()
        marks = [rows[c] for c in ("_whole", "_start", "_end")]
        for r, (text, size) in enumerate(zip(rows["_text"], sizes, strict=True)):
            raw = codec.decompress(text.as_buffer(), int(size), asbytes=True)
            whole, start, end = (np.zeros(0, np.int64) if m[r].values is None else m[r].values.to_numpy().astype(np.int64) for m in marks)
            if whole.size + start.size:
                depth = np.zeros(size + 1, np.int64)
                np.add.at(depth, np.append(np.maximum(whole - REACH, 0), start), 1)
                np.add.at(depth, np.append(np.minimum(whole + LENGTH, size), end), -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed[r], spans[r] = gone.sum(), gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()
                raw = np.frombuffer(raw, np.uint8)[~gone].tobytes()
            kept.append(raw)
        names = [c for c in rows.schema.names if c not in ("_size", "_text", "_whole", "_start", "_end")]
        yield pa.RecordBatch.from_arrays([*(rows[c] for c in names), pa.array(kept, pa.binary()), pa.array(sizes), pa.array(removed), pa.array(spans)], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the corpus: its bytes, how many an earlier document repeats, and a digest of the rest."""
    out = remove_repeated_passages(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
