"""Near-duplicate embeddings by an exact range join in metric space.

On the unit sphere a least cosine is a greatest distance. Pivots cut the sphere into cells, each vector's home
being that of its nearest pivot. By the triangle inequality a vector can only have links into another
cell if it lies close to the border between the two, and then it is copied there as a guest. Between two cells
guests go one way only. After that every cell is joined by itself, and each link is found in one cell and
counted for both its ends.

In many dimensions most vectors lie close to most borders, and each further pivot adds copies. There are few pivots for that
reason. Large cells are compared strip by strip, so that a task needs memory for a cell and not for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikesift.llm.graph import components, forest, in_blocks
from spikesift.llm.tables import batch, corpus_table, in_groups, packed
from spikesift.session import staged

CELL_ROWS = 1000
MOST_PIVOTS = 8
# A cell is cut into blocks beyond this many vectors, or fewer if they have more components than BLOCK_VALUES allows.
BLOCK_ROWS = 32_000
BLOCK_VALUES = 1 << 21
# Pairs that are compared at once.
STRIP_PAIRS = 1 << 22
FOUND = "a long, b long, n long"


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links vectors of equal label whose cosine is at least ``cosine``, in double precision.

    Returns per row of ``vectors`` (vec_id, embedding, label): ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest vec_id that links reach) and ``kept`` (whether that is its own).
    A vector links with nothing if it, its label or a component of it is null, if a component isn't finite, or if
    all are zero; so do vectors of different lengths with each other. Each row counts as a vector; rows that
    repeat a vec_id share their links. A row without vec_id links with nothing, has no component and is kept.
    """
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    keyed = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label").withColumn("usable", F.coalesce(F.expr(usable), F.lit(False)))
    keyed = staged(keyed.withColumns({"s": F.xxhash64("label", "embedding"), "t": F.xxhash64(F.lit(1), "embedding", "label")}), "vectors")
    good = keyed.where("usable")
    equal = staged(good.groupBy("s", "t").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies")), "equal-vectors")
    items = equal.join(good.select(F.col("vec_id").alias("item"), "s", "t", "embedding", "label"), ["item", "s", "t"]).dropDuplicates(["item", "s", "t"])

    size = good.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    pivots = good.orderBy("s", "t").limit(min(MOST_PIVOTS, 1 + size["rows"] // CELL_ROWS)).select("embedding").collect()
    centres = [np.array(r["embedding"]) for r in pivots]
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-9
    dealt = items.select("item", "copies", F.xxhash64("label", F.size("embedding")).alias("kind"), "embedding").mapInArrow(lambda b: _cells(b, centres, reach), "item long, copies long, cell long, home long, vector binary")
    cut = in_blocks(dealt, "cell", "item", max(2, min(BLOCK_ROWS, BLOCK_VALUES // (size["width"] or 1))), tell=True)
    found = staged(in_groups(cut, ["cell", "part"], lambda rows, at: _links(rows, at, cosine), FOUND), "vector-links")

    counts = found.where("a = b").groupBy(F.col("a").alias("item")).agg(F.sum("n").alias("others"))
    groups = components(found.where("a != b").select("a", "b"))
    known = equal.join(counts, "item", "left").join(groups, F.col("item") == F.col("node"), "left")
    known = known.select("s", "t", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "item").alias("component_id"), F.lit(True).alias("usable"))
    out = keyed.select("vec_id", "s", "t", "usable").join(known, ["s", "t", "usable"], "left")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"), F.expr("coalesce(vec_id = component_id, component_id IS NULL, true)").alias("kept"))


def _unit(rows: np.ndarray) -> np.ndarray:
    # Dividing by the largest component first keeps squares in range.
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _cells(batches: Iterator[pa.RecordBatch], centres: list[np.ndarray], reach: float) -> Iterator[pa.RecordBatch]:
    """Each vector at home and wherever it is a guest, as unit vectors."""
    for rows in batches:
        sizes = rows["embedding"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = rows.filter(pa.array(sizes == size))
            x = _unit(part["embedding"].flatten().to_numpy().reshape(-1, size))
            own = [c for c in centres if c.size == size] or [np.ones(size)]
            p = np.unique(_unit(np.array(own)), axis=0)
            square = 2 - 2 * x @ p.T
            home = square.argmin(axis=1)
            apart = np.sqrt(np.maximum(0, 2 - 2 * p @ p.T))
            # Twice the distance between the pivots times that from x to the border between their cells.
            near = square - square[np.arange(len(x)), home][:, None] <= 2 * reach * apart[home] + 1e-9
            # Of two cells, one takes guests from the other: the lower if their numbers add up to an even one, else the higher.
            cells = np.arange(len(p))
            near &= (cells < home[:, None]) == ((cells + home[:, None]) % 2 == 0)
            near[np.arange(len(x)), home] = True
            row, cell = np.nonzero(near)
            take = pa.array(row)
            kind = part["kind"].to_numpy()[row]
            yield batch("item long, copies long, cell long, home long, vector binary", part["item"].take(take), part["copies"].take(take), kind ^ (cell * 0x9E3779B97F4A7C1 + 1), (cell == home[row]).astype(np.int64), packed(x[row]))


def _links(rows: pa.Table, at: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """How many links each vector has in a group (rows with a = b), and a forest of the links. Guests don't link with each other."""
    ids, copies, home, block, blocks, part = (rows[c].to_numpy() for c in ("item", "copies", "home", "block", "blocks", "part"))
    vectors = rows["vector"]
    edges = [np.zeros((2, 0), np.int64)]
    counts = np.zeros(len(ids), np.int64)
    for i, j in zip(at[:-1], at[1:], strict=True):
        x = np.frombuffer(b"".join(v.as_buffer() for v in vectors[i:j]), np.float64).reshape(j - i, -1)
        own, guest = np.flatnonzero(home[i:j]), np.flatnonzero(home[i:j] == 0)
        strip = max(1, STRIP_PAIRS // (j - i))
        for at_once in range(0, own.size, strip):
            mine = own[at_once : at_once + strip]
            linked = x[mine] @ x.T >= cosine
            linked[np.arange(mine.size), mine] = False
            if (k := blocks[i]) > 1:
                # Pairs within a block arise with every other block; they count only beside the next one.
                low, high = divmod(part[i], k)
                of = block[i:j]
                counted = np.where(of[mine] == low, (low + 1) % k == high, (high + 1) % k == low)
                linked &= (of[mine][:, None] != of) | counted[:, None]
            a, b = np.nonzero(linked)
            if a.size:
                counts[i + mine] += linked @ copies[i:j]
                counts[i + guest] += copies[i + mine] @ linked[:, guest]
                edges.append(np.array(forest(ids[i + mine[a]], ids[i + b])))
    a, b = forest(*np.concatenate(edges, axis=1))
    some = counts > 0
    yield batch(FOUND, np.append(ids[some], a), np.append(ids[some], b), np.append(counts[some], np.zeros(a.size, np.int64)))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings of a folder."""
    return near_vectors(corpus_table(spark, folder, "embeddings"))
