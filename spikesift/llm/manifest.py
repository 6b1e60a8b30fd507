"""A Merkle manifest of a document table: one root digest that stands for all rows, and a proof for each row.

Rows are leaves, in trees of FANOUT children per node: one tree for each language, and one over the
languages' own roots. Every inner node starts with the digests of its siblings on the way to its parent.
Then the table of nodes is joined with itself: a node takes over the siblings that its ancestor holds and
that ancestor's ancestor, which doubles the distance each time, until all nodes know their way to the root.
Leaves join last, so the many rows of documents are shuffled once and without their proofs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikesift.llm.tables import corpus_table
from spikesift.session import staged

FANOUT = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Nodes that few others stand above are sent to all tasks: a node with its proof takes a few kilobytes.
BROADCAST_NODES = 2_000
TOP = -1
PATH = "array<struct<left:string,right:string>>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def in_order(rows: DataFrame, group: str, order: list[str], label: str) -> DataFrame:
    """Adds ``pos``, a row's place from 0 in its ``group`` by ``order``, and ``last``, the last place there.

    No group is gathered in one task: rows are dealt to tasks by range and written, which settles the places
    within each range, and the sizes of the ranges before, a row for each, complete them.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    dealt = staged(dealt.withColumn("_at", F.monotonically_increasing_id()), label)
    ranges = dealt.groupBy(F.col(group).alias("_group"), F.shiftright("_at", 33).alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_group")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select("_group", "_part", (before - F.col("_first")).alias("_shift"), (F.sum("_n").over(whole) - 1).alias("last"))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_at", 33) == F.col("_part"))
    return dealt.join(ranges, same).withColumn("pos", F.col("_at") + F.col("_shift")).drop("_at", "_group", "_part", "_shift")


def key(tree: Column, level: int, pos: Column) -> Column:
    """Names a node: its tree, its height above the leaves and its place there."""
    return F.struct(tree.cast("long").alias("tree"), F.lit(level).alias("level"), pos.cast("long").alias("pos"))


def placed(nodes: DataFrame, level: int, over: Column) -> DataFrame:
    """Adds each node's own key, its parent's and its place among the parent's children; ``over`` is the parent of a tree's root."""
    inner = F.col("last") > 0
    up = F.when(inner, key(F.col("tree"), level + 1, F.expr(f"pos div {FANOUT}"))).otherwise(over)
    slot = F.pmod(F.when(inner, F.col("pos")).otherwise(F.col("tree")), F.lit(FANOUT)).cast("int")
    return nodes.withColumns({"node": key(F.col("tree"), level, F.col("pos")), "up": up, "slot": slot})


def grown(leaves: DataFrame, over: Column) -> tuple[list[DataFrame], DataFrame]:
    """The inner nodes of all trees, level by level, and the trees' roots (tree, hash), from leaves (tree, pos, last, hash)."""
    floors, nodes = [], leaves
    roots = leaves.where("last = 0").select("tree", "hash")
    while True:
        runs = nodes.where("last > 0").groupBy("tree", F.expr(f"pos div {FANOUT}").alias("pos"), F.expr(f"last div {FANOUT}").alias("last"))
        kids = F.array_sort(F.collect_list(F.struct(F.col("pos").alias("at"), "hash")))["hash"]
        nodes = staged(runs.agg(kids.alias("kids")).withColumn("hash", digest(F.concat_ws("", "kids"))), "manifest-level")
        if nodes.isEmpty():
            return floors, roots
        roots = roots.union(nodes.where("last = 0").select("tree", "hash"))
        floors.append(placed(nodes, len(floors) + 1, over))


def siblings() -> Column:
    """The digests before and after a node's own among its parent's ``kids``."""
    left, right = F.slice("kids", F.lit(1), F.col("slot")), F.slice("kids", F.col("slot") + 2, F.lit(FANOUT))
    return F.struct(F.concat_ws("", left).alias("left"), F.concat_ws("", right).alias("right"))


def ways_up(nodes: DataFrame) -> DataFrame:
    """Every inner node with ``path``, its siblings at each height up to the root, and ``subroot``, its language's root.

    Ever fewer ancestors serve all nodes in the later joins. Once they are few, they travel to the nodes
    and not the nodes to them, so that no task receives all nodes below one ancestor.
    """
    parents = nodes.select(F.col("node").alias("up"), "kids")
    subroot = F.when((F.col("last") == 0) & (F.col("tree") != TOP), F.col("hash"))
    ways = nodes.select("node", "up", "slot", subroot.alias("subroot")).join(parents, "up", "left")
    ways = staged(ways.select("node", "up", "subroot", F.when(F.col("kids").isNull(), F.array().cast(PATH)).otherwise(F.array(siblings())).alias("path")), "manifest-ways")
    while n := (wanted := ways.where("up IS NOT NULL").select(F.col("up").alias("node")).distinct()).count():
        further = ways.join(wanted, "node", "left_semi").toDF("up", "_up", "_subroot", "_path")
        joined = ways.join(F.broadcast(further) if n <= BROADCAST_NODES else further, "up", "left")
        path = F.concat("path", F.coalesce("_path", F.array().cast(PATH)))
        ways = staged(joined.select("node", F.col("_up").alias("up"), F.coalesce("subroot", "_subroot").alias("subroot"), path.alias("path")), "manifest-ways")
    return ways.drop("up")


def merkle_manifest(docs: DataFrame, tampered: Column | None = None) -> DataFrame:
    """The manifest of ``docs``: per row doc_id, leaf, subroot, root, path and folded_root.

    A leaf covers doc_id, source, lang, n_chars and text, null or not; further columns don't count. The leaves
    of a language, null being one of its own, follow by doc_id, and rows that repeat a doc_id by their digests.
    ``path`` lists the siblings from the leaf to the root, as digests joined to the left and to the right of
    the row's own. ``folded_root`` is what the row's proof gives with ``tampered`` in place of its text, so it
    differs from ``root`` where that changes the text. An empty table has no rows.
    """
    changed = F.col("text") if tampered is None else tampered
    leaf = lambda text: leaf_digest([text if c == "text" else F.col(c) for c in FIELDS])
    rows = docs.select("lang", "doc_id", leaf(F.col("text")).alias("hash"), F.when(~changed.eqNullSafe(F.col("text")), leaf(changed)).alias("forged"))
    rows = in_order(staged(rows, "manifest-leaves"), "lang", ["doc_id", "hash"], "manifest-leaves")
    langs = in_order(rows.select("lang", F.lit(TOP).cast("long").alias("all")).distinct(), "all", ["lang"], "manifest-languages")
    few = langs.count()
    if not few:
        return docs.sparkSession.createDataFrame([], f"doc_id long, leaf string, subroot string, root string, path {PATH}, folded_root string")
    # A language's number names its tree, and is the place of its root in the tree over all languages.
    numbers = langs.select(F.col("lang").alias("_lang"), F.col("pos").alias("tree"))
    rows = rows.join(F.broadcast(numbers) if few <= BROADCAST_NODES else numbers, F.col("lang").eqNullSafe(F.col("_lang")))
    leaves = staged(rows.select("tree", "pos", "last", "doc_id", "hash", "forged"), "manifest-leaves")

    over = key(F.lit(TOP), 1, F.expr(f"tree div {FANOUT}")) if few > 1 else F.lit(None)
    floors, subroots = grown(leaves, over)
    above, root = grown(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(few - 1).cast("long").alias("last"), "hash"), F.lit(None))
    root = F.lit(root.first()["hash"])
    out = placed(leaves, 0, over).withColumn("subroot", F.when(F.col("last") == 0, F.col("hash")))
    if floors or above:
        nodes = reduce(DataFrame.unionByName, [*floors, *above])
        parents = ways_up(nodes).join(nodes.select("node", "kids"), "node").withColumnsRenamed({"node": "up", "subroot": "_subroot", "path": "_path"})
        out = out.join(parents, "up", "left").withColumns({"subroot": F.coalesce("subroot", "_subroot"), "path": F.when(F.col("kids").isNull(), F.array().cast(PATH)).otherwise(F.concat(F.array(siblings()), "_path"))})
    else:
        out = out.withColumn("path", F.array().cast(PATH))
    out = out.select("doc_id", F.col("hash").alias("leaf"), "subroot", root.alias("root"), "path", "forged")
    return out.withColumn("folded_root", folded(F.coalesce("forged", "leaf"), F.col("path"))).drop("forged")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the siblings of its proof."""
    return F.aggregate(path, leaf, lambda h, s: digest(F.concat(s["left"], h, s["right"])))


def documents_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each one's proof holds after a third of them were lower-cased."""
    some = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lower = F.when(some, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    out = merkle_manifest(corpus_table(spark, folder, "documents"), lower)
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return out.select("doc_id", "leaf", "subroot", "root", digest(proof).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
