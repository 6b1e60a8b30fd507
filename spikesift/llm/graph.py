"""Links between items: pairs within groups of any size, and the components that links form."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikesift.session import staged


def in_blocks(members: DataFrame, key: str, node: str, size: int, counted: str | None = None, tell: bool = False) -> DataFrame:
    """Cuts the groups of ``key`` so that every two members still meet, in tasks of bounded size.

    A group of up to ``size`` members stays whole. A larger one is dealt into blocks of about half that
    size by a hash of ``node``, and every two blocks form a group (``key``, ``part``) of their own. Groups
    of one member are left out. ``counted`` names a column that holds the size of the group already. With
    ``tell``, the columns ``block`` and ``blocks`` say which block a row is of and how many there are.
    """
    if counted:
        known = members.withColumnRenamed(counted, "_n")
    else:
        known = members.join(members.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1"), key)
    cut = known.withColumn("_k", F.when(F.col("_n") <= size, 1).otherwise(F.ceil(F.col("_n") * 2 / size)).cast("long"))
    cut = cut.withColumn("_own", F.expr(f"pmod(xxhash64({node}, 11), _k)")).withColumn("_other", F.explode(F.expr("sequence(0L, _k - 1)")))
    # With more than one block, a block's own pairs arise in each of its groups, so the group of a block with itself isn't needed.
    cut = cut.where("_k = 1 OR _own != _other")
    cut = cut.withColumn("part", F.expr("least(_own, _other) * _k + greatest(_own, _other)")).drop("_n", "_other")
    return cut.withColumnsRenamed({"_own": "block", "_k": "blocks"}) if tell else cut.drop("_own", "_k")


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same items as ``a[i]-b[i]`` do, at most one per item: each item with the smallest it reaches."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = at[: a.size], at[a.size :]
    root = np.arange(nodes.size)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new[i], new[j]) and np.array_equal(new, root):
            keep = root != np.arange(nodes.size)
            return nodes[keep], nodes[root[keep]]
        root = new


def components(links: DataFrame) -> DataFrame:
    """The component of every linked item: ``node`` and ``component``, the smallest item that it reaches.

    ``links`` has the columns ``a`` and ``b``. Each round hangs every item on its smallest neighbour and
    then on that neighbour's own, until only stars are left; the rounds grow with the logarithm of the
    longest path. Rounds are written to the shared folder, and nothing but two sums reaches the driver.
    """
    links = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").union(low.select("u", F.col("m").alias("v")))
        links = staged(small.distinct(), "links")
        state = links.agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(u, v))").alias("h")).first()
        if state == before:
            return links.union(links.select("v", "v").distinct()).toDF("node", "component")
        before = state
