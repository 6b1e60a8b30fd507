"""Working tables in the shared folder, and streams of sorted groups inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the corpus table ``name`` of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_others(docs: DataFrame, own: list[str], f: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``f`` on the columns ``own`` of ``docs``, with all others in one column, so that their names can't clash with its own.

    Returns the columns of ``docs`` that ``f`` leaves, in their order, and then those that it adds.
    """
    others = [c for c in docs.columns if c not in own]
    out = f(docs.select(*own, (F.struct(*others) if others else F.lit(0)).alias("others")))
    kept = [F.col("others")[c].alias(c) if c in others else F.col(c) for c in docs.columns if c in others or c in out.columns]
    return out.select(*kept, *[c for c in out.columns if c not in (*own, "others")])


def in_groups(df: DataFrame, keys: list[str], f: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]], schema: str, order: list[str] | None = None) -> DataFrame:
    """Runs ``f(rows, offsets)`` on batches of whole groups: rows with equal ``keys`` come together.

    Several groups share a call, so many small groups cost little; a group that spans Arrow batches is
    held until it is complete. Callers bound the size of a group.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            edges = _edges(pa.Table.from_batches([batch]), keys)
            if held and _same(held[-1], batch, keys):
                if edges.size == 2:
                    held.append(batch)
                    continue
                held.append(batch.slice(0, edges[1]))
                batch, edges = batch.slice(edges[1]), edges[1:] - edges[1]
            if held:
                whole = pa.Table.from_batches(held).combine_chunks()
                yield from f(whole, _edges(whole, keys))
            if edges.size > 2:
                whole = pa.Table.from_batches([batch.slice(0, edges[-2])])
                yield from f(whole, edges[:-1])
            held = [batch.slice(edges[-2])]
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            yield from f(whole, _edges(whole, keys))

    return df.repartition(*keys).sortWithinPartitions(*keys, *(order or [])).mapInArrow(run, schema)


def _edges(rows: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(rows.num_rows + 1, bool)
    new[[0, -1]] = True
    for k in keys:
        v = rows[k].to_numpy()
        new[1:-1] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def _same(a: pa.RecordBatch, b: pa.RecordBatch, keys: list[str]) -> bool:
    return all(a[k][-1] == b[k][0] for k in keys)


def wider(df: DataFrame, more: str) -> T.StructType:
    """The schema of ``df`` with further columns, as in ``"ids array<int>, n long"``."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(more).fields])


def batch(schema: str, *columns) -> pa.RecordBatch:
    """A record batch from arrays, for a schema such as ``"a long, b double"``."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()), "array<double>": pa.list_(pa.float64())}
    fields = [x.strip().split(" ", 1) for x in schema.split(",")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, kinds[k]) for (_, k), c in zip(fields, columns, strict=True)], names=[n for n, _ in fields])


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def packed(rows: np.ndarray) -> pa.Array:
    """A binary column holding each row of a two-dimensional array."""
    rows = np.ascontiguousarray(rows)
    width = rows.dtype.itemsize * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer((np.arange(len(rows) + 1) * width).astype(np.int32).tobytes()), pa.py_buffer(rows.tobytes())])
