"""Near-duplicate vectors by random-hyperplane signs, exact cosines and connected components.

The signs of a vector against a table's random hyperplanes name its bucket in that table. Vectors
of one bucket are compared exactly. Equal vectors are compared once, as one vector with a weight.
Large buckets are split into blocks, and every pair of blocks is a unit of its own.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.frames import settled
from adpulse.llm.groups import components

# The functions below run in Python workers; ship them by value so executors need no package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COSINE = 0.95
#: Chance to miss a pair whose cosine is just the threshold; closer pairs are missed less often.
MISS = 0.001
#: Vectors that an average bucket holds, and those that one unit of comparison takes at most.
BUCKET, BLOCK = 32, 2048


def tables_for(vectors: int, cosine: float, miss: float = MISS) -> tuple[int, int]:
    """(hyperplanes per table, tables) that keep buckets small and miss few pairs."""
    bits = max(4, round(math.log2(max(vectors, 1) / BUCKET)) if vectors else 4)
    same = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(miss) / math.log1p(-same)))


def _signed(bits: int, tables: int, seed: int):
    """Buckets of each vector, one per table."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        places = np.int64(1) << np.arange(bits, dtype=np.int64)
        for batch in batches:
            buckets = []
            for vector in batch.column(2):
                v = np.array(vector.values.to_numpy(), np.float64)
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([seed, len(v)]).standard_normal((tables, bits, len(v)))
                # Vectors of different lengths never meet.
                buckets.append((planes[len(v)] @ v > 0) @ places + (np.int64(len(v)) << 40))
            lists = pa.array(buckets, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "weight", "vector", "buckets"])

    return run


def _compared(cosine: float):
    """Links within each bucket: how many each vector gains, and edges that join the linked ones."""

    def links(ids, weights, vectors, buckets, block, table, lo, hi):
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        a, b = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
        if lo != hi:
            across = block[a] != block[b]
            a, b = a[across], b[across]
        label = np.arange(len(ids))
        while True:
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if (label == before).all():
                break
        # A pair that meets in several tables counts in the first of them.
        new = ~(buckets[a, :table] == buckets[b, :table]).any(axis=1)
        a, b = a[new], b[new]
        gained = np.bincount(a, weights[b], len(ids)) + np.bincount(b, weights[a], len(ids))
        seen = np.flatnonzero((gained > 0) | (label != np.arange(len(ids))))
        return ids[seen], ids[label[seen]], gained[seen].astype(np.int64)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for table, lo, hi, members in zip(*batch.columns):
                rows = members.values
                if len(rows) < 2:
                    continue
                column = {name: rows.field(name) for name in ("id", "weight", "vector", "buckets", "block")}
                order = np.argsort(column["id"].to_numpy())
                wide = {k: column[k].flatten().to_numpy().reshape(len(rows), -1)[order] for k in ("vector", "buckets")}
                flat = {k: column[k].to_numpy()[order] for k in ("id", "weight", "block")}
                vectors = wide["vector"].astype(np.float64)
                found.append(
                    links(flat["id"], flat["weight"], vectors, wide["buckets"], flat["block"], table.as_py(), lo.as_py(), hi.as_py())
                )
            if found:
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "gained"])

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = COSINE, seed: int = 7
) -> DataFrame:
    """One row per vector: (id_col, n_links, component_id, kept).

    Two vectors are linked when their cosine in double precision is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks the vector with that id. Null, empty and zero vectors and
    those with null or non-finite components are linked with nothing, nor are vectors of
    different lengths. Rows with a null id are linked with nothing and have a null component;
    ids should be unique. Links found are exact; a pair at the threshold is missed with
    probability ``MISS``.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = F.col("id").isNotNull() & F.coalesce(~odd & F.exists("vector", lambda x: x != 0), F.lit(False))
    good = rows.where(fit)
    same = settled(good.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("weight")))
    bits, tables = tables_for(same.count(), cosine)
    schema = f"id long, weight long, vector {vectors.schema[vector_col].dataType.simpleString()}, buckets array<long>"
    signed = same.select(F.col("first").alias("id"), "weight", "vector").mapInArrow(_signed(bits, tables, seed), schema)
    signed = settled(signed)

    placed = signed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = placed.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).where("blocks > 1")
    placed = placed.join(settled(large), ["table", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = placed.withColumn("other", other)
    lo, hi = F.least("block", "other").alias("lo"), F.greatest("block", "other").alias("hi")
    members = F.collect_list(F.struct("id", "weight", "vector", "buckets", "block")).alias("members")
    units = placed.groupBy("table", "bucket", lo, hi).agg(members).where(F.size("members") > 1)
    found = settled(units.select("table", "lo", "hi", "members").mapInArrow(_compared(cosine), "a long, b long, gained long"))

    gained = found.groupBy("a").agg(F.sum("gained").alias("gained"))
    joined = components(found.where("a != b").select("a", "b"))
    known = same.select("vector", "first", "weight")
    known = known.join(gained.withColumnRenamed("a", "first"), "first", "left")
    known = settled(known.join(joined.withColumnRenamed("id", "first"), "first", "left"))
    linked = good.join(known, "vector").select(
        "id",
        (F.col("weight") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    alone = rows.where(~fit).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    every = linked.union(alone)
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    return every.select(F.col("id").alias(id_col), "n_links", "component_id", kept)
