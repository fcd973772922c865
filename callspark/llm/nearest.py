"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs, then a fast Hadamard transform, three times) turns unit
vectors; the nearest signed axis is a vector's cell in a table. Of the cells of all
tables, a query probes those whose axes are nearest to it. Cosines are worked out only
for the vectors found there, and rank them.

The index is dealt out in parts with tables of their own. Parts grow with the data up to
a fixed size, and queries stream past them, so neither has to fit into memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callspark.llm.vectors import matrix, units, usable

N_TABLES = 32
#: How many cells a query probes in all tables together, as a share of one table's cells.
#: On random vectors, which have only distant neighbours, three quarters as many cells as
#: a table has hold under half of all vectors and over 95 % of the neighbours.
PROBED = 0.75
#: Products of a query and a candidate that are worked out at a time.
PRODUCTS = 50_000
#: An index has this many parts, or more if they would be larger than PART_ROWS.
LEAST_PARTS = 48
PART_ROWS = 200_000


class Rotations:
    """The pseudo-rotations of all tables for vectors of one width."""

    def __init__(self, width: int) -> None:
        self.size = 1 << max(1, (width - 1).bit_length())
        self.signs = np.random.default_rng(7).choice([-1.0, 1.0], (N_TABLES, 3, self.size))

    def __call__(self, x: np.ndarray, table: int) -> np.ndarray:
        """How near each row is to each signed axis."""
        x = np.pad(x, ((0, 0), (0, self.size - x.shape[1])))
        for signs in self.signs[table]:
            x = _hadamard(x * signs)
        return np.concatenate([x, -x], 1)


def _hadamard(x: np.ndarray) -> np.ndarray:
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2)
        half *= 2
    return x.reshape(rows, size) / np.sqrt(size)


class _Part:
    """One part of the index: its vectors, ordered by cell in every table."""

    def __init__(self, ids: np.ndarray, x: np.ndarray, k: int) -> None:
        # Equal vectors are equally near, so only those with the smallest ids can be results.
        same = np.unique(x, axis=0, return_inverse=True)[1].ravel()
        order = np.lexsort((ids, same))
        runs = np.flatnonzero(np.diff(same[order], prepend=-1))
        place = np.arange(len(ids)) - np.repeat(runs, np.diff(runs, append=len(ids)))
        kept = np.sort(order[place <= k])
        self.ids, self.x, self.k = ids[kept], x[kept], k
        self.rotations = Rotations(x.shape[1])
        self.cells = [self.rotations(self.x, t).argmax(1) for t in range(N_TABLES)]

    def search(self, ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Triples of query, neighbour and cosine with every query's nearest in this part."""
        axes = np.stack([self.rotations(x, table) for table in range(N_TABLES)], 1)
        n_probed = max(1, int(axes.shape[2] * PROBED))
        least = np.partition(axes.reshape(len(x), -1), -n_probed, 1)[:, -n_probed]
        probed = axes >= least[:, None, None]
        candidate = np.zeros((len(x), len(self.ids)), bool)
        for table, cells in enumerate(self.cells):
            candidate |= probed[:, table, cells]
        candidate &= ids[:, None] != self.ids
        query, found = np.nonzero(candidate)
        # Summed alike for every pair, so equal vectors tie exactly.
        steps = range(0, len(query), PRODUCTS)
        score = np.concatenate([np.empty(0), *((x[query[s : s + PRODUCTS]] * self.x[found[s : s + PRODUCTS]]).sum(1) for s in steps)])
        near = np.full(candidate.shape, -np.inf)
        near[query, found] = score
        k = min(self.k, near.shape[1])
        best = score >= np.partition(near, -k, 1)[:, -k][query]
        return ids[query[best]], self.ids[found[best]], score[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k vectors with the largest cosine to each query, of those that share a cell with it.

    Returns query_id, rank (from 1), the neighbour's id and score; ties go to the smaller
    id. A query is never its own neighbour. Rows without an id and vectors that are null,
    zero, of another width than most, or hold null or non-finite components take no
    part. An id that occurs more than once counts with its smallest vector. Without
    vectors or queries the result is empty.
    """
    vectors, queries = (
        t.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")).where(F.col("id").isNotNull() & usable("v"))
        for t in (vectors, queries)
    )
    size = vectors.agg(F.count("*").alias("rows"), F.mode(F.size("v"), True).alias("width")).first()
    width = size.width or 1
    n_parts = max(LEAST_PARTS, -(-size.rows // PART_ROWS))
    parts = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
    rows = vectors.select(F.pmod(F.xxhash64("id"), F.lit(n_parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "v").union(
        queries.select(parts.alias("part"), F.lit(True).alias("asks"), "id", "v")
    )
    ordered = rows.where(F.size("v") == width).repartition("part").sortWithinPartitions("part", "asks", "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, index, waiting, last = -1, None, [], None
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
            x = units(matrix(batch.column(3), width)) if len(batch) else np.empty((0, width))
            keys = columns[0].astype(np.int64) * 2 + columns[1]
            edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1))
            for a, b in zip(edges[:-1], edges[1:]):
                ids, new = columns[2][a:b], np.ones(b - a, bool)
                new[1:] = ids[1:] != ids[:-1]
                new[0] = last != (keys[a], ids[0])
                last = keys[a], ids[-1]
                if columns[0][a] != part:
                    part, index, waiting = columns[0][a], None, []
                if not columns[1][a]:
                    waiting.append((ids[new], x[a:b][new]))
                    continue
                if waiting:
                    index, waiting = _Part(*(np.concatenate(c) for c in zip(*waiting)), k), []
                if index is None:
                    continue
                asked, wanted = ids[new], x[a:b][new]
                step = max(1, 4_000_000 // max(len(index.ids), 2 * N_TABLES * index.rotations.size))
                for s in range(0, len(asked), step):
                    found = index.search(asked[s : s + step], wanted[s : s + step])
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    found = ordered.mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
