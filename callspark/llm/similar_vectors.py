"""Near-duplicate vectors by a tiled comparison along principal components.

Vectors are turned so that their leading dimensions hold most of what they have. Tiles of
them are compared a few dimensions at a time: what the remaining dimensions can still add
to a cosine is bounded by the product of the two vectors' remaining lengths, and a pair
is given up as soon as it can't reach the threshold. Tiles whose first dimensions lie too
far apart are never compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import connected_components, stored
from callspark.llm.vectors import matrix, units, usable

#: Distinct vectors of one group in a tile, and those of it that are compared at a time.
TILE_ROWS = 30_000
BLOCK_ROWS = 1_000
#: A pair's first products are summed over this share of all dimensions.
LEADING = 0.25
SLACK = 1e-9


def _axes(vectors: DataFrame, width: int) -> np.ndarray:
    """The principal components of all unit vectors, from products summed by partition."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                x = units(matrix(batch.column(0), width))
                total += x.T @ x
        at = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "total"])

    sums = vectors.select("v").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    total = np.zeros(width * width)
    for row in sums.collect():  # one for each pair of dimensions
        total[row["at"]] = row["total"]
    return np.linalg.eigh(total.reshape(width, width))[1][:, ::-1]


def _roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of linked rows; every row points at its component's first row."""
    while True:
        one, other = root[a], root[b]
        apart = one != other
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (root != root[root]).any():
            root = root[root]


def similar_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_column: str = "vec_id", vector: str = "embedding", group: str = "label"
) -> DataFrame:
    """Link vectors of the same group whose cosine is at least `cosine` (above 0).

    Returns for each row its id, n_links (other rows linked directly), component_id (the
    smallest id reachable over links, its own included) and kept (whether that is its
    own). Rows without a group, and vectors that are null, zero, of another width than
    most, or hold null or non-finite components, link with nothing. Repeated rows are
    rows of their own, so they link with each other. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v"), F.col(group).alias("group"))
    fit = F.col("group").isNotNull() & usable("v")
    width = rows.where(fit).agg(F.mode(F.size("v"), True)).first()[0] or 1
    fit &= F.size("v") == width
    # Equal vectors are one node, compared once.
    node = F.when(fit, F.xxhash64("group", F.transform("v", lambda x: x + F.lit(0).cast("float")))).alias("node")
    rows = rows.select("id", "v", "group", node)
    nodes = rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("group").alias("group"), F.first("v").alias("v"))
    axes = _axes(rows.where("node is not null"), width)
    first = axes[:, 0].tolist()
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    along = F.aggregate(F.zip_with("v", F.lit(first), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x) / length
    nodes = stored(nodes.withColumn("along", along), "vectors")

    sizes = nodes.groupBy("group").agg(F.count("*").alias("n"), F.percentile_approx("along", F.lit([i / 1000 for i in range(1, 1000)]), 10_000).alias("cuts"))
    n_tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    cuts = F.transform(F.sequence(F.lit(1), n_tiles), lambda i: F.get("cuts", (i * 1000 / n_tiles).cast("int") - 1))
    sizes = sizes.select("group", n_tiles.alias("n_tiles"), F.filter(cuts, lambda c: c.isNotNull()).alias("cuts"))
    tile = F.size(F.filter("cuts", lambda c: c < F.col("along")))
    placed = nodes.join(sizes, "group").withColumn("tile", tile)
    # On one axis, unit vectors with that cosine are at most their distance apart.
    reach = float(np.sqrt(2 - 2 * cosine)) + SLACK
    low = F.size(F.filter("cuts", lambda c: c < F.col("along") - reach))
    high = F.size(F.filter("cuts", lambda c: c < F.col("along") + reach))
    met = F.explode(F.sequence(low, high)).alias("other")
    pairs = placed.select("group", "node", "copies", "v", "tile", met).select(
        "group", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"), "tile", "node", "copies", "v"
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        one, two, tile, node, copies = (table[c].to_numpy() for c in ("one", "two", "tile", "node", "copies"))
        x = units(matrix(table["v"].combine_chunks(), width)) @ axes
        lead = max(1, int(width * LEADING))
        rest = np.sqrt(np.maximum(1 - (x[:, :lead] ** 2).sum(1), 0))
        links, root = np.zeros(len(x), np.int64), np.arange(len(x))
        left, right = np.flatnonzero(tile == one), np.flatnonzero(tile == two)
        within = one[0] == two[0]
        for i in range(0, len(left), BLOCK_ROWS):
            a = left[i : i + BLOCK_ROWS]
            for j in range(i if within else 0, len(right), BLOCK_ROWS):
                b = right[j : j + BLOCK_ROWS]
                near = x[a, :lead] @ x[b, :lead].T
                p, q = np.nonzero(near + np.outer(rest[a], rest[b]) >= cosine - SLACK)
                if within and i == j:
                    p, q = p[p < q], q[p < q]
                if len(p) > near.size // 20:  # a crowd: whole products at once
                    linked = (x[a] @ x[b].T)[p, q] >= cosine
                else:
                    linked = np.concatenate([(x[a[p[s : s + 50_000]]] * x[b[q[s : s + 50_000]]]).sum(1) >= cosine for s in range(0, len(p), 50_000)] or [np.empty(0, bool)])
                p, q = a[p[linked]], b[q[linked]]
                np.add.at(links, p, copies[q])
                np.add.at(links, q, copies[p])
                root = _roots(root, p, q)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[root[some]]})

    found = stored(pairs.groupBy("group", "one", "two").applyInArrow(compare, "node long, links long, root long"), "links")
    linked = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    copies = nodes.select("node", "copies").join(totals, "node", "left").join(linked.withColumnRenamed("id", "node"), "node", "left")
    rows = rows.select("id", "node").join(copies, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = rows.where("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    own = F.coalesce("least", "id")
    return rows.join(least, "component", "left").select(
        F.col("id").alias(id_column),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        own.alias("component_id"),
        F.col("id").eqNullSafe(own).alias("kept"),
    )
