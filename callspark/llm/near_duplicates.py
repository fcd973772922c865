"""Near-duplicate texts by an LSH forest over MinHash signatures.

A text is the set of its distinct runs of a few words. Texts with equal sets are one node
from the start. The forest sorts all signatures in several orders; texts that agree in an
order's first values lie next to each other, the more closely the more values they share.
Each text is compared with its neighbours there, so a crowded region is searched at the
depth that its crowd needs and a sparse one from the first values on. In a crowd every
text is also compared with the region's most typical texts, which edited copies of one
original have in common. How similar two neighbours are is estimated from a second, finer
sketch: the least hash in each of many equal ranges. It sees most of a small set, so few
pairs below the similarity asked for get through. Candidates are confirmed on their whole sets.
This joins most copies quickly. Then all texts that share an order's first values but are
still apart are compared by their finer sketches, large regions in tiles, so that no link
depends on how crowded its region is. What may be similar there is confirmed in the same
tiles, which write only links that join something: one for each text at most.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import connected_components, stored
from callspark.llm.words import hashed_words, mix, runs

N_VALUES = 64
N_ORDERS = 16
#: Bytes of a signature's values in the sorted orders, and of the finer sketch after them.
VALUE_BYTES = 2 * N_VALUES
N_RANGES = 256
#: First values of an order that candidates share at least.
DEPTH = 4
#: Neighbours on one side that a text is compared with in each order, and typical texts.
NEIGHBOURS = 24
TYPICAL = 4
#: Of these, only the most similar are confirmed, so a crowd of copies is not confirmed pair by pair.
BEST = 4
#: Texts in one tile of a region, and the most in a cell that is compared together with others.
TILE_ROWS = 4096
FEW = 32
#: Standard errors that a candidate's estimate may lie below the similarity asked for.
MARGIN = 3.5
#: Links that one task confirms together.
SLICE_LINKS = 20_000

CELL = "cell long, side long, node long, component long, order int, fine binary, firsts array<long>"
CELL_COLUMNS = [column.split()[0] for column in CELL.split(", ")]

_RANGES = np.arange(N_RANGES, dtype=np.uint64) * np.uint64(2**64 // N_RANGES)
_FACTORS = np.random.default_rng(11).integers(1, 2**63, N_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of so many words, hashed and sorted; A to Z count as lower case.

    A text with fewer words has all of them as its only run; one without words has none.
    """
    for w in hashed_words(texts, lower=True):
        whole = runs(w.hashes, n_words)
        for a, b in zip(w.bounds[:-1], w.bounds[1:]):
            if b - a >= n_words:
                yield np.unique(whole[a : b - n_words + 1])
            else:
                yield runs(w.hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.empty(0, np.uint64)


def _signature(hashes: np.ndarray) -> bytes:
    """A set's MinHash values, then a byte for the least hash in each range (0: none there)."""
    least = np.array([(hashes * factor).min() for factor in _FACTORS])
    first = np.searchsorted(hashes, _RANGES)
    filled = np.diff(first, append=len(hashes)) > 0
    fine = np.zeros(N_RANGES, np.uint8)
    fine[filled] = (hashes[first[filled]] & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1)
    return (mix(least) >> np.uint64(48)).astype(">u2").tobytes() + fine.tobytes()


def _least_estimate(filled: np.ndarray, similarity: float) -> np.ndarray:
    """The lowest estimate, by the number of filled ranges, that may stand for the similarity asked for."""
    # What share of the union the ranges show follows from how many are filled.
    seen = filled / (N_RANGES * -np.log1p(-np.minimum(filled, N_RANGES - 0.5) / N_RANGES))
    error = np.sqrt(similarity * (1 - similarity) * (1 - np.minimum(seen, 1)) / filled)
    return similarity - MARGIN * error - 1 / filled


def _near(fine: np.ndarray, left: np.ndarray, right: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The estimated similarity of each pair of rows, and whether it may be the one asked for."""
    estimate, near = np.empty(len(left)), np.empty(len(left), bool)
    for s in range(0, len(left), 50_000):
        a, b = fine[left[s : s + 50_000]], fine[right[s : s + 50_000]]
        filled = np.count_nonzero(a | b, axis=1)
        estimate[s : s + 50_000] = (np.count_nonzero(a == b, axis=1) - N_RANGES + filled) / filled
        near[s : s + 50_000] = estimate[s : s + 50_000] >= _least_estimate(filled, similarity)
    return estimate, near


def _sketches(docs: DataFrame, n_words: int) -> DataFrame:
    """For each row its set's size, fingerprint and signature (null without words)."""

    def sketch(texts: pa.Array) -> pa.Array:
        sizes, prints, signatures = [], [], []
        for part in shingle_sets(texts, n_words):
            sizes.append(len(part))
            prints.append(int(mix(part).sum(dtype=np.uint64).view(np.int64)) if len(part) else None)
            signatures.append(_signature(part) if len(part) else None)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(prints, pa.int64()), pa.array(signatures, pa.binary())],
            ["n_shingles", "node", "signature"],
        )

    made = F.arrow_udf(sketch, "struct<n_shingles: long, node: long, signature: binary>")
    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), made("text").alias("s")).select("doc_id", "row", "s.*")


def _candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """The most similar pairs of nodes among those near each other in one of the orders."""
    width = VALUE_BYTES // N_ORDERS

    def turned(order: int) -> Column:
        cuts = ((order * width, VALUE_BYTES), (0, order * width), (VALUE_BYTES, VALUE_BYTES + N_RANGES))
        return F.concat(*[F.substring("signature", a + 1, b - a) for a, b in cuts])

    orders = nodes.select("node", F.posexplode(F.array(*map(turned, range(N_ORDERS)))).alias("order", "turned"))
    # A region is never cut: it shares the order's first values, which deal it out.
    dealt = orders.withColumn("region", F.xxhash64("order", F.substring("turned", 1, DEPTH * 2)))
    crowded = dealt.groupBy("region").count().where("count > 1").select("region")
    rows = dealt.join(crowded, "region").repartition("region").sortWithinPartitions("region", "turned", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None  # the last rows of the batch before, and the typical ones of its last region
        for batch in batches:
            region = batch.column(0).to_numpy()
            node = batch.column(1).to_numpy()
            values = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(node), -1)
            new = 0
            if kept is not None:
                new = len(kept[0])
                region, node, values = (np.concatenate(x) for x in zip(kept, (region, node, values)))
            pairs = []
            for lag in range(1, min(NEIGHBOURS + TYPICAL, len(node) - 1) + 1):
                at = np.flatnonzero(region[lag:] == region[:-lag])
                at = at[at + lag >= new]
                pairs.append((at, at + lag))
            edges = np.flatnonzero(np.concatenate([[True], region[1:] != region[:-1], [True]]))
            typical = np.empty(0, int)
            for a, b in zip(edges[:-1], edges[1:]):
                typical = _typical(values[a:b]) + a if b - a > NEIGHBOURS else np.empty(0, int)
                pairs += [(np.full(b - a, t), np.arange(a, b)) for t in typical]
            left, right = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.empty(0, int),) * 2
            other = left != right
            left, right = left[other], right[other]
            estimate, near = _near(values[:, VALUE_BYTES:], left, right, similarity)
            left, right = left[near], right[near]
            chosen = _best(left, right, estimate[near], BEST)
            left, right = left[chosen], right[chosen]
            a, b = node[left], node[right]
            yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])
            last = np.arange(max(edges[-2], len(node) - NEIGHBOURS), len(node))
            carried = np.concatenate([np.setdiff1d(typical, last), last])
            kept = region[carried], node[carried], values[carried]

    return rows.select("region", "node", "turned").mapInArrow(compare, "a long, b long").distinct()


def _best(left: np.ndarray, right: np.ndarray, estimate: np.ndarray, best: int) -> np.ndarray:
    """Which pairs are among the most similar ones of either end."""
    ends = np.concatenate([left, right])
    order = np.lexsort((-np.tile(estimate, 2), ends))
    first = np.flatnonzero(np.diff(ends[order], prepend=-1))
    chosen = np.zeros(len(ends), bool)
    chosen[order] = np.arange(len(ends)) - np.repeat(first, np.diff(first, append=len(ends))) < best
    return chosen[: len(left)] | chosen[len(left) :]


def _typical(values: np.ndarray) -> np.ndarray:
    """The rows that agree most with each column's commonest value."""
    values = np.ascontiguousarray(values[:, :VALUE_BYTES]).view(np.uint16)
    common = []
    for column in values.T:
        found, n = np.unique(column, return_counts=True)
        common.append(found[n.argmax()])
    return np.argsort(-(values == np.array(common)).sum(1), kind="stable")[:TYPICAL]


def _remaining(nodes: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """The nodes that may be similar enough to one in another group that shares an order's first values.

    A region's rows are dealt out to tiles, and each pair of tiles is compared in a cell of
    its own. A group that fills tiles alone is only compared with the rest of its region.
    """
    width = VALUE_BYTES // N_ORDERS
    firsts = [F.xxhash64(F.lit(order), F.substring("signature", order * width + 1, DEPTH * 2)) for order in range(N_ORDERS)]
    apart = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = apart.select("node", "component", F.posexplode(F.array(*firsts)).alias("order", "region"))
    parts = placed.groupBy("region", "component").agg(F.count("*").alias("n"))
    regions = parts.groupBy("region").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n")).where("n > top.n")
    alone = F.when(F.col("top.n") > TILE_ROWS, F.col("top.n")).otherwise(0)
    sizes = regions.select(
        "region",
        F.when(alone > 0, F.col("top.component")).alias("crowd"),
        F.ceil((F.col("n") - alone) / TILE_ROWS).alias("tiles"),
        F.ceil(alone / TILE_ROWS).alias("crowd_tiles"),
    )
    crowd, dealt = F.col("component").eqNullSafe(F.col("crowd")), F.xxhash64("node")
    tile = F.when(crowd, F.col("tiles") + F.pmod(dealt, "crowd_tiles")).otherwise(F.pmod(dealt, "tiles"))
    last = F.col("tiles") - 1 + F.when(crowd, 0).otherwise(F.col("crowd_tiles"))
    tiled = placed.join(sizes, "region").select(
        "node", "component", "order", "region", tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other")
    )
    cells = tiled.select(
        "node",
        "component",
        "order",
        F.xxhash64("region", F.least("tile", "other"), F.greatest("tile", "other")).alias("cell"),
        F.signum(F.col("tile") - F.col("other")).cast("long").alias("side"),
    )
    fine = nodes.select("node", F.substring("signature", VALUE_BYTES + 1, N_RANGES).alias("fine"), F.array(*firsts).alias("firsts"))
    rows = cells.join(fine, "node").repartition("cell").sortWithinPartitions("cell")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = _most_differing(similarity)
        kept = None
        for batch in chain(batches, [None]):
            if batch is not None:
                kept = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            if not kept:
                continue
            # The last cell may go on in the next batch.
            cell = kept["cell"].to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if batch is not None else len(cell)
            table, kept = kept.slice(0, whole), kept.slice(whole)
            if whole:
                near = np.unique(np.concatenate(_Cells.of(table).near(similarity, most)))
                yield from table.take(pa.array(near)).combine_chunks().to_batches()

    return rows.select(*CELL_COLUMNS).mapInArrow(compare, CELL)


class _Cells(NamedTuple):
    """Rows of whole cells, in order."""

    cell: np.ndarray
    side: np.ndarray
    component: np.ndarray
    order: np.ndarray
    fine: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> _Cells:
        columns = [table[name].to_numpy() for name in ("cell", "side", "component", "order")]
        fine = np.frombuffer(b"".join(table["fine"].to_pylist()), np.uint8).reshape(-1, N_RANGES)
        return cls(*columns, fine, table["firsts"].combine_chunks().flatten().to_numpy().reshape(-1, N_ORDERS))

    def near(self, similarity: float, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs that may be similar enough, each only in the first order that brings it together."""
        left, right = _near_in_cells(self.cell, self.side, self.component, self.fine, similarity, most)
        first = np.empty(len(left), bool)
        for s in range(0, len(left), 50_000):
            a, b = left[s : s + 50_000], right[s : s + 50_000]
            first[s : s + 50_000] = (self.firsts[a] == self.firsts[b]).argmax(1) == self.order[a]
        return left[first], right[first]


def _most_differing(similarity: float) -> np.ndarray:
    """By how many ranges one text fills: in how many another may differ and still be similar enough."""
    differing = np.arange(N_RANGES + 1)
    most = np.zeros(N_RANGES + 1, int)
    for n in range(1, N_RANGES + 1):
        filled = np.minimum(n + differing, N_RANGES)  # at most: what only the other text fills differs
        most[n] = differing[differing <= filled * (1 - _least_estimate(filled, similarity)) + 1e-6].max()
    return most


def _near_in_cells(
    cell: np.ndarray, side: np.ndarray, component: np.ndarray, fine: np.ndarray, similarity: float, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows that may be similar enough, of one cell and different components.

    In a cell of two tiles (sides -1 and 1) only rows of different tiles are paired.
    """
    edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
    sizes = np.diff(edges)
    ends = np.repeat(edges[1:], sizes)
    at = np.flatnonzero(np.repeat(sizes <= FEW, sizes))
    pairs = [(at[:0], at[:0])]
    for lag in range(1, FEW):
        at = at[at + lag < ends[at]]
        apart = at[(component[at] != component[at + lag]) & (side[at] * side[at + lag] <= 0)]
        pairs.append((apart, apart + lag))
    for a, b in zip(edges[:-1][sizes > FEW], edges[1:][sizes > FEW]):
        _, group, members = np.unique(component[a:b], return_inverse=True, return_counts=True)
        order = np.lexsort((group, members[group], side[a:b]))
        group, tile = group[order], side[a:b][order]
        # Where the rows begin that each row is compared with: the other tile's, or those after its own component's.
        runs_end = np.append(np.flatnonzero(np.diff(group)) + 1, b - a)
        starts = runs_end[np.searchsorted(runs_end, np.arange(b - a), side="right")]
        starts = np.where(tile == 0, starts, np.where(tile < 0, np.count_nonzero(tile < 0), b - a))
        sketches = np.ascontiguousarray(fine[a:b][order].T)
        allowed = most[np.count_nonzero(sketches, axis=0)]
        for i in range(np.count_nonzero(starts < b - a)):
            s = starts[i]
            differs = (sketches[:, s:] != sketches[:, i : i + 1]).view(np.uint8)
            half = N_RANGES // 2  # a byte holds the count of one half
            n = differs[:half].sum(0, dtype=np.uint8).astype(np.uint16) + differs[half:].sum(0, dtype=np.uint8)
            near = s + np.flatnonzero(n <= allowed[i])
            near = near[group[near] != group[i]]
            pairs.append((np.full(len(near), a + order[i]), a + order[near]))
    left, right = (np.concatenate(x) for x in zip(*pairs))
    near = _near(fine, left, right, similarity)[1]
    return left[near], right[near]


class _Groups:
    """Joins the ends of pairs whose whole sets are similar enough, and notes the links that it took."""

    def __init__(self, sets: Sequence[np.ndarray], percent: int) -> None:
        self.sets, self.percent = sets, percent
        self.root = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []

    def find(self, x: int) -> int:
        root = self.root
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    def join(self, a: int, b: int) -> None:
        """Compare two sets, unless they are in one group already."""
        if self.find(a) == self.find(b):
            return
        one, other = self.sets[a], self.sets[b]
        if 100 * min(len(one), len(other)) >= self.percent * max(len(one), len(other)):
            both = len(np.intersect1d(one, other, assume_unique=True))
            if 100 * both >= self.percent * (len(one) + len(other) - both):
                self.links.append((a, b))
                self.root[self.find(a)] = self.find(b)


def _texts(docs: DataFrame, sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """One text of each of the nodes: columns node and text."""
    rows = sketches.where("node is not null").groupBy("node").agg(F.min("row").alias("row")).join(nodes, "node", "left_semi")
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").join(rows.select("row"), "row", "left_semi")
    return texts.dropDuplicates(["row"]).join(rows, "row").select("node", "text")


def _confirmed_in_cells(docs: DataFrame, sketches: DataFrame, near: DataFrame, n_words: int, percent: int) -> DataFrame:
    """Links between the nodes of each cell that are similar enough, short of those that join nothing new."""
    rows = near.join(_texts(docs, sketches, near.select("node").distinct()), "node")

    def confirm(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("side", "ascending"), ("node", "ascending")]))
        groups = _Groups(list(shingle_sets(table["text"].combine_chunks(), n_words)), percent)
        for a, b in zip(*(x.tolist() for x in _Cells.of(table).near(percent / 100, _most_differing(percent / 100)))):
            groups.join(a, b)
        node = table["node"].to_numpy()
        ends = node[np.array(groups.links, int).reshape(-1, 2)]
        return pa.table({"a": ends.max(1), "b": ends.min(1)})

    return rows.select(*CELL_COLUMNS, "text").groupBy("cell").applyInArrow(confirm, "a long, b long")


def _confirmed(docs: DataFrame, sketches: DataFrame, links: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The links whose whole sets are similar enough, short of those that join nothing new.

    The texts of one candidate component meet in one task, once each; a component with
    many links is dealt out to several.
    """
    groups = connected_components(links)
    placed = links.join(groups.withColumnRenamed("id", "a"), "a")
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / SLICE_LINKS).alias("slices"))
    slices = F.pmod(F.xxhash64("a", "b"), "slices").alias("slice")
    placed = stored(placed.join(sizes, "component").select("a", "b", "component", slices), "slices")
    ends = placed.select("component", "slice", F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = ends.join(_texts(docs, sketches, ends.select("node").distinct()), "node").select("component", "slice", "node", "text")
    texts = texts.toDF("group", "part", "node", "text")

    def confirm(links: pa.Table, texts: pa.Table) -> pa.Table:
        place = {node: i for i, node in enumerate(texts["node"].to_pylist())}
        groups = _Groups(list(shingle_sets(texts["text"].combine_chunks(), n_words)), percent)
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            groups.join(place[a], place[b])
        ends = texts["node"].to_numpy()[np.array(groups.links, int).reshape(-1, 2)]
        return pa.table({"a": ends.max(1), "b": ends.min(1)})

    return placed.groupBy("component", "slice").cogroup(texts.groupBy("group", "part")).applyInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose sets of word runs overlap by `percent` of their union.

    Returns for each row doc_id, n_shingles, component_id (the smallest doc_id reachable
    over links) and kept (whether that is its own). Null and empty texts, and those
    without words, have an empty set and link with nothing. Rows with a null doc_id take
    part; they are never kept unless alone. Repeated rows are one document. An empty table
    gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketches(docs, n_words), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("signature").alias("signature"))
    links = stored(_candidates(nodes, percent / 100), "candidates")
    links = stored(_confirmed(docs, sketches, links, n_words, percent), "links")
    groups = connected_components(links).withColumnRenamed("id", "node")
    rest = stored(_remaining(nodes, groups, percent / 100), "candidates")
    linked = connected_components(links.union(_confirmed_in_cells(docs, sketches, rest, n_words, percent)))
    placed = sketches.join(linked.withColumnRenamed("id", "node"), "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component")
    )
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    own = F.coalesce("least", "doc_id")
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept")
    )
