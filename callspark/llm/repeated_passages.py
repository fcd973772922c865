"""Removing passages that occur more than once in a collection of texts.

A window is a fixed number of consecutive words. Equal windows have equal anchors (their
shortest runs with the smallest hash), so a text is cut where its windows' anchor changes,
and only stretches with the same anchor can share windows. Equal stretches are counted
first. Where different ones meet under an anchor, they become the text of a full-text
index, and each of them that occurs once is searched backwards for what it has in common
with the others. A crowded anchor is dealt out to several indexes, and its searches to
several tasks for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.llm.components import stored
from callspark.llm.full_text_index import FullTextIndex
from callspark.llm.words import Words, hashed_words, runs, span_hashes

#: Stretches in one index; each has fewer words than two windows.
INDEX_STRETCHES = 20_000
_PLACE = np.uint64((1 << 28) - 1)


def _stretches(w: Words, length: int) -> tuple[np.ndarray, ...]:
    """Row, first window in the row, number of windows, times, anchor and content of each stretch.

    Where a text repeats a phrase over and over, equal stretches follow each other. They
    are given once, with the number of times.
    """
    n = len(w.hashes) - length + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 6
    short = max(1, length // 4)
    grams = runs(w.hashes, short)
    least = grams & ~_PLACE | (_PLACE - np.arange(len(grams), dtype=np.uint64))  # of equals, the last
    span, size = length - short + 1, 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    place = (_PLACE - (np.minimum(least[:n], least[span - size : span - size + n]) & _PLACE)).astype(np.int64)
    window = np.arange(n)
    row = np.searchsorted(w.bounds, window, "right") - 1
    whole = window + length <= w.bounds[row + 1]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.concatenate([np.cumsum(whole)[first] - 1, [whole.sum()]]))
    content = span_hashes(w.hashes, first, first + counts + length - 1)
    row, anchor = row[first], grams[place[first]]
    again = np.zeros(len(first), bool)
    again[1:] = (content[1:] == content[:-1]) & (row[1:] == row[:-1]) & (first[1:] == first[:-1] + counts[:-1])
    once = np.flatnonzero(~again)
    times = np.diff(once, append=len(first))
    row, first = row[once], first[once]
    return row + w.first, first - w.bounds[row], counts[once], times, anchor[once].view(np.int64), content[once].view(np.int64)


def _common_windows(table: pa.Table, length: int) -> pa.Table:
    """Search an index of stretches for windows that they share; windows found are bits."""
    content, first = np.unique(table["content"].to_numpy(), return_index=True)
    table = table.take(pa.array(first)).combine_chunks()
    inside, asks = (table[c].to_numpy().astype(bool) for c in ("inside", "asks"))
    if not inside.any() or not asks.any():
        return pa.table({"content": pa.array([], pa.int64()), "windows": pa.array([], pa.binary())})
    words = [np.frombuffer(x, np.uint64) for x in table["words"].to_pylist()]
    sizes = np.array([len(x) for x in words])
    symbols = np.unique(np.concatenate(words), return_inverse=True)[1] + 1
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    kept = np.repeat(inside, sizes)
    gaps = np.cumsum(sizes[inside])  # a 0 after each stretch keeps searches from reaching across
    index = FullTextIndex(np.insert(symbols[kept], gaps, 0), int(symbols.max()), 2 * length)

    at = np.flatnonzero(asks)
    start, own, n = starts[at], inside[at].astype(np.int64), sizes[at] - length + 1
    offset = np.concatenate([[0], np.cumsum(n + 1)])
    change = np.zeros(offset[-1] + 1, np.int64)
    low, high = np.zeros(len(at), np.int64), n.copy()  # windows not yet decided
    while len(open_ := np.flatnonzero(low < high)):
        # From the right: all windows inside the longest run found are common.
        s, a, b = start[open_], low[open_], high[open_]
        reached = index.leftmost(symbols, s + b - 1 + length, s + a, own[open_]) - s
        common = reached < b
        np.add.at(change, offset[open_] + np.minimum(reached, b), 1)
        np.add.at(change, offset[open_] + b, -1)
        high[open_] = np.where(common, reached, b - 1)
        # From the left: no window is common that holds a run found nowhere else.
        open_ = open_[low[open_] < high[open_]]
        s, a = start[open_], low[open_]
        reached = index.leftmost(symbols, s + a + length, s + a, own[open_]) - s
        common = reached <= a
        np.add.at(change, offset[open_][common] + a[common], 1)
        np.add.at(change, offset[open_][common] + a[common] + 1, -1)
        low[open_] = np.maximum(np.minimum(reached, high[open_]), a + 1)
    found = np.cumsum(change) > 0
    bits = [found[a : a + k] for a, k in zip(offset, n)]
    some = [i for i, b in enumerate(bits) if b.any()]
    return pa.table(
        {
            "content": pa.array(content[at[some]] if some else [], pa.int64()),
            "windows": pa.array([np.packbits(bits[i]).tobytes() for i in some], pa.binary()),
        }
    )


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Take out every word that lies in a window whose words also start elsewhere.

    Windows are judged on the texts as given, and every occurrence goes, the first one
    included. Words are split at white space and compared unchanged. Returns the rows with
    their text without those words, and a column `repeats` with n_words and n_removed (of
    the text as given). Null texts stay null and have no words; texts shorter than a window
    stay as they are. Repeated rows repeat each other. An empty table gives an empty result.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0).to_numpy()
            for w in hashed_words(batch.column(1)):
                at, *rest = _stretches(w, length)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (row[at], *rest)], ["row", "first", "n", "times", "anchor", "content"])

    stretches = rows.mapInArrow(cut, "row long, first long, n long, times long, anchor long, content long")
    contents = stretches.groupBy("anchor", "content").agg(
        F.sum("times").alias("copies"), F.first("row").alias("row"), F.first("first").alias("first"), F.first("n").alias("n")
    )
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("copies").alias("total")).where("total > 1")
    shared = stored(contents.join(anchors.drop("total"), "anchor"), "stretches")
    mixed = shared.where("contents > 1")
    n_groups = -(-mixed.count() // INDEX_STRETCHES) or 1

    slices = F.ceil(F.col("contents") / INDEX_STRETCHES).cast("int").alias("slices")
    wanted = mixed.groupBy("row").agg(F.collect_list(F.struct("first", "n", "content", "anchor", "copies", slices)).alias("wanted"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            ends, parts = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten()
            first, n = parts.field("first").to_numpy(), parts.field("n").to_numpy()
            for w in hashed_words(batch.column(0)):
                a, b = ends[w.first], ends[w.first + len(w.bounds) - 1]
                start = np.repeat(w.bounds[:-1], np.diff(ends[w.first : w.first + len(w.bounds)])) + first[a:b]
                words = [w.hashes[s : s + k + length - 1].tobytes() for s, k in zip(start, n[a:b])]
                columns = [parts.field(c)[a:b] for c in ("content", "anchor", "copies", "slices")]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(words, pa.binary())], ["content", "anchor", "copies", "slices", "words"])

    fetched = rows.join(wanted, "row").select("text", "wanted").mapInArrow(
        fetch, "content long, anchor long, copies long, slices int, words binary"
    )
    # A stretch is searched for in every index of its anchor, and is in one of them, which
    # all searches of the anchor come to. Both are dealt out, so a task holds a slice of each.
    own, every = F.pmod("content", "slices").cast("int"), F.sequence(F.lit(0), F.col("slices") - 1)
    searches = F.transform(every, lambda i: F.struct(i.alias("index"), own.alias("search"), (i == own).alias("inside"), (F.col("copies") == 1).alias("asks")))
    indexed = F.transform(F.array_remove(every, own), lambda i: F.struct(own.alias("index"), i.alias("search"), F.lit(True).alias("inside"), F.lit(False).alias("asks")))
    group = F.when(F.col("slices") == 1, F.pmod(F.xxhash64("anchor"), F.lit(n_groups))).otherwise(F.xxhash64("anchor", "index", "search"))
    dealt = fetched.select("*", F.inline(F.concat(searches, indexed))).select(group.alias("group"), "content", "inside", "asks", "words")
    common = dealt.where("inside or asks").groupBy("group").applyInArrow(
        lambda table: _common_windows(table, length), "content long, windows binary"
    )
    # All windows of a stretch with copies are repeated; that is a null here.
    repeated = shared.where("copies > 1").select("content", F.lit(None).cast("binary").alias("windows")).union(common)
    marks = stretches.join(repeated, "content").groupBy("row").agg(F.collect_set(F.struct("first", "n", "times", "windows")).alias("marks"))

    def take_out(texts: pa.Array, marks: pa.Array) -> pa.Array:
        counts, removed, left = [], [], []
        lists = marks.to_pylist()
        for w in hashed_words(texts):
            for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:])):
                change = np.zeros(b - a + 1, np.int64)
                for mark in lists[w.first + i] or ():
                    if mark["windows"] is None:
                        change[mark["first"]] += 1
                        change[mark["first"] + mark["n"] * mark["times"] + length - 1] -= 1
                        continue
                    windows = np.flatnonzero(np.unpackbits(np.frombuffer(mark["windows"], np.uint8), count=mark["n"]))
                    np.add.at(change, windows + mark["first"], 1)
                    np.add.at(change, windows + mark["first"] + length, -1)
                gone = np.cumsum(change)[:-1] > 0
                counts.append(b - a)
                removed.append(int(gone.sum()))
                data = w.data[w.offsets[i] : w.offsets[i + 1]]
                if removed[-1]:
                    start = np.append(w.starts[a:b] - w.offsets[i], len(data))
                    start[0] = 0
                    data = data[np.repeat(~gone, np.diff(start))]
                left.append(data.tobytes().decode())
        kept = pa.array(left, pa.string(), mask=np.array(texts.is_null()))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), kept], ["n_words", "n_removed", "text"])

    taken = F.arrow_udf(take_out, "struct<n_words: long, n_removed: long, text: string>")
    whole = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc")).join(marks, "row", "left")
    result = whole.select("doc", taken("doc.text", "marks").alias("taken"))
    columns = [F.col("taken.text").alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns if c != "repeats"]
    return result.select(*columns, F.struct("taken.n_words", "taken.n_removed").alias("repeats"))
