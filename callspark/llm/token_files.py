"""Counting the tokens of each document in flat token files that have no index.

Such a file is a plain run of fixed-width token ids in which an end id closes each
document. Files are cut into blocks that tasks read by byte range and search for the end
id as whole arrays. A document may begin in one block and end in another: a running
maximum over the blocks' last end positions tells each block where its first document
began.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callspark.llm.components import stored

BLOCK_TOKENS = 1 << 21


def arrow_uri(path: str) -> str:
    """A path as pyarrow names it; Spark calls S3 storage s3a or s3n."""
    return re.sub("^s3[an]:", "s3:", path)


def document_token_counts(spark: SparkSession, folder: str, end_id: int, token_bytes: int = 2) -> DataFrame:
    """One row for each document in the folder's files: file, number (from 0), start, n_tokens.

    `start` and `n_tokens` count tokens, without the end id. Tokens after a file's last
    end id form one more document; an empty file has none. Bytes after a file's last whole
    token don't count. The folder must be on storage that pyarrow can open.
    """
    width = np.dtype(f"<u{token_bytes}")

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(arrow_uri(row["file"]))
                first = row["block"] * BLOCK_TOKENS
                size = min(BLOCK_TOKENS, row["tokens"] - first)
                with store.open_input_file(path) as file:
                    tokens = np.frombuffer(file.read_at(size * token_bytes, first * token_bytes), width)
                found = np.flatnonzero(tokens == end_id) + first
                if first + size == row["tokens"] and tokens[-1] != end_id:
                    found = np.append(found, row["tokens"])  # the last document has no end id
                last = int(found[-1]) if len(found) else None
                yield pa.RecordBatch.from_pylist(
                    [{"file": row["file"], "block": row["block"], "n": len(found), "last": last, "ends": found}],
                    pa.schema([("file", pa.string()), *((c, pa.int64()) for c in ("block", "n", "last")), ("ends", pa.list_(pa.int64()))]),
                )

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    files = files.select(F.col("path").alias("file"), F.floor(F.col("length") / token_bytes).alias("tokens")).where("tokens > 0")
    last_block = F.floor((F.col("tokens") - 1) / BLOCK_TOKENS)
    blocks = files.select("file", "tokens", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    found = blocks.repartition(F.col("file"), F.col("block")).mapInArrow(ends, "file string, block long, n long, last long, ends array<long>")
    found = stored(found, "ends")
    # One small row for each block passes through the window; the ends themselves stay where they are.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select(
        "file", "block",
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("number"),
    )
    stitched = found.where("n > 0").join(carried, ["file", "block"])
    starts = F.concat(F.array("previous"), F.slice("ends", 1, F.size("ends") - 1))
    return stitched.select("file", "number", F.posexplode(F.arrays_zip(starts.alias("previous"), "ends"))).select(
        "file",
        (F.col("number") + F.col("pos")).alias("number"),
        (F.col("col.previous") + 1).alias("start"),
        (F.col("col.ends") - F.col("col.previous") - 1).alias("n_tokens"),
    )
