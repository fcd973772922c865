"""Connected components of graphs too large for one machine, and storing steps between jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.session import run_folder


#: For rows of many megabytes: each is written out at once and read by itself. Else Parquet's
#: writer holds a hundred rows before it looks at their size, and its reader takes thousands.
LARGE_ROWS = {
    "parquet.block.size": 1 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
    "parquet.page.size.row.check.min": 1,
}


def stored(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write a step to the shared scratch folder and read it back.

    Later steps then start from the files, even if executors are lost.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id of the links reaches: columns id and component.

    `links` has the long columns a and b. Each step points neighbours at the smallest id
    nearby, first the larger ones and then the smaller ones, so that every component
    becomes a star in a number of steps that grows with the logarithm of its size. The
    edges stay distributed throughout.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(links.where("a <> b").select(larger, smaller).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("least"))
        out = both.join(nearest, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("least", F.col("a")).alias("b")
        ).distinct()
        nearest = out.groupBy("a").agg(F.min("b").alias("least"))
        inward = out.join(nearest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(inward.union(nearest.select("a", F.col("least").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
