"""Publishing a keyed table to an external relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callspark.operators.summaries import merge_by_key
from callspark.sources.warehouse import Warehouse


def publish_by_key(wh: Warehouse, rows: DataFrame, url: str, table: str, key: str,
                   properties: dict[str, str] | None = None, partitions: int = 8,
                   create: bool = False) -> DataFrame:
    """Make the external ``table`` hold ``rows`` plus its own rows for keys ``rows``
    lacks, one row per key, and return the table read back.

    The merge reads the target, so it is staged in the warehouse first; the staged
    rows are then written back in one JDBC write that truncates the table and keeps
    its definition. ``partitions`` bounds the parallel connections. Rerunning with the
    same rows leaves the same table. The first publish needs ``create``, as there is no
    table to read yet; any other failure to read it stops the publish.
    """
    options = dict(properties or {})
    reader = rows.sparkSession.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    merged = rows if create else merge_by_key(rows, reader.load().select(*rows.columns), key)
    staged = wh.stage(merged, f"publish-{table}")
    (
        staged.coalesce(partitions)
        .write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**options)
        .mode("overwrite")
        .save()
    )
    return reader.load()
