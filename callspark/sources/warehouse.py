"""Stored tables as committed Parquet snapshots under one root folder.

Plain Parquet has no transactions, so each write goes to its own numbered folder
``<root>/<table>/<seq>-<kind>``. Spark's file committer writes ``_SUCCESS`` into a
folder only after every task of the job has committed, so a folder without it is an
interrupted write and readers ignore it. A table reads as its newest committed full
version (``base``) plus the committed appends (``delta``) numbered after it:

* ``append`` adds a delta, so appends of concurrent-free runs never rewrite old data;
* ``replace`` adds a base, which atomically supersedes everything before it.

A table kept up to date from others (such as counters of the scored calls) also has to
know which of their segments it already covers. That is part of its folder's name,
``<seq>-<kind>-<position>...``, so the rows and what they cover are committed together.

A table may start from an existing Parquet path (a *seed*), read in place, so the
first load over a large existing table copies nothing. Reads always cast to the
declared schema of :mod:`callspark.schemas`.

The warehouse assumes one writer at a time, as the scheduled load does.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callspark.schemas import TABLES, conform

BASE = "base"
DELTA = "delta"
_SEGMENT = re.compile(r"^(\d{10})-(base|delta)((?:-\d+)*)$")
_LISTED_SEGMENT = re.compile(r"/(\d{10}-(?:base|delta)(?:-\d+)*)(?=[,}])")


class Warehouse:
    """Tables kept as committed snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None,
                 schemas: dict[str, StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self.schemas = dict(TABLES)
        self.schemas.update(schemas or {})
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self._conf)
        self._seed_schemas: dict[str, StructType] = {}
        self._staged: list[str] = []
        self._empty: dict[str, DataFrame] = {}
        self._committed: set[tuple[str, str]] = set()

    # Listing -----------------------------------------------------------------
    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))

    def _folders(self, table: str) -> list[str]:
        """Names of the table's numbered folders, committed or not, in order. The JVM hands
        them over as one text, as a call for each would add up over many small loads."""
        found = self._fs.globStatus(self._path(table, "*"))
        if not found:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
        return sorted(_LISTED_SEGMENT.findall(self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)))

    def _is_committed(self, table: str, name: str) -> bool:
        """Whether a folder is complete. It stays so, and is asked for only until it is."""
        if (table, name) not in self._committed and self._fs.exists(self._path(table, name, "_SUCCESS")):
            self._committed.add((table, name))
        return (table, name) in self._committed

    def segments(self, table: str) -> list[tuple[int, str, str]]:
        """Committed (seq, kind, path) of ``table``, in order."""
        found = []
        for name in self._folders(table):
            if self._is_committed(table, name):
                seq, kind, _ = _SEGMENT.match(name).groups()
                found.append((int(seq), kind, f"{self.root}/{table}/{name}"))
        return found

    def _live(self, table: str) -> tuple[str | None, list[str]]:
        segs = self.segments(table)
        bases = [i for i, s in enumerate(segs) if s[1] == BASE]
        if bases:
            start = bases[-1]
            return segs[start][2], [s[2] for s in segs[start + 1:]]
        return self.seeds.get(table), [s[2] for s in segs]

    def _next_seq(self, table: str) -> int:
        return max((int(_SEGMENT.match(name).group(1)) for name in self._folders(table)), default=0) + 1

    def position(self, table: str) -> int:
        """The number of the table's last committed segment (0 without one)."""
        return max((seq for seq, _, _ in self.segments(table)), default=0)

    def covered(self, table: str) -> list[int] | None:
        """The positions that the table's last segment was written with; None without any."""
        found = [path for _, _, path in self.segments(table)]
        marks = _SEGMENT.match(found[-1].rsplit("/", 1)[1]).group(3) if found else ""
        return [int(mark) for mark in marks.split("-")[1:]] or None

    def appended_since(self, table: str, position: int, until: int | None = None) -> DataFrame:
        """Rows appended after a position, up to a later one if given."""
        newer = [
            path for seq, kind, path in self.segments(table)
            if seq > position and kind == DELTA and (until is None or seq <= until)
        ]
        if not newer:
            return self.empty(table)
        return self.spark.read.schema(self.schema(table)).parquet(*newer)

    def replaced_since(self, table: str, position: int) -> bool:
        """Whether the whole table was replaced after a position."""
        return any(seq > position and kind == BASE for seq, kind, _ in self.segments(table))

    # Reading -----------------------------------------------------------------
    def schema(self, table: str) -> StructType:
        return self.schemas[table]

    def empty(self, table: str) -> DataFrame:
        if table not in self._empty:
            # Spark drops such a frame from a plan, where it would read one made of Python rows with tasks.
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema(table)]
            self._empty[table] = self.spark.range(1).select(*nothing).where(F.lit(False))
        return self._empty[table]

    def read(self, table: str) -> DataFrame:
        """The table's committed rows, in its declared schema."""
        base, deltas = self._live(table)
        schema = self.schema(table)
        parts = []
        if base is not None:
            stored = self.spark.read.schema(self._base_schema(table, base)).parquet(base)
            parts.append(conform(stored, schema) if base == self.seeds.get(table) else stored)
        if deltas:
            parts.append(self.spark.read.schema(schema).parquet(*deltas))
        if not parts:
            return self.empty(table)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def appended(self, table: str) -> DataFrame:
        """Rows appended since the table's current full version (or seed)."""
        _, deltas = self._live(table)
        return self.spark.read.schema(self.schema(table)).parquet(*deltas) if deltas else self.empty(table)

    def _base_schema(self, table: str, base: str) -> StructType:
        """The file schema of a table's base: declared for folders this warehouse
        wrote, and for a seed its own, read from the files once and remembered (a
        seed may use narrower types, which reads widen)."""
        if base != self.seeds.get(table):
            return self.schema(table)
        if table not in self._seed_schemas:
            self._seed_schemas[table] = self.spark.read.parquet(base).schema
        return self._seed_schemas[table]

    def read_segment(self, table: str, path: str | None) -> DataFrame:
        """Rows of one written segment (nothing when ``path`` is None)."""
        if path is None:
            return self.empty(table)
        return self.spark.read.schema(self.schema(table)).parquet(path)

    # Writing -----------------------------------------------------------------
    def _write(self, table: str, df: DataFrame, kind: str, covers: tuple[int, ...]) -> str:
        name = "-".join([f"{self._next_seq(table):010d}", kind, *map(str, covers)])
        path = f"{self.root}/{table}/{name}"
        conform(df, self.schema(table)).write.mode("errorifexists").parquet(path)
        return path

    def append(self, table: str, df: DataFrame, covers: tuple[int, ...] = ()) -> str:
        """Append ``df`` as a new committed delta; returns its folder."""
        return self._write(table, df, DELTA, covers)

    def replace(self, table: str, df: DataFrame, covers: tuple[int, ...] = ()) -> str:
        """Replace the whole table with ``df``, atomically for readers."""
        return self._write(table, df, BASE, covers)

    def stage(self, df: DataFrame, name: str = "stage", by: str | None = None) -> DataFrame:
        """Write ``df`` to a scratch folder of this warehouse and read it back, so later
        steps reuse the result instead of recomputing its lineage. Each value of its last
        column can have a folder of its own (``by``), so that a step reads only what it takes."""
        path = f"{self.root}/_staging/{name}-{uuid.uuid4().hex}"
        self._staged.append(path)
        df.write.partitionBy(*[by] if by else []).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_staged(self) -> None:
        """Delete what this object has staged so far."""
        while self._staged:
            self._fs.delete(self._jvm.org.apache.hadoop.fs.Path(self._staged.pop()), True)

    def stage_counted(self, df: DataFrame, name: str, **conditions: Column) -> tuple[DataFrame, dict[str, int]]:
        """:meth:`stage` that also counts, while writing, the rows (``rows``) and the
        rows meeting each named condition, so no second pass is needed to count."""
        observation = Observation(name)
        measures = [F.count(F.lit(1)).alias("rows")]
        measures += [F.count_if(cond).alias(key) for key, cond in conditions.items()]
        staged = self.stage(df.observe(observation, *measures), name)
        return staged, {key: int(value) for key, value in observation.get.items()}

    def append_counted(self, table: str, shape, df: DataFrame, **conditions: Column) -> tuple[str, dict[str, int]]:
        """Append ``shape(df)`` while counting the rows of ``df`` (``rows``) and those
        meeting each named condition, in the same pass."""
        observation = Observation(f"{table}-append")
        measures = [F.count(F.lit(1)).alias("rows")]
        measures += [F.count_if(cond).alias(key) for key, cond in conditions.items()]
        path = self.append(table, shape(df.observe(observation, *measures)))
        return path, {key: int(value) for key, value in observation.get.items()}

    def has_table(self, table: str) -> bool:
        base, deltas = self._live(table)
        return base is not None or bool(deltas)
