"""Checks of the stored tables against their declared keys, required values, lengths and references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callspark.schemas import KEYS, MAX_LENGTHS, REFERENCES, REQUIRED


def _violations(df: DataFrame, table: str) -> DataFrame:
    """One row per rule of a table, from a single pass: rows are first counted per key,
    which shows the repeated ones, and these counts are then added up."""
    key = KEYS[table]
    broken = {("not_null", column): F.col(column).isNull() for column in REQUIRED[table]}
    for column, longest in MAX_LENGTHS.items():
        if column in df.columns:
            broken["max_length", column] = F.length(column) > longest
    names = {rule: f"_{i}" for i, rule in enumerate(broken)}
    per_key = df.groupBy(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(broken[rule]).alias(name) for rule, name in names.items()]
    )
    repeated = F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), F.col("_rows"))
    sums = {("unique", key): F.sum(repeated), **{rule: F.sum(name) for rule, name in names.items()}}
    rules = F.array(*[F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                               F.coalesce(total, F.lit(0)).cast("bigint").alias("violations"))
                      for (rule, column), total in sums.items()])
    return per_key.agg(rules.alias("rules")).select(F.lit(table).alias("table_name"), F.inline("rules"))


def _unmatched(tables: dict[str, DataFrame], child: str, column: str, parent: str) -> DataFrame:
    """The rule that a child's non-null values occur in the parent."""
    orphans = tables[child].select(column).dropna().join(tables[parent].select(column), column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), F.lit("foreign_key").alias("rule"), "violations"
    )


def check_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The number of rows that break each declared rule, 0 included. Nulls break only
    'not_null'; of a repeated key, every row counts; lengths are in characters."""
    parts = [_violations(tables[name], name) for name in KEYS] + [_unmatched(tables, *reference) for reference in REFERENCES]
    return reduce(DataFrame.unionByName, parts)
