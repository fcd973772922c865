"""Keeping Spark from working out an expression again wherever a later step uses it, and
Python from building the same columns again for each small load."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Make a function that builds columns remember them by its arguments.

    A column is a plan without data, so any frame can use it again. Building one takes a
    call to the JVM for each part, which adds up to seconds for a load of a few calls.
    """
    return functools.cache(build)


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add new columns whose values later filters and columns refer to.

    Spark copies a plain column's expression into every expression above it, which
    repeats costly ones and can grow a stage beyond what code generation takes. Rows taken
    from a one-element array are a step of their own that nothing is copied across.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))
