"""Freeing disk of intermediate data as soon as what follows has been written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..session import dropping_shuffles, remove


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path``, which must not exist yet, without its shuffle files."""
    with dropping_shuffles(df.sparkSession):
        df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_steps(df: DataFrame, steps: list[Callable[[DataFrame], DataFrame]], path: str) -> DataFrame:
    """Apply ``steps`` one after the other; each result is stored below ``path`` and removes the one before."""
    for i, step in enumerate(steps):
        df = stored(step(df), f"{path}/{i}")
        if i:
            remove(df.sparkSession, f"{path}/{i - 1}")
    return df
