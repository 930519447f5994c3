"""Counts that stages report while they run, without a scan of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


class StageCounts:
    """Named counts per stage, filled by the first job that runs a watched table.

    >>> counts = StageCounts()
    >>> priced = normalize_prices(offers, counts=counts)
    >>> priced.write.parquet(path)
    >>> counts["normalize_prices"]
    {'offers': 1200, 'converted': 950}
    """

    def __init__(self) -> None:
        self._stages: dict[str, Observation] = {}

    def watch(self, df: DataFrame, stage: str, **counts: Column) -> DataFrame:
        """``df`` itself; its rows are aggregated by ``counts`` as they pass."""
        self._stages[stage] = Observation()
        return df.observe(self._stages[stage], *(c.alias(name) for name, c in counts.items()))

    def __getitem__(self, stage: str) -> dict[str, int]:
        """The counts of ``stage``; waits until a job has run it."""
        return self._stages[stage].get
