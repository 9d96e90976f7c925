"""Run metadata that identifies a single job execution."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

JOB_RUN_ID_SETTING = "spark.quotemill.jobRunId"
INTERACTIVE_RUN_ID = "interactive"


@dataclass(frozen=True)
class Run:
    """A run ID and run timestamp (``clock``), recorded on everything the run writes.

    Restarting a job with the same ID and timestamp resumes that run without repeating completed
    appends. A naive timestamp is interpreted as UTC.
    """

    run_id: str
    clock: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "clock", to_utc(self.clock))

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        run_id: str | None = None,
        clock: datetime | None = None,
    ) -> Run:
        """Create a run with the given ID, falling back to the scheduler's, then ``interactive``."""
        run_id = (
            run_id or spark.conf.get(JOB_RUN_ID_SETTING, None) or INTERACTIVE_RUN_ID
        )
        return cls(run_id, clock or datetime.now(timezone.utc))

    @property
    def day(self) -> date:
        """The UTC date of the run timestamp."""
        return self.clock.date()

    @property
    def unique_id(self) -> str:
        """An ID that distinguishes runs with the same ``run_id``, such as interactive runs."""
        return f"{self.run_id}-{self.clock:%Y%m%dT%H%M%S%fZ}"

    def share_id(
        self, symbols: Collection[str] | None, interval: str | None = None
    ) -> str:
        """Return a unique ID for one shard of a run that is split by symbols or interval."""
        if symbols is None and interval is None:
            return self.unique_id
        return f"{self.unique_id}-{make_scope_id(symbols, interval)}"

    def stamp(self, timestamp_column: str) -> dict[str, Column]:
        """Return this run's ID and timestamp as audit columns for ``withColumns``."""
        return {"run_id": F.lit(self.run_id), timestamp_column: F.lit(self.clock)}

    def stamped(self, timestamp_column: str) -> Column:
        """Return a predicate that matches rows written by this run."""
        return (F.col("run_id") == self.run_id) & (
            F.col(timestamp_column) == self.clock
        )


def make_scope_id(symbols: Collection[str] | None, *qualifiers: str | None) -> str:
    """Return a short hash of the symbols and qualifiers, independent of symbol order."""
    sorted_symbols = None if symbols is None else sorted(set(symbols))
    return hashlib.sha256(
        json.dumps([sorted_symbols, *qualifiers]).encode()
    ).hexdigest()[:16]


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating a naive datetime as already in UTC."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)
