"""Join hints: broadcasts behind a size check, shuffles for frames of records.

The jobs broadcast only frames derived from reference data: organisations and their
links, the per-month submission header, rule tables. Their rows are bounded by the
number of organisations (a few hundred), not by the record tables, so they stay small
however large the records grow. The hint is still checked: a frame whose estimated
size is within the byte limit is hinted at once; otherwise (estimates of joined frames
are products of their inputs, and local rows have no estimate) its rows are counted,
reading no more than the row limit plus one, and it is hinted only within that limit;
the wider its rows, the fewer it may have.
A frame over both limits is joined without a hint, so Spark picks a shuffle join.

Frames that grow with the records are hinted to be shuffled. Left alone, Spark would
broadcast some of them: it estimates a frame from the size of its compressed files, which
can be a fiftieth of what its rows take in the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size (bytes) and row count hinted for broadcast, unless the
# session sets spark.natalstat.broadcastLimitBytes / spark.natalstat.broadcastLimitRows.
DEFAULT_LIMIT_BYTES = 64 * 1024 * 1024
DEFAULT_LIMIT_ROWS = 1_000_000


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _setting(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def within_rows(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, reading at most ``limit + 1`` of them."""
    return df.limit(limit + 1).count() <= limit


def broadcast_small(df: DataFrame, limit_bytes: int | None = None, limit_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its size is within the limits, else ``df`` unchanged."""
    if limit_bytes is None:
        limit_bytes = _setting(df, "spark.natalstat.broadcastLimitBytes", DEFAULT_LIMIT_BYTES)
    if limit_rows is None:
        limit_rows = _setting(df, "spark.natalstat.broadcastLimitRows", DEFAULT_LIMIT_ROWS)
    row_bytes = max(1, df._jdf.schema().defaultSize())
    if estimated_bytes(df) <= limit_bytes or within_rows(df, min(limit_rows, limit_bytes // row_bytes)):
        return F.broadcast(df)
    return df


def by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, whose rows grow with the records, with a hint that keeps it out of broadcasts."""
    return df.hint("merge")
