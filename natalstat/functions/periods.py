"""Reporting periods: month bounds, month ids, financial years and look-back windows."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True, order=True)
class Period:
    """One reporting month, identified by its first day."""

    start: dt.date

    def __post_init__(self):
        if self.start.day != 1:
            raise ValueError(f"a reporting period starts on the first of a month: {self.start}")

    @classmethod
    def of(cls, value) -> "Period":
        if isinstance(value, Period):
            return value
        if isinstance(value, str):
            value = dt.date.fromisoformat(value)
        if isinstance(value, dt.datetime):
            value = value.date()
        return cls(value.replace(day=1))

    @property
    def end(self) -> dt.date:
        last = calendar.monthrange(self.start.year, self.start.month)[1]
        return self.start.replace(day=last)

    @property
    def month_id(self) -> int:
        """Months counted from April 1900 = 1 (June 2022 = 1467)."""
        return (self.start.year - 1900) * 12 + self.start.month - 3

    @property
    def financial_year(self) -> int:
        """Calendar year in which the April-to-March financial year starts."""
        return self.start.year if self.start.month >= 4 else self.start.year - 1

    def shift(self, months: int) -> "Period":
        index = self.start.year * 12 + self.start.month - 1 + months
        return Period(dt.date(index // 12, index % 12 + 1, 1))

    def label(self) -> str:
        """Month label such as ``Jun 2022``."""
        return self.start.strftime("%b %Y")

    def long_label(self) -> str:
        return self.start.strftime("%B %Y")

    def __str__(self) -> str:
        return self.start.isoformat()


@dataclass(frozen=True)
class Window:
    """A run of whole months: ``back`` months before the period, ``length`` months long."""

    first: Period
    last: Period

    @property
    def start(self) -> dt.date:
        return self.first.start

    @property
    def end(self) -> dt.date:
        return self.last.end

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


def lookback_window(rp: Period, back: int, length: int) -> Window:
    """Window starting ``back`` months before ``rp`` and lasting ``length`` months.

    ``(0, 1)`` is the month itself, ``(1, 1)`` the month before, ``(2, 3)`` the
    three months ending with ``rp`` and ``(6, 6)`` the six months before it.
    """
    if length < 1:
        raise ValueError("a window lasts at least one month")
    first = rp.shift(-back)
    return Window(first, first.shift(length - 1))


def spread_over_months(df: DataFrame, window: tuple[int, int], first: Period, last: Period) -> DataFrame:
    """Each record once for every reporting ``month`` from ``first`` to ``last`` whose look-back window holds its ``RPStartDate``.

    ``window`` is ``(back, length)`` as in :func:`lookback_window`. A record gets at most ``length`` rows,
    so a series over many months is one pass over the records, not one query a month.
    """
    back, length = window
    months = F.array(*[F.add_months("RPStartDate", k) for k in range(back - length + 1, back + 1)])
    wanted = F.filter(months, lambda m: m.between(F.lit(first.start), F.lit(last.start)))
    return df.withColumn("month", F.explode(wanted))


def latest_period(spark: SparkSession, source_dir: str) -> Period:
    """Newest reporting month with a submission: the month a monthly run publishes.

    Reads one aggregate over the submission header table, which has one row per
    provider and month and so stays small however large the record tables grow.
    """
    from natalstat.sources.tables import read_table

    row = read_table(spark, source_dir, "submissions").agg(F.max("RPStartDate")).first()
    if row is None or row[0] is None:
        raise ValueError(f"no submissions under {source_dir}")
    return Period.of(row[0])


def resolve_period(spark: SparkSession, source_dir: str, rp) -> Period:
    """``rp`` as a :class:`Period`, defaulting to the newest submitted month."""
    if rp is None:
        return latest_period(spark, source_dir)
    return Period.of(rp)
