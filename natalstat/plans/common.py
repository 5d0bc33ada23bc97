"""Helpers shared by the query plans."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat.functions.periods import Period


def reference_sql(name: str) -> str:
    """Text of the DuckDB reference SQL stored beside the plans as ``<name>.sql``.

    The statements state what a query returns over the same tables registered as
    views under their own names; the tests compare each plan with its statement.
    The reporting month in them is the newest month in ``submissions``.
    """
    return resources.files("natalstat.plans").joinpath("sql", f"{name}.sql").read_text()


def code_int(column: str) -> Column:
    """A numeric code held as text, as an int; padding is ignored and junk is null."""
    return F.expr(f"try_cast(trim({column}) as int)")


def in_month(column: str, rp: Period) -> Column:
    return F.col(column).between(F.lit(rp.start), F.lit(rp.end))


def in_window(column: str, start, end) -> Column:
    return F.col(column).between(F.lit(start), F.lit(end))


def upper_trim(column: str) -> Column:
    return F.upper(F.trim(F.col(column)))


def select_measure(df: DataFrame) -> DataFrame:
    from natalstat.operators.publish import MEASURE_COLUMNS

    return df.select(*MEASURE_COLUMNS)
