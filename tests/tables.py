"""Write small hand-built tables in the declared schemas, for tests that need exact inputs."""

from __future__ import annotations

import datetime as dt
import os

from natalstat.sources.tables import SCHEMAS

RP = dt.date(2023, 6, 1)
RP_END = dt.date(2023, 6, 30)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def write_tables(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table (missing columns are null) and an empty copy of every other table."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def record(row_id: str, i: int, sub: int = 1, org: str = "R1", mother: str = "M1", rn: int = 1, **extra) -> dict:
    """A record-table row in month ``RP`` with the common header columns filled in."""
    base = {
        row_id: i,
        "UniqSubmissionID": sub,
        "OrgCodeProvider": org,
        "RPStartDate": RP,
        "RPEndDate": RP_END,
        "Person_ID_Mother": mother,
        "RecordNumber": rn,
    }
    base.update(extra)
    return base


def submission(sub: int, org: str = "R1", start: dt.date = RP) -> dict:
    end = (dt.date(start.year + (start.month == 12), start.month % 12 + 1, 1) - dt.timedelta(days=1))
    return {
        "UniqSubmissionID": sub,
        "OrgCodeProvider": org,
        "RPStartDate": start,
        "RPEndDate": end,
        "SubmittedAt": dt.datetime(start.year, start.month, 1) + dt.timedelta(days=40),
    }
