"""Join hints: small frames are broadcast, frames over the limits are left to Spark, records are shuffled."""

from __future__ import annotations

import re

from natalstat.operators.sizing import broadcast_small, estimated_bytes, within_rows
from natalstat.plans import dashboard
from tests.tables import RP, submission, write_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hint_follows_the_size_check(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 100000).withColumnRenamed("id", "k")
        small = spark.range(0, 3).withColumnRenamed("id", "k")
        local = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
        assert estimated_bytes(small) < 1000
        assert within_rows(local, 2) and not within_rows(local, 1)
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_small(small), "k"))
        # Local rows have no estimate; they are counted and hinted within the row limit.
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_small(local), "k"))
        over = broadcast_small(local, limit_bytes=0, limit_rows=1)
        assert "BroadcastHashJoin" not in _plan(big.join(over, "k"))
        assert big.join(over, "k").count() == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _broadcast_keys(df) -> str:
    return " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", _plan(df)))


def test_running_rates_broadcast_no_records(spark, scratch):
    folder = write_tables(spark, scratch, {"submissions": [submission(1)]})
    keys = _broadcast_keys(dashboard.running_rate_since(spark, folder, RP))
    assert "OrgCodeProvider" in keys
    assert not re.search("UniqPregID|Person_ID|MSD", keys)


def test_peer_statistics_broadcast_no_records(spark, scratch):
    folder = write_tables(spark, scratch, {"submissions": [submission(1)]})
    keys = _broadcast_keys(dashboard.peer_group_statistics(spark, folder, RP))
    assert "Org_Code" in keys
    assert not re.search("UniqPregID|Person_ID|MSD", keys)
