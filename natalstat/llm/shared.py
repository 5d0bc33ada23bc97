"""Folders that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from natalstat.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the session's shared checkpoint folder."""
    shared = checkpoint_dir(spark)
    if not shared:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
