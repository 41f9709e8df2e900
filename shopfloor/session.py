"""Where jobs keep intermediate and stored data: the session's shared checkpoint folder."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which every executor must be able to reach.

    It comes from ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``). Jobs
    never fall back to a machine-local folder: on a cluster that would lose data with
    the machine, so an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder path below the checkpoint folder (not yet created)."""
    return os.path.join(checkpoint_root(spark), "shopfloor", f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str = "intermediate") -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    The plan is computed exactly once; later jobs read the written copy, which also
    gives the planner real file sizes. A lost executor costs a re-read of files on
    shared storage, not a recomputation from the raw tables.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Session settings for what starts inside; a stream keeps them, the session doesn't."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
