"""Intermediate tables on shared storage that survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.filesystem import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit, so they do not accumulate in long-running jobs.

    DataFrames built inside the block must not be used after it exits.
    """
    created_folders: list[OwnedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new empty folder below ``spark.checkpoint.dir``, removed when its scope or the application ends.

    Only a session on one machine may leave that setting unset.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    folder = OwnedFolder(spark, root.rstrip("/"), prefix="tallyframe-")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage like a reliable checkpoint, but also gives downstream steps column pruning
    and size statistics.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
