"""Intermediate tables that every executor can read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from logweave.session import checkpoint_root, shared_folder
from logweave.sources.folders import Folder

# Names of the folders that this process has staged and not dropped yet.
held_folders: set[str] = set()


def staged(table: DataFrame, label: str) -> DataFrame:
    """``table`` written as Parquet under the checkpoint folder and read again.

    What it took to compute is paid once, later readers load only the columns they use, and lost
    executors cost no more than a new read.
    """
    path = shared_folder(table.sparkSession, label)
    held_folders.add(path.rsplit("/", 1)[1])
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def drop_staged(names: Iterable[str], still_read: DataFrame) -> None:
    """Delete folders staged by this process, but for those that ``still_read`` reads.

    Any other result that was computed from them must have been written by now.
    """
    spark, files = still_read.sparkSession, still_read.inputFiles()
    folder = Folder(spark, checkpoint_root(spark))
    for name in held_folders.intersection(names):
        if not any(f"/{name}/" in file for file in files):
            folder.delete(name)
            held_folders.discard(name)
