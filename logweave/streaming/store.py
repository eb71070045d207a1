"""A log-structured key-value store for the results of streams, kept as Parquet under one folder.

Each micro-batch adds a folder with the keys it touched. After every ``merge_every`` batches the
current value of each key goes into a new merged base, so a read opens the base and a bounded number
of recent batches, however long the stream has run. A manifest names the folders that count. A new
manifest appears in one step, so readers and restarted streams see the store before a change or
after it, never between.

The manifest also holds the last batch stored. A batch that Spark delivers again after a failure is
recognised and changes nothing.

A store belongs to one stream and its checkpoint. Folders that no longer count are deleted
by the run that made them, except those of the manifest before; a crash may leave some behind, which are never read.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.folders import Folder

EMPTY = {"number": 0, "last_batch": None, "base": None, "recent": []}


def _manifest_name(number: int) -> str:
    return f"manifest-{number:012d}.json"


def _named(manifest: dict) -> set[str]:
    """The manifest's own file and all folders that it names."""
    return {_manifest_name(manifest["number"]), manifest["base"], *manifest["recent"]}


class KeyValueStore:
    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str], schema: str,
                 summed: bool = False, merge_every: int = 16):
        """``schema`` is the DDL of the key and value columns.

        Batches hold absolute values per key and the latest counts. With ``summed``, each batch holds
        its own share of a key and the current value is their sum.
        """
        self.summed = summed
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.schema = schema
        self.merge_every = merge_every
        self._made: set[str] = set()

    def manifest(self, spark: SparkSession) -> dict:
        """What counts now: ``base`` and ``recent`` folders, and the ``last_batch`` stored."""
        folder = Folder(spark, self.path)
        numbered = [name for name in folder.names() if name.startswith("manifest-")]
        return json.loads(folder.read_text(numbered[-1])) if numbered else copy.deepcopy(EMPTY)

    def _write(self, rows: DataFrame, label: str) -> str:
        name = f"{label}-{uuid.uuid4().hex}"
        self._made.add(name)
        rows.write.parquet(f"{self.path}/{name}")
        return name

    def _switch(self, spark: SparkSession, before: dict, clean: bool = False, **changes) -> dict:
        """Put a changed manifest in place; with ``clean``, delete what neither it nor ``before`` names."""
        after = {**before, **changes, "number": before["number"] + 1}
        folder = Folder(spark, self.path)
        folder.write_text(_manifest_name(after["number"]), json.dumps(after))
        self._made.add(_manifest_name(after["number"]))
        if clean:
            for name in self._made - _named(before) - _named(after):
                folder.delete(name)
                self._made.discard(name)
        return after

    def _put(self, batch: DataFrame, batch_id: int, whole: bool) -> None:
        spark = batch.sparkSession
        before = self.manifest(spark)
        if before["last_batch"] is not None and batch_id <= before["last_batch"]:
            # Computed all the same: the stream's own state moves on with it.
            batch.write.format("noop").mode("overwrite").save()
            return
        rows = batch.select(*self.keys, *self.values, F.lit(batch_id).cast("bigint").alias("_batch")).persist()
        try:
            if rows.isEmpty():
                return
            name = self._write(rows, "base" if whole else "batch")
        finally:
            rows.unpersist()
        if whole:
            self._switch(spark, before, clean=True, last_batch=batch_id, base=name, recent=[])
            return
        after = self._switch(spark, before, last_batch=batch_id, recent=[*before["recent"], name])
        if len(after["recent"]) >= self.merge_every:
            merged = self._current(spark, after).withColumn("_batch", F.lit(batch_id).cast("bigint"))
            self._switch(spark, after, clean=True, base=self._write(merged, "base"), recent=[])

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Set the values of the keys in ``batch``; others stay. An empty batch writes nothing."""
        self._put(batch, batch_id, whole=False)

    def replace(self, batch: DataFrame, batch_id: int) -> None:
        """Make ``batch`` the whole content. The one before stays on disk until the next; an empty batch writes nothing."""
        self._put(batch, batch_id, whole=True)

    def _current(self, spark: SparkSession, manifest: dict) -> DataFrame:
        folders = [name for name in (manifest["base"], *manifest["recent"]) if name]
        if not folders:
            return spark.createDataFrame([], self.schema)
        stored = spark.read.schema(f"{self.schema}, _batch bigint").parquet(*(f"{self.path}/{name}" for name in folders))
        if len(folders) == 1 and not self.summed:
            return stored.drop("_batch")
        if self.summed:
            return stored.groupBy(*self.keys).agg(*(F.sum(v).alias(v) for v in self.values))
        latest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*self.values), "_batch").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{v}").alias(v) for v in self.values])

    def read(self, spark: SparkSession) -> DataFrame:
        """Current value of every key."""
        return self._current(spark, self.manifest(spark))
