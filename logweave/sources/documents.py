"""Document collections (MongoDB and the like) as DataFrames with an inferred schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def scan_documents(spark: SparkSession, fmt: str = "mongodb", options: Mapping[str, str] | None = None,
                   path: str | None = None) -> DataFrame:
    """Load a collection whole; nested documents become nested structs.

    ``fmt='mongodb'`` needs the connector on the classpath (``connection.uri``,
    ``database``, ``collection`` options); ``fmt='json'`` reads exported documents.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    return reader.load(path) if path else reader.load()
