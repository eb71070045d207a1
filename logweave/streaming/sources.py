"""Queue records as a streaming DataFrame.

Production reads a Kafka subscription; the same jobs run offline over a folder of
record files that carry the queue columns. Either way the job sees
``msg_partition, msg_offset, msg_key, value, msg_ts`` with key and value as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

QUEUE_SCHEMA = "msg_partition int, msg_offset bigint, msg_key string, value string, msg_ts timestamp"
QUEUE_COLUMNS = ["msg_partition", "msg_offset", "msg_key", "value", "msg_ts"]


def decode_records(raw: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; binary payloads are decoded, text passes through."""
    return raw.select(F.col("msg_partition").cast("int"), F.col("msg_offset").cast("bigint"),
                      F.col("msg_key").cast("string"), F.col("value").cast("string"),
                      F.col("msg_ts").cast("timestamp"))


def stream_records(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                   path: str | None = None, schema: str | None = QUEUE_SCHEMA) -> DataFrame:
    """Subscribe to a queue. ``fmt='kafka'`` takes topics in ``options`` (``subscribe``,
    ``kafka.bootstrap.servers``); a file format reads record files from ``path``."""
    options = dict(options or {})
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return decode_records(raw.select(F.col("partition").alias("msg_partition"),
                                         F.col("offset").alias("msg_offset"), F.col("key").alias("msg_key"),
                                         F.col("value"), F.col("timestamp").alias("msg_ts")))
    reader = spark.readStream.format(fmt).options(**options)
    if schema:
        reader = reader.schema(schema)
    return decode_records(reader.load(path))


def _table_pattern(data_dir: str, table: str) -> str:
    # The braces make the path a pattern, which a stream may follow to a single file too.
    return f"{data_dir.rstrip('/')}/{{{table}}}.parquet"


def stream_queue_table(spark: SparkSession, data_dir: str, table: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A queue table of the data folder (``<table>.parquet``, a file or a folder) as a file stream."""
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return stream_records(spark, "parquet", options, _table_pattern(data_dir, table))


def stream_lines(spark: SparkSession, fmt: str, options: Mapping[str, str] | None = None,
                 path: str | None = None) -> DataFrame:
    """Text lines from a socket (``host``/``port`` options) or a folder of text files, as ``value``."""
    reader = spark.readStream.format(fmt).options(**dict(options or {}))
    return reader.load(path) if path else reader.load()


def stream_table(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Any table of the data folder as a file stream, with its own columns."""
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_table_pattern(data_dir, table))
