"""Writers for reports and typed tables.

Each writer replaces the output folder it is given (Spark's overwrite mode).
Small reports are gathered into one file with ``repartition(1)``, which keeps the
work before it parallel; large tables keep their partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sink_parquet(df: DataFrame, path: str, codec: str = "snappy", partitions: int | None = None) -> None:
    """Parquet with a chosen codec; ``partitions`` fixes the file count when given."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").option("compression", codec).parquet(path)


def sink_parquet_partitioned(df: DataFrame, path: str, by: str | Sequence[str], codec: str = "snappy") -> None:
    """One folder per value of ``by``; NULL and empty values land in the default partition.

    Rows are rebalanced on the partition columns first, so each task writes few folders and a
    value with very many rows is split over several tasks.
    """
    cols = [by] if isinstance(by, str) else list(by)
    (df.hint("rebalance", *cols).write.mode("overwrite").option("compression", codec)
       .partitionBy(*cols).parquet(path))


def sink_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """JSON lines; NULL fields are left out of each object."""
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").json(path)


def delimited_line(cols: Sequence[str | Column], sep: str = ",") -> Column:
    """Join values as text, a NULL written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                                         F.lit("")) for c in cols])


def sink_text(df: DataFrame, path: str, sep: str = ",", wrap: tuple[str, str] | None = None,
              single_file: bool = False) -> None:
    """One delimited text line per row, optionally wrapped, e.g. in parentheses."""
    line = delimited_line(df.columns, sep)
    if wrap:
        line = F.concat(F.lit(wrap[0]), line, F.lit(wrap[1]))
    out = df.select(line.alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").text(path)


def sink_table(df: DataFrame, name: str, location: str | None = None, partition_by: Sequence[str] = (),
               bucket_by: str | None = None, buckets: int = 8) -> None:
    """Drop and recreate a catalog table with exactly these rows.

    With ``location`` the table's files live there (an external table). A fresh
    location per load avoids clashing with files a catalog without a persistent
    metastore has forgotten about.

    ``partition_by`` gives each of its values a folder, so that filters on it skip the others; the
    column comes last in the table. ``bucket_by`` deals rows into ``buckets`` by that column and sorts
    them by it, so that later grouping and joining on it needs no shuffle. Rows are shuffled into their buckets once
    before writing, which leaves one file for each folder and bucket. Choose ``buckets`` so that such
    a file has about 100 MB or more.
    """
    df.sparkSession.sql(f"DROP TABLE IF EXISTS {name}")
    writer = (df.repartition(buckets, bucket_by) if bucket_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def sink_per_group(df: DataFrame, path: str, group: str, order: Sequence[Column]) -> None:
    """One folder per ``group`` value, rows sorted by ``order`` inside it.

    Range partitioning on (group, order) keeps a hot group spread over several
    tasks; file names follow partition order, so reading a folder's files in name
    order gives its rows in sorted order.
    """
    keys = [F.col(group)] + list(order)
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
       .write.mode("overwrite").partitionBy(group).parquet(path))
