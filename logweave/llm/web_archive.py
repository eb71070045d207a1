"""Web pages as WARC archives: written, split into one gzip member per record, read by offset.

Spark's text sink compresses each archive as one gzip stream, as many crawlers do. Such a stream
can only be read from its start. ``split_members`` inflates it once, writes every record again as
a gzip member of its own and notes where each begins. Readers then fetch any record by itself, and
one archive is shared out among many tasks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.operators.joins import bounded_broadcast
from logweave.session import shared_folder
from logweave.sources.tables import read_table

# Pages of fewer bytes are always stored whole: a reference would hardly be shorter.
LEAST_BYTES = 1000
# Compressed bytes that one task reads back.
READ_BYTES = 16 << 20
INDEX_ROWS = 4096
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary")


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def warc_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Return ``value``: each page as the text of one WARC record, but for its last line feed.

    Of pages with equal HTML of at least ``least_bytes`` bytes, the one of largest id becomes a
    ``response`` record; the others become ``revisit`` records that name it and hold no HTML. All
    other pages are responses. A null HTML counts as empty. A page without an id can't be referred to:
    it revisits an equal page that has one, else is a response. Rows that repeat the largest id are
    all responses. White space and control characters are taken out of addresses.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    rows = rows.select("*", F.sha1(F.col("html").cast("binary")).alias("digest"), F.octet_length("html").alias("size"))
    originals = staged(rows.where(F.col("size") >= least_bytes).groupBy("digest")
                       .agg(F.max("id").alias("original"), F.count(F.lit(1)).alias("copies"))
                       .where("copies > 1 AND original IS NOT NULL").select(F.col("digest").alias("same"), "original"), "originals")
    joined = rows.join(bounded_broadcast(originals), F.col("digest") == F.col("same"), "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
                    F.col("size").cast("string"), F.lit(END + END))
    block_bytes = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))
    url = F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), F.lit("about:blank"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return joined.select(F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{END}WARC-Record-ID: "), _record_name(F.col("id")),
        F.lit(f"{END}WARC-Date: {now}{END}WARC-Target-URI: "), url,
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Profile: {REVISIT_PROFILE}{END}WARC-Refers-To: "), _record_name(F.col("original"))))
        .otherwise(F.lit("")),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "), block_bytes.cast("string"),
        F.lit(END + END), http, F.when(revisit, "").otherwise(F.col("html")), F.lit(f"{END}\r")).alias("value"))


def parse_fields(lines: list[bytes]) -> dict[str, str]:
    """Header lines as a dictionary; names are case-insensitive and returned in lower case."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class _Assembler:
    """Puts the records of an archive together from its pieces between line ends."""

    def __init__(self) -> None:
        self.header: list[bytes] = []
        self.block: list[bytes] | None = None
        self.missing = 0

    def add(self, piece: bytes) -> tuple[dict[str, str], bytes] | None:
        """The fields and bytes of a record once ``piece`` completes it."""
        if self.block is None:
            if not self.header and not piece:
                return None
            if not self.header and not piece.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {piece[:40]!r}")
            self.header.append(piece)
            if piece:
                return None
            self.block, self.missing = [], int(parse_fields(self.header).get("content-length", 0)) + len(END)
            return None
        self.block.append(piece)
        self.missing -= len(piece) + len(END)
        return self._finish() if self.missing <= 0 else None

    def _finish(self) -> tuple[dict[str, str], bytes]:
        if self.missing < 0:
            raise ValueError("a WARC record is longer than its Content-Length")
        end = END.encode()
        fields, whole = parse_fields(self.header), end.join([*self.header, *self.block, b"", b""])
        self.__init__()
        return fields, whole

    def check_end(self) -> None:
        if self.header:
            raise ValueError("an archive ends within a WARC record")


def split_members(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite the gzip archives under ``source`` with one gzip member per record; return their index.

    Each archive is inflated once, as a stream, so that a task holds one record at a time, however
    large the archive. New archives and their ``index`` (archive, offset, length, record_id,
    record_type, target_uri) lie under ``target``, which must be a folder that all executors can
    write to. An archive written by a task that failed is not in the index and never read. Damaged
    archives raise an error; a folder of empty archives gives an empty index.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        schema = pa.schema([(f, pa.int64() if f in ("offset", "length") else pa.string())
                            for f in ("archive", "offset", "length", "record_id", "record_type", "target_uri")])
        before, records, rows, offset, out = None, _Assembler(), [], 0, None
        name = f"{uuid.uuid4().hex}.warc.gz"
        for batch in batches:
            for archive, piece in zip(batch.column("archive").to_pylist(), batch.column("piece").to_pylist()):
                if archive != before:
                    records.check_end()
                    before = archive
                found = records.add(piece)
                if found is None:
                    continue
                packer = zlib.compressobj(wbits=31)
                member = packer.compress(found[1]) + packer.flush()
                out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                out.write(member)
                rows.append((name, offset, len(member), *(found[0].get(f) for f in ("warc-record-id", "warc-type", "warc-target-uri"))))
                offset += len(member)
                if len(rows) == INDEX_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
        records.check_end()
        if out:
            out.close()
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    pieces = spark.read.option("lineSep", END).text(source).select(
        F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("piece"))
    pieces.mapInArrow(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def read_record(member: bytes) -> tuple:
    """One gzip member as a row of ``RECORD_SCHEMA``.

    The payload is what follows the HTTP header. A revisit has none; its size is the one that the
    HTTP header states.
    """
    header, _, block = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = parse_fields(header.split(b"\r\n"))
    http, _, payload = block[:int(fields.get("content-length", 0))].partition(b"\r\n\r\n")
    revisit = fields.get("warc-type") == "revisit"
    size = int(parse_fields(http.split(b"\r\n")).get("content-length", 0)) if revisit else len(payload)
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-refers-to"), fields.get("warc-target-uri"),
            fields.get("warc-payload-digest"), size, None if revisit else payload)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Return the records that ``index`` lists, whole or filtered, from the archives in ``folder``.

    Columns: record_id, record_type, refers_to, target_uri, payload_digest, payload_bytes, payload.
    Only listed records are read, each from its own place.
    """
    spark = index.sparkSession

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        types = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        names = [part.split()[0] for part in RECORD_SCHEMA.split(", ")]
        name, archive = None, None
        for batch in batches:
            rows, held = [], 0
            for place in batch.to_pylist():
                if place["archive"] != name:
                    if archive:
                        archive.close()
                    name = place["archive"]
                    archive = store.open_input_file(f"{root}/{name}")
                archive.seek(place["offset"])
                rows.append(read_record(archive.read(place["length"])))
                held += rows[-1][5]
                if held > READ_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        if archive:
            archive.close()

    size = index.agg(F.sum("length")).first()[0] or 0
    parts = max(spark.sparkContext.defaultParallelism, -(-size // READ_BYTES))
    return (index.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(fetch, RECORD_SCHEMA))


def archive_pages(pages: DataFrame, folder: str, **options) -> DataFrame:
    """Write ``pages`` as archives under ``folder`` and return the index of their records.

    Options are those of ``warc_records``. ``folder/streams`` holds the archives as first written,
    ``folder/records`` those with one member per record.
    """
    warc_records(pages, **options).write.option("compression", "gzip").text(f"{folder}/streams")
    return split_members(pages.sparkSession, f"{folder}/streams", f"{folder}/records")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report each page's record.

    Returns (page_id, payload_bytes, payload_digest, record_type, refers_to). Size and digest are
    taken anew from the payload that was read; a revisit names those of the page it refers to.
    """
    folder = shared_folder(spark, "web-archive")
    index = archive_pages(read_table(spark, data_dir, "pages"), folder)

    def page(name: str) -> Column:
        return F.regexp_extract(name, "<urn:page:(.+)>", 1).try_cast("long")

    digest = F.when(F.col("payload").isNull(), F.substring_index("payload_digest", ":", -1)).otherwise(F.sha1("payload"))
    return read_records(index, f"{folder}/records").select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
