"""Archives of pages made up for the test, read back and compared with a plain computation."""

import glob
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import web_archive

SCHEMA = "page_id long, url string, html string, digest string, original string"
PIECES = ["\r", "\n", "\r\n", "\r\n\r\n", "WARC/1.1\r\n", "é", "x" * 50, "a"]


def made_up_pages():
    rng = random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(60))) for _ in range(300)]
    pages = [(i, f"http://x/ y\r\n{i}" if i % 5 else None, text) for i, text in enumerate(texts)]
    pages += [(600 + i, "u", texts[i % 7] * 200) for i in range(60)]
    pages += [(None, "n", "q" * 2000), (None, "n", None), (700, "n", "q" * 2000), (700, "n", "q" * 2000), (701, "n", None), (702, "long", "é\r\n" * 500_000)]
    return [(*page, "clash", "clash") for page in pages]


def expected(pages):
    largest = {}
    for page_id, _, html, *_ in pages:
        if page_id is not None and len((html or "").encode()) >= 1000:
            largest[html] = max(page_id, largest.get(html, page_id))
    rows = Counter()
    for page_id, _, html, *_ in pages:
        payload = (html or "").encode()
        original = largest.get(html)
        revisit = original is not None and original != page_id
        rows[page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", original if revisit else None] += 1
    return rows


def test_pages_come_back_and_copies_refer_to_the_largest_id(spark, tmp_path):
    pages = made_up_pages()
    spark.createDataFrame(pages, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert Counter(tuple(r) for r in web_archive.page_archives(spark, str(tmp_path)).collect()) == expected(pages)


def test_every_record_is_a_gzip_member_at_its_offset(spark, tmp_path):
    pages = made_up_pages()
    folder = f"{tmp_path}/archive"
    index = web_archive.archive_pages(spark.createDataFrame(pages, SCHEMA), folder)
    before = b"".join(sorted(b"".join(gzip.open(f).read() for f in glob.glob(f"{folder}/streams/*.gz")).split(b"WARC/1.1\r\nWARC-Type: ")))
    after = []
    for r in index.collect():
        with open(f"{folder}/records/{r['archive']}", "rb") as archive:
            archive.seek(r["offset"])
            member = zlib.decompressobj(wbits=31)
            after.append(member.decompress(archive.read(r["length"])))
            assert member.eof and not member.unused_data and r["record_id"].encode() in after[-1]
    assert len(after) == len(pages)
    assert b"".join(sorted(b"".join(after).split(b"WARC/1.1\r\nWARC-Type: "))) == before
    chosen = web_archive.read_records(index.where(F.col("record_id") == "<urn:page:702>"), f"{folder}/records").collect()
    assert [bytes(r["payload"]).decode() for r in chosen] == ["é\r\n" * 500_000]


def test_damaged_archives_are_reported(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "a.gz").write_bytes(gzip.compress(record * 3))
    assert web_archive.split_members(spark, f"{tmp_path}/good", f"{tmp_path}/out").count() == 3
    for name, damaged in (("cut", record[:-12]), ("long", record.replace(b"abcde", b"abcdefgh")), ("junk", b"junk\r\n" + record)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.gz").write_bytes(gzip.compress(damaged))
        with pytest.raises(Exception, match="WARC record"):
            web_archive.split_members(spark, f"{tmp_path}/{name}", f"{tmp_path}/{name}-out")


def test_no_pages(spark, tmp_path):
    index = web_archive.archive_pages(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert index.count() == 0 and web_archive.read_records(index, f"{tmp_path}/none/records").count() == 0
