"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most two bits share at least six of their eight bytes,
each at its position. An inverted index therefore lists fingerprints by the bytes they hold at
six or seven positions; fingerprints that meet in a list are tallied for shared bytes, and those
with enough of them are verified bit by bit. Lists by single bytes would grow with the square of
the corpus; a list by six bytes holds 65,536 fingerprints at the very most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.staging import staged
from logweave.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 2
HASH_SEED = 42
# Shingles whose bits are counted at a time.
SLICE = 1 << 16


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Each bit is set if more than half of the shingles' hashes have it set; 0 for no words."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, len(shingles))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SLICE):
        part = hashes[i:i + SLICE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, bits), one row per input row; ``bits`` is the fingerprint as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(compute, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, bits long")


def shared_bytes(difference: Column) -> Column:
    """How many of the eight positions hold the same byte, given the XOR of two fingerprints."""
    same = (F.when(F.shiftrightunsigned(difference, 8 * i).bitwiseAND(F.lit(255)) == 0, 1).otherwise(0) for i in range(8))
    return reduce(lambda a, b: a + b, same)


def close_pairs(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Return every pair (a, b), a < b, of the distinct fingerprints ``bits`` within ``most_bits`` bits.

    A pair meets once: in the list of exactly the positions where its bytes agree.
    """
    lists = []
    for differing in range(1, most_bits + 1):
        for places in combinations(range(8), differing):
            mask = reduce(lambda m, i: m & ~(0xFF << 8 * i), places, 0xFFFFFFFFFFFFFFFF)
            lists.append((8 - differing, mask - (1 << 64) if mask >> 63 else mask))
    entries = F.array(*(F.struct(F.lit(i).alias("list"), F.lit(shared).alias("shared"),
                                 F.col("bits").bitwiseAND(F.lit(mask)).alias("held")) for i, (shared, mask) in enumerate(lists)))
    index = distinct.select("bits", F.explode(entries).alias("entry")).select("bits", "entry.*")
    left = index.select("list", "held", "shared", F.col("bits").alias("a"))
    right = index.select("list", "held", F.col("bits").alias("b"))
    difference = F.col("a").bitwiseXOR(F.col("b"))
    return (left.join(right, (left["list"] == right["list"]) & (left["held"] == right["held"]) & (F.col("a") < F.col("b"))
                      & (shared_bytes(difference) == F.col("shared")) & (F.bit_count(difference) <= most_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, bits, component_id), one row per input row.

    Documents whose fingerprints differ in at most ``most_bits`` (1 to 7) bits are linked, and
    ``component_id`` is the smallest id that a document reaches over links, its own included.

    Null and empty texts have fingerprint 0 and are linked like any others. Rows with a null id take
    part and keep it; a component of such rows alone has a null id. Repeated rows each get their
    row, an empty table gives an empty result, and other columns are ignored.
    """
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(close_pairs(distinct.select("bits"), most_bits))
    grouped = (distinct.join(linked, distinct["bits"] == linked["node"], "left")
               .select("bits", "first_id", F.coalesce("component", "bits").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that stay when each component keeps exactly one: that of smallest id.

    Of rows with the same id one stays, and a row without an id stays only if no other row of its
    component has one. Rows are numbered in a written table, so that a task which runs again
    makes the same choice. Further options are those of ``near_duplicates``.
    """
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    numbered = staged(docs.select(F.struct("*").alias("doc"), place.alias("place")), "numbered")
    found = near_duplicates(numbered.select("place", F.col("doc")[text_col].alias("text")), id_col="place", **options)
    copies = found.where("doc_id > component_id").select(F.col("doc_id.row").alias("row"))
    return numbered.join(copies, numbered["place.row"] == copies["row"], "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document: 3-word shingles, at most 2 bits apart."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
