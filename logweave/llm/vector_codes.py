"""Vectors compressed to a few bytes: each part of a vector becomes the number of a codebook entry.

Codebooks are learned in rounds over all vectors: every part goes to its nearest entry, and entries
move to the mean of their parts. Most parts soon stop changing, and a bound proves it without a
search: when a part's distances were last measured, the second-nearest entry lay at some distance,
and since then no entry came closer than it moved on the whole. Old codebooks are therefore kept,
and each bound remembers its round. The straight distance from an entry's place then to its place
now is at most the sum of its steps, so the bound holds longer than one lowered step by step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logweave.llm.staging import staged
from logweave.operators.joins import bounded_broadcast
from logweave.sources.tables import read_table

# Whole components are held within +-LARGEST, so that squared distances fit 64-bit integers.
LARGEST = 1 << 24
STATE = [("v", "<i4"), ("codes", "u1"), ("bounds", "<f8"), ("stamps", "u1")]


def pack(matrix: np.ndarray) -> pa.Array:
    """A binary column with the bytes of each row."""
    width = matrix.shape[1] * matrix.itemsize
    rows = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))])
    return rows.cast(pa.binary())


def unpack(column: pa.Array, dtype: str) -> np.ndarray:
    """The matrix that ``pack`` stored."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


class Codebooks:
    """The codebooks of every round so far, each of shape (parts, entries, width)."""

    def __init__(self, history: list[np.ndarray]) -> None:
        self.history = history
        self.now = history[-1]

    def others_moved(self) -> np.ndarray:
        """[round, part, entry]: how far any other entry of the part has moved on the whole since that round."""
        moved = np.sqrt(((np.stack(self.history) - self.now).astype(np.float64) ** 2).sum(axis=3))
        return np.stack([np.delete(moved, e, axis=2).max(axis=2, initial=0.0) for e in range(moved.shape[2])], axis=2)

    def assign(self, v: np.ndarray, codes: np.ndarray, bounds: np.ndarray, stamps: np.ndarray) -> np.ndarray:
        """Update each row's nearest entries in place and return their squared distances by part.

        Ties go to the entry of lower number. ``bounds`` holds how far the second-nearest entry was in
        round ``stamps``; entries are searched only where that no longer settles the matter.
        """
        parts, _, width = self.now.shape
        moved, errors = self.others_moved(), np.empty((len(v), parts), np.int64)
        for p in range(parts):
            part, book = v[:, p * width:(p + 1) * width].astype(np.int64), self.now[p]
            errors[:, p] = ((part - book[codes[:, p]]) ** 2).sum(axis=1)
            least = bounds[:, p] - moved[stamps[:, p], p, codes[:, p]]
            # The margin covers rounding: equal distances must be searched, for the tie.
            search = np.flatnonzero(np.sqrt(errors[:, p]) * (1 + 1e-9) + 1e-6 >= least)
            found = ((part[search, None] - book) ** 2).sum(axis=2)
            best, rows = found.argmin(axis=1), np.arange(len(search))
            codes[search, p], errors[search, p], stamps[search, p] = best, found[rows, best], len(self.history) - 1
            others = found.astype(np.float64)
            others[rows, best] = np.inf
            bounds[search, p] = np.sqrt(others.min(axis=1))
        return errors

    def moved(self, totals: dict[int, int]) -> Codebooks:
        """The next round: entries become the floor of their parts' mean; those without parts stay.

        ``totals`` holds sums and then counts by flat position, as ``_totals`` numbers them.
        """
        flat = np.zeros(self.now.size + self.now[:, :, 0].size, np.int64)
        flat[list(totals)] = list(totals.values())
        sums, counts = flat[:self.now.size].reshape(self.now.shape), flat[self.now.size:].reshape(*self.now.shape[:2], 1)
        return Codebooks([*self.history, np.where(counts > 0, sums // np.maximum(counts, 1), self.now)])


def _whole_components(batches: Iterator[pa.RecordBatch], width: int, parts: int, scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors as rows of whole numbers, with room for codes and bounds that settle nothing yet."""
    for batch in batches:
        vectors = batch.column("v")
        lengths = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.zeros((len(vectors), width), np.int32)
        row = np.repeat(np.arange(len(vectors)), lengths)
        position = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        whole[row, position] = np.clip(np.floor(values * scale), -LARGEST, LARGEST)
        blank = np.zeros((len(vectors), parts), np.uint8)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pack(whole), pack(blank), pack(blank - np.inf), pack(blank)],
                                         names=["row", *(name for name, _ in STATE)])


def _nearest_entries(books: Codebooks, with_error: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            v, *state = (unpack(batch.column(name), dtype) for name, dtype in STATE)
            state = [a.copy() for a in state]
            errors = books.assign(v, *state)
            if with_error:
                yield pa.RecordBatch.from_arrays([batch.column("row"), pack(state[0]), pa.array(errors.sum(axis=1))], names=["row", "code", "error"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("v"), *map(pack, state)], names=["row", *(n for n, _ in STATE)])
    return assign


def _totals(parts: int, entries: int, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the parts that go to each entry, and their number, by flat position."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                v, codes = unpack(batch.column("v"), "<i4"), unpack(batch.column("codes"), "u1")
                for p in range(parts):
                    np.add.at(sums[p], codes[:, p], v[:, p * width:(p + 1) * width])
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
        flat = np.concatenate([sums.ravel(), counts.ravel()])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(flat[used])], names=["slot", "total"])
    return add


def _smallest_ids(table: DataFrame, n: int) -> list[bytes]:
    """The vectors of the ``n`` smallest distinct ids, ascending; of a repeated id, one that sorts first."""
    found: dict[int, bytes] = {}
    rest = table.where("row.id IS NOT NULL")
    while len(found) < n:
        rows = rest.orderBy("row.id", "v").limit(n).select("row.id", "v").collect()
        if not rows:
            break
        for r in rows:
            found.setdefault(r["id"], bytes(r["v"]))
        rest = table.where(F.col("row.id") > rows[-1]["id"])
    return [found[i] for i in sorted(found)[:n]]


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding", carry: Sequence[str] = ()) -> tuple[DataFrame, np.ndarray]:
    """Return (id, the columns ``carry``, code, error) for each vector, and the codebooks.

    Components become floor(scale * x), and vectors are cut into ``parts`` equal parts with a codebook
    each, of shape (entries, width). ``code`` holds one byte per part: its nearest entry, the lower
    number in a tie. ``error`` is the squared distance to the entries, summed over parts. Codebooks
    start as the vectors of the smallest ids (at most 256) and go through ``rounds`` rounds.

    Vectors that are null, or hold a null or non-finite component, are left out. Shorter vectors
    count as ending in zeros, and so does any vector whose length ``parts`` doesn't divide. Whole components
    beyond +-2^24 count as 2^24. Repeated rows each get their code. Rows without an id do too, but start no entry.
    With fewer ids than ``entries`` there are fewer entries, with none a single one of zeros. An empty
    table gives an empty result.
    Other columns are ignored.

    Executors keep the vectors between rounds, in memory or on disk. A lost one's share is computed again from the table.
    """
    v = F.col(vector_col)
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(v.isNotNull() & usable).select(F.struct(F.col(id_col).alias("id"), *carry).alias("row"), v.alias("v"))
    width = max(1, -(-(kept.agg(F.max(F.size("v"))).first()[0] or 0) // parts))
    schema = T.StructType([kept.schema["row"], *(T.StructField(name, T.BinaryType()) for name, _ in STATE)])

    table = kept.mapInArrow(lambda batches: _whole_components(batches, width * parts, parts, scale), schema).persist()
    start = [np.frombuffer(row, "<i4").reshape(parts, width) for row in _smallest_ids(table, min(entries, 256))]
    books = Codebooks([np.stack(start or [np.zeros((parts, width))], axis=1).astype(np.int64)])
    for _ in range(rounds):
        assigned = table.mapInArrow(_nearest_entries(books), schema).persist()
        totals = assigned.mapInArrow(_totals(*books.now.shape), "slot int, total long").groupBy("slot").agg(F.sum("total").alias("total"))
        books = books.moved({r["slot"]: r["total"] for r in totals.collect()})
        table.unpersist()
        table = assigned
    result = T.StructType([kept.schema["row"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    coded = staged(table.mapInArrow(_nearest_entries(books, with_error=True), result), "vector-codes")
    table.unpersist()
    return coded.select("row.*", "code", "error"), books.now


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 8 bytes, with its error, the error summed over its label, and a digest of the codebooks.

    Returns (vec_id, code, error, label_error, codebooks_sha256). Embeddings without a label count as
    one label. The digest is taken over the final entries' numbers, joined by commas.
    """
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), carry=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    sums = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("same_label")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
