"""Byte-level BPE encoding and decoding of document texts.

Text is split into pre-tokens. A minimal perfect hash over the vocabulary resolves those that
are tokens as they stand; the others are merged from single bytes with a heap over a linked
list, lowest rank first. Both yield exactly the ids of the reference encoder for rank files.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A worker remembers the ids of up to twice as many words, about 180 MB. Once it has met so many
# new ones, it forgets those that have not come up since the last time.
REMEMBERED_WORDS = 250_000


class PerfectHash:
    """A minimal perfect hash from keys to their positions: one slot a key, none empty.

    Keys are hashed into small buckets. Each bucket, largest first, takes the first seed that
    sends its keys to free slots; a bucket of one key simply names its slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        n = self.n = max(1, len(keys))
        self.n_buckets = n // 3 + 1
        self.keys = keys
        self.slots = [-1] * n
        self.seeds = [0] * self.n_buckets
        buckets = defaultdict(list)
        for i, key in enumerate(keys):
            buckets[xxhash.xxh64_intdigest(key) % self.n_buckets].append(i)
        free = n - 1
        for b, members in sorted(buckets.items(), key=lambda kv: (-len(kv[1]), kv[0])):
            if len(members) == 1:
                while self.slots[free] >= 0:
                    free -= 1
                self.slots[free], self.seeds[b] = members[0], -free - 1
                continue
            seed = 0
            while True:
                seed += 1
                places = [xxhash.xxh64_intdigest(keys[i], seed) % n for i in members]
                if len(set(places)) == len(places) and all(self.slots[p] < 0 for p in places):
                    break
            self.seeds[b] = seed
            for place, i in zip(places, members):
                self.slots[place] = i

    def find(self, key: bytes) -> int:
        """The key's position, or -1 for a key outside the set."""
        seed = self.seeds[xxhash.xxh64_intdigest(key) % self.n_buckets]
        i = self.slots[-seed - 1 if seed < 0 else xxhash.xxh64_intdigest(key, seed) % self.n]
        return i if i >= 0 and self.keys[i] == key else -1


class BytePairCodec:
    """Encodes texts to token ids and back under one rank file (lines of base64 token, rank)."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line]
        by_token = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(by_token.values(), default=0) + 1)
        for token, rank in by_token.items():
            self.tokens[rank] = token
        self.hash = PerfectHash(list(by_token))
        self.packed = [struct.pack("<I", rank) for rank in by_token.values()]
        self.byte_ids = [by_token.get(bytes([b])) for b in range(256)]
        # By left token: what it makes with which right token.
        self.merges: list[dict[int, int]] = [{} for _ in self.tokens]
        for token, rank in by_token.items():
            for i in range(1, len(token)):
                if token[:i] in by_token and token[i:] in by_token:
                    self.merges[by_token[token[:i]]][by_token[token[i:]]] = rank
        self.pieces = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Merge single bytes, lowest rank first and leftmost among equals.

        ``made`` holds what the pair that starts at a byte would make (-1: nothing), so heap
        entries that no longer agree with it are stale.
        """
        merges, byte_ids, n = self.merges, self.byte_ids, len(piece)
        ids = [byte_ids[b] for b in piece]
        made = [merges[a].get(b, -1) for a, b in zip(ids, ids[1:])]
        made.append(-1)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        shift = n.bit_length()
        place = (1 << shift) - 1
        heap = [rank << shift | i for i, rank in enumerate(made) if rank >= 0]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, i = entry >> shift, entry & place
            if made[i] != rank:
                continue
            gone = after[i]
            right = after[i] = after[gone]
            ids[i] = rank
            ids[gone] = made[i] = made[gone] = -1
            if right < n:
                before[right] = i
                new = merges[rank].get(ids[right], -1)
                if new >= 0:
                    made[i] = new
                    heappush(heap, new << shift | i)
            left = before[i]
            if left >= 0:
                made[left] = new = merges[ids[left]].get(rank, -1)
                if new >= 0:
                    heappush(heap, new << shift | left)
        return [i for i in ids if i >= 0]

    def encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        found = self.hash.find(data)
        if found >= 0:
            return self.packed[found]
        ids = self.merge(data)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_word(self, word: str) -> bytes:
        """Encode a word after a space. Its leading piece, often a word by itself, is remembered."""
        first, *rest = self.pieces.findall(" " + word)
        key = first[1:]
        ids = self.known.get(key) or self.earlier.get(key)
        if ids is None:
            ids = self.known[key] = self.encode_piece(first)
        return ids + b"".join(map(self.encode_piece, rest)) if rest else ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers.

        A pre-token always starts at a space that something visible follows, so the text falls
        into words there, and words seen before are looked up.
        """
        first, *words = re.split(r" (?=\S)", text)
        if len(self.known) > REMEMBERED_WORDS:
            self.earlier, self.known = self.known, {}
        known, earlier = self.known, self.earlier
        for word in set(words).difference(known):
            known[word] = earlier.get(word) or self.encode_word(word)
        return b"".join(map(self.encode_piece, self.pieces.findall(first))) + b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def shared_codec(spark: SparkSession, ranks: str | Broadcast) -> Broadcast:
    """The codec of a rank file, built once on the driver; one that is shared already is returned.

    Workers keep it, and the words it has seen, between tasks.
    """
    if isinstance(ranks, Broadcast):
        return ranks
    with open(ranks, "rb") as f:
        return spark.sparkContext.broadcast(BytePairCodec(f.read()))


def encode_texts(docs: DataFrame, ranks: str | Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, ids), one row per input row; ``ids`` packs little-endian 32-bit token ids.

    ``ranks`` names a rank file of a few MB, read on the driver, or is a ``shared_codec``. Texts are encoded whole and
    no special tokens are recognised or added. Letters first assigned after Unicode 16 may split
    as letters here and as symbols in older encoders.

    A null text counts as empty (no ids), a null id stays null, repeated rows each get their row,
    an empty table gives an empty result, and other columns are ignored.
    """
    shared = shared_codec(docs.sparkSession, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            ids = [codec.encode(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, ranks: str | Broadcast) -> DataFrame:
    """Turn the result of ``encode_texts`` back into bytes: (doc_id, ids, decoded).

    Null ids count as none. An id outside the vocabulary is an error.
    """
    shared = shared_codec(encoded.sparkSession, ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            texts = [codec.decode(ids.as_py() or b"") for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")


def token_count() -> F.Column:
    """Number of tokens packed in column ``ids``."""
    return (F.octet_length("ids") / 4).cast("long")


def document_byte_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with ``byte_bpe_50k.tiktoken`` and decode it again.

    Returns per document its token count and SHA-256 digests of the ids and of the decoded
    bytes, so that two corpora can be compared without storing either.
    """
    codec = shared_codec(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), codec), codec)
    return decoded.select("doc_id", token_count().alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
