"""Token counts per document, kept in a lasting cache keyed by content digests.

Counting tokens is far dearer than hashing text, and corpora are re-counted after every
change. The cache is a Parquet table of (tokenizer digest, content digest, count). A run
joins its documents to it, encodes one copy of every text that is missing, and appends the
new counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import checkpoint_root
from logweave.sources.tables import read_table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
# Words whose counts a worker remembers before it starts afresh: about 100 MB.
REMEMBERED_WORDS = 700_000


def _word_counter(tokenizer_json: str):
    """A function from text to its token count under a whitespace-dropping tokenizer.

    Such a tokenizer never joins characters across white space, so a text's count is the sum
    over its words. The library encodes each new word once; later ones are looked up.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[str, int] = {}

    def count(text: str) -> int:
        words = text.split(" ")
        new = list(set(words).difference(known))
        if new:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update(zip(new, map(len, encoded)))
        return sum(map(known.__getitem__, words))

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens), one row per input row.

    ``tokenizer_path`` names a tokenizer file whose pre-tokenizer drops white space; it is read
    on the driver. No begin, end or padding tokens are added and nothing is truncated. Counts
    under another tokenizer version are separate cache entries.

    A null text counts as empty (0 bytes, 0 tokens), a null id stays null, repeated rows each
    get their row, an empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    shared = spark.sparkContext.broadcast(tokenizer_json)

    # White space only separates words, so texts that differ in nothing else share a digest.
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.trim(F.regexp_replace(text, r"[ \t\n\x0B\f\r]+", " "))
    keyed = (docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                         content.alias("content"))
             .withColumn("digest", F.unhex(F.sha2("content", 256))))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _word_counter(shared.value)
        for batch in batches:
            counts = [count(t.as_py()) if len(t.as_py()) else 0 for t in batch.column("content")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch.column("digest"), pa.array(counts, pa.int64())],
                names=["tokenizer", "digest", "n_tokens"])

    spark.createDataFrame([], CACHE_SCHEMA).write.mode("ignore").parquet(cache_path)

    def stored() -> DataFrame:
        # Runs that append at the same time may store a text twice, with the same count.
        return (spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
                .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))

    distinct = keyed.groupBy("digest").agg(F.first("content").alias("content"))
    misses = distinct.join(stored().select("digest"), "digest", "left_anti")
    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    return keyed.drop("content").join(stored(), "digest", "left").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          cache_path: str | None = None, context: int = 2048) -> DataFrame:
    """Token count of every document, and whether it exceeds a model's context length.

    Uses ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: TOKENIZER_DIR) and a cache that
    lasts between runs under the session's checkpoint folder unless ``cache_path`` names another.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"),
                          cache_path or f"{checkpoint_root(spark)}/token-counts")
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
