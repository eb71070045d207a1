"""From raw documents to token ids: the stages of a training corpus, in order.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, to be written before the next
stage starts: that one deletes what earlier stages have staged. All but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import byte_bpe, personal_data, quality_rules, simhash, source_mix
from logweave.llm.staging import drop_staged, held_folders
from logweave.session import shared_folder
from logweave.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Folders staged by the stages that this process has run.
_staged: set[str] = set()


def _clearing(stage: Stage) -> Stage:
    """``stage``, which first deletes what earlier stages have staged unless its input still reads it."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        drop_staged(_staged, docs)
        before = set(held_folders)
        result = stage(spark, docs, data_dir)
        _staged.update(held_folders - before)
        return result

    return run_stage


def _with_lengths(docs: DataFrame) -> DataFrame:
    """Texts have changed, so their lengths are counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


@_clearing
def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.good_documents(docs)


@_clearing
def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 3-word shingles, 2 bits apart at most."""
    return simhash.without_near_duplicates(docs)


@_clearing
def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_lengths(personal_data.redacted_documents(docs))


@_clearing
def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut or leave out documents so that sources reach their target weights."""
    return _with_lengths(source_mix.mixed_documents(docs))


@_clearing
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers, and their number."""
    encoded = byte_bpe.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encoded.select("doc_id", byte_bpe.token_count().alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_copies),
    ("personal data", redact),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = shared_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
