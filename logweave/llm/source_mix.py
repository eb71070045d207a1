"""Mix documents of many sources to target weights.

Each source gets a target number of words. Its documents are dealt to shards, and each shard's
words are apportioned to sources in equal blocks by the Sainte-Lague method: block after block
goes to the source with the highest quotient. A source then takes its blocks from its documents
in a seeded order, starting again from the first when it needs more than it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.llm.words import first_words, word_count
from logweave.operators.joins import bounded_broadcast
from logweave.operators.ranking import with_positions
from logweave.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
# Words a block holds, or fewer in shards with small shares. A source's total is exact to about half
# a block per shard.
BLOCK = 16
# Words of one source that share a shard: the most that one task has to order together.
SHARD_WORDS = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3) -> DataFrame:
    """Add ``pos`` and ``target`` to ``sizes`` (source, source_size), one row per source.

    Sources in text order, null last, weigh ``weights`` in turn and share the sum of all sizes. No
    target exceeds ``most`` times its source's size; the excess is shared by weight among the rest.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("pos") - 1) % len(weights) + 1).cast("int"))
    sources = (with_positions(sizes, [F.col("source").asc_nulls_last()]).withColumn("weight", weight)
               .withColumn("cap", most * F.col("source_size")).checkpoint())
    level, capped = 0.0, -1
    while True:
        full = F.col("cap") <= level * F.col("weight")
        now = sources.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, F.col("cap"))).alias("caps"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open"), F.count(F.when(full, 1)).alias("capped")).first()
        if not now["open"] or now["capped"] == capped:
            break
        level, capped = (now["total"] - (now["caps"] or 0)) / now["open"], now["capped"]
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), level * F.col("weight"))).drop("weight", "cap")


def block_quotas(groups: DataFrame, block: int = BLOCK) -> DataFrame:
    """Apportion each shard's blocks: (shard, pos, part, share) to (pos, part, quota), all in words.

    Blocks of a shard are equal: ``block`` words, or half its smallest share if that is less, but at
    least one word. A shard has as many blocks as its shares hold together. The block number k of a group has the
    quotient share / (2k - 1), and the highest quotients win. Only blocks near the end of a group's
    proportional part can be in doubt, so only those are ranked.
    """
    shard = Window.partitionBy("shard")
    spread = F.col("share") / F.col("total") * (F.col("n") + 1) / 2 + 0.5
    bounds = (groups.where("share > 0").withColumn("total", F.sum("share").over(shard)).withColumn("n", F.count(F.lit(1)).over(shard))
              .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block), F.floor(F.min("share").over(shard) / 2))))
              .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("share") / F.col("block") - spread)))
              .withColumn("last", F.ceil(F.col("share") / F.col("block") + spread))
              .withColumn("open", F.round(F.col("total") / F.col("block")) - F.sum("sure").over(shard)))
    ranked = (bounds.withColumn("k", F.explode(F.sequence(F.col("sure") + 1, F.col("last"))))
              .withColumn("rank", F.row_number().over(shard.orderBy((F.col("share") / (2 * F.col("k") - 1)).desc(), "pos", "part", "k"))))
    return ranked.groupBy("pos", "part").agg(
        (F.first("block") * (F.first("sure") + F.count(F.when(F.col("rank") <= F.col("open"), 1)))).alias("quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = 3, block: int = BLOCK,
                shard_words: int = SHARD_WORDS, seed: int = 7, carry: bool = False, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Return (doc_id, source, size, source_size, target, taken), one row per input row.

    ``taken`` is how many of the document's words the mix takes: up to ``most`` times its ``size``;
    a part of a copy is its beginning. With ``carry``, column ``row`` holds the whole input row.
    The same rows give the same mix on every run.

    A null text has no words and is never taken; a null source is a source of its own; null ids
    and repeated rows are ordinary documents; an empty table gives an empty result. Other columns
    are ignored, or kept inside ``row``.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), word_count(text).alias("size"),
                       F.xxhash64(F.lit(seed), id_col, text_col).alias("draw"), *([F.struct("*").alias("row")] if carry else []))
    sized = rows.drop("row").checkpoint()
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    sources = sources.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))).checkpoint()
    extent = sources.agg(F.max("parts").alias("parts"), F.count(F.lit(1)).alias("n")).first()
    shards = max(extent["parts"] or 1, extent["n"] // 100)

    def dealt(table: DataFrame) -> DataFrame:
        small = bounded_broadcast(sources.withColumnRenamed("source", "_source"))
        return (table.join(small, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
                .withColumn("part", F.pmod(F.col("draw"), F.col("parts"))))

    groups = (dealt(sized).groupBy("pos", "part")
              .agg(F.sum("size").alias("words"), F.first(F.col("target") / F.col("source_size")).alias("rate"))
              .select("pos", "part", F.pmod(F.col("pos") + F.col("part"), F.lit(shards)).alias("shard"),
                      (F.col("words") * F.col("rate")).alias("share")))
    group = Window.partitionBy("pos", "part")
    placed = (dealt(rows if carry else sized).withColumn("words", F.sum("size").over(group))
              .withColumn("before", F.sum("size").over(group.orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0))
                          - F.col("size")))
    wanted = F.least(F.coalesce(F.col("quota"), F.lit(0)), most * F.col("words"))
    taken = (F.floor(wanted / F.col("words")) * F.col("size")
             + F.greatest(F.lit(0), F.least(F.col("size"), wanted % F.col("words") - F.col("before"))))
    return (placed.join(block_quotas(groups, block), ["pos", "part"], "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, taken).otherwise(0).cast("long").alias("taken"), *(["row"] if carry else [])))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``docs``: whole copies of each document, then the
    beginning of one more where the mix takes part of a copy. Options are those of ``mix_sources``."""
    text_col = options.get("text_col", "text")
    mixed = mix_sources(docs, carry=True, **options).where("taken > 0")
    copies = mixed.withColumn("left", F.explode(F.sequence(F.col("taken"), F.lit(1), -F.col("size"))))
    text = F.when(F.col("left") >= F.col("size"), F.col("row")[text_col]).otherwise(first_words(F.col("row")[text_col], F.col("left")))
    return copies.select(*(text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("source")
