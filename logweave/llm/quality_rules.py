"""Quality filter whose rules vote instead of each having a veto.

Rules look at a text's symbols, repetition, word lengths, capitals and sentence ends. Each
votes for or against a document or abstains; expectation-maximisation estimates the rules'
accuracies, and a document stays if it is probably good. Two plain base rules always reject:
too few words, and mostly repeated phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.llm.votes import VoteModel, fit_votes, vote
from logweave.llm.words import NOT_SPACE, let, split_words
from logweave.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "[#*$%&|<>]"
RULES = ("symbols", "repetition", "lines", "word_length", "capitals", "sentences")
# Where the estimation starts: rules hardly ever fault a good document, and each finds only some bad ones.
START = VoteModel(0.85, (0.999,) * len(RULES), (0.25,) * len(RULES))


def repeated_words(words: Column) -> Column:
    """Number of words inside 3-word windows that occur twice or more in ``words``.

    Windows are compared by a 64-bit hash. Sorting them brings equal ones together, so the work
    grows with n log n for long texts.
    """
    def covered(hashes: Column) -> Column:
        keyed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            again = F.filter(s, lambda x, i: ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | (F.get(s, i + 1)["h"] == x["h"]))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.sequence(x["i"], x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(keyed, repeated))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def measures(text: Column) -> Column:
    """What the rules look at, as one struct of whole numbers; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.size(F.split(text, pattern)) - 1

    lines = let(F.filter(F.split(text, "\n"), lambda line: line.rlike(NOT_SPACE)), lambda kept: F.struct(
        F.size(kept).alias("n"), (F.size(kept) - F.size(F.array_distinct(kept))).alias("dup")))
    of_words = let(split_words(text), lambda words: F.struct(
        F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), repeated_words(words).alias("repeated")))
    return let(F.struct(of_words.alias("w"), lines.alias("l")), lambda m: F.struct(*(
        value.cast("long").alias(name) for name, value in {
            "n_words": m["w"]["n"], "word_chars": m["w"]["chars"], "n_symbols": count(SYMBOLS), "n_dup_lines": m["l"]["dup"],
            "n_repeat_words": m["w"]["repeated"], "n_lines": m["l"]["n"], "n_capitals": count("[A-Z]"),
            "n_ends": count("[.?]")}.items())))


def rule_votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on measures ``m``: 1 good, 0 bad, null no opinion."""
    words = m["n_words"]
    length = m["word_chars"] / F.greatest(words, F.lit(1))
    votes = (vote(m["n_symbols"] * 50 <= words, m["n_symbols"] * 5 > words),
             vote(m["n_repeat_words"] * 10 <= words, m["n_repeat_words"] * 10 > 3 * words),
             vote(m["n_dup_lines"] == 0, m["n_dup_lines"] * 10 > 3 * m["n_lines"]),
             vote(length.between(2.5, 9), ~length.between(1.5, 14)),
             vote(m["n_capitals"] * 5 <= m["word_chars"], m["n_capitals"] * 2 > m["word_chars"]),
             vote(m["n_ends"] * 40 >= words, m["n_ends"] * 200 < words))
    return dict(zip(RULES, votes))


def base_failed(m: Column) -> Column:
    return (m["n_words"] < LEAST_WORDS) | (m["n_repeat_words"] * 100 > m["n_words"] * MOST_REPEATED_PERCENT)


def fit_rules(measured: DataFrame, column: str = "m") -> VoteModel:
    """Estimate the rules' accuracies from all rows of ``measured`` that pass the base rules."""
    voted = measured.where(~base_failed(F.col(column))).select(*(v.alias(k) for k, v in rule_votes(F.col(column)).items()))
    return fit_votes(voted, RULES, START, least_hits=0.99)


def verdict(m: Column, model: VoteModel) -> tuple[Column, Column]:
    """The probability that a document is good, and whether it stays."""
    probability = model.probability(list(rule_votes(m).values()))
    return probability, ~base_failed(m) & (probability >= 0.5)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, m, probability, base_failed, kept), one row per input row.

    ``m`` holds the measures. A null or empty text has no words and is rejected; null ids and
    repeated rows each get their row; an empty table gives an empty result; other columns are
    ignored.
    """
    measured = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m")).checkpoint()
    probability, kept = verdict(F.col("m"), fit_rules(measured))
    return measured.select("doc_id", "m", probability.alias("probability"), base_failed(F.col("m")).alias("base_failed"),
                           kept.alias("kept"))


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns."""
    measured = staged(docs.select(F.struct("*").alias("doc"), measures(F.col(text_col)).alias("m")), "measured")
    return measured.where(verdict(F.col("m"), fit_rules(measured))[1]).select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, base check and verdict of every document."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col("m")[n].alias(n) for n in names), "base_failed", "kept", "probability")
