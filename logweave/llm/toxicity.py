"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters and digits that stand for letters become plain
letters. One Aho-Corasick automaton then finds every lexicon entry and every exception phrase
in a single pass. Weights inside an exception phrase don't count; the rest are summed and
normalised by the text's length. The lexicon, its weights and the exceptions are learned from
labelled documents.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

# Letters of other scripts that look like Latin ones.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
    "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ո": "n", "ս": "u",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Digits and signs written in place of letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

# Lexicon entries are whole words or the beginnings of words, of these lengths.
STEM_LENGTHS = (4, 5, 6)
# About this many labelled documents, at most, fit the lexicon.
FIT_DOCUMENTS = 40_000
# An entry occurs in this many toxic documents at least, and this many times as often there as in others.
LEAST_SUPPORT, LEAST_RATIO = 5, 20.0


class _Folding(dict):
    """A translation table that works out each character once."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        low = SUBSTITUTES.get(char) or HOMOGLYPHS.get(char.lower())
        if low is None:
            plain = unicodedata.normalize("NFKC", char).lower()
            low = "".join(HOMOGLYPHS.get(c, c) if c.isalnum() else " " for c in plain)
        self[code] = low
        return low


_folding = _Folding()


def fold(text: str) -> str:
    """Lower-case words joined by single spaces, with a space at both ends."""
    return f" {' '.join(text.translate(_folding).split())} "


def _entries(word: str) -> list[str]:
    """The lexicon entries a word may match: itself, and its beginnings."""
    return [f" {word} ", *(f" {word[:n]}" for n in STEM_LENGTHS if len(word) > n)]


class Lexicon:
    """Weighted entries, exception phrases and the scale that turns a density into a probability."""

    def __init__(self, weights: dict[str, float], exceptions: set[str], slope: float = 1.0, bias: float = 0.0) -> None:
        self.weights, self.exceptions, self.slope, self.bias = weights, exceptions, slope, bias
        self.automaton = ahocorasick.Automaton()
        for entry in {*weights, *exceptions}:
            self.automaton.add_word(entry, (entry, weights.get(entry, 0.0), entry in exceptions))
        if weights or exceptions:
            self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Weight of the matched words over the square root of the number of words."""
        folded = fold(text)
        if not self.weights or len(folded) < 3:
            return 0.0
        words: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (entry, weight, exception) in self.automaton.iter(folded):
            start = end - len(entry) + 1
            if exception:
                excused.append((start, end))
            else:  # a word counts once, by its strongest entry
                words[start] = max(weight, words.get(start, 0.0))
        total, reach, excused = 0.0, 0, sorted(excused, reverse=True)
        for at in sorted(words):
            while excused and excused[-1][0] <= at:
                reach = max(reach, excused.pop()[1])
            total += words[at] if at >= reach else 0.0
        return total / math.sqrt(folded.count(" ") - 1)

    def score(self, text: str) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * self.density(text)))))


def labelled_sample(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Return (text, toxic) of all labelled documents, or of about ``fit_documents`` if there are more.

    The choice is by a hash of the id. It is made among the labels, so that only few ids, not the
    texts, move between machines. An id with several labels counts as toxic if one of them says so.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).checkpoint()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, known.count()))) < fit_documents)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Fit a lexicon to ``labelled`` (text, toxic 0/1).

    Entries are words and word beginnings far commoner in toxic texts, weighted by the logarithm
    of that ratio. Exception phrases are word pairs with an entry that occur only in clean texts.
    Rows with a null text or label are left out; with no toxic or no clean row nothing matches.
    """
    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("text IS NOT NULL AND toxic IS NOT NULL")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, int], int] = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = set(fold(text).split())
                for entry in {e for w in words for e in _entries(w)}:
                    found[entry, toxic] = found.get((entry, toxic), 0) + 1
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([found[k] for k in keys], pa.int64())], names=["entry", "toxic", "n"])

    sample = rows.checkpoint()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_clean:
        return Lexicon({}, set(), 0.0, -30.0 if n_clean else 0.0)
    counts = (sample.mapInArrow(features, "entry string, toxic int, n long").groupBy("entry")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good")))
    ratio = (F.col("bad") + 0.01) / n_toxic / ((F.col("good") + 0.5) / n_clean)
    kept = counts.where((F.col("bad") >= LEAST_SUPPORT) & (ratio >= LEAST_RATIO)).select("entry", F.log(ratio).alias("weight"))
    weights = {r["entry"]: r["weight"] for r in kept.collect()}

    draft = sample.sparkSession.sparkContext.broadcast(Lexicon(weights, set()))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = draft.value.weights
        for batch in batches:
            pairs, flags = [], []
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(text).split()
                hit = [any(e in known for e in _entries(w)) for w in words]
                found = {f" {a} {b} " for a, b, x, y in zip(words, words[1:], hit, hit[1:]) if x or y}
                pairs += found
                flags += [toxic] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.string()), pa.array(flags, pa.int32())], names=["phrase", "toxic"])

    clean_only = (sample.mapInArrow(phrases, "phrase string, toxic int").groupBy("phrase")
                  .agg(F.max("toxic").alias("toxic"), F.count(F.lit(1)).alias("n"))
                  .where(f"toxic = 0 AND n >= {LEAST_SUPPORT}"))
    exceptions = {r["phrase"] for r in clean_only.select("phrase").collect()}
    return _calibrated(sample, Lexicon(weights, exceptions))


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fit slope and bias of the logistic score to a histogram of densities by label."""
    shared = sample.sparkSession.sparkContext.broadcast(lexicon)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            levels = [min(1000, round(shared.value.density(t.as_py()) * 20)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(levels, pa.int32()), batch.column("toxic")], names=["level", "toxic"])

    bins = [(r["level"] / 20, r["toxic"], r["count"])
            for r in sample.mapInArrow(measure, "level int, toxic int").groupBy("level", "toxic").count().collect()]
    slope, bias = 1.0, -1.0
    for _ in range(50):  # Newton's method with a small ridge
        g0 = g1 = h01 = 0.0
        h00 = h11 = 1e-3 * sum(n for *_, n in bins)
        g1 -= h11 * slope
        g0 -= h00 * bias
        for x, y, n in bins:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + slope * x))))
            g0 += n * (y - p)
            g1 += n * (y - p) * x
            w = n * p * (1 - p)
            h00 += w
            h01 += w * x
            h11 += w * x * x
        step = h00 * h11 - h01 * h01
        bias += (h11 * g0 - h01 * g1) / step
        slope += (h00 * g1 - h01 * g0) / step
    return Lexicon(lexicon.weights, lexicon.exceptions, slope, bias)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, score), one row per input row; the score is between 0 and 1.

    A null text counts as empty, which scores like any text without a match; a null id stays
    null, repeated rows each get their row, an empty table gives an empty result, and other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score every document. A quarter of the ids, chosen by CRC-32, is held out: their labels
    are never learned from, so they measure the score's accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    lexicon = learn_lexicon(labelled_sample(docs, labels))
    return (score_toxicity(docs, lexicon)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
