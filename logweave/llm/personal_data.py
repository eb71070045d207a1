"""Find personal data in texts: plain patterns first, further spans by weak supervision.

E-mail and IP addresses, card numbers and international phone numbers that pass their checks
always count. Weaker candidates, such as national phone numbers, are judged by three labelers: one
looks at the format, one at lists of known prefixes and endings, one at the words before. Each
votes or abstains; expectation-maximisation estimates their reliabilities from all candidates, and
the resulting probabilities train a classifier that decides on the weaker ones.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.staging import staged
from logweave.llm.votes import VoteModel, fit_votes, vote
from logweave.llm.words import chunks, let, running
from logweave.sources.tables import read_table

# What a start behind other characters of the same class could match, the first of them matches
# too. Trying only that one, or where the last match ended, keeps the scan linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:(?<![0-9])|\G)(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -][0-9]++)*+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
NATIONAL_PHONE = r"(?<![0-9+.-])(?<![0-9][ ])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"
ID_NUMBER = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_phone", "id_number")
LABELERS = ("format", "list", "context")
CONTEXT_CHARS = 30
ABOUT_PEOPLE = r"(?i)(?:phone|mobile|tel|call|fax|contact|mail|card|visa|address|ssn|social|passport|from|reach)\W*(?:\w+\W+){0,2}$"
ABOUT_THINGS = r"(?i)(?:version|isbn|order|invoice|part|serial|build|ref|item|model)\W*(?:\w+\W+){0,2}$"


def _matches(text: Column, pattern: str) -> Column:
    """(start, end, match, before) of all matches, in characters.

    What lies between matches gives the places. ``before`` is the end of what stands before a match,
    back to the match before its predecessor at most.
    """
    def tail(part: Column) -> Column:
        return F.right(part, F.lit(CONTEXT_CHARS))

    def placed(pairs: Column) -> Column:
        def place(pair: Column, i: Column, ends: Column) -> Column:
            last, end = F.get(pairs, i - 1), F.get(ends, i)
            before = F.concat(F.coalesce(F.concat(tail(last["gap"]), last["match"]), F.lit("")), tail(pair["gap"]))
            return F.struct((end - F.length(pair["match"])).alias("start"), end.alias("end"), pair["match"].alias("match"), tail(before).alias("before"))

        lengths = F.transform(pairs, lambda pair: F.length(pair["gap"]) + F.length(pair["match"]))
        return let(running(lengths, lambda a, b: a + b), lambda ends: F.transform(pairs, lambda pair, i: place(pair, i, ends)))

    def paired(found: Column) -> Column:
        gaps = F.when(F.size(found) > 0, F.slice(F.split(text, pattern), F.lit(1), F.size(found))).otherwise(F.array().cast("array<string>"))
        return let(F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match"))), placed)

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), paired)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit checks the others, as on payment cards."""
    def value(char: Column, i: Column) -> Column:
        digit = char.cast("int")
        return F.when(i % 2 == 0, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c != "", value(c, i)).otherwise(0))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def candidates(text: Column) -> Column:
    """All candidate spans of a text that is not null: (kind, start, end, sure, format, list, context).

    ``kind`` is a place in ``KINDS``; ``sure`` marks those that pass the plain checks."""
    def labelled(kind: int, found: Column) -> Column:
        match, digits = found["match"], _digits(found["match"])
        n = F.length(digits)
        valid, listed = {
            "email": lambda: (F.lit(True), match.rlike(r"\.(com|org|net|edu|gov|io|info|de|fr|es|uk|it|nl)$")),
            "ip": lambda: (match.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"),
                           ~match.rlike(r"^(0|10|127|192\.168|255)\.")),
            "card": lambda: (n.between(13, 19) & F.when(n.between(13, 19), passes_luhn(digits)), match.rlike("^(4|5[1-5]|2[2-7]|3[4-7]|6)")),
            "phone": lambda: (n.between(9, 15), match.rlike(r"^\+(1|7|2|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])")),
            "national_phone": lambda: (match.rlike(r"^\("), digits.rlike("^[2-9]")),
            "id_number": lambda: (~digits.rlike("^(000|666|9)|^...00|0000$"), F.lit(None).cast("boolean")),
        }[KINDS[kind]]()
        sure = valid if kind < len(BASE_KINDS) else F.lit(False)
        return F.struct(F.lit(kind).alias("kind"), found["start"].alias("start"), found["end"].alias("end"), sure.alias("sure"),
                        vote(valid, ~valid).alias("format"), vote(listed, ~listed).alias("list"),
                        vote(found["before"].rlike(ABOUT_PEOPLE), found["before"].rlike(ABOUT_THINGS)).alias("context"))

    def of_kind(kind: int, pattern: str) -> Column:
        return F.transform(_matches(text, pattern), lambda found: labelled(kind, found))

    parts = [of_kind(kind, pattern) for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE, NATIONAL_PHONE, ID_NUMBER))]
    return F.concat(*parts)


class SpanClassifier:
    """Naive Bayes over a candidate's kind and votes: a log-odds weight for each value of each."""

    def __init__(self, bias: float, weights: dict[tuple[str, int | None], float]) -> None:
        self.bias, self.weights = bias, weights

    def accepts(self, span: Column) -> Column:
        odds = reduce(lambda total, item: total + F.when(span[item[0][0]].eqNullSafe(F.lit(item[0][1]).cast("int")), F.lit(item[1])).otherwise(0.0),
                      self.weights.items(), F.lit(self.bias))
        return span["sure"] | (odds > 0)


def fit_classifier(found: DataFrame) -> SpanClassifier:
    """Train on the candidates in column ``spans`` of all rows, without labels."""
    cases = found.select(F.explode("spans").alias("s")).select("s.kind", *(f"s.{name}" for name in LABELERS)).checkpoint()
    votes = fit_votes(cases, LABELERS, VoteModel(0.6, (0.9, 0.8, 0.9), (0.9, 0.6, 0.9)))
    weighted = cases.groupBy("kind", *LABELERS).count().withColumn("p", votes.probability([F.col(name) for name in LABELERS]))
    rows = weighted.collect()  # one row per kind and pattern of votes
    true, false = 1 + sum(r["count"] * r["p"] for r in rows), 1 + sum(r["count"] * (1 - r["p"]) for r in rows)
    weights = {}
    for name in ("kind", *LABELERS):
        for value in sorted({r[name] for r in rows}, key=str):
            own = [r for r in rows if r[name] == value]
            yes, no = 1 + sum(r["count"] * r["p"] for r in own), 1 + sum(r["count"] * (1 - r["p"]) for r in own)
            weights[name, value] = math.log(yes / true) - math.log(no / false)
    return SpanClassifier(math.log(true / false), weights)


def accepted(spans: Column, classifier: SpanClassifier) -> Column:
    """The spans that count as personal data, by start and kind. Weaker ones that overlap sure ones go."""
    far = F.lit((1 << 31) - 1)

    def kept(ordered: Column) -> Column:
        # The farthest end of a sure span so far, and the nearest start of one still to come.
        ends = running(F.transform(ordered, lambda s: F.when(s["sure"], s["end"]).otherwise(0)), F.greatest)
        starts = running(F.transform(F.reverse(ordered), lambda s: F.when(s["sure"], s["start"]).otherwise(far)), F.least)
        return let(F.struct(ends.alias("ends"), F.reverse(starts).alias("starts")), lambda around: F.filter(ordered, lambda s, i: s["sure"] | (
            (F.get(around["ends"], i) <= s["start"]) & (F.get(around["starts"], i) >= s["end"]))))

    likely = F.transform(F.filter(spans, classifier.accepts), lambda s: F.struct(*(s[name].alias(name) for name in ("start", "kind", "end", "sure"))))
    return F.transform(let(F.array_sort(likely), kept), lambda s: F.struct(*(s[name].alias(name) for name in ("start", "kind", "end"))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, sure, spans), one row per input row.

    ``spans`` has (start, kind, end) by start, then kind; ``sure`` those that passed plain checks, by
    kind, then start. Kinds are places in ``KINDS``; offsets count characters, ends are exclusive.

    A null text has no spans; a null id stays null; repeated rows each get their row; an empty table
    gives an empty result; other columns are ignored.
    """
    found = docs.select(F.col(id_col).alias("doc_id"), candidates(F.coalesce(text_col, F.lit(""))).alias("spans")).checkpoint()
    return found.select("doc_id", F.filter("spans", lambda s: s["sure"]).alias("sure"), accepted(F.col("spans"), fit_classifier(found)).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; ``spans`` go by start.

    A span that starts within an earlier one disappears with it.
    """
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def rewritten(cuts: Column) -> Column:
        # A chunk's part of the text is cut out first, since reaching a place takes a walk from the start.
        begin, end = cuts[0]["after"], F.element_at(cuts, -1)["start"]
        return let(F.substring(text, begin + 1, F.greatest(end - begin, F.lit(0))), lambda part: F.array_join(F.transform(cuts, lambda cut: F.when(
            cut["start"] >= cut["after"], F.concat(F.substring(part, cut["after"] - begin + 1, cut["start"] - cut["after"]), F.get(names, cut["kind"])))
            .otherwise("")), ""))

    def cut(ends: Column) -> Column:
        cuts = F.transform(spans, lambda s, i: F.struct(F.coalesce(F.get(ends, i - 1), F.lit(0)).alias("after"), s["start"].alias("start"), s["kind"].alias("kind")))
        return F.concat(F.array_join(F.transform(chunks(cuts), rewritten), ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(running(F.transform(spans, lambda s: s["end"]), F.greatest), cut)).otherwise(text)


def redacted_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with personal data in their texts replaced. Null texts stay null."""
    found = staged(docs.select(F.struct("*").alias("doc"), candidates(F.coalesce(text_col, F.lit(""))).alias("spans")), "spans")
    clean = let(accepted(F.col("spans"), fit_classifier(found)), lambda kept: redact(F.col("doc")[text_col], kept))
    return found.select(*(clean.alias(c) if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns))


def _places(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the four plain kinds in every document, a digest of their places, and all places."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def count(kind: int) -> Column:
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")

    by_kind = F.array_sort(F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select("doc_id", *(count(i).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)),
                        F.sha2(_places(F.col("sure")), 256).alias("base_sha256"), _places(by_kind).alias("spans"))
