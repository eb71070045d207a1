"""Words of a text as column expressions. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]"
NOT_SPACE = r"[^ \t\n\x0B\f\r]"
# Items of a long array that are handled together.
CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def chunks(items: Column, size: int = CHUNK) -> Column:
    """An array cut into arrays of ``size`` items."""
    last = F.greatest(F.size(items) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), (last / size).cast("int")), lambda i: F.slice(items, i * size + 1, F.lit(size)))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array of ints, its items up to there combined, such as their running sum.

    Work within chunks comes first and is then carried over from chunk to chunk, since adding to an
    array copies it.
    """
    def scan(part: Column) -> Column:
        empty = F.array().cast("array<int>")
        return F.aggregate(part, empty, lambda done, x: F.concat(done, F.array(F.coalesce(combine(F.get(done, F.size(done) - 1), x), x))))

    def carry(parts: Column) -> Column:
        return let(scan(F.transform(parts, lambda part: F.element_at(part, -1))), lambda totals: F.flatten(F.transform(
            parts, lambda part, i: F.transform(part, lambda x: F.when(i == 0, x).otherwise(combine(F.get(totals, i - 1), x))))))

    return F.when(F.size(numbers) > 0, let(F.transform(chunks(numbers), scan), carry)).otherwise(F.array().cast("array<int>"))


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(f"{NOT_SPACE}+")), F.lit(0)).cast("long")


def split_words(text: Column) -> Column:
    """The words of a text that is not null, in order."""
    # White space at either end of a text leaves an empty string there.
    return F.array_remove(F.split(text, f"{SPACE}+"), "")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word, white space kept."""
    pieces = F.split(text, f"(?<={NOT_SPACE})(?={SPACE})")
    return F.array_join(F.slice(pieces, F.lit(1), n.cast("int")), "")
