"""Word tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, line feed and carriage return. Everything else,
# tabs and punctuation included, stays inside a token.
DOCUMENT_SEPARATORS = "[ \\n\\r]"
MESSAGE_SEPARATOR = " "


def tokens(text: Column, separators: str = DOCUMENT_SEPARATORS) -> Column:
    """Array of the non-empty tokens of ``text``, case kept (NULL for NULL text).

    ``separators`` is a regular expression for one separator character. Splitting
    on runs of them leaves at most a leading and a trailing empty piece, which
    ``array_remove`` drops; both steps are built-in expressions with generated code.
    """
    return F.array_remove(F.split(text, f"(?:{separators})+", -1), "")
