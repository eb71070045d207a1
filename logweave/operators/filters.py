"""Row filters built from parameters. Absent parameters add no predicate at all,
so Catalyst sees only the conditions that apply and can push them to the scan."""

from __future__ import annotations

import re

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _present(value) -> bool:
    return value is not None and value != "" and value != []


def as_list(value) -> list[str]:
    """A comma list parameter as its non-empty elements."""
    if not _present(value):
        return []
    items = value.split(",") if isinstance(value, str) else [str(v) for v in value]
    return [i for i in items if i != ""]


def between_condition(col: str, lo, hi) -> Column | None:
    """Inclusive range, only when both bounds are given; a NULL value fails."""
    if not (_present(lo) and _present(hi)):
        return None
    return F.col(col).between(F.lit(int(lo)), F.lit(int(hi)))


def equal_condition(col: str, value) -> Column | None:
    return None if not _present(value) else F.col(col) == F.lit(value)


def any_of_condition(col: str, values, is_array: bool = False, numeric: bool = False) -> Column | None:
    """The scalar equals, or the array holds, one of ``values``; NULL fails.

    A parameter with no elements passes every row; one without a valid number passes none if
    ``numeric``.
    """
    items = as_list(values)
    if not items:
        return None
    if numeric:
        items = [int(i.strip()) for i in items if re.fullmatch(r"[+-]?[0-9]+", i.strip())]
    if not items:
        return F.lit(False)
    if is_array:
        return F.coalesce(F.arrays_overlap(F.col(col), F.array(*[F.lit(i) for i in items])), F.lit(False))
    return F.col(col).isin(items)


def all_conditions(conditions: Iterable[Column | None]) -> Column | None:
    cond = None
    for c in conditions:
        if c is not None:
            cond = c if cond is None else cond & c
    return cond


def where_all(df: DataFrame, conditions: Iterable[Column | None]) -> DataFrame:
    cond = all_conditions(conditions)
    return df if cond is None else df.where(cond)


def session_conditions(params: Mapping) -> list[Column | None]:
    """Task parameters on age, sex, profession, city, keywords and clicked categories."""
    p = dict(params)
    return [
        between_condition("age", p.get("start_age"), p.get("end_age")),
        equal_condition("sex", p.get("sex")),
        any_of_condition("professional", p.get("professionals")),
        any_of_condition("city", p.get("cities")),
        any_of_condition("search_keywords", p.get("keywords"), is_array=True),
        any_of_condition("click_category_ids", p.get("category_ids"), is_array=True, numeric=True),
    ]


def filter_sessions(sessions: DataFrame, params: Mapping) -> DataFrame:
    return where_all(sessions, session_conditions(params))
