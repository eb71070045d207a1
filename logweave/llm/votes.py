"""Weak supervision: combine rules that vote or abstain, without labels.

Each rule votes 1 (true), 0 (false) or null (no opinion). Expectation-maximisation estimates
how often each rule is right on true and on false cases, from their agreement alone. A case's
probability then weighs every vote by its rule's reliability. One aggregate counts the cases of each
pattern of votes, at most three to the power of the number of rules; the estimation only needs those counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class VoteModel:
    """``hits``: share of 1 among a rule's votes on true cases; ``rejects``: of 0 on false ones."""

    prior: float
    hits: tuple[float, ...]
    rejects: tuple[float, ...]

    def probability(self, votes: Sequence[Column]) -> Column:
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for vote, hit, reject in zip(votes, self.hits, self.rejects):
            odds += (F.when(vote == 1, F.lit(math.log(hit / (1 - reject))))
                     .when(vote == 0, F.lit(math.log((1 - hit) / reject))).otherwise(F.lit(0.0)))
        return 1 / (1 + F.exp(-odds))

    def share_true(self, pattern: Sequence[int | None]) -> float:
        """``probability`` of one pattern of votes."""
        odds = math.log(self.prior / (1 - self.prior))
        for vote, hit, reject in zip(pattern, self.hits, self.rejects):
            if vote is not None:
                odds += math.log(hit / (1 - reject)) if vote else math.log((1 - hit) / reject)
        return 1 / (1 + math.exp(-odds))


def fit_votes(cases: DataFrame, votes: Sequence[str], start: VoteModel | None = None, rounds: int = 12,
              tolerance: float = 1e-3, prior_cases: float = 10.0, least_hits: float = 0.001) -> VoteModel:
    """Estimate the model from the vote columns ``votes`` of all ``cases``.

    ``start`` breaks the symmetry between true and false: by default most cases are true and
    rules are right four times in five. Its rates also count as ``prior_cases`` further votes, so
    that a rule which never votes, or an empty table, keeps them. ``least_hits`` is a lower bound
    for rules known to fault hardly any true case.
    """
    model = start or VoteModel(0.8, (0.8,) * len(votes), (0.8,) * len(votes))
    first = model
    patterns = [(tuple(row[:-1]), row[-1]) for row in cases.groupBy(*votes).agg(F.count(F.lit(1))).collect()]
    n = sum(count for _, count in patterns)

    def rate(part: float, whole: float, before: float, least: float = 0.001) -> float:
        return min(0.999, max(least, (part + prior_cases * before) / (whole + prior_cases)))

    for _ in range(rounds):
        shares = [(pattern, count, count * model.share_true(pattern)) for pattern, count in patterns]

        def total(rule: int, side: bool, only: int | None = None) -> float:
            """Cases on one side that the rule votes on, or on which it casts the vote ``only``."""
            return sum(true if side else count - true for pattern, count, true in shares
                       if pattern[rule] is not None and only in (None, pattern[rule]))

        new = VoteModel(
            rate(sum(true for *_, true in shares), n, first.prior),
            tuple(rate(total(i, True, 1), total(i, True), first.hits[i], least_hits) for i in range(len(votes))),
            tuple(rate(total(i, False, 0), total(i, False), first.rejects[i]) for i in range(len(votes))))
        change = max(abs(a - b) for a, b in zip((new.prior, *new.hits, *new.rejects), (model.prior, *model.hits, *model.rejects)))
        model = new
        if change < tolerance:
            break
    return model


def vote(yes: Column, no: Column) -> Column:
    """1 where ``yes`` holds, else 0 where ``no`` holds, else null."""
    return F.when(yes, F.lit(1)).when(no, F.lit(0))
