"""Find leaked credentials in document texts with one automaton for all rules.

The rules' regular expressions are compiled together: subset construction makes one
deterministic automaton over bytes, minimisation shrinks it, and a single pass over a text
tells whether any rule matches. Only texts with a match are traced again for its end, and a
small reversed automaton per rule then finds where the match starts.
"""

from __future__ import annotations

import functools
import operator
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.sources.tables import read_table

ANY_BYTE = frozenset(range(256))


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``pattern`` must be a fixed head and, if it may grow, end in one repeated
    class, so that its longest match from a start is the one a regex engine finds. ``shortest``
    bounds the whole match, or the assigned value if ``assigned``; shorter matches are dropped.
    """

    kind: str
    pattern: str
    shortest: int = 0
    assigned: bool = False
    any_case: bool = False


RULES = (
    Rule("assign", r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, True, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{8,}", 24),
    Rule("private_key", r"-----BEGIN (?:RSA |EC |DSA |OPENSSH )?PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)


class Machine:
    """States and byte edges of a nondeterministic automaton, built from parsed expressions."""

    def __init__(self) -> None:
        self.edges: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.free: dict[int, list[int]] = defaultdict(list)
        self.n = 0

    def state(self) -> int:
        self.n += 1
        return self.n - 1

    def add(self, rule: Rule) -> tuple[int, int]:
        """Add a rule; return its first and last state."""
        first = self.state()
        return first, self._sequence(re._parser.parse(rule.pattern), first, rule.any_case)

    def _sequence(self, items, at: int, any_case: bool) -> int:
        for op, value in items:
            at = self._item(str(op), value, at, any_case)
        return at

    def _item(self, op: str, value, at: int, any_case: bool) -> int:
        if op in ("LITERAL", "IN"):
            accepted = _byte_set([(op, value)] if op == "LITERAL" else value)
            if any_case:
                accepted |= {ord(chr(b).swapcase()) for b in accepted if chr(b).isascii() and chr(b).isalpha()}
            end = self.state()
            self.edges[at].append((frozenset(accepted), end))
            return end
        if op == "SUBPATTERN":
            return self._sequence(value[3], at, any_case)
        if op == "BRANCH":
            end = self.state()
            for option in value[1]:
                self.free[self._sequence(option, at, any_case)].append(end)
            return end
        if op == "MAX_REPEAT":
            least, most, body = value
            for _ in range(least):
                at = self._sequence(body, at, any_case)
            end = self.state()
            if str(most) == "MAXREPEAT":
                again = self.state()
                self.free[at].append(again)
                self.free[self._sequence(body, again, any_case)].append(again)
                at = again
            else:
                for _ in range(most - least):
                    self.free[at].append(end)
                    at = self._sequence(body, at, any_case)
            self.free[at].append(end)
            return end
        raise ValueError(f"a rule uses {op}, which the automaton does not support")

    def reversed(self) -> Machine:
        other = Machine()
        other.n = self.n
        for a, out in self.edges.items():
            for accepted, b in out:
                other.edges[b].append((accepted, a))
        for a, out in self.free.items():
            for b in out:
                other.free[b].append(a)
        return other

    def closure(self, states) -> frozenset[int]:
        seen, rest = set(states), list(states)
        while rest:
            for b in self.free[rest.pop()]:
                if b not in seen:
                    seen.add(b)
                    rest.append(b)
        return frozenset(seen)


def _byte_set(items) -> set[int]:
    out: set[int] = set()
    for op, value in items:
        out |= set(range(value[0], value[1] + 1)) if str(op) == "RANGE" else {value}
    if out - set(range(128)):
        raise ValueError("rules match ASCII characters only")
    return out


class Automaton:
    """A minimal deterministic automaton as one flat transition array over byte classes.

    ``accepts`` holds, by state, the last states of ``goals`` that the state stands for. States
    that accept come last, so a scan tells them by comparing numbers.
    """

    def __init__(self, machine: Machine, starts: list[int], goals: list[int]) -> None:
        classes: dict[tuple, int] = {}
        sets = sorted({s for out in machine.edges.values() for s, _ in out}, key=sorted)
        self.classes = bytes(classes.setdefault(tuple(b in s for s in sets), len(classes)) for b in range(256))
        member = {c: self.classes.index(c) for c in range(len(classes))}

        first = machine.closure(starts)
        numbers, table, rest = {first: 0}, [], [first]
        for states in rest:
            row = []
            for c in range(len(classes)):
                to = machine.closure({b for a in states for accepted, b in machine.edges[a] if member[c] in accepted})
                if to not in numbers:
                    numbers[to] = len(numbers)
                    rest.append(to)
                row.append(numbers[to])
            table.append(row)
        accepts = [tuple(k for k, goal in enumerate(goals) if goal in states) for states in rest]

        # Moore's minimisation: split blocks until equal states behave alike for every class.
        block, n_blocks = accepts, 0
        while True:
            names: dict[tuple, int] = {}
            split = [names.setdefault((block[s], *(block[t] for t in table[s])), len(names)) for s in range(len(table))]
            if len(names) == n_blocks:
                break
            block, n_blocks = split, len(names)
        chosen = {}
        for s, b in enumerate(split):
            chosen.setdefault(b, s)
        order = sorted(chosen, key=lambda b: bool(accepts[chosen[b]]))
        place = {b: i for i, b in enumerate(order)}
        self.width = len(classes)
        self.next = [place[split[t]] * self.width for b in order for t in table[chosen[b]]]
        self.accepts = [accepts[chosen[b]] for b in order]
        self.first = place[split[0]] * self.width
        self.accepting = sum(not a for a in self.accepts) * self.width


class Scanner:
    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        machine = Machine()
        ends = [machine.add(rule) for rule in rules]
        anywhere = machine.state()
        machine.edges[anywhere].append((ANY_BYTE, anywhere))
        machine.free[anywhere].extend(first for first, _ in ends)
        self.forward = Automaton(machine, [anywhere], [last for _, last in ends])
        self.linked = None
        self.backward = []
        for rule in rules:
            one = Machine()
            first, last = one.add(rule)
            self.backward.append(Automaton(one.reversed(), [last], [first]))

    def _rows(self) -> list:
        """The transition array as linked rows: stepping is one index operation. Accepting rows
        lead only to themselves here, so the last row of a text tells whether anything matched."""
        automaton = self.forward
        rows = [[None] * automaton.width for _ in automaton.accepts]
        for s, row in enumerate(rows):
            at = s * automaton.width
            row[:] = [row] * automaton.width if automaton.accepts[s] else [
                rows[t // automaton.width] for t in automaton.next[at:at + automaton.width]]
        return rows[automaton.first // automaton.width]

    def matches(self, data: bytes) -> bool:
        """Whether any rule's pattern occurs: the one pass that every text gets."""
        if self.linked is None:
            self.linked = self._rows()
        last = functools.reduce(operator.getitem, data.translate(self.forward.classes), self.linked)
        return last[0] is last and last is not self.linked

    def _ends(self, data: bytes) -> dict[int, list[int]]:
        """By rule, where runs of accepting positions end."""
        automaton = self.forward
        step, at, accepting = automaton.next, automaton.first, automaton.accepting
        found = []
        for i, c in enumerate(data.translate(automaton.classes)):
            at = step[at + c]
            if at >= accepting:
                found.append((i + 1, at))
        ends: dict[int, list[int]] = defaultdict(list)
        for end, at in found:
            for rule in automaton.accepts[at // automaton.width]:
                if ends[rule] and ends[rule][-1] == end - 1:
                    ends[rule][-1] = end
                else:
                    ends[rule].append(end)
        return ends

    def _start(self, rule: int, data: bytes, end: int, least: int) -> int | None:
        """The first start, from ``least`` on, of a match of ``rule`` that ends at ``end``."""
        automaton, start = self.backward[rule], None
        step, at = automaton.next, automaton.first
        dead = None
        for i in range(end - 1, least - 1, -1):
            now = step[at + automaton.classes[data[i]]]
            if now >= automaton.accepting:
                start = i
            elif now == at:
                # A state that leads only to itself can accept nothing more.
                if dead is None:
                    dead = {s * automaton.width for s in range(len(automaton.accepts)) if all(
                        t == s * automaton.width for t in automaton.next[s * automaton.width:(s + 1) * automaton.width])}
                if now in dead:
                    break
            at = now
        return start

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """(kind, start, end) by start, then by the rules' order; offsets in characters, end exclusive."""
        data, out = text.encode(), []
        if not self.matches(data):
            return out
        for k, ends in self._ends(data).items():
            rule, done = self.rules[k], 0
            for end in ends:
                start = self._start(k, data, end, done)
                if start is None:
                    continue
                done = end
                match = data[start:end]
                if rule.assigned:
                    value = re.split(rb"[:=]", match, maxsplit=1)[1].lstrip(b" ")
                    match = value[1:] if value[:1] in (b'"', b"'") else value
                if len(match) >= rule.shortest:
                    out.append((start, k, end))
        at, characters, places = 0, 0, {}
        for i in sorted({i for start, _, end in out for i in (start, end)}):
            characters += len(data[at:i].decode())
            at, places[i] = i, characters
        return [(self.rules[k].kind, places[start], places[end]) for start, k, end in sorted(out)]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Return (doc_id, spans), one row per input row.

    ``spans`` lists (kind, start, end) in text order; matches of one kind do not overlap, those of
    different kinds may. Offsets count characters and ``end`` is exclusive.

    A null text counts as empty (no spans), a null id stays null, repeated rows each get their row,
    an empty table gives an empty result, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Scanner(rules))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = shared.value
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), span)) for span in scanner.spans(text.as_py())]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], names=["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three main kinds, a digest of their places, and
    the places of all kinds as ``kind:start:end`` joined by commas."""
    main = [rule.kind for rule in RULES[:3]]
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def of_kind(kind: str):
        return F.filter("spans", lambda span: span["kind"] == kind)

    def places(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in main),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(*main))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"))
