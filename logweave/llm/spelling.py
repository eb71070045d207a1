"""Spelling variants: words one letter apart, grouped under the spelling that is used most.

Two words that differ by one inserted, deleted or replaced letter hold almost the same letters: at
most one group of letters has a surplus and one a deficit. Words therefore stand in a trie by how
many letters of each group they hold, and a search from the root down spends one surplus and one
deficit. Words at the leaves it reaches are compared letter by letter.

The top of the trie is dealt out by Spark: words of equal length and equal first counts form a
section, and every word visits the few sections that its budget reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.joins import bounded_broadcast

# Letters that are frequent in European languages have a group each; others are dealt out among them.
FREQUENT = "etaoinsrhldcu"
GROUP = {letter: i for i, letter in enumerate(FREQUENT)}
# Levels of the trie that Spark deals out, below the length.
TOP = 3
# Words that a task holds in a trie; larger sections are cut into several tries.
TRIE_WORDS = 50_000
LEAF_WORDS = 4
TASK_WORDS = 10_000
LETTERS = r"[A-Za-zÀ-ÿ]"
SECTION = ["length", *(f"count{i}" for i in range(TOP))]


def document_words(docs: DataFrame, least_letters: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (doc_id, word) for every run of at least ``least_letters`` letters, A-Z in lower case.

    Letters are A-Z and those of the Latin-1 block. Null and empty texts have no words; repeated rows count each time.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text_col), capitals, capitals.lower()), F.lit(f"{LETTERS}{{{least_letters},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(runs).alias("word"))


def letter_counts(word: str) -> list[int]:
    """How many letters of each group the word holds."""
    counts = [0] * len(FREQUENT)
    for letter in word:
        counts[GROUP.get(letter, ord(letter) % len(FREQUENT))] += 1
    return counts


def one_edit_apart(word: str, other: str) -> bool:
    """Whether ``other``, of the same length or one letter shorter, takes exactly one edit."""
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    at = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(other))
    return word[at + 1:] == other[at:]


class CountTrie:
    """Words of one length by their letter counts, from level ``TOP`` on."""

    def __init__(self, words: list[tuple[str, int]]) -> None:
        self.root = self._node([(letter_counts(word), word, n) for word, n in words], TOP)

    def _node(self, entries: list, level: int) -> dict | list:
        if len(entries) <= LEAF_WORDS or level == len(FREQUENT):
            return entries
        branches: dict[int, list] = {}
        for entry in entries:
            branches.setdefault(entry[0][level], []).append(entry)
        return {count: self._node(part, level + 1) for count, part in branches.items()}

    def near(self, word: str, counts: list[int], budget: int) -> Iterator[tuple[str, int]]:
        """Words one edit from ``word``, each pair from one side only.

        ``budget`` is 2 while the other word may still have one letter more of some group and then
        one less of a later group, 1 while it may have one less, 0 when all further counts must agree.
        """
        open_nodes = [(self.root, TOP, budget)]
        while open_nodes:
            node, level, left = open_nodes.pop()
            if isinstance(node, list):
                for held, other, n in node:
                    # A leaf may come before the budget is spent; of two words as long, the lesser one finds the other.
                    if one_edit_apart(word, other) and (len(other) < len(word) or (held, other) > (counts, word)):
                        yield other, n
                continue
            same = node.get(counts[level])
            if same is not None:
                open_nodes.append((same, level + 1, left))
            if left:
                moved = node.get(counts[level] + (1 if left == 2 else -1))
                if moved is not None:
                    open_nodes.append((moved, level + 1, left - 1))


def _section_moves() -> list[tuple[int, ...]]:
    """Changes of (length, first counts) that the budget allows, as in ``CountTrie.near``."""
    reached = [((0,), 2), ((-1,), 1)]
    for _ in range(TOP):
        reached = [((*move, step), left - abs(step)) for move, left in reached
                   for step in ((0,) if not left else (0, 1) if left == 2 else (0, -1))]
    return [move for move, _ in reached]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Return every pair (a, a_n, b, b_n) of words one edit apart, once, from distinct (word, n)."""
    spark = vocabulary.sparkSession

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            keys = [(len(word), *letter_counts(word)[:TOP]) for word in words]
            columns = [pa.array(c, pa.int32()) for c in zip(*keys)] if keys else [pa.array([], pa.int32())] * len(SECTION)
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), *columns], names=["word", "n", *SECTION])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, trie = None, [], None
        for batch in batches:
            found = []
            for *at, home, word, n in zip(*(batch.column(c).to_pylist() for c in (*SECTION, "part", "home", "word", "n"))):
                if at != key:
                    key, members, trie = at, [], None
                if home:
                    members.append((word, n))
                    continue
                trie = trie or CountTrie(members)
                counts = letter_counts(word)
                spent = sum(abs(a - b) for a, b in zip(counts, at[1:-1]))
                found.extend((word, n, other, m) for other, m in trie.near(word, counts, 2 - (at[0] < len(word)) - spent))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["a", "a_n", "b", "b_n"])

    placed = vocabulary.select("word", "n").mapInArrow(place, "word string, n long, " + ", ".join(f"{c} int" for c in SECTION)).checkpoint()
    sizes = placed.groupBy(*SECTION).agg(F.ceil(F.count(F.lit(1)) / TRIE_WORDS).cast("int").alias("parts")).checkpoint()
    sizes = bounded_broadcast(sizes)
    homes = placed.join(sizes, SECTION).select(
        *SECTION, F.pmod(F.hash("word"), "parts").alias("part"), F.lit(True).alias("home"), "word", "n")
    moves = F.array(*(F.struct(*((F.col(c) + F.lit(step)).alias(c) for c, step in zip(SECTION, move))) for move in _section_moves()))
    visits = (placed.select(F.explode(moves).alias("to"), "word", "n").select("to.*", "word", "n").join(sizes, SECTION)
              .select(*SECTION, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(False).alias("home"), "word", "n"))
    tasks = max(spark.sparkContext.defaultParallelism, placed.count() // TASK_WORDS)
    # A section's own words come first, so that its trie stands before others are looked up in it.
    return (homes.unionByName(visits).repartition(tasks, *SECTION, "part")
            .sortWithinPartitions(*SECTION, "part", F.desc("home")).mapInArrow(search, "a string, a_n long, b string, b_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Return (word, root): where one gets from ``word`` by following (word, form) to the end.

    Each step joins the table with itself and doubles the distance. Links must not form a circle.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n), one row for each distinct word.

    ``words`` has a row for each occurrence in column ``word``. Words with fewer than ``least_letters``
    letters or ``least_count`` occurrences (``n``) are left out. ``n_near`` counts the words that
    differ by one inserted, deleted or replaced letter. ``form`` is the one of them that occurs most,
    if it is at least ``times`` (above 1) as frequent as the word itself; ties go to the smallest in
    code-point order. ``root`` is found by following forms to the last; it is the word itself if it has none.

    Null and empty words are ignored, as are other columns. An empty table gives an empty result.
    """
    vocabulary = (words.where(F.char_length("word") >= max(1, least_letters)).groupBy("word")
                  .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count).checkpoint())

    def side(word: str, other: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.struct((-F.col(f"{other}_n")).alias("rank"), F.col(other).alias("form")).alias("best"))

    both = near_words(vocabulary).select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("pair")).select("pair.*")
    nearest = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.rank") >= times * F.col("n")
    judged = vocabulary.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")).checkpoint()
    roots = last_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
