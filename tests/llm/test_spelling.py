"""Spelling variants against a plain search over all pairs of words."""

import random
import re
from collections import Counter

from logweave.llm import spelling


def edits(a, b):
    """Plain edit distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def brute_force(words, least_letters=6, least_count=5, times=5):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= least_letters).items() if n >= least_count}
    near = {w: [o for o in counts if abs(len(o) - len(w)) < 2 and edits(w, o) == 1] for w in counts}
    best = {w: min(others, key=lambda o: (-counts[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if counts[o] >= times * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_equal_brute_force(spark, monkeypatch):
    # Small tries, so that a section is cut into several.
    monkeypatch.setattr(spelling, "TRIE_WORDS", 7)
    rng = random.Random(4)
    stems = ["colour", "harbour", "kitten", "élèves", "straße", "aaaaaa", "vocabulary", "abcdef", "x" * 60, "zzzzzzz"]
    words = [None, "", "short"] * 9 + stems * 150
    for _ in range(400):
        word = rng.choice(stems)
        for _ in range(rng.choice([1, 1, 2])):
            at = rng.randrange(min(len(word), 12))
            word = word[:at] + rng.choice(["", rng.choice("aeiouxyzéß"), word[at] + rng.choice("aeé")]) + word[at + 1:]
        words += [word] * rng.choice([1, 5, 6, 28, 30, 31])
    table = spark.createDataFrame([(w, "clash") for w in words], "word string, n string")
    got = spelling.spelling_variants(table).collect()
    assert {tuple(r) for r in got} == brute_force(words) and len(got) == len(brute_force(words))
    assert any(r["form"] and r["root"] != r["form"] for r in got)
    assert spelling.spelling_variants(table.limit(0)).count() == 0


def test_words_are_whole_runs_of_letters(spark):
    texts = [None, "", "Straße ÉCOLES don't abcdefG1hijklm", "A" * 100_000 + " naïveté", "a-b x_abcdef×y"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6]
    assert sorted(tuple(r) for r in spelling.document_words(docs).collect()) == sorted(want)
