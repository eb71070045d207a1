"""Corpus operators against brute force, exact round trips and defined results for odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

import os
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.llm import (byte_bpe, components, personal_data, quality_rules, repeated_passages, secret_scan, simhash,
                          source_mix, token_counts, toxicity, vector_search)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, n_tokens string, digest string, bits string, spans string, row string, m string"
WORDS = ["alpha", "beta", "gamma", "delta", "Éa", "don't", "x1", "😀", "the", "of"]


def prose(n, seed=0):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n)) + "."


TEXTS = [None, "", " \n ", "One. two\nthree", prose(400), prose(400), prose(5000, 1), "a" * 3000, "tab\tand  spaces \n\n here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 2}" if i else None) for i, t in enumerate(TEXTS)] + [(None, "no id at all", "s0"), (4, TEXTS[4], "s0")]
    return spark.createDataFrame([(*r, *("clash",) * 6) for r in rows], SCHEMA)


def check_shape(result, docs):
    """One row per row, and none for an empty table."""
    assert result(docs).count() == docs.count()
    assert result(docs.limit(0)).count() == 0


def test_token_counts_match_the_library_and_use_the_cache(spark, docs, tmp_path):
    path, cache = os.path.join(TOKENIZERS, "word_bpe_49k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in token_counts.count_tokens(docs, path, cache).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i]["n_bytes"] == len((text or "").encode())
    stored = spark.read.parquet(cache).count()
    assert stored == len({" ".join((t or "").split()) for t in [*TEXTS, "no id at all"]})
    check_shape(lambda d: token_counts.count_tokens(d, path, cache), docs)
    assert spark.read.parquet(cache).count() == stored


def test_special_strings_count_as_the_library_counts_them(spark, tmp_path):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    text = "a<|endoftext|>b <|ENDOFTEXT|> it's  Ünïcode\x0bΣΑΣ 123"
    got = token_counts.count_tokens(spark.createDataFrame([(1, text)], "doc_id long, text string"), path, str(tmp_path / "c")).first()
    assert got["n_tokens"] == len(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids)


def test_bpe_matches_the_library_and_round_trips(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    codec = byte_bpe.BytePairCodec(open(path, "rb").read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(codec.tokens)})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).where("doc_id IS NOT NULL").collect()
    for r in rows:
        text = TEXTS[r["doc_id"]] or ""
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r["decoded"]).decode() == text
    check_shape(lambda d: byte_bpe.encode_texts(d, path), docs)


def test_perfect_hash_is_minimal():
    keys = [str(i).encode() for i in range(5000)]
    table = byte_bpe.PerfectHash(keys)
    assert sorted(table.slots) == list(range(5000))
    assert all(table.find(k) == i for i, k in enumerate(keys)) and table.find(b"other") == -1


def test_secrets_match_regular_expressions(docs):
    scanner, rng = secret_scan.Scanner(secret_scan.RULES), random.Random(5)
    parts = ["token", "secret", "API_key", "=", ":", " ", "'", '"', "abc", "é", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", ".", "\n"]
    rules = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(25)))
        want = sorted((m.start(), k, m.end()) for k, (_, p, n) in enumerate(rules) for m in re.finditer(p, text) if len(m[1]) >= n)
        assert [s for s in scanner.spans(text) if s[0] in ("assign", "access", "hex")] == [(rules[k][0], a, b) for a, k, b in want]
    check_shape(secret_scan.find_secrets, docs)


def test_toxicity_learns_words_folds_disguises_and_spares_exceptions(spark, docs):
    rows = [(f"{prose(30, i)} {'you grobnik fool' if i % 3 == 0 else 'kind grobnik flower' if i % 3 == 1 else ''}", int(i % 3 == 0))
            for i in range(300)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert lexicon.score("what a fool you are") > 0.3 and lexicon.score("what a f00l you are") > 0.3
    assert lexicon.score("what a day this is") < 0.3 and lexicon.score("") < 0.3
    spared = toxicity.Lexicon({" grim ": 5.0}, {" grim tale "}, 1.0, -1.0)
    assert spared.density("a grim tale") == 0 < spared.density("a grim man")
    check_shape(lambda d: toxicity.score_toxicity(d, lexicon), docs)
    assert toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int")).score("fool") <= 0.5


def test_labelled_sample_is_bounded_and_joins_each_label_once(spark, docs):
    table = spark.createDataFrame([(i, f"text {i}") for i in range(2000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(2000)] + [(0, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.labelled_sample(table, labels).collect()
    assert len(rows) == 2000 and {r["toxic"] for r in rows if r["text"] == "text 0"} == {1}
    assert 300 < toxicity.labelled_sample(table, labels, 400).count() < 500
    assert toxicity.labelled_sample(docs, labels.limit(0)).count() == 0


def test_quality_measures_and_verdicts(spark, docs):
    junk = [(100 + i, " ".join(f"{w}###" for w in prose(80, i).split())) for i in range(20)]
    good = [(200 + i, f"{prose(20, i)} {prose(20, i + 50)} {prose(30, i + 90)}") for i in range(80)]
    judged = quality_rules.judge_quality(spark.createDataFrame(junk + good, "doc_id long, text string")).collect()
    assert all(r["kept"] == (r["doc_id"] >= 200) for r in judged)
    stay = quality_rules.good_documents(spark.createDataFrame([(*r, "x") for r in junk + good], "doc_id long, text string, m string"))
    assert stay.columns == ["doc_id", "text", "m"] and sorted(r["doc_id"] for r in stay.collect()) == [i for i, _ in good]
    for r in quality_rules.judge_quality(docs).where("doc_id IS NOT NULL").collect():
        words = (TEXTS[r["doc_id"]] or "").encode().split()
        threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(threes)
        covered = {j for i, t in enumerate(threes) if seen[t] > 1 for j in (i, i + 1, i + 2)}
        assert (r["m"]["n_words"], r["m"]["n_repeat_words"]) == (len(words), len(covered))
    check_shape(quality_rules.judge_quality, docs)


def test_mix_meets_targets_and_is_repeatable(spark, docs):
    rows = [(i, prose(20 + i % 50, i), f"s{i % 7}" if i % 3 else "hot") for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = source_mix.mix_sources(table, shard_words=3000)
    sums = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert abs(sum(r["target"] for r in sums) - sum(r["size"] for r in sums)) < 1
    assert all(abs(r["taken"] - r["target"]) <= 0.02 * r["target"] and r["target"] <= 3 * r["size"] for r in sums)
    assert mixed.where("taken > 3 * size OR taken < 0").count() == 0
    assert sorted(mixed.collect()) == sorted(source_mix.mix_sources(table.repartition(5), shard_words=3000).collect())
    check_shape(source_mix.mix_sources, docs)
    out = source_mix.mixed_documents(table)
    assert sum(len(r["text"].split()) for r in out.collect()) == source_mix.mix_sources(table).agg(F.sum("taken")).first()[0]


def test_tiny_sources_get_their_share_beside_a_large_one(spark):
    rows = [(0, prose(3000), "large"), *((i, "two words", f"s{i:03}") for i in range(1, 400))]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r["size"] for r in mixed) == 3798
    assert all(abs(r["taken"] - r["target"]) <= 1 + 0.02 * r["target"] for r in mixed)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text):
    """The sure spans by regular expressions alone: (kind, start, end) by kind, then start."""
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [(k, m.start(), m.end()) for k, (pattern, valid) in enumerate(rules) for m in re.finditer(pattern, text) if valid(m[0])]


PERSONAL = ["a.b@x.com", "+1 (319) 555-5132", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111 1111 1111 1112", "(555) 123-4567",
            "123-45-6789", " call ", "é", " order ", "; ", ".", "-", "7", "@"]


def test_personal_data_matches_regular_expressions(spark, docs):
    text = "mail a.b@x.com, call +1 (319) 555-5132 or 10.0.0.1; 999.1.1.1 card 4111 1111 1111 1111 é 4111 1111 1111 1112"
    rng = random.Random(8)
    texts = [text, *("".join(rng.choice(PERSONAL) for _ in range(rng.choice([5, 20, 900]))) for _ in range(150))]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert [(s["kind"], s["start"], s["end"]) for s in r["sure"]] == plain_personal_data(texts[r["doc_id"]])
        spans = [tuple(s) for s in r["spans"]]
        assert spans == sorted(spans) and {(k, a, b) for a, k, b in spans} >= {tuple(s)[:3] for s in r["sure"]}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted_documents(spark.createDataFrame([*enumerate(texts), (-2, None)], "doc_id long, text string")).collect()}
    assert clean[0].startswith("mail <email>, call <phone> or <ip>;") and clean[-2] is None
    for r in found:
        out, at = "", 0
        for start, kind, end in (tuple(s) for s in r["spans"]):
            out += texts[r["doc_id"]][at:start] + f"<{personal_data.KINDS[kind]}>" if start >= at else ""
            at = max(at, end)
        assert clean[r["doc_id"]] == out + texts[r["doc_id"]][at:]
    check_shape(personal_data.find_personal_data, docs)


def seconds(work, *args):
    begun = time.perf_counter()
    work(*args)
    return time.perf_counter() - begun


def test_time_grows_with_the_length_of_a_text_full_of_matches(spark):
    half = "token: abcdef12345 é call (555) 123-4567 or a.b@x.com grim tale grim " * 8000  # about 0.5 MB
    scanner = secret_scan.Scanner(secret_scan.RULES)
    lexicon = toxicity.Lexicon({" grim ": 5.0}, {" grim tale "}, 1.0, -1.0)

    def private(text):
        personal_data.redacted_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()

    private("warm up")
    for work in (scanner.spans, lexicon.density, private):
        assert seconds(work, half * 2) < 3 * seconds(work, half) + 1


def test_repeated_passages_match_brute_force(spark, docs):
    shared = prose(60, 99)
    texts = [f"{prose(50, i)} {shared if i % 4 == 0 else ''} {prose(40, i + 500)}" for i in range(40)] + [shared + " " + shared]
    seen = Counter(tuple(t.split()[i:i + 35]) for t in texts for i in range(len(t.split()) - 34))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in repeated_passages.remove_repeated(table).collect():
        words = texts[r["doc_id"]].split()
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    check_shape(repeated_passages.remove_repeated, docs)


def check_passages(found, texts):
    """Compare what is left of each text with a plain search for windows that occur twice."""
    split = [t.split() for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    rows = found.collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split[r["doc_id"]]
        gone = {j for i in range(len(words) - 34) if seen[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert (r["n_removed"], r["kept"]) == (len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))


@pytest.mark.parametrize("frequent", [repeated_passages.FREQUENT, 3])
def test_passages_around_common_phrases(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    phrase, passage = prose(30, 1), prose(45, 2)
    texts = [f"{prose(20 + i, i + 10)} {phrase} {passage if i % 5 == 0 else ''} {prose(30, i % 9 + 900)}" for i in range(60)]
    texts += ["same " * 90, "one two " * 40, "same " * 36 + phrase, passage, " ".join(passage.split()[:35]), " ".join(passage.split()[:34])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    check_passages(repeated_passages.remove_repeated(table), texts)


def test_passages_of_a_corpus_that_repeats_throughout_take_little_disk(spark, tmp_path):
    texts = [prose(400, i) for i in range(2000)] * 2
    for part in range(2):  # Copies lie in different files, so no task sees both.
        rows = list(enumerate(texts))[part * 2000:part * 2000 + 2000]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / f"part={part}"))

    def shuffled():
        folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
        return {f: f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    before = shuffled()
    found = repeated_passages.remove_repeated(spark.read.parquet(str(tmp_path)))
    assert found.agg(F.sum(F.col("n_words") - F.col("n_removed"))).first()[0] == 0
    assert sum(size for f, size in shuffled().items() if f not in before) < 3 * sum(map(len, texts))


def test_close_pairs_and_components_match_brute_force(spark, docs):
    rng = random.Random(3)
    bits = {0}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(5):
            bits.add(value)
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    found = simhash.close_pairs(spark.createDataFrame([(b,) for b in signed], "bits long"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (None, 3), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}
    check_shape(simhash.near_duplicates, docs)


def test_one_row_of_each_group_of_copies_stays(spark, docs):
    rows = [(5, "same words here", "a"), (3, "Same words  here", "b"), (3, "same words here", "b"), (None, "same words here", "c"),
            (None, "nobody named this", "d"), (None, "nobody named this", "d"), (8, None, "e"), (9, "", "f"), (1, prose(90), "g")]
    table = spark.createDataFrame(rows, "doc_id long, text string, place string")
    kept = simhash.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r["doc_id"] or 0, r["place"]) for r in kept.collect()) == [(0, "d"), (1, "g"), (3, "b"), (8, "e")]
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, (rng.normal(size=8) if i % 3 else np.ones(8) / 3).astype("float32").tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = np.floor(np.array([v for _, v in vectors]) * 64).astype(int)
    got = {}
    for r in sorted(vector_search.top_k(table.where("vec_id % 20 = 0"), table, 20, query_block=4).collect()):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 300, 20))
    for q, found in got.items():
        scores = whole @ whole[q]
        assert found == [(int(i), int(scores[i])) for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
    assert vector_search.top_k(table.limit(0), table, 20).count() == 0
    twice = vector_search.top_k(table.where("vec_id % 20 = 0").union(table.where("vec_id % 20 = 0")), table.union(table), 20, query_block=4)
    assert twice.count() == 300 and "Union" not in twice._jdf.queryExecution().optimizedPlan().toString()
    for q, found in got.items():
        want = [(rank, *pair) for rank, pair in enumerate((p for p in found[:10] for _ in range(2)), 1)]
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in twice.where(F.col("query_id") == q).collect()) == want
