"""What the corpus jobs return for a folder of tables, against plain computations.

All texts, credentials and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re
import struct
from collections import Counter

import pytest
import tiktoken
import xxhash

import corpus_pipeline
from logweave.llm import byte_bpe, personal_data, quality_rules, repeated_passages, secret_scan, simhash, source_mix, staging, toxicity
from tests.llm.test_corpus_operators import PERSONAL, TOKENIZERS, plain_personal_data, prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def texts():
    rng, shared = random.Random(11), prose(60, 77)
    found = [None, "", " \n", "one two", "word " * 200, "a b c\na b c\n\n a b c\nx#y$ 50% |z|"]
    found += [f"{prose(40 + 9 * i, i)}\n{shared if i % 3 == 0 else ''} {''.join(rng.choice(PERSONAL) for _ in range(i))}" for i in range(40)]
    found += [f"{prose(80, 500)} secret: abcdef12345 AKIA{'Q' * 20} {'0f' * 14} é token='x' API_KEY=\"zz.zz.zz\"", prose(80, 501), prose(80, 501) + " !"]
    return found


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(path / "documents.parquet"))
    return str(path)


def by_id(found):
    return {r["doc_id"]: r for r in found.collect()}


def test_quality_measures(spark, folder):
    for i, r in by_id(quality_rules.document_quality(spark, folder)).items():
        text = texts()[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for at, t in enumerate(zip(words, words[1:], words[2:])) if threes[t] > 1 for j in (at, at + 1, at + 2)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r["base_failed"] and r["kept"])


def test_secret_digests(spark, folder):
    rules = [("assign", r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
             ("access", r"(AKIA[A-Z0-9]+)", 20), ("hex", r"([0-9a-f]+)", 24)]
    for i, r in by_id(secret_scan.document_secrets(spark, folder)).items():
        spans = sorted((m.start(), k, m.end()) for k, (_, p, n) in enumerate(rules) for m in re.finditer(p, texts()[i] or "") if len(m[1]) >= n)
        assert r["base_sha256"] == sha(",".join(f"{rules[k][0]}:{a}:{b}" for a, k, b in spans))
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for _, k, _ in spans) for kind in range(3)]


def test_personal_data_digests(spark, folder):
    for i, r in by_id(personal_data.document_personal_data(spark, folder)).items():
        spans = plain_personal_data(texts()[i] or "")
        assert r["base_sha256"] == sha(",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans))
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(k == kind for k, _, _ in spans) for kind in range(4)]


def test_passage_digests(spark, folder):
    words = [(t or "").split() for t in texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    for i, r in by_id(repeated_passages.document_repeated_passages(spark, folder)).items():
        gone = {j for at in range(len(words[i]) - 34) if seen[tuple(words[i][at:at + 35])] > 1 for j in range(at, at + 35)}
        assert r["n_removed"] == len(gone) and r["kept_sha256"] == sha(" ".join(w for j, w in enumerate(words[i]) if j not in gone))


def test_token_id_digests(spark, folder):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    codec = byte_bpe.BytePairCodec(open(path, "rb").read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={t: i for i, t in enumerate(codec.tokens)})
    for i, r in by_id(byte_bpe.document_byte_tokens(spark, folder, TOKENIZERS)).items():
        ids = library.encode_ordinary(texts()[i] or "")
        assert (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) == (len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha(texts()[i] or ""))


def test_fingerprints_and_components(spark, folder):
    prints = {}
    for i, text in enumerate(texts()):
        words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
        shingles = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[i] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            component[a] = min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    got = by_id(simhash.document_near_duplicates(spark, folder))
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", component[i]) for i, p in prints.items()}


def test_density_equals_a_plain_search():
    rng, words = random.Random(2), ["grim", "grimly", "tale", "fool", "foolish", "kind", "f00l", "a"]
    lexicon = toxicity.Lexicon({" grim ": 5.0, " fool": 3.0, " foolis": 4.0}, {" grim tale ", " kind fool "}, 1.0, -1.0)
    for _ in range(500):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(1, 30)))
        folded = toxicity.fold(text)
        excused = [(m.start(), m.start() + len(e) - 1) for e in lexicon.exceptions for m in re.finditer(f"(?={e})", folded)]
        total = 0.0
        for at in (m.start() for m in re.finditer(" (?=[a-z])", folded)):
            weights = [w for e, w in lexicon.weights.items() if folded.startswith(e, at)]
            total += max(weights, default=0.0) if not any(a <= at < b for a, b in excused) else 0.0
        assert lexicon.density(text) == pytest.approx(total / len(folded.split()) ** 0.5)


def test_blocks_go_to_the_highest_quotients(spark):
    rng = random.Random(9)
    rows = [(shard, pos, 0, float(rng.choice([40, 90, 500, 5000, 33.3]))) for shard in range(12) for pos in range(shard * 20, shard * 20 + shard + 1)]
    quotas = {r["pos"]: r["quota"] for r in source_mix.block_quotas(spark.createDataFrame(rows, "shard int, pos int, part int, share double")).collect()}
    for shard in range(12):
        shares = {pos: share for s, pos, _, share in rows if s == shard}
        block = max(1, min(16, min(shares.values()) // 2))
        blocks = dict.fromkeys(shares, 0)
        for _ in range(int(sum(shares.values()) / block + 0.5)):
            blocks[max(shares, key=lambda p: (shares[p] / (2 * blocks[p] + 1), -p))] += 1
        assert {p: quotas.get(p, 0) for p in shares} == {p: n * block for p, n in blocks.items()}


def test_staged_folders_go_once_nothing_reads_them(spark):
    first, second = (staging.staged(spark.range(3), label) for label in ("first", "second"))
    other = staging.staged(spark.range(3), "other")
    named = {name for name in staging.held_folders if not name.startswith("other")}
    staging.drop_staged(named, second.where("id > 0"))
    assert second.count() == other.count() == 3
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        first.collect()


def test_pipeline_runs_on_odd_tables(spark, folder, tmp_path):
    done = corpus_pipeline.run(spark, folder).collect()
    assert done and all(r["n_tokens"] * 4 == len(r["ids"]) for r in done)
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
