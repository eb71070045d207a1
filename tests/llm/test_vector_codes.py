"""Vector codes against plain k-means on each part."""

import numpy as np
from pyspark.sql import functions as F

from logweave.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(ids, vectors, parts=8, entries=16, rounds=6, scale=4096):
    pieces = np.floor(np.array(vectors, np.float32).astype(float) * scale).astype(np.int64).reshape(len(ids), parts, -1)
    books = pieces[[ids.index(i) for i in sorted(set(ids))[:entries]]].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = ((pieces[:, :, None] - books) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if not left:
            return codes, distances.min(axis=2).sum(axis=1), books
        for p in range(parts):
            for e in set(codes[:, p]):
                chosen = pieces[codes[:, p] == e, p]
                books[p, e] = chosen.sum(axis=0) // len(chosen)


def test_codes_errors_and_codebooks_equal_plain_k_means(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 32))
    # Coarse steps make equal distances common; a third of the rows are copies.
    vectors = [np.round(centres[i % 12] + rng.normal(size=32) / 3, 1).tolist() if i % 3 else [0.1] * 32 for i in range(900)]
    ids = [(i * 7) % 850 for i in range(900)]
    for i, vec_id in enumerate(ids):
        vectors[i] = vectors[ids.index(vec_id)]
    odd = [(9000, None, 1, "x"), (-1, [None] * 32, 1, "x"), (-2, [float("nan")] * 32, 1, "x"), (-3, [float("inf")] + [0.0] * 31, 1, "x")]
    table = spark.createDataFrame([(i, v, i % 4 or None, "x") for i, v in zip(ids, vectors)] + odd, SCHEMA).repartition(5)
    coded, books = vector_codes.compress_vectors(table, carry=["label"])
    codes, errors, want_books = brute_force(ids, vectors)
    assert (books == want_books).all()
    want = sorted((i, i % 4 or -1, code.astype("u1").tobytes(), int(e)) for i, code, e in zip(ids, codes, errors))
    assert sorted((r["id"], r["label"] or -1, bytes(r["code"]), r["error"]) for r in coded.collect()) == want


def test_bounds_save_searches_and_keep_results():
    rng = np.random.default_rng(5)
    centres = rng.integers(-3000, 3000, size=(16, 4))
    v = (centres[rng.integers(0, 16, 4000)] + rng.integers(-200, 200, size=(4000, 4))).astype(np.int32)
    books = vector_codes.Codebooks([v[None, :16].astype(np.int64)])
    state = [np.zeros((len(v), 1), np.uint8), np.full((len(v), 1), -np.inf), np.zeros((len(v), 1), np.uint8)]
    searched = []
    for number in range(12):
        errors = books.assign(v, *state)
        distances = ((v[:, None].astype(np.int64) - books.now[0]) ** 2).sum(axis=2)
        assert (state[0][:, 0] == distances.argmin(axis=1)).all() and (errors[:, 0] == distances.min(axis=1)).all()
        searched.append(int((state[2] == number).sum()))
        sums = np.zeros((16, 4), np.int64)
        np.add.at(sums, state[0][:, 0], v)
        flat = np.concatenate([sums.ravel(), np.bincount(state[0][:, 0], minlength=16)])
        books = books.moved({i: int(x) for i, x in enumerate(flat) if x})
    assert searched[0] == len(v) and searched[-1] < len(v) / 4


def test_few_rows_odd_lengths_and_no_rows(spark):
    rows = [(1, [1.0, 2.0], None, "x"), (1, [1.0, 2.0], 2, "x"), (None, [3.0], 3, "x"), (5, [], 3, "x"), (6, [1e30] * 9, 3, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    coded, books = vector_codes.compress_vectors(table)
    assert books.shape == (8, 3, 2)
    assert sorted((r["id"] or 0, r["code"][0]) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (5, 1), (6, 2)]
    assert vector_codes.compress_vectors(table.limit(0))[0].count() == 0
    assert vector_codes.compress_vectors(table.where(F.col("vec_id").isNull()))[0].count() == 1
