"""Codes of vectors against the same rounds with every distance computed.

All vectors are made up for these tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from portstar.llm import queries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string"


def _plain(rows, parts=16, entries=64, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((key, v) for key, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    whole = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v in kept]).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()

    def assigned():
        return ((whole[:, :, None, :] - books[None]) ** 2).sum(3)

    for _ in range(rounds):
        codes = assigned().argmin(2)
        for p in range(parts):
            for e in range(books.shape[1]):
                members = whole[codes[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    distances = assigned()
    return {k: (c.tolist(), int(d)) for (k, _), c, d in zip(kept, distances.argmin(2), distances.min(2).sum(1))}, books


def _rows(n, width=64, seed=5):
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.5, (20, width))
    values = (centres[draw.integers(0, 20, n)] + draw.normal(0, 0.1, (n, width))).astype(np.float32)
    values[n // 2 :: 7] = values[0]
    values[3::11, : width // 2] = 0
    return [(int(key), [float(x) for x in v]) for key, v in zip(draw.permutation(n), values)]


@pytest.mark.parametrize("rounds", [0, 1, 2, 4])
def test_codes_equal_a_search_of_all_entries(spark, rounds):
    rows = _rows(1500)
    odd = [(-9, None), (-8, [None] + [0.0] * 63), (-7, [float("nan")] * 64), (-6, [float("inf")] + [1.0] * 63)]
    table = spark.createDataFrame([(k, v, None, "kept out") for k, v in rows + odd], SCHEMA).repartition(5)
    coded = vector_codes.compress(table, rounds=rounds)
    expected, books = _plain(rows, rounds=rounds)
    assert {r.vec_id: (r.code, r.error) for r in coded.vectors.collect()} == expected
    assert (coded.codebooks == books).all()


def test_few_equal_large_and_missing_vectors(spark):
    few = [(1, [1e30] * 16), (2, [-1e30] * 16), (3, [0.5] * 16), (3, [0.5] * 16), (None, [0.25] * 16), (9, [1.0] * 4)]
    table = spark.createDataFrame([(k, v, 1, None) for k, v in few], SCHEMA)
    coded = vector_codes.compress(table, entries=3)
    found = coded.vectors.orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == [None, 1, 2, 3, 3]
    assert [r.code[0] for r in found] == [2, 0, 1, 2, 2]
    assert vector_codes.compress(table.where("false")).vectors.count() == 0
    odd_length = spark.createDataFrame([(1, [1.0] * 5, 1, None)], SCHEMA)
    assert vector_codes.compress(odd_length, parts=2).vectors.first().code == [0, 0]


def test_label_errors_and_digest(spark, tmp_path):
    rows = _rows(300, seed=8)
    labels = [None, 1, 2]
    table = spark.createDataFrame([(k, v, labels[k % 3], None) for k, v in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, _ = _plain(rows)
    sums = [sum(e for k, (_, e) in expected.items() if k % 3 == i) for i in range(3)]
    found = queries.encode_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 300
    for r in found:
        assert r.code == "".join(f"{c:02x}" for c in expected[r.vec_id][0])
        assert (r.error, r.label_error) == (expected[r.vec_id][1], sums[r.vec_id % 3])
