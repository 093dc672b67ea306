"""Vector codes against the same rounds computed with plain loops."""

from __future__ import annotations

import math
import random

import pytest

from campo.llm import vector_codes


def expected(rows, parts, entries, rounds):
    usable = [(i, label, v) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    usable = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in usable]
    usable.sort(key=lambda r: (r[0] is None, r[0], r[2]))
    step = len(usable[0][2]) // parts
    usable = [r for r in usable if len(r[2]) == step * parts]
    cut = lambda v, p: v[p * step : (p + 1) * step]
    books = [[cut(v, p) for _, _, v in usable[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    best = lambda v, p: min((away(cut(v, p), e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for _, _, v in usable:
            for p in range(parts):
                held[p][best(v, p)[1]].append(cut(v, p))
        books = [[[sum(c) // len(h) for c in zip(*h, strict=True)] if h else e for e, h in zip(book, own, strict=True)] for book, own in zip(books, held, strict=True)]
    codes = [(i, label, [best(v, p) for p in range(parts)]) for i, label, v in usable]
    return sorted((str(i), str(label), "".join(f"{e:02x}" for _, e in c), sum(d for d, _ in c)) for i, label, c in codes), books


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vectors = [[round(rng.gauss(0, 0.2), 1) for _ in range(8)] for _ in range(150)]
    rows = [(i, v, rng.choice([None, 1, 2])) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [math.nan] * 8, [math.inf] * 8, [0.5] * 4]
    return [*rows, *[(200 + i, v, 1) for i, v in enumerate(odd)], (-1, None, 1), rows[3], (None, vectors[5], 2), (300, vectors[9], 1)]


def test_codes_equal_plain_loops(spark, rows):
    frame = spark.createDataFrame([(*r, "own") for r in rows], "vec_id long, embedding array<float>, label int, v string").repartition(3)
    codes = vector_codes.compress(vector_codes.whole_parts(frame), parts=4, entries=9, rounds=2)
    wanted, books = expected(rows, 4, 9, 2)
    assert codes.codebooks.tolist() == books
    assert sorted((str(r.vec_id), str(r.label), r.code, r.error) for r in codes.vectors.collect()) == wanted
    totals = vector_codes.with_total(codes.vectors, "error", "label", "label_error").collect()
    for row in totals:
        assert row.label_error == sum(error for _, label, _, error in wanted if label == str(row.label))
    assert len(totals) == len(wanted)


def test_fewer_vectors_than_entries_and_none(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    few = vector_codes.compress(vector_codes.whole_parts(frame.where("vec_id < 3")), parts=2)
    assert [r.error for r in few.vectors.collect()] == [0, 0, 0]
    none = vector_codes.compress(vector_codes.whole_parts(frame.where("vec_id in (200, 201, 202)")))
    assert none.vectors.collect() == []
    assert vector_codes.as_text(none.codebooks) == ""


def test_parts_must_divide_vectors(spark, rows):
    frame = spark.createDataFrame(rows[:5], "vec_id long, embedding array<float>, label int")
    with pytest.raises(ValueError, match="do not divide"):
        vector_codes.compress(vector_codes.whole_parts(frame), parts=3)
