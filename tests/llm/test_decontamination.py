"""Benchmark passages in documents against a plain search for every window."""

from __future__ import annotations

import random
import re

import pytest

from campo.llm import decontamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    rows = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            of = words(passage)
            size = min(window, len(of))
            wanted = {tuple(of[i : i + size]) for i in range(len(of) - size + 1)} if size else ()
            at = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in wanted] if size else []
            hit.update(j for i in at for j in range(i, i + size))
            found.update([str("" if item is None else item)] if at else [])
        rows.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(rows, key=repr)


def found(frame):
    rows = [(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in frame.collect()]
    return sorted(rows, key=repr)


@pytest.fixture(scope="module")
def made_up():
    """Invented texts: benchmark passages whole, cut, repeated and at the edges of documents."""
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choice("abéñ7") for _ in range(rng.randint(1, 5))) for _ in range(n))
    items = [(i, line(rng.randint(12, 40))) for i in range(12)]
    shared = line(14)
    items += [(100, f"{shared} {line(4)}"), (101, f"{line(3)}, {shared}"), (20, "Two words."), (21, "one"), (22, "?!"), (23, None), (None, line(15)), items[0]]
    items += [(30, "same " * 30)]
    docs = [(i, f"{line(rng.randint(0, 60))} {items[i % len(items)][1]} {line(rng.randint(0, 9))}") for i in range(40)]
    for i in range(40, 80):
        of = words(items[i % 12][1])
        size = rng.randint(8, 12)
        docs.append((i, f"{line(5)}\n{' - '.join(of[:size]).upper()} {line(5)} {' '.join(of[-size:])}"))
    docs += [(90, None), (91, ""), (92, "same " * 500), (93, line(4000) + " " + shared), docs[0], docs[0], (None, shared), (94, "ONE"), (95, "x two  words y")]
    return docs, items


def test_every_shared_window_is_found(spark, made_up, monkeypatch):
    docs, items = made_up
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(*d, "own", 1) for d in docs], "doc_id long, text string, items string, n_words int").repartition(3)
    result = decontamination.find_benchmark_passages(frame, benchmark)
    assert found(result) == expected(docs, items)
    for row in result.collect():
        assert row.n_hit == sum(end - start for start, end in row.spans)
    # Benchmarks too large to send to all tasks are joined by a shuffle instead.
    monkeypatch.setattr(decontamination, "BROADCAST_MAX_ROWS", 0)
    assert found(decontamination.find_benchmark_passages(frame, benchmark)) == expected(docs, items)


def test_empty_tables(spark, made_up):
    docs, items = made_up
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert found(decontamination.find_benchmark_passages(frame.limit(0), benchmark)) == []
    assert found(decontamination.find_benchmark_passages(frame, benchmark.limit(0))) == expected(docs, [])
