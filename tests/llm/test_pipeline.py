"""The corpus pipeline stage by stage on made-up texts, and operators at sizes no test can hold."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

import corpus_pipeline
from campo.llm import mixing, simhash
from campo.llm.text import small_batches

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, n_lines int, n_words int"


def made_up_docs(spark):
    """Distinct texts, one with copies, one that repeats itself, and odd rows."""
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n))
    texts = [text(rng.randint(60, 200)) for _ in range(30)]
    # The last one repeats 50 of its 270 words, which only the rule on long repeats rejects.
    texts += [texts[0]] * 3 + ["too short", None, "", f"{text(50)} " * 2 + text(170)]
    rows = [(i, t, "xx", ["a", "b", None][i % 3], len(t or ""), f"own {i}", i, -i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


def test_stages_keep_own_columns(spark):
    docs, seen = made_up_docs(spark), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA).repartition(2)
        assert docs.schema.simpleString() == made_up_docs(spark).schema.simpleString()
        rows = docs.collect()
        assert rows and all((r.kept, r.n_lines, r.n_words, r.n_chars) == (f"own {r.doc_id}", r.doc_id, -r.doc_id, len(r.text)) for r in rows)
        seen[name] = {r.doc_id for r in rows}
    assert seen["quality rules"] == seen["line dedup"] == set(range(33))
    left = seen["near-duplicate removal"]
    assert len(left) == 30 and left > set(range(1, 30))
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_stages_take_empty_tables(spark):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), "").collect() == []


def test_fingerprints_have_few_keys_at_any_size():
    sample = np.random.default_rng(3).integers(0, 1 << 63, 2048).astype(np.uint64)
    for rows in (15_000_000, 100_000_000, 2_000_000_000):
        assert sum(simhash.keys_of(*p) for p in simhash.plan_parts(sample, 3, rows)) < 200


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "word " * n, s) for i, (n, s) in enumerate([(21, "a"), (140, "b"), (5000, "c"), (5000, "c")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix(docs)
    taken = {r.doc_id: r.taken for r in mixing.words_taken(plan).collect()}
    assert taken[0] == 63 and taken[1] == 420
    # The mix by shard holds the same words.
    blocks = mixing.mixed_blocks(docs, plan).collect()
    words = Counter()
    for r in blocks:
        words[r.source] += len(r.text.split())
    assert words == {"a": 63, "b": 420, "c": taken[2] + taken[3]}
    assert len({(r.shard, r.slot, r.source) for r in blocks}) == len(blocks)


def test_tasks_work_on_few_texts_at_once():
    texts = [b"x" * n for n in (300_000, 500_000, 400_000, 0, 3_000_000, 5)]
    whole = pa.record_batch({"doc_id": range(7), "text": pa.array([*texts, None], pa.binary())})
    parts = list(small_batches(iter([whole, whole.slice(0, 0)])))
    assert [p.column("doc_id").to_pylist() for p in parts] == [[0, 1], [2, 3], [4], [5, 6]]
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([whole]))
