"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from campo.llm import spelling


def counted(docs, damage):
    total = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            total[word if h % damage else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    return {w: n for w, n in total.items() if len(w) >= 5 and n >= 3}


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts):
    rows, form = {}, {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 2 * n else None
        rows[w] = len(others)
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n, rows[w], counts.get(form[w], 0)) for w, n in counts.items())


def found(frame):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in frame.collect())


@pytest.fixture(scope="module")
def docs():
    """Invented words with slips of the pen."""
    rng = random.Random(2)
    base = ["".join(rng.choice("abñ") for _ in range(rng.randint(4, 12))) for _ in range(60)] + ["q" * 900, "q" * 901, "aaaaa", "aaaaaa"]
    texts = [" ".join(rng.choices(base, [1 / (i + 1) for i in range(len(base))], k=120)).upper() for _ in range(30)]
    texts += [" ".join(base[-4:])] * 4
    return [*enumerate(texts), (100, None), (101, ""), (102, "¿7× ж÷aaaaaжaaaaa, aaaab-AAAAB_aaaab"), (None, texts[0]), (0, texts[0])]


def test_variants_equal_a_plain_comparison(spark, docs):
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, word int").repartition(3)
    counts = counted(docs, 7)
    words = spelling.count_words(frame, damage=7)
    assert {r.word: r.n for r in words.collect()} == counts
    assert found(spelling.group_variants(words)) == expected(counts)


def test_crowded_places_are_compared_in_blocks(spark, docs):
    counts = counted(docs, 7)
    pairs = sorted((a, b, counts[b]) for a in counts for b in counts if near(a, b))
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    assert sorted(map(tuple, spelling.near_words(words, block=2).collect())) == pairs


def test_no_words(spark, docs):
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(frame.limit(0))).collect() == []
    assert spelling.group_variants(spelling.count_words(frame.where("text is null"))).collect() == []
