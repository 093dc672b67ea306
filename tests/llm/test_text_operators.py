"""The text operators against plain per-row computations on small tables, odd rows included."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from campo.llm import language_model as lm
from campo.llm import line_dedup, mixing, packing, quality_classifier, quality_rules, repeated_spans, simhash, token_files, tokens, vector_search
from campo.session import scratch_path

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, n_lines int"


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, shared lines and passages, blanks, nulls and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    shared, passage = line(6), line(150)
    texts = [f"{line(rng.randint(1, 80))}\n \t{shared.upper() if i % 2 else shared} \n{line(9)}" for i in range(12)]
    texts += [f"{line(7)}\n{passage} {line(5)}" for _ in range(3)] + [texts[0]] * 3 + [line(3000)]
    texts += [None, "", "  \n\n", "it's 1.5%, a<|EndOfText|>. <|ENDOFTEXT|> b<|endoftext|>, <|endoftext|>  \x1c x", "the same " * 120, "ÀB.C,d."]
    rows = [(i, t, ["b", "a", None][i % 3], "own column", i) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, "a text without an id", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def by_id(frame, *columns):
    return Counter(tuple(r) for r in frame.select("doc_id", *columns).collect())


def raw(text):
    return (text or "").encode()


@pytest.fixture(scope="module")
def expected_ids(vocabulary_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabulary_file)
    return [(r[0], np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for r in made_up_rows()]


def test_words_are_encoded_once_in_any_case_and_punctuation(vocabulary_file):
    # Made-up texts, some with letters that change their form before they are encoded.
    texts = ["\u00d6dleba \u00d6DLEBA, \u00f6dleba!!! \u00f6dleba??", None, "\u0130. \u0958. \u00d7. a\u0301. 12. o's. \u2014. <|endoftext|>. <|ENDOFTEXT|>."]
    encoder, asked = tokens.WordEncoder(vocabulary_file), []
    look_up = encoder.look_up
    encoder.look_up = lambda words: (asked.extend(words), look_up(words))
    found = [ids for part in encoder.encode(pa.array(texts), b"end.") for ids in part.to_pylist()]
    assert found == [encoder.ids(t or "").tobytes() + b"end." for t in texts]
    assert len(asked) == len(set(asked)) and [w for w in asked if "dleba" in w.decode()] == ["\u00d6dleba".encode(), "\u00f6dleba".encode()]


def test_packing_keeps_every_id_once(docs, empty, vocabulary_file, expected_ids):
    pieces = packing.pack_pieces(packing.cut_documents(tokens.token_documents(docs, vocabulary_file), 64), 1, 64)
    rows = pieces.orderBy("sequence_id", "offset").collect()
    ends = Counter()
    for r in rows:
        assert r.offset == ends[r.sequence_id] and len(r.ids) == 4 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1 + sum(ends.values()) / 64 * 1.03
    want = Counter((i, s // 4, ids[s : s + 256]) for i, ids in expected_ids for s in range(0, len(ids), 256))
    assert Counter((r.doc_id, r.start, bytes(r.ids)) for r in rows) == want
    assert packing.pack_pieces(packing.cut_documents(tokens.token_documents(empty, vocabulary_file)), 1).count() == 0


def test_best_fit_takes_the_tightest_window():
    windows, rooms = packing.OpenWindows(100), []
    for length in sorted(random.Random(1).choices(range(1, 101), k=400), reverse=True):
        fits = [r for r in rooms if r >= length]
        _, offset = windows.place(length)
        room = min(fits, default=100)
        assert offset == 100 - room
        if fits:
            rooms.remove(room)
        rooms.append(room - length)


def test_token_files_return_what_was_written(spark, docs, vocabulary_file, expected_ids):
    path = scratch_path(spark, "test")
    ordered = token_files.in_id_order(docs, 3)
    token_files.write_token_files(tokens.token_documents(ordered, vocabulary_file), path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == Counter(expected_ids)
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows)
    assert [r.start for r in rows] == [sum(len(x.ids) for x in rows[:i]) // 4 for i in range(len(rows))]


def test_token_file_reads_one_document_and_notices_damage():
    data = b"".join(part + token_files.SEPARATOR for part in token_files.pack_file([(5, b"abcd" * 9), (None, b""), (7, b"efgh")]))
    assert token_files.TokenFile(io.BytesIO(data)).find(7) == [b"efgh"]
    damaged = data[:12] + bytes([data[12] ^ 1]) + data[13:]
    with pytest.raises((ValueError, token_files.zstandard.ZstdError)):
        token_files.TokenFile(io.BytesIO(damaged)).read(0)


def test_common_lines_go(spark, docs, empty):
    rows = made_up_rows()
    key = lambda line: raw(line).strip(b" \t\n\x0b\x0c\r").lower()
    counts = Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")})
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        left = [line for line in lines if not key(line) or counts[key(line)] < 10]
        want[r[0], "\n".join(left), len(lines), len(lines) - len(left)] += 1
    index = line_dedup.LineIndex(line_dedup.count_lines(docs), None).save(scratch_path(spark, "test"))
    assert by_id(line_dedup.drop_common_lines(docs, index), "text", "n_lines", "n_dropped") == want
    assert sum(n for (*_, dropped), n in want.items() if dropped)
    assert line_dedup.drop_common_lines(empty, index).count() == 0


def test_a_text_with_many_copies_leaves_the_pipeline_once(spark):
    import corpus_pipeline

    # Made up for the test: 20 copies, 20 near copies, and 12 texts that share one line.
    rng = random.Random(5)
    line = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n))
    copied, story, notice = "\n".join(line(30) for _ in range(8)), [line(40) for _ in range(20)], line(8)
    texts = [copied] * 20 + ["\n".join([*story, f"{line(1)} {story[0]}"]) for _ in range(20)] + [f"{line(150)}\n{notice}" for _ in range(12)]
    left = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[1:3]:
        left = stage(spark, left, "")
    left = {r.doc_id: r.text for r in left.collect()}
    assert [t for i, t in left.items() if i < 20] == [copied]
    assert [t.split("\n")[:20] for i, t in left.items() if 20 <= i < 40] == [story]
    assert [left.get(i) for i in range(40, 52)] == [t.split("\n")[0] for t in texts[40:]]


def test_deleting_documents_undoes_adding_them(spark, docs):
    counts = lambda index: {(bytes(r.key), r.documents) for r in index.counts.collect()}
    some, others = docs.where("doc_id < 6"), docs.where("doc_id >= 6")
    save = lambda index: index.save(scratch_path(spark, "test"))
    first = save(line_dedup.LineIndex(line_dedup.count_lines(some), None))
    both = save(line_dedup.change_index(first, others))
    assert counts(both) == counts(line_dedup.LineIndex(line_dedup.count_lines(some.union(others)), None))
    assert line_dedup.drop_common_lines(some, both).where("n_dropped > 0").count()
    back = save(line_dedup.change_index(both, others, added=False))
    assert counts(back) == counts(first)
    assert not line_dedup.drop_common_lines(some, back).where("n_dropped > 0").count()


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(3000)]
    held = line_dedup.CuckooFilter.sized(len(keys))
    assert held.add(keys) and held.holds(keys).all()
    held.remove(keys[:1500])
    assert held.holds(keys[1500:]).all() and held.holds(keys[:1500]).mean() < 0.01


def test_near_duplicate_groups(docs, empty):
    rows = made_up_rows()
    prints = np.array([simhash.fingerprint(raw(r[1])) for r in rows], np.uint64)
    root = simhash.forest(len(rows), *np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3))
    least = {i: min((r[0] for r, j in zip(rows, root, strict=True) if i == j and r[0] is not None), default=None) for i in set(root)}
    assert by_id(simhash.near_duplicates(docs), "component_id") == Counter((r[0], least[i]) for r, i in zip(rows, root, strict=True))
    assert simhash.keep_one(docs).count() == len(set(root))
    assert simhash.near_duplicates(empty).count() == 0


def test_large_families_keep_all_their_links():
    rng = np.random.default_rng(2)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in rng.integers(0, 5, 1500)], np.uint64)
    prints = np.unique(np.r_[flips, rng.integers(0, 1 << 63, 200).astype(np.uint64)])
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    assert (simhash.forest(len(prints), *near) == simhash.forest(len(prints), *simhash.close_pairs(prints, 3))).all()


def without_repeats(rows, size):
    """What removing every repeated string of ``size`` bytes leaves, by comparing all of them."""
    times = Counter(t[i : i + size] for t in (raw(r[1]) for r in rows) for i in range(len(t) - size + 1))
    want = Counter()
    for r in rows:
        text, gone = raw(r[1]), set()
        for i in range(len(text) - size + 1):
            if times[text[i : i + size]] > 1:
                gone.update(range(i, i + size))
        spans = sum(i - 1 not in gone for i in gone)
        want[r[0], bytes(b for i, b in enumerate(text) if i not in gone), len(gone), spans] += 1
    return want


def test_repeated_passages_go(docs, empty):
    rows, size = made_up_rows(), 60
    want = without_repeats(rows, size)
    found = repeated_spans.remove_repeats(docs, size).select("doc_id", "kept", "n_removed", "n_spans").collect()
    assert Counter((r[0], bytes(r[1]), r[2], r[3]) for r in found) == want
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_passages_with_many_surroundings_take_less_room_than_the_texts(spark, tmp_path, monkeypatch):
    # Made up for the test: one passage, cut at different ends, within random letters.
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = letters(600)
    rows = [(i, letters(600) + passage[rng.randint(0, 90) : rng.randint(510, 600)] + letters(600)) for i in range(120)]
    monkeypatch.setattr(repeated_spans, "scratch_path", lambda _, name: f"{tmp_path}/{name}")
    found = repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert Counter((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == without_repeats(rows, repeated_spans.PASSAGE)
    assert sum(f.stat().st_size for f in tmp_path.rglob("*.parquet")) < sum(len(r[1]) for r in rows) / 2


def test_repeat_lengths_match_comparing_all_suffixes():
    rng = random.Random(5)
    for _ in range(100):
        texts = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 20))] for _ in range(3)]
        same = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        want = [max((same(t[i:], t[j:]) for j in range(len(t)) if i != j), default=0) for t in texts for i in range(len(t))]
        assert quality_rules.repeat_lengths(texts).tolist() == want


def test_quality_rules(docs, empty):
    want = Counter()
    for doc_id, text, *_ in made_up_rows():
        words, lines = WORD.findall(raw(text)), [line for line in raw(text).split(b"\n") if WORD.search(line)]
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 2 * len(inside) > len(words)
        want[doc_id, len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(inside), failed] += 1
    rated = quality_rules.rate_documents(docs)
    assert by_id(rated, "n_words", "word_chars", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert rated.where("kept and base_failed").count() == 0 and quality_rules.rate_documents(empty).count() == 0


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(4)
    text = lambda good: " ".join(rng.choice(("sun rain wind snow the a of" if good else "buy win free cash the a of").split()) for _ in range(30))
    rows = [(i, text(i % 2), i % 2) for i in range(400)] + [(900, None, None), (901, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_classifier.score(table, quality_classifier.fit(table.where("doc_id < 300"))).where("doc_id >= 300").collect()
    assert all((r.score > 0.5) == r.quality for r in scored if r.doc_id < 900) and all(0 <= r.score <= 1 for r in scored)


def test_language_model_gradient_and_gain(docs, empty):
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in lm.new_weights(np.full(12, 1 / 12)).items()}
    w["o"] = rng.standard_normal(w["o"].shape) * 0.3
    texts = [rng.integers(0, 12, n).astype(np.int32) for n in (7, 5, 3)]
    window = next(lm.windows(texts, 0, lanes=2))
    assert window.real.sum() == 15 and window.fresh.sum() == 3 and window.fresh[1:].any()
    start, real = np.zeros((window.real.shape[1], lm.HIDDEN)), window.real
    states, held = lm.forward(w, start, window)
    found = lm.gradient(w, states, held, window)
    loss = lambda: -lm.chances(w, lm.forward(w, start, window)[0][real].astype(np.float64), window.after[real])[1].mean()
    for name, g in found.items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[name][at] += 1e-2
        up = loss()
        w[name][at] -= 2e-2
        slope = (up - loss()) / 2e-2
        w[name][at] += 1e-2
        assert abs(slope - g[at]) < 1e-3 * max(1, abs(slope))


def test_language_model_learns_words_of_one_class():
    # Made up for the test: words that all end alike, each pair always in the same order.
    words = [f"w{i}ing".encode() for i in range(lm.OWN_CLASSES + 8)]
    known = lm.Vocabulary([(w, 100) for w in words])
    assert len({known.place_of(w) for w in words}) == len(words) and known.place_of(b"unseening") == known.first[lm.classes_of(known.first, known.place_of(words[-1]))]
    rng = np.random.default_rng(4)
    ordered = lambda: known.read([w for i in rng.integers(0, 4, 20) for w in words[lm.OWN_CLASSES + 2 * i :][:2]])[0]
    w, memory = lm.new_weights(np.full(known.places, 1 / known.places), known.first), {}
    texts = [ordered() for _ in range(200)]
    before = lm.score(w, texts[:20], known.first).sum()
    for _ in range(60):
        lm.train(w, texts, memory, known.first)
    held_out = [ordered() for _ in range(20)]
    swapped = [t.reshape(-1, 2)[:, ::-1].ravel() for t in held_out]
    found = lm.score(w, held_out, known.first).sum()
    assert found > before / 2 and found > lm.score(w, swapped, known.first).sum() + 100

    w = {k: v.astype(np.float64) for k, v in w.items()}
    window = next(lm.windows(texts[:3], 0))
    start, after = np.zeros((window.real.shape[1], lm.HIDDEN)), window.after[window.real]
    flat = lambda: lm.forward(w, start, window)[0][window.real].astype(np.float64)
    loss = lambda: -(lm.chances(w, flat(), lm.classes_of(known.first, after))[1] + lm.within_class(w, known.first, flat(), after)[0]).mean()
    for name, g in lm.gradient(w, *lm.forward(w, start, window), window, known.first).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[name][at] += 1e-2
        up = loss()
        w[name][at] -= 2e-2
        slope = (up - loss()) / 2e-2
        w[name][at] += 1e-2
        assert abs(slope - g[at]) < 1e-3 * max(1, abs(slope))


def test_language_model_splits_many_texts_at_once():
    # Made up for the test: odd blanks, bytes that only look like blanks, and texts without words.
    texts = ["The  end\tOF\x0bit\r\n", " \n\f", None, "", "a\x1cb\u00a0c \u00c9T\u00c9", "\x0b x"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    ((words, sizes),) = lm.tokens(batch)
    want = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert words.to_pylist() == sum(want, []) and sizes.tolist() == [len(w) for w in want]
    assert [len(p) for p in lm.per_text(np.arange(len(words)), sizes)] == sizes.tolist()


def test_language_model_places_unseen_words_by_ending_once(monkeypatch):
    known, looked_up, plain = lm.Vocabulary([(b"the", 3), (b"", 2)]), [], lm.Vocabulary._class
    words = [b"the", *(f"{i}{end}".encode() for i in range(50) for end in ("ing", "ed", "é")), b"x", b""]
    want = [known.place_of(w) for w in words]
    monkeypatch.setattr(lm.Vocabulary, "_class", lambda self, word, rank: looked_up.append(word) or plain(self, word, rank))
    places, counts, others = known.read(words)
    assert places.tolist() == want and counts.tolist() == [3, *[0] * 151, 2] and others == words[1:-1]
    assert len(looked_up) == 4


def test_language_model_chances_within_a_class():
    rng = np.random.default_rng(2)
    first, after, states = np.array([0, 1, 2, 7]), rng.integers(0, 12, 40), np.tanh(rng.standard_normal((40, lm.HIDDEN)))
    w = {"s": rng.standard_normal((12, lm.HIDDEN)), "t": rng.standard_normal(12)}
    ends = [1, 2, 7, 12]
    logits = states @ w["s"].T + w["t"]
    kinds = [max(c for c in range(4) if first[c] <= a) for a in after]
    want = [row[a] - np.log(np.exp(row[first[c] : ends[c]]).sum()) for row, a, c in zip(logits, after, kinds, strict=True)]
    assert lm.classes_of(first, after).tolist() == kinds and np.allclose(lm.within_class(w, first, states, after)[0], want)


def test_language_model_base_scores(docs, empty):
    from pyspark.sql import functions as F

    rows = [(r[0], [*raw(r[1]).lower().split(), b""]) for r in made_up_rows()]
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    counts = Counter(w for i, ws in rows if i is None or i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for r in lm.score_documents(docs, held_out).collect():
        words = next(ws for i, ws in rows if i == r.doc_id)
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert abs(r.base_score - base) < 1e-6 * len(words) and r.n_known == sum(counts[w] > 0 for w in words)
        assert r.score < 0 and r.train_tokens == total
    assert lm.score_documents(empty, held_out).count() == 0


def test_language_model_beats_word_shares_on_held_out_texts(spark):
    # Made up for the test: every word is followed by one of three others.
    rng = random.Random(1)
    words = [f"w{i}{rng.choice('abcdef')}" for i in range(300)]
    after = {w: rng.sample(words, 3) for w in words}

    def text():
        made = [rng.choice(words)]
        while len(made) < 100:
            made.append(rng.choice(after[made[-1]]))
        return " ".join(made)

    from pyspark.sql import functions as F

    texts = spark.createDataFrame([(i, text()) for i in range(1500)], "doc_id long, text string").repartition(2)
    scored = lm.score_documents(texts, F.col("doc_id") % 5 == 1).where("held_out")
    base, learned = scored.agg(F.sum("base_score"), F.sum("score")).first()
    assert learned > 0.97 * base


def test_mix_meets_its_targets(docs, empty):
    plan = mixing.mix(docs, block=8)
    rows = mixing.words_taken(plan, 8).collect()
    assert len(rows) == len(made_up_rows()) and all(r.taken <= 3 * r["size"] for r in rows)
    for target in {r.target for r in rows}:
        assert abs(sum(r.taken for r in rows if r.target == target) - target) <= 24
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert mixing.words_taken(mixing.mix(empty)).count() == 0
    distinct = docs.dropDuplicates()
    plan = mixing.mix(distinct, block=8)
    texts = Counter()
    for r in mixing.mixed_documents(distinct, plan, 8).collect():
        texts[r.doc_id] += len(raw(r.text).split())
    assert texts == Counter({r.doc_id: r.taken for r in mixing.words_taken(plan, 8).collect() if r.taken})


def test_permutation_reaches_every_block_once():
    for size in (1, 2, 3, 64, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_exact_inner_products(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((600, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [1.0, None]), (602, [float("nan")] * 6), (603, vectors[0].tolist())]
    whole = vector_search.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    v = np.floor(256 * np.r_[vectors, vectors[:1]]).astype(int)
    ids = [*range(600), 603]
    want = set()
    for i in range(0, 600, 50):
        best = sorted((-int(s), j) for s, j in zip(v @ v[i], ids, strict=True) if j != i)[:5]
        want |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in vector_search.nearest(whole, whole.where("vec_id % 50 = 0"), tree=150).collect()} == want


def test_id_bucket_is_the_checksum_of_the_written_id(docs):
    from campo.llm.text import id_bucket
    from pyspark.sql import functions as F

    for r in docs.select("doc_id", id_bucket(F.col("doc_id"), 5).alias("b")).collect():
        assert r.b == zlib.crc32(b"" if r.doc_id is None else str(r.doc_id).encode()) % 5
