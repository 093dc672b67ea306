"""Log-probabilities of whole texts from a small recurrent language model.

The vocabulary is every word of the training texts, counted by Spark. A word's probability is
that of its class times that of the word within its class; a gated recurrent network predicts
both from all words before it. The most frequent words are classes of their own; the others are
classed by how they end, so that even unseen words have a class and a probability. Rare and
unseen words of a class share one place in it, and part its probability by count.

Tasks train copies of the network on their own texts, by backpropagation through short windows,
and the copies are averaged after each round. All training texts are used once.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.llm.text import slices
from campo.session import scratch_path

OWN_CLASSES, ENDINGS = 32, 32
LEARNED = 2048  # words with weights of their own, the most frequent ones
HIDDEN = 16
LANES = 512  # texts learned side by side
READ_LANES = 1024  # texts scored side by side
STEPS = 16  # words per window of backpropagation
READ_STEPS = 64  # words of a text scored in one go
PIECE = 256  # words of a text learned in one go
FULL_STEP = 1024  # words in a window whose step is not shortened
ROUNDS = 3
RATE = 0.02
# Words whose counts every executor keeps in memory; the counts of others are joined.
KNOWN_WORDS = 150_000
CHUNK_BYTES = 8 << 20  # text that is split into words at a time

Weights = dict[str, np.ndarray]


def tokens(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The words of some texts, one after the other, and how many each text has, its end included."""
    texts = batch.column("text").cast(pa.binary()).fill_null(b"").view(pa.string())
    for start, stop in slices(texts, pc.binary_length(texts).to_pylist(), CHUNK_BYTES):
        part = pc.ascii_rtrim_whitespace(pc.ascii_lower(texts.slice(start, stop - start)))
        # A single blank after the last word leaves an empty word behind it, which is the end.
        split = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(part, " ", "")))
        yield split.flatten().view(pa.binary()), np.diff(split.offsets.to_numpy())


def per_text(x: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    return np.split(x, np.cumsum(sizes)[:-1])


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` over all rows, the end of each text counted as a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for words, _ in tokens(b):
                yield pa.RecordBatch.from_arrays(words.value_counts().flatten(), ["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame, most: int = KNOWN_WORDS) -> list[tuple[bytes, int]]:
    """The words above the count that at most ``most`` words reach, the most frequent first."""
    least, held = 1 << 62, 0
    for r in words.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        if (held := held + r.words) > most:
            break
        least = r.n
    return sorted(((bytes(r.word), r.n) for r in words.where(F.col("n") >= least).collect()), key=lambda x: (-x[1], x[0]))


class Vocabulary:
    """Places of all words in the network, and counts of the frequent ones.

    The places of a class follow each other from ``first`` on. The first place of a class by
    ending is for its rare and unseen words.
    """

    def __init__(self, frequent: list[tuple[bytes, int]]):
        self.rank = {w: i for i, (w, _) in enumerate(frequent)}
        kind = np.array([self._class(w, i) for i, (w, _) in enumerate(frequent)], np.int64)
        own = kind[OWN_CLASSES:LEARNED]
        sizes = 1 + np.bincount(own, minlength=OWN_CLASSES + ENDINGS)
        self.first, self.places = np.cumsum(sizes) - sizes, int(sizes.sum())
        place = self.first[kind]
        order = np.argsort(own, kind="stable")
        before = np.cumsum(sizes - 1) - (sizes - 1)
        place[OWN_CLASSES + order] += 1 + np.arange(len(own)) - before[own[order]]
        self.place = np.r_[place, 0].astype(np.int32)
        self.by_ending: dict[bytes, int] = {}  # first places, filled as endings are met
        self.count = np.array([n for _, n in frequent] + [0], np.float64)

    def _class(self, word: bytes, rank: int) -> int:
        return rank if rank < OWN_CLASSES else OWN_CLASSES + zlib.crc32(word[-2:]) % ENDINGS

    def place_of(self, word: bytes) -> int:
        rank = self.rank.get(word)
        return self.first[self._class(word, OWN_CLASSES)] if rank is None else self.place[rank]

    def shared(self) -> np.ndarray:
        """Whether each place is one for the rare and unseen words of a class."""
        return np.isin(np.arange(self.places), self.first[OWN_CLASSES:])

    @cached_property
    def words(self) -> pa.Array:
        return pa.array(self.rank, pa.binary())

    def read(self, words: pa.Array | list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Place and count of each word, and the words whose count is not held here."""
        words = words if isinstance(words, pa.Array) else pa.array(words, pa.binary())
        found = pc.index_in(words, self.words)
        rank = found.fill_null(-1).to_numpy()
        place, rare = self.place[rank], rank < 0
        others = words.filter(found.is_null()).to_pylist()
        endings = [w[-2:] for w in others]
        for ending in set(endings).difference(self.by_ending):
            self.by_ending[ending] = int(self.first[self._class(ending, OWN_CLASSES)])
        place[rare] = [self.by_ending[e] for e in endings]
        return place, self.count[rank], others


def new_weights(chances: np.ndarray, first: np.ndarray | None = None) -> Weights:
    """A network that predicts the places' overall chances, whatever came before.

    Each place is a class of its own unless ``first`` has the first place of each class.
    """
    rng, h = np.random.default_rng(0), HIDDEN
    small = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
    classes = chances if first is None else np.add.reduceat(chances, first)
    c = len(classes)
    w = {"x": small(c, 3 * h), "u": small(h, 2 * h), "v": small(h, h), "o": small(h, c) * 0, "b": np.log(classes).astype(np.float32)}
    if first is not None:
        kind = np.repeat(np.arange(c), np.diff(np.r_[first, len(chances)]))
        w |= {"x": w["x"][kind] + small(len(chances), 3 * h), "s": np.zeros((len(chances), h), np.float32), "t": np.log(chances / classes[kind]).astype(np.float32)}
    return w


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(w: Weights, h: np.ndarray, window: Window) -> tuple[np.ndarray, list]:
    """States after each step of a window, and what the gradient needs. Texts start from zero."""
    states, held, n = np.empty((*window.before.shape, HIDDEN), np.float32), [], HIDDEN
    for t, x in enumerate(window.before):
        if window.fresh[t].any():
            h = np.where(window.fresh[t][:, None], np.float32(0), h)
        into = w["x"].take(x, 0)
        gates = _sigmoid(into[:, : 2 * n] + h @ w["u"])
        z, r = gates[:, :n].copy(), gates[:, n:].copy()  # faster in one piece each
        new = np.tanh(into[:, 2 * n :] + (r * h) @ w["v"])
        held.append((h, z, r, new))
        h = states[t] = h + z * (new - h)
    return states, held


def log_chances(w: np.ndarray, bias: np.ndarray, states: np.ndarray, after: np.ndarray, weight: np.ndarray | None = None) -> tuple[tuple | None, np.ndarray]:
    """Log-chance of each choice in ``after`` among those with weights ``w`` and a ``bias`` each.

    With a ``weight`` per row also the gradients of the weighted loss, for the weights, the bias
    and the states. The states lie between -1 and 1, so the exponentials stay in range. Factors
    of whole rows and columns are left to the small sides of the products.
    """
    bias = bias - bias.max()
    each, overall, at = states @ w.T, np.exp(bias), (np.arange(len(states)), after)
    own = each[at]
    np.exp(each, out=each)
    sums = each @ overall
    found = own + bias[after] - np.log(sums)
    if weight is None:
        return None, found
    each[at] -= sums / overall[after]
    part = weight / sums
    return (each.T @ (states * part[:, None]) * overall[:, None], part @ each * overall, each @ (w * overall[:, None]) * part[:, None]), found


def chances(w: Weights, states: np.ndarray, after: np.ndarray, weight: np.ndarray | None = None) -> tuple[tuple | None, np.ndarray]:
    """Log-chance of each class in ``after``, behind the gradients if rows have a ``weight``."""
    return log_chances(w["o"].T, w["b"], states, after, weight)


def classes_of(first: np.ndarray, places: np.ndarray) -> np.ndarray:
    starts = np.zeros(1 + max(first[-1], np.max(places, initial=0)), np.int64)
    starts[first] = 1
    return (np.cumsum(starts) - 1)[places]


def in_order(x: np.ndarray, below: int) -> np.ndarray:
    """A stable order of whole numbers under ``below``; short ones are sorted in linear time."""
    return np.argsort(x.astype(np.min_scalar_type(below)), kind="stable")


def within_class(w: Weights, first: np.ndarray, states: np.ndarray, after: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, Weights, np.ndarray]:
    """Log-chance of each place in ``after`` within its class.

    With a ``weight`` per row also the gradients of the weighted loss, for the network's
    weights and for the states.
    """
    kind, out = classes_of(first, after), np.zeros(len(after), np.float64)
    g = {} if weight is None else {k: np.zeros_like(w[k]) for k in "st"}
    back, sizes = np.zeros_like(states) if g else states[:0], np.diff(np.r_[first, len(w["t"])])
    order = np.flatnonzero(sizes[kind] > 1)
    order = order[in_order(kind[order], len(first))]
    ends = np.cumsum(np.bincount(kind[order], minlength=len(first)))
    sorted_states, inside = states.take(order, 0), after[order] - first[kind[order]]
    found, sorted_back = np.zeros(len(order), np.float64), np.zeros((len(order), states.shape[1]), states.dtype) if g else None
    for c in np.flatnonzero(np.diff(ends, prepend=0)).tolist():
        rows, own = slice(ends[c - 1] if c else 0, ends[c]), slice(first[c], first[c] + sizes[c])
        own_weight = weight[order[rows]] if g else None
        back_rows, found[rows] = log_chances(w["s"][own], w["t"][own], sorted_states[rows], inside[rows], own_weight)
        if g:
            g["s"][own], g["t"][own], sorted_back[rows] = back_rows
    out[order] = found
    if g:
        back[order] = sorted_back
    return out, g, back


def gradient(w: Weights, states: np.ndarray, held: list, window: Window, first: np.ndarray | None = None) -> Weights:
    """Of the mean loss over the words of a window, by backpropagation through it."""
    _, fresh, before, after, real = window
    n, flat, kind = HIDDEN, states.reshape(-1, HIDDEN), after.ravel()
    weight = (real.ravel() / max(1, real.sum())).astype(states.dtype)
    inner, back_inner = {}, 0
    if first is not None:
        _, inner, back_inner = within_class(w, first, flat, kind, weight)
        kind = classes_of(first, kind)
    (o, b, back_outer), _ = chances(w, flat, kind, weight)
    g = {"x": np.zeros_like(w["x"]), "u": np.zeros_like(w["u"]), "v": np.zeros_like(w["v"]), "o": o.T, "b": b} | inner
    from_out = (back_outer + back_inner).reshape(states.shape)
    back, into, reset = np.zeros_like(states[0]), np.empty((*before.shape, 3 * n), np.float32), np.empty_like(states)
    for t in range(len(before) - 1, -1, -1):
        h, z, r, new = held[t]
        back = back + from_out[t]
        d_new = back * z * (1 - new**2)
        d_rh = d_new @ w["v"].T
        reset[t] = r * h
        into[t, :, :n], into[t, :, n : 2 * n], into[t, :, 2 * n :] = back * (new - h) * z * (1 - z), d_rh * reset[t] * (1 - r), d_new
        back = back * (1 - z) + d_rh * r + into[t, :, : 2 * n] @ w["u"].T
        back[fresh[t]] = 0
    rows = into.reshape(-1, 3 * n)
    g["v"] += reset.reshape(-1, n).T @ rows[:, 2 * n :]
    g["u"] += np.concatenate([h for h, *_ in held]).T @ rows[:, : 2 * n]
    order = in_order(before.ravel(), len(w["x"]))
    kinds, first = np.unique(before.ravel()[order], return_index=True)
    g["x"][kinds] = np.add.reduceat(rows.take(order, 0), first, axis=0)
    return g


class Window(NamedTuple):
    """Steps of several lanes, one column each."""

    of: np.ndarray  # which text a word belongs to
    fresh: np.ndarray  # whether a text starts here
    before: np.ndarray  # the place of the word before
    after: np.ndarray  # the place of the word to predict
    real: np.ndarray  # whether there is a word


def windows(texts: list[np.ndarray], end: int, most: int = STEPS, lanes: int = LANES) -> Iterator[Window]:
    """Texts one after the other in lanes of about equal length, cut into windows.

    A lane starts its next text as soon as one ends, so that lanes stay full whatever the
    lengths; ``end`` is the place before a text's first word. Lanes that have ended leave, so the
    ones that go on are always the first.
    """
    sizes = [len(t) for t in texts]
    lanes = min(lanes, 1 + sum(sizes) // max(sizes, default=1))
    filled = [(0, lane, []) for lane in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -sizes[i]):
        size, lane, own = filled[0]
        heapq.heapreplace(filled, (size + sizes[i], lane, [*own, i]))
    filled = [f for f in sorted(filled, key=lambda f: -f[0]) if f[0]]
    if not filled:
        return
    shape = filled[0][0], len(filled)
    of, after, fresh, real = np.zeros(shape, np.int32), np.zeros(shape, np.int32), np.zeros(shape, bool), np.zeros(shape, bool)
    for lane, (size, _, own) in enumerate(filled):
        own_sizes = [sizes[i] for i in own]
        after[:size, lane], of[:size, lane] = np.concatenate([texts[i] for i in own]), np.repeat(own, own_sizes)
        fresh[np.cumsum([0, *own_sizes[:-1]]), lane], real[:size, lane] = True, True
    before = np.roll(after, 1, axis=0)
    before[fresh] = end
    for start in range(0, shape[0], most):
        part = slice(start, start + most), slice(0, int(real[start].sum()))
        yield Window(of[part], fresh[part], before[part], after[part], real[part])


def train(w: Weights, texts: list[np.ndarray], memory: Weights, first: np.ndarray | None = None) -> None:
    """One pass over sequences of places, changing ``w``; the state is carried across windows.

    Long texts are learned in pieces, which lets few texts fill many lanes. A window with fewer words takes a smaller step. Weights of words that it does not have stay
    as they are.
    """
    h = np.zeros((LANES, HIDDEN), np.float32)
    if not texts:
        return
    pieces = [t[at : at + PIECE] for t in texts for at in range(0, len(t), PIECE)]
    for window in windows(pieces, texts[0][-1]):
        states, held = forward(w, h[: window.real.shape[1]], window)
        rate = RATE * min(1.0, window.real.sum() / FULL_STEP)
        for name, g in gradient(w, states, held, window, first).items():
            # One step size for all words within classes: own ones would wear down rare words.
            old = memory.setdefault(name, np.zeros_like(g if name not in "st" else g[:1]))
            at = np.flatnonzero(g.any(1)) if name == "x" else slice(None)
            part, mean = g[at], old[at]
            square = part**2 if name not in "st" else np.abs(part).max() ** 2
            old[at] = mean = np.where(mean > 0, 0.98 * mean + 0.02 * square, square)
            w[name][at] -= part * (rate / (np.sqrt(mean) + 1e-6))
        h = states[-1]


def score(w: Weights, texts: list[np.ndarray], first: np.ndarray | None = None) -> np.ndarray:
    """Natural log-probability of each sequence of places."""
    sums, h = np.zeros(len(texts)), np.zeros((READ_LANES, HIDDEN), np.float32)
    for window in windows(texts, texts[0][-1] if texts else 0, READ_STEPS, READ_LANES):
        states, _ = forward(w, h[: window.real.shape[1]], window)
        flat, kind, inner = states[window.real], window.after[window.real], 0
        if first is not None:
            inner, kind = within_class(w, first, flat, kind)[0], classes_of(first, kind)
        own = chances(w, flat, kind)[1] + inner
        sums += np.bincount(window.of[window.real], own, len(texts))
        h = states[-1]
    return sums


def _pack(w: Weights, times: float = 1.0) -> np.ndarray:
    return np.concatenate([w[k].ravel() for k in sorted(w)]) * np.float32(times)


def _unpack(flat: np.ndarray, like: Weights) -> Weights:
    out, at = {}, 0
    for k in sorted(like):
        out[k] = flat[at : at + like[k].size].reshape(like[k].shape).astype(np.float32)
        at += like[k].size
    return out


def fit(texts: DataFrame, vocabulary, weights: Weights) -> Weights:
    """Train on all rows of ``texts``, a part of them in each round; returns the averaged network."""
    spark = texts.sparkSession
    for turn in range(ROUNDS):
        sent = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, memory, n = {k: v.copy() for k, v in sent.value.items()}, {}, 0
            for b in batches:
                places = [p for words, sizes in tokens(b) for p in per_text(vocabulary.value.read(words)[0], sizes)]
                n += sum(map(len, places))
                train(own, places, memory, vocabulary.value.first)
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([_pack(own, n).tobytes()]), pa.array([float(n)])], ["sum", "n"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, n = 0, 0.0
            for b in batches:
                for own, words in zip(b.column("sum"), b.column("n"), strict=True):
                    sums, n = sums + np.frombuffer(own.as_buffer(), np.float32).astype(np.float64), n + words.as_py()
            if n:
                yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()]), pa.array([n])], ["sum", "n"])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        sums = part.mapInArrow(learn, "sum binary, n double")
        for tasks in (8, 1):  # the driver gets a single network
            sums = sums.repartition(tasks).mapInArrow(add, "sum binary, n double")
        for row in sums.collect():
            weights = _unpack(np.frombuffer(row["sum"], np.float32) / row["n"], weights)
        sent.destroy()
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every row of ``docs``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``; the base
    is the smoothed share of each word in all training texts. Scores are sums of log10 over a
    text's words and its end. A null text has its end only, and repeated rows are scored alike.
    Without training texts, both scores treat every word as unseen.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "language-model")
    training = docs.where(~held_out)
    count_words(training).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    all_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = Vocabulary(frequent_words(words))
    vocabulary, shared, first, places = spark.sparkContext.broadcast(known), known.shared(), known.first, known.places
    del known  # the driver needs no words any more

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            place = [vocabulary.value.place_of(w) for w in b.column("word").to_pylist()]
            mass = np.bincount(place, b.column("n").to_numpy() + 0.5)
            at = np.flatnonzero(mass)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(mass[at])], ["place", "mass"])

    mass = np.full(places, 0.5)  # a shared place also holds unseen words
    for r in words.mapInArrow(weigh, "place long, mass double").groupBy("place").agg(F.sum("mass").alias("mass")).collect():
        mass[r.place] += r.mass
    weights = spark.sparkContext.broadcast(fit(training, vocabulary, new_weights(mass / mass.sum(), first)))
    least, log_mass = np.log10(all_tokens + 0.5 * (distinct + 1)), np.log10(mass)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for b in batches:
            places, sums, others = [], [], []
            for words, sizes in tokens(b):
                place, count, rare = vocabulary.value.read(words)
                places += per_text(place, sizes)
                known, together = count > 0, shared[place]
                share = np.where(known, np.log10(count + 0.5), 0)
                # Only words in a shared place part its chance by count.
                parted = np.where(together, share - log_mass[place], 0)
                starts = np.cumsum(sizes) - sizes
                sums.append([sizes.astype(np.int64), *(np.add.reduceat(x, starts) for x in (known.astype(np.int64), share, parted))])
                ends = np.cumsum(sizes - sums[-1][1])
                others.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(rare, pa.binary())))
            if not places:
                continue
            n_tokens, n_known, share, parted = (np.concatenate(x) for x in zip(*sums, strict=True))
            learned = score(weights.value, places, vocabulary.value.first) / np.log(10)
            columns = [
                pa.array(np.arange(row, row + len(b))),
                b.column("doc_id"),
                b.column("held_out"),
                pa.array(n_tokens),
                pa.array(n_known),
                pa.array(share - n_tokens * least),
                pa.array(learned + parted),
                pa.concat_arrays(others),
            ]
            row += len(b)
            yield pa.RecordBatch.from_arrays(columns, fields.names)

    source = docs.select("doc_id", held_out.alias("held_out"), "text")
    zero, real = F.lit(0).cast("long"), F.lit(0.0)
    fields = source.select(
        zero.alias("row"), "doc_id", "held_out", zero.alias("n_tokens"), zero.alias("n_known"), real.alias("base_score"), real.alias("score"), F.array(F.lit(b"")).alias("others")
    ).schema
    source.mapInArrow(rate, fields).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    others = rows.select("row", F.explode("others").alias("word")).join(words, "word", "left")
    rest = others.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(rest, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
