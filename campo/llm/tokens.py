"""Token ids of whole texts, with a per-process memory of words already encoded."""

from __future__ import annotations

import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campo.llm.text import slices

# New words that a Python worker remembers before it starts afresh. The words before those are
# kept until then, so that words in steady use are never encoded twice.
REMEMBERED_WORDS = 200_000
CHUNK_BYTES = 8 << 20  # text whose distinct words are looked up together

# A word that ends in ASCII punctuation after a digit or a Latin or Cyrillic letter. U+0130 is left
# out: in lower case it ends in a mark, which belongs to the punctuation.
PUNCTUATED = r"(?s)^(?P<stem>.*[0-9A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}\x{400}-\x{481}])(?P<tail>[!-/:-@\[-`{-~]+)$"

# Byte-level vocabularies spell each byte as a printable character: its own where it has one,
# else the next free one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SPELLING = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Holds for byte-level tokenizers that ignore case and merge neither across white space nor
    between a letter or digit and a punctuation mark. Arrow finds the distinct words and puts
    their ids in place; only words that are new to this process reach the tokenizer, in lower
    case and without the punctuation at their end. Words of letters go straight to the
    vocabulary model, as nothing in them is left to normalise or split. Others go to the
    tokenizer in one call, parted by its end token, which cannot occur inside a word's own ids;
    words that spell a special token in any case are encoded by themselves, as they are.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = "|".join(re.escape(s.lower()) for s in special)
        self.part = special[-1]
        self.part_id = self.tokenizer.token_to_id(self.part)
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def ids_of_parts(self, parts: pa.Array) -> pa.Array:
        """The ids of each stem or tail, as bytes."""
        coded = parts.dictionary_encode()
        wanted = coded.dictionary.cast(pa.binary()).to_pylist()
        known, before = self.known, self.before
        if new := [w for w in wanted if w not in known]:
            known.update((w, before[w]) for w in new if w in before)
            self.look_up([w for w in new if w not in known])
        return pa.array([known[w] for w in wanted], pa.binary()).take(coded.indices)

    def ids_of_words(self, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words, as bytes."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.before = {}, self.known
        lower = pc.ascii_lower(words)
        odd = pc.match_substring_regex(lower, self.special)
        if pc.any(odd).as_py():
            self.known.update((w, self.ids(w.decode("utf-8", "replace")).tobytes()) for w in words.filter(odd).cast(pa.binary()).to_pylist())
            lower = pc.if_else(odd, words, lower)
        cut = pc.extract_regex(lower, PUNCTUATED)
        cut = pc.if_else(odd, pa.scalar(None, cut.type), cut)
        stems, tails = pc.coalesce(pc.struct_field(cut, "stem"), lower), pc.fill_null(pc.struct_field(cut, "tail"), "")
        return pc.binary_join_element_wise(self.ids_of_parts(stems), self.ids_of_parts(tails), b"")

    def look_up(self, new: list[bytes]) -> None:
        model, mixed = self.tokenizer.model, []
        for word in new:
            text = word.decode("utf-8", "replace")
            if not word:
                self.known[word] = b""
            elif text.isalpha() and (word.isalpha() or text == unicodedata.normalize("NFC", text).lower()):
                ids = [token.id for token in model.tokenize(word.decode("latin-1").translate(BYTE_SPELLING))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                mixed.append(word)
        self.look_up_mixed(mixed)

    def look_up_mixed(self, new: list[bytes]) -> None:
        if new:
            found = self.ids(self.part.join(w.decode("utf-8", "replace") for w in new))
            ends = [*np.flatnonzero(found == self.part_id).tolist(), len(found)]
            raw, start = found.tobytes(), 0
            for word, end in zip(new, ends, strict=True):
                self.known[word] = raw[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: pa.Array, end: bytes = b"") -> Iterator[pa.Array]:
        """The ids of each text and then ``end``, as little-endian unsigned 32-bit integers.

        Gives one array for every few megabytes of text. A null text is empty.
        """
        texts = pc.fill_null(texts, "")
        for start, stop in slices(texts, pc.binary_length(texts).to_pylist(), CHUNK_BYTES):
            split = pc.ascii_split_whitespace(texts.slice(start, stop - start))
            ends = split.offsets.to_numpy()[1:] - split.offsets[0].as_py()
            words = split.flatten().dictionary_encode()
            ids = pa.concat_arrays([self.ids_of_words(words.dictionary), pa.array([end], pa.binary())])
            placed = ids.take(pa.array(np.insert(words.indices.to_numpy(), ends, len(ids) - 1)))
            _, offsets, data = placed.buffers()
            offsets = np.frombuffer(offsets, np.int32)[np.r_[0, ends + np.arange(1, len(ends) + 1)]]
            yield pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), data])


@lru_cache(maxsize=2)
def encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def share_tokenizer(docs: DataFrame, file: str) -> str:
    """Send a tokenizer file to all executors; returns the name that ``encoder`` takes."""
    docs.sparkSession.sparkContext.addFile(file)
    return os.path.basename(file)


def id_encoder(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks on ``docs``: batches of ``doc_id, text`` in, ``doc_id, ids`` out."""
    name = share_tokenizer(docs, tokenizer_file)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(name)
        for batch in batches:
            start = 0
            for ids in words.encode(batch.column("text"), end):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(ids)), ids], ["doc_id", "ids"])
                start += len(ids)
            pa.default_memory_pool().release_unused()  # the worker stays for other tasks

    return encode


def token_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """``doc_id, ids`` per row of ``docs``: the text's token ids and then ``end_id``.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null or empty text holds the
    end id only. Repeated rows stay repeated.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    return source.mapInArrow(id_encoder(docs, tokenizer_file, end_id), "doc_id long, ids binary")
