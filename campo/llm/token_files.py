"""Token ids in seekable compressed files: one zstandard frame per document.

A file is a valid zstandard stream. After the documents' frames come two skippable frames:
the document ids, then the seek table with the compressed size, the raw size and a checksum of
every document, and a fixed-size footer that tells where the table begins. A reader takes the
last bytes, the table, and then only the frames it needs.

Spark's text writer puts the bytes in place, so files appear only when their task commits and
any store that Spark can write will do. The separator it adds after each row is an empty
skippable frame, which decoders pass over.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKIPPABLE = 0x184D2A50
SEPARATOR = struct.pack("<II", SKIPPABLE, 0)  # plain ASCII bytes
FOOTER = struct.Struct("<QQI")  # documents, bytes of both tables, magic number
MAGIC = 0x8F92EAB1
ENTRY = np.dtype([("at", "<u8"), ("packed", "<u4"), ("raw", "<u4"), ("check", "<u4"), ("has_id", "u1"), ("doc_id", "<i8")])
ROW_BYTES = 4 << 20  # compressed bytes handed to Spark at a time


def checksum(raw: bytes) -> int:
    return xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF


def pack_file(documents: Iterable[tuple[int | None, bytes]], level: int = 3) -> Iterator[bytes]:
    """The rows of one file, each to be followed by ``SEPARATOR``."""
    compressor = zstandard.ZstdCompressor(level=level)
    entries, held, at, held_bytes = [], [], 0, 0
    for doc_id, raw in documents:
        frame = compressor.compress(raw)
        entries.append((at, len(frame), len(raw), checksum(raw), doc_id is not None, doc_id or 0))
        held.append(frame)
        at, held_bytes = at + len(frame), held_bytes + len(frame)
        if held_bytes >= ROW_BYTES:
            yield b"".join(held)
            held, held_bytes, at = [], 0, at + len(SEPARATOR)
    table = np.array(entries, dtype=ENTRY).tobytes()
    body = table + FOOTER.pack(len(entries), len(table), MAGIC)
    yield b"".join(held) + struct.pack("<II", SKIPPABLE, len(body)) + body


class TokenFile:
    """Random access to one file through any object that can seek."""

    def __init__(self, file: BinaryIO):
        self.file = file
        tail = FOOTER.size + len(SEPARATOR)
        end = file.seek(-tail, io.SEEK_END)
        documents, size, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != MAGIC or size != documents * ENTRY.itemsize:
            raise ValueError("not a token file, or one that was cut short")
        file.seek(end - size)
        self.index = np.frombuffer(file.read(size), dtype=ENTRY)
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, position: int) -> bytes:
        """The ids of the document at ``position``; raises if its checksum differs."""
        entry = self.index[position]
        self.file.seek(int(entry["at"]))
        raw = self.decompressor.decompress(self.file.read(int(entry["packed"])), max_output_size=int(entry["raw"]))
        if len(raw) != entry["raw"] or checksum(raw) != entry["check"]:
            raise ValueError(f"document {position} is damaged")
        return raw

    def find(self, doc_id: int) -> list[bytes]:
        """The ids of every document with this id."""
        return [self.read(i) for i in np.flatnonzero((self.index["doc_id"] == doc_id) & (self.index["has_id"] == 1))]


def write_token_files(rows: DataFrame, path: str, encode: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> None:
    """Write ``doc_id, ids`` to a new folder, one file per partition, in the order they have.

    ``encode`` makes them from batches of ``rows`` in the task that writes them, so that ids
    need not pass from one Python worker to the next.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in encode(batches) for row in zip(b.column("doc_id").to_pylist(), b.column("ids").to_pylist(), strict=True))
        for part in pack_file(rows):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.binary())], ["value"])

    packed = rows.mapInArrow(pack, "value binary")
    packed.select(F.col("value").cast("string")).write.text(path, lineSep=SEPARATOR.decode("ascii"))


def read_token_files(spark: SparkSession, path: str, *wanted: Column) -> DataFrame:
    """``doc_id, start`` and what is wanted of ``ids``, by default the ids, for every document.

    ``start`` counts the ids before it in all files. Columns in ``wanted`` are made from ``ids``
    where a file is read, so that only they are moved when the files' counts are added up.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [int(TokenFile(io.BytesIO(c.as_buffer())).index["raw"].sum(dtype=np.int64)) // 4 for c in batch.column("content")]
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(sizes, pa.int64())], ["path", "n"])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content"), strict=True):
                file = TokenFile(io.BytesIO(content.as_buffer()))
                starts = np.cumsum(file.index["raw"], dtype=np.int64) // 4 - file.index["raw"] // 4
                for at in range(0, len(file.index), 2000):
                    part = file.index[at : at + 2000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name.as_py()] * len(part)),
                            pa.array(part["doc_id"], mask=part["has_id"] == 0),
                            pa.array(starts[at : at + 2000]),
                            pa.array([file.read(at + i) for i in range(len(part))], pa.binary()),
                        ],
                        ["path", "doc_id", "start", "ids"],
                    )

    # One row per file: a running total over the partition numbers in their names.
    number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    before = files.mapInArrow(count, "path string, n long").select("path", (F.sum("n").over(Window.orderBy(number)) - F.col("n")).alias("before"))
    read = files.mapInArrow(unpack, "path string, doc_id long, start long, ids binary")
    read = read.select("path", "doc_id", "start", *(wanted or ["ids"]))
    return read.join(before, "path").withColumn("start", F.col("start") + F.col("before")).drop("path", "before")


def in_id_order(docs: DataFrame, partitions: int) -> DataFrame:
    """``doc_id, text`` sorted over all partitions; null ids first, equal ids by their text."""
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("tie"))
    return keyed.repartitionByRange(partitions, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
