"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the one before it left.
``run`` writes what a stage returns to the shared checkpoint folder and reads it again, so a
lost executor costs a part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.llm import line_dedup, mixing, packing, quality_rules, simhash, tokens
from campo.llm.queries import tokenizer_file
from campo.llm.text import n_bytes, pieces_of
from campo.session import scratch_path
from campo.sources.tables import read_table


def _changed(docs: DataFrame, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``change(docs)`` with the columns of ``docs``.

    Operators add columns of their own; those of ``docs`` have other names meanwhile, so that
    none is overwritten.
    """
    used = ("doc_id", "text", "source")
    names = {c: c if c.lower() in used else f"own column {i}" for i, c in enumerate(docs.columns)}
    changed = change(docs.withColumnsRenamed(names))
    back = changed.select([F.col(name).alias(c) for c, name in names.items()])
    length = {c: F.length("text").cast(docs.schema[c].dataType) for c in docs.columns if c == "n_chars"}
    return back.withColumns(length) if length else back


def reject_bad_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    return _changed(docs, quality_rules.keep_good)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines found in ten documents or more go from all of them; near copies count as one."""
    index = line_dedup.LineIndex(line_dedup.count_lines_of_groups(docs), None).save(scratch_path(spark, "line-index"))
    return _changed(docs, lambda own: line_dedup.drop_common_lines(own, index))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return _changed(docs, simhash.keep_one)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources take their target shares; a document's text appears as often as the mix takes it."""
    return _changed(docs, lambda own: mixing.mixed_documents(own, mixing.mix(own)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    pieces = packing.cut_documents(tokens.token_documents(docs, tokenizer_file()))
    return packing.pack_pieces(pieces, pieces_of(n_bytes(docs) // 2, packing.SHARD_TOKENS))


STAGES = [
    ("quality rules", reject_bad_documents),
    ("line dedup", remove_common_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(path := scratch_path(spark, "corpus"))
        docs = spark.read.parquet(path)
    return docs
