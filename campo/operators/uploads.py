"""Row-order operators over loaded survey files: forward fill and last-file-wins selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campo.session import bounded_broadcast, ensure_checkpoint_dir
from campo.sources.survey_csv import SOURCES

# Lines per chunk of the forward fill; a chunk is the largest group one task sorts.
FILL_CHUNK_LINES = 100_000


def fill_down(rows: DataFrame, columns: list[str], chunk_lines: int = FILL_CHUNK_LINES) -> DataFrame:
    """Carry the last non-NULL value down each of ``columns`` within a ``file_id``, by ``line_no``.

    A file may be very large, so it is never sorted as one group: lines are cut into chunks of
    ``chunk_lines`` consecutive line numbers, each chunk is filled with a window, and the value
    carried into a chunk comes from a small table with one row per chunk (its last non-NULL value
    per column), itself filled across chunks. Values never cross files. ``rows`` is read twice.
    """
    chunks = rows.withColumn("_chunk", (F.col("line_no") / F.lit(chunk_lines)).cast("bigint"))
    inside = Window.partitionBy("file_id", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    filled = chunks.select(
        *[c for c in chunks.columns if c not in columns],
        *[F.last(c, ignorenulls=True).over(inside).alias(c) for c in columns],
    )
    last_in_chunk = chunks.groupBy("file_id", "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("line_no"))).alias(c) for c in columns]
    )
    before = Window.partitionBy("file_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select("file_id", "_chunk", *[F.last(c, ignorenulls=True).over(before).alias(f"_carried{i}") for i, c in enumerate(columns)])
    joined = filled.join(bounded_broadcast(carry), ["file_id", "_chunk"], "left")
    values = {c: F.coalesce(c, f"_carried{i}") for i, c in enumerate(columns)}
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in rows.columns])


def forward_fill(rows: DataFrame, chunk_lines: int = FILL_CHUNK_LINES) -> DataFrame:
    """Fill each column of loaded survey files (source, file_id, line_no, fields map) down.

    The input is read more than once, so it is first materialised with a reliable checkpoint
    under the session's checkpoint folder.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    # One pass for all sources over the union of their columns; each row's map is rebuilt
    # from its own source's columns at the end.
    value = {c: f"_v{i}" for i, c in enumerate(sorted({c for src in SOURCES.values() for c in src.columns}))}
    wide = rows.select("source", "file_id", "line_no", *[F.col("fields")[c].alias(v) for c, v in value.items()])
    fields = None
    for src in SOURCES.values():
        m = F.map_from_arrays(F.array(*[F.lit(c) for c in src.columns]), F.array(*[F.col(value[c]) for c in src.columns]))
        cond = F.col("source") == F.lit(src.name)
        fields = F.when(cond, m) if fields is None else fields.when(cond, m)
    return fill_down(wide, list(value.values()), chunk_lines).select("source", "file_id", "line_no", fields.alias("fields"))


def last_passing_files(gate: DataFrame) -> DataFrame:
    """Per source, the passing file with the greatest file_id (what replace loads leave)."""
    return gate.where("passed").groupBy("source").agg(F.max("file_id").alias("file_id"))
