"""Jobs and queries over downloaded Portuguese statistics sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo import sinks
from campo.operators import sheets as ops
from campo.plans.jobs import RAW_NAMESPACE, export_csv
from campo.session import scratch_path
from campo.sources.tables import read_table


def export_sheets(lines: DataFrame, vocabulary: DataFrame, folder: str) -> DataFrame:
    """Write every translated sheet as ``;``-separated text with its header.

    Sheets with the same columns are written by one job to ``<folder>/<n>/file_id=<id>``, so the
    number of jobs grows with the kinds of headers, not with the sheets. Returns the rows of
    :func:`campo.operators.sheets.translate_sheets`, computed once.
    """
    spark = lines.sparkSession
    ops.translate_sheets(lines, vocabulary).write.parquet(path := scratch_path(spark, "sheets"))
    rows = spark.read.parquet(path)
    kinds = rows.select(F.map_keys("fields").alias("names")).distinct().orderBy("names")
    for number, kind in enumerate(kinds.toLocalIterator()):
        own = rows.where(F.map_keys("fields") == F.array(*map(F.lit, kind.names)))
        export_csv(own.select("file_id", *[F.col("fields")[n].alias(n) for n in kind.names]), f"{folder}/{number}", "file_id")
    return rows


def sheet_translate(spark: SparkSession, root: str) -> DataFrame:
    """Translate all downloaded sheets into English and export them; one row per data line."""
    lines, vocabulary = read_table(spark, root, "sheet_lines"), read_table(spark, root, "vocabulary")
    return export_sheets(lines, vocabulary, scratch_path(spark, "sheet-export"))


def load_livestock_sheets(lines: DataFrame, vocabulary: DataFrame, municipalities: DataFrame, warehouse: str) -> DataFrame:
    """Load livestock sheets into one typed table ``sheet_<dataset>`` per dataset.

    Lines whose municipality is unknown or ambiguous go to ``sheet_rejects`` instead. Files that
    were loaded before are skipped, so a rerun adds nothing. Returns one row per data line.
    """
    spark = lines.sparkSession
    ops.livestock_cells(lines, vocabulary, municipalities).write.parquet(path := scratch_path(spark, "sheet-cells"))
    rows = spark.read.parquet(path)
    sinks.create_namespace(spark, warehouse, RAW_NAMESPACE)
    tables = [(f"sheet_{r.dataset}", (F.col("dataset") == r.dataset) & F.col("code").isNotNull()) for r in rows.select("dataset").distinct().collect()]
    for name, chosen in [*tables, ("sheet_rejects", F.col("code").isNull())]:
        target, own = sinks.table_location(warehouse, RAW_NAMESPACE, name), rows.where(chosen)
        if sinks.exists(spark, target):
            own = own.join(spark.read.parquet(target).select("file_id").distinct(), "file_id", "left_anti")
        if not own.isEmpty():
            sinks.append(own.select(rows.columns), target)
    return rows


def sheet_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all downloaded livestock sheets by municipality code; one row per data line."""
    tables = (read_table(spark, root, name) for name in ("sheet_lines", "vocabulary", "municipalities"))
    return load_livestock_sheets(*tables, scratch_path(spark, "sheet-warehouse"))
