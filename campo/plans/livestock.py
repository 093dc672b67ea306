"""Named queries over landed livestock aggregates-API replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.operators import livestock as ops
from campo.plans import stats as stats_plans
from campo.plans import jobs
from campo.session import bounded_broadcast, lookup_map, scratch_path
from campo.sources import tables
from campo.sources.tables import read_table

GRID_YEARS = list(range(2005, 2025))

REFERENCE_SQL_QUERIES = (
    "product_unit_lookup",
    "herd_load",
    "product_quantity_load",
    "product_value_load",
    "livestock_pending_requests",
    "livestock_request_urls",
    "livestock_request_errors",
    "load_coverage",
    "livestock_table_merge",
    "herd_by_state_year",
    "municipality_herd_rank",
    "herd_subtotal_check",
    "herd_year_over_year",
    "product_value_per_unit",
    "herd_source_reconciliation",
)


def replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "livestock_replies")


def vocabulary_map(spark: SparkSession, root: str):
    return lookup_map(tables.vocabulary(spark, root), "term_pt", "term_en")


def units_map(spark: SparkSession, root: str):
    return lookup_map(ops.unit_lookup(read_table(spark, root, "product_units")), "product", "variable")


def product_unit_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Product -> unit from the unit sheet; money rows dropped, the last distinct pair wins."""
    return ops.unit_lookup(read_table(spark, root, "product_units"))


def herd_load(spark: SparkSession, root: str) -> DataFrame:
    """Herd table: head count per municipality, year and translated herd type."""
    return ops.load_rows(replies(spark, root), ops.SURVEYS["herd"], vocabulary_map(spark, root))


def product_quantity_load(spark: SparkSession, root: str) -> DataFrame:
    """Animal-product quantities with each product's unit."""
    return ops.load_rows(
        replies(spark, root), ops.SURVEYS["product_quantity"], vocabulary_map(spark, root), units_map(spark, root)
    )


def product_value_load(spark: SparkSession, root: str) -> DataFrame:
    """Animal-product values in thousand reais."""
    return ops.load_rows(replies(spark, root), ops.SURVEYS["product_value"], vocabulary_map(spark, root))


def livestock_pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """Survey x year x municipality cells without a successful reply."""
    return ops.pending(replies(spark, root), tables.territories(spark, root), units_map(spark, root), GRID_YEARS)


def livestock_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Request address of every pending livestock request."""
    return ops.request_urls(livestock_pending_requests(spark, root))


def livestock_request_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every landed livestock reply that cannot be loaded, with its error class."""
    return ops.request_errors(replies(spark, root), units_map(spark, root))


def load_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Grid size, cells done, cells failed and percent done per survey and year."""
    return ops.coverage(replies(spark, root), tables.territories(spark, root), units_map(spark, root), GRID_YEARS)


def livestock_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert of every successful herd reply's rows by (code, year, herd type)."""
    return ops.merged_rows(replies(spark, root), ops.SURVEYS["herd"], vocabulary_map(spark, root))


def _states(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "municipalities").groupBy("cd_mun").agg(F.min("uf").alias("uf"))
    return bounded_broadcast(m)


def herd_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Heads per state, year and herd type, never summed across types."""
    return ops.by_state(herd_load(spark, root), _states(spark, root))


def municipality_herd_rank(spark: SparkSession, root: str) -> DataFrame:
    """Top five municipalities by head count per herd type and year."""
    return ops.top_municipalities(herd_load(spark, root))


def herd_subtotal_check(spark: SparkSession, root: str) -> DataFrame:
    """Municipality-years where a herd subtotal exceeds its total."""
    return ops.subtotal_violations(herd_load(spark, root))


def herd_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Change of each municipality's herd by type against the previous year with data."""
    return ops.year_over_year(herd_load(spark, root))


def product_value_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Reais per unit of each animal product by municipality and year."""
    return ops.value_per_unit(product_quantity_load(spark, root), product_value_load(spark, root))


def herd_source_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Herd-table head counts against the statistics-table API's counts of the same herds."""
    herd = herd_load(spark, root).select("code", "year", "type_of_herd", F.col("value").alias("herd_value"))
    published = stats_plans.herd_counts_published(spark, root).select(
        "code", "year", "type_of_herd", F.col("value").alias("stats_value")
    )
    j = herd.join(published, ["code", "year", "type_of_herd"], "full_outer")
    return j.select(
        "code",
        "year",
        "type_of_herd",
        "herd_value",
        "stats_value",
        (F.col("herd_value") - F.col("stats_value")).alias("diff"),
    )


def herd_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the herd table as ';'-separated text with a header, and read the export back."""
    path = scratch_path(spark, "herd-export")
    jobs.export_csv(herd_load(spark, root), path)
    return jobs.read_csv_export(spark, path)
