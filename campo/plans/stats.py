"""Named queries over landed statistics-table replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.operators import stats as ops
from campo.session import bounded_broadcast, lookup_map, small_values
from campo.sources import catalogs, tables
from campo.sources.tables import read_table

# Years every request grid covers.
GRID_YEARS = list(range(2005, 2025))

# Dataset, variable and period settings of the reports below.
PLANTED_AREA_DATASET = "lavoura_temporaria_area"
PLANTED_AREA_VARIABLE = "Área plantada"
PRODUCTION_VARIABLE = "Quantidade produzida"
HERD_DATASET = "rebanho_efetivo"
LATEST_PERIODS_N = 3
PERIOD_EXPRESSION = "2006,2010:2012,2020"

REFERENCE_SQL_QUERIES = (
    "stats_table_load",
    "stats_reply_latest",
    "stats_observations_typed",
    "stats_labels_translated",
    "stats_table_merge",
    "stats_pending_requests",
    "latest_periods",
    "period_selection",
    "stats_crop_area_by_state",
    "stats_value_revisions",
)


def replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_replies")


def vocabulary_map(spark: SparkSession, root: str):
    return lookup_map(tables.vocabulary(spark, root), "term_pt", "term_en")


def stats_table_load(spark: SparkSession, root: str) -> DataFrame:
    """Long-format records of every usable reply with coded fields renamed (values as text)."""
    return ops.table_rows(replies(spark, root))


def stats_reply_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest usable reply per (dataset, code, period) and how many usable replies it has."""
    return ops.latest_summary(replies(spark, root))


def stats_observations_typed(spark: SparkSession, root: str) -> DataFrame:
    """Records with a numeric value and a flag for the special symbols."""
    return ops.typed_observations(replies(spark, root))


def stats_labels_translated(spark: SparkSession, root: str) -> DataFrame:
    """Records with unit, variable and category names translated to English."""
    return ops.translated_labels(replies(spark, root), vocabulary_map(spark, root))


def stats_table_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert of all usable replies' records by key, newer fetches replacing older values."""
    return ops.merged(replies(spark, root))


def stats_value_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Official figures that a later fetch changed, with the old and the new value."""
    return ops.revisions(replies(spark, root))


def stats_pending_requests(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, code, period) grid cells still without a usable reply."""
    r = replies(spark, root)
    datasets = small_values(r, "dataset")
    return ops.pending(r, tables.territories(spark, root), datasets, GRID_YEARS)


def latest_periods(spark: SparkSession, root: str) -> DataFrame:
    """The three latest available years of each dataset."""
    return ops.latest_periods(replies(spark, root), LATEST_PERIODS_N)


def period_selection(spark: SparkSession, root: str) -> DataFrame:
    """Records whose year matches the period expression '2006,2010:2012,2020'."""
    return ops.select_periods(replies(spark, root), PERIOD_EXPRESSION)


def approx_codes_per_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct municipalities with usable replies per dataset and year."""
    return ops.approx_codes(replies(spark, root))


def _states(spark: SparkSession, root: str) -> DataFrame:
    m = read_table(spark, root, "municipalities").groupBy("cd_mun").agg(F.min("uf").alias("uf"))
    return bounded_broadcast(m)


def stats_crop_area_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Planted area per state, year and crop, counting each request's latest reply once."""
    return ops.crop_area_by_state(replies(spark, root), _states(spark, root), PLANTED_AREA_DATASET, PLANTED_AREA_VARIABLE)


def herd_counts_published(spark: SparkSession, root: str) -> DataFrame:
    """Municipal head counts as published by the statistics-table API."""
    return ops.herd_counts(replies(spark, root), HERD_DATASET, vocabulary_map(spark, root))


def stats_request_urls(spark: SparkSession, root: str) -> DataFrame:
    """Request address of every pending statistics request, each dataset's parameters taken
    from the addresses of its landed requests."""
    r = replies(spark, root)
    manifest = catalogs.catalog_from_urls(r)
    bases = small_values(manifest, "base_url")
    if len(bases) != 1:
        raise ValueError(f"landed requests use {len(bases)} base addresses")
    return catalogs.stat_request_urls(stats_pending_requests(spark, root), manifest, bases[0])


def stats_reply_errors(spark: SparkSession, root: str) -> DataFrame:
    """Reply rows that cannot be loaded, with the reason."""
    failed = ops.judged(replies(spark, root)).where("error is not null")
    return failed.select("request_id", "dataset", "code", "period", "attempt", "error")
