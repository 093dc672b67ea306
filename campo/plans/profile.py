"""Data-quality reports over the raw survey tables and the dimension members."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from campo.operators import dimensions as dim_ops
from campo.operators import profile as ops
from campo.sources import tables
from campo.sources.tables import read_table
from campo.session import bounded_broadcast

RAW_TABLES = ("base_mercado_raw", "local_compra_raw", "indicadores_raw")

REFERENCE_SQL_QUERIES = (
    "survey_duplicate_rows",
    "measure_parse_audit",
    "municipality_code_check",
    "harvest_year_mismatch",
    "territory_codes",
    "dimension_duplicate_check",
    "dimension_label_near_matches",
    "dimension_refresh",
)


def _raws(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, root, t) for t in RAW_TABLES}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def raw_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and approximate distinct texts of every column of the raw survey tables."""
    return _union([ops.column_profile(df, t) for t, df in _raws(spark, root).items()])


def market_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of parsed market area per crop label."""
    return ops.measure_quantiles(read_table(spark, root, "base_mercado_raw"), "cultura", "area")


def survey_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw survey rows that occur more than once, as left by repeated appends."""
    return _union([ops.duplicate_rows(df, t) for t, df in _raws(spark, root).items()])


def measure_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, blank, parseable and unparseable values per raw measure column."""
    return _union([ops.measure_parse_audit(df, t, ops.MEASURE_COLUMNS[t]) for t, df in _raws(spark, root).items()])


def municipality_code_check(spark: SparkSession, root: str) -> DataFrame:
    """Survey rows by the state of their municipality code."""
    codes = bounded_broadcast(tables.territories(spark, root))
    return _union([ops.municipality_code_check(df, t, codes) for t, df in _raws(spark, root).items()])


def harvest_year_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose harvest year and unified harvest year disagree."""
    return _union([ops.harvest_year_mismatch(df, t) for t, df in _raws(spark, root).items()])


def territory_codes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct municipality codes of the territory list with their row counts."""
    return tables.territory_codes(read_table(spark, root, "municipalities"))


def dimension_duplicate_check(spark: SparkSession, root: str) -> DataFrame:
    """Dimension labels held by more than one member (they would multiply fact rows)."""
    return dim_ops.duplicate_labels(read_table(spark, root, "dimension_members"))


def dimension_label_near_matches(spark: SparkSession, root: str) -> DataFrame:
    """Members suggested for raw labels that miss only by case or surrounding spaces."""
    return dim_ops.near_matches(_raws(spark, root), read_table(spark, root, "dimension_members"))


def dimension_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The 24 market dimensions after adding raw labels they lack, with new ids."""
    return dim_ops.refresh(read_table(spark, root, "base_mercado_raw"), read_table(spark, root, "dimension_members"))
