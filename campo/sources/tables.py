"""Scans of landed tables (one Parquet file or folder per table under a root folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` when present, else ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a landed table. Column pruning and filter pushdown reach the Parquet reader."""
    return spark.read.parquet(table_path(root, name))


def territories(spark: SparkSession, root: str) -> DataFrame:
    """Distinct municipality codes of the territory list, the basis of every request grid."""
    return read_table(spark, root, "municipalities").select("cd_mun").distinct()


def territory_codes(municipalities: DataFrame) -> DataFrame:
    """One row per distinct code with the number of list rows carrying it."""
    return municipalities.groupBy("cd_mun").agg(F.count(F.lit(1)).alias("n_listed"))


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Portuguese -> English labels, one row per Portuguese term (copies collapsed)."""
    return read_table(spark, root, "vocabulary").select("term_pt", "term_en").dropDuplicates(["term_pt"])
