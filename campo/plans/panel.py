"""The market survey beside official figures, per municipality and year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.functions.text import integer_text
from campo.operators import crops as crops_ops
from campo.operators import stats as stats_ops
from campo.plans import facts, livestock, stats
from campo.session import bounded_broadcast
from campo.sources.tables import read_table

REFERENCE_SQL_QUERIES = ("crop_municipal_estimate",)

MEASURES = {
    "market_value_mi_rs": "decimal(38,10)",
    "planted_area_ha": "bigint",
    "cattle_heads": "bigint",
    "animal_products_mil_rs": "bigint",
}


def _source(rows: DataFrame, code: str, year: Column | str, measure: str, value: str) -> DataFrame:
    """One row per code and year of one source, the other sources' measures NULL."""
    year = F.col(year) if isinstance(year, str) else year
    one = rows.groupBy(F.col(code).cast("bigint").alias("code"), year.cast("int").alias("year")).agg(F.sum(value).alias("_v"))
    return one.select("code", "year", *[(F.col("_v") if m == measure else F.lit(None)).cast(t).alias(m) for m, t in MEASURES.items()])


def municipality_panel(spark: SparkSession, root: str) -> DataFrame:
    """Market value, planted area, cattle and animal-product value per municipality and year.

    Each source is summed to one row per (code, year) before they meet, so none multiplies
    another's rows. A measure is NULL where its source has no value.
    """
    members = read_table(spark, root, "dimension_members").where("dimension = 'safra'")
    years = members.select(F.col("id").cast("int").alias("safra"), integer_text("label").alias("year")).dropDuplicates(["safra"])
    market = facts.market_fact_encode(spark, root).where("cod_ibge is not null")
    market = market.groupBy("cod_ibge", "safra").agg(F.sum("valor_de_mercado_mi_rs").alias("value")).join(years, "safra")
    area = stats_ops.planted_area(stats.replies(spark, root), stats.PLANTED_AREA_DATASET, stats.PLANTED_AREA_VARIABLE)
    cattle = livestock.herd_load(spark, root).where("type_of_herd = 'Cattle'")
    parts = [
        _source(market, "cod_ibge", "year", "market_value_mi_rs", "value"),
        _source(area, "code", "year", "planted_area_ha", "area_ha"),
        _source(cattle, "code", "year", "cattle_heads", "value"),
        _source(livestock.product_value_load(spark, root), "code", "year", "animal_products_mil_rs", "value"),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("code", "year").agg(*[F.max(m).alias(m) for m in MEASURES])


def crop_municipal_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Current crop production per municipality: each state's latest estimate, spread by the last
    official figures."""
    produced = stats_ops.crop_production(stats.replies(spark, root), stats.PLANTED_AREA_DATASET, stats.PRODUCTION_VARIABLE)
    produced = produced.groupBy("code", "year", crops_ops.crop_of("crop").alias("crop")).agg(F.sum("value").alias("official_t"))
    uf = read_table(spark, root, "municipalities").groupBy(F.col("cd_mun").alias("code")).agg(F.min("uf").alias("uf"))
    official = produced.join(bounded_broadcast(uf), "code")
    return crops_ops.municipal_estimates(crops_ops.state_estimates(read_table(spark, root, "crop_estimates")), official)
