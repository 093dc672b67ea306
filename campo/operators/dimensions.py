"""Dimension maintenance: duplicate labels, near-miss labels and refresh with new labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campo.functions.text import integer_text
from campo.operators.star import FACTS, MARKET, DimSpec, FactSpec
from campo.session import scratch_path

HARVEST_YEAR_DIMS = ("safra", "safra_unificada")


def members(dimension_members: DataFrame) -> DataFrame:
    """Members with copies (rows equal in dimension and id) collapsed."""
    return dimension_members.select("dimension", "id", "label").dropDuplicates(["dimension", "id"])


def duplicate_labels(dimension_members: DataFrame) -> DataFrame:
    """(dimension, label) pairs held by two or more members, with their ids ascending."""
    return (
        members(dimension_members)
        .groupBy("dimension", "label")
        .agg(F.sort_array(F.collect_list(F.col("id").cast("int"))).alias("ids"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
    )


def raw_labels(raws: dict[str, DataFrame], specs: tuple[FactSpec, ...] = tuple(FACTS.values())) -> DataFrame:
    """(dimension, raw_label, n_rows): non-NULL label texts of every raw table that carries
    the dimension's column, counted over all of them (pre-aggregated per table)."""
    parts = []
    for spec in specs:
        raw = raws[spec.raw_table]
        labels = F.explode(
            F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.raw_column).alias("raw_label")) for d in spec.dims])
        )
        parts.append(raw.select(labels.alias("l")).select("l.*").where(F.col("raw_label").isNotNull()))
    return reduce(DataFrame.unionByName, parts).groupBy("dimension", "raw_label").agg(F.count(F.lit(1)).alias("n_rows"))


def near_matches(raws: dict[str, DataFrame], dimension_members: DataFrame) -> DataFrame:
    """Members that a raw label misses only by case or surrounding spaces.

    A raw text with no exactly equal member is paired with each member whose label equals it
    after trimming both ends and upper-casing both (accents kept). Harvest years are skipped.
    """
    labels = raw_labels(raws).where(~F.col("dimension").isin(*HARVEST_YEAR_DIMS))
    m = members(dimension_members)
    exact = m.select("dimension", F.col("label").alias("raw_label"))
    missing = labels.join(exact, ["dimension", "raw_label"], "left_anti")
    norm = m.select(
        "dimension",
        F.col("id").cast("int").alias("member_id"),
        F.col("label").alias("member_label"),
        F.upper(F.trim("label")).alias("_norm"),
    )
    return missing.withColumn("_norm", F.upper(F.trim("raw_label"))).join(norm, ["dimension", "_norm"]).select(
        "dimension", "raw_label", "member_id", "member_label", "n_rows"
    )


def refresh(raw: DataFrame, dimension_members: DataFrame, dims: tuple[DimSpec, ...] = MARKET.dims) -> DataFrame:
    """Members after adding the raw labels each dimension lacks.

    Existing members keep ids and labels. New labels are distinct non-NULL raw texts with no
    exactly equal member (harvest years: integer texts compared as integers and stored in
    canonical form), numbered from the dimension's maximum id + 1 in code-point order.
    """
    m = members(dimension_members)
    cand = []
    for d in dims:
        text = F.col(d.raw_column)
        label = integer_text(text).cast("string") if d.integer_key else text
        cand.append(F.struct(F.lit(d.name).alias("dimension"), label.alias("label")))
    new = raw.select(F.explode(F.array(*cand)).alias("c")).select("c.*").where(F.col("label").isNotNull()).distinct()
    year_key = F.when(F.col("dimension").isin(*HARVEST_YEAR_DIMS), integer_text("label").cast("string")).otherwise(
        F.col("label")
    )
    existing_keys = m.select("dimension", year_key.alias("label")).where(F.col("label").isNotNull())
    new = new.join(existing_keys, ["dimension", "label"], "left_anti")
    # Labels are numbered within ranges, so that no task sorts all new labels of a dimension; a
    # small table holds how many come before each range.
    ranges = new.repartitionByRange("dimension", "label").withColumn("_range", F.spark_partition_id())
    ranges.write.parquet(path := scratch_path(raw.sparkSession, "new-labels"))
    new = raw.sparkSession.read.parquet(path)
    counts = new.groupBy("dimension", "_range").agg(F.count("*").alias("_n"))
    before = counts.select("dimension", "_range", (F.sum("_n").over(Window.partitionBy("dimension").orderBy("_range")) - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("dimension", "_range").orderBy("label"))
    top = m.groupBy("dimension").agg(F.max("id").alias("_max"))
    numbered = (
        new.withColumn("_rn", place)
        .join(before, ["dimension", "_range"])
        .join(top, "dimension", "left")
        .withColumn("_rn", F.col("_rn") + F.col("_before"))
        .select(
            "dimension",
            (F.coalesce(F.col("_max"), F.lit(0)) + F.col("_rn")).cast("int").alias("id"),
            "label",
            F.lit(True).alias("is_new"),
        )
    )
    names = [d.name for d in dims]
    kept = m.where(F.col("dimension").isin(*names)).select(
        "dimension", F.col("id").cast("int").alias("id"), "label", F.lit(False).alias("is_new")
    )
    return kept.unionByName(numbered)
