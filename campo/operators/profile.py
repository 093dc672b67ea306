"""Data-quality profiles of the raw survey tables.

Counting profiles are one aggregation pass per table with many aggregate expressions; the
single wide result row is then unpivoted with ``explode`` of an array of structs, and
partial aggregation keeps the shuffle to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.functions.text import is_decimal_text, is_integer_text, integer_text
from campo.session import computed_once

# Measure columns (decimal-comma text) of each raw survey table.
MEASURE_COLUMNS = {
    "base_mercado_raw": ("area", "volume", "valor_de_mercado_mi_rs", "valor_de_mercado_mi_usd"),
    "local_compra_raw": ("area", "valor_de_mercado_mi_rs"),
    "indicadores_raw": (
        "adocao_n",
        "adocao",
        "aplicacoes",
        "produtos_mistura",
        "custo_rs",
        "area_cultivada_1000_ha",
        "area_potencial_tratada_1000_ha",
        "valor_de_mercado_mi_rs",
        "dose_ha",
    ),
}


def _unpivot(wide: DataFrame, key: str, names: list[str], fields: list[str]) -> DataFrame:
    """Turn one row with columns ``<name>__<field>`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(key), *[F.col(f"`{n}__{f}`").alias(f) for f in fields]) for n in names
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def column_profile(raw: DataFrame, table: str, log2_buckets: int = 14) -> DataFrame:
    """Per column of ``raw``: rows, NULLs and approximately how many distinct non-NULL texts.

    One pass with a HyperLogLog sketch of fixed size per column. Sketches list their values
    while they are few, so small counts are exact; large ones are off by about 1%.
    """
    aggs = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__n_rows"),
            F.count_if(col.isNull()).alias(f"{c}__n_null"),
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, log2_buckets)), F.lit(0)).alias(f"{c}__approx_distinct"),
        ]
    out = _unpivot(raw.agg(*aggs), "column_name", raw.columns, ["n_rows", "n_null", "approx_distinct"])
    return out.select(F.lit(table).alias("raw_table"), "*")


def measure_quantiles(raw: DataFrame, group: str, measure: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of a decimal-comma measure per group label.

    ``percentile_approx`` keeps a bounded summary per group (error 1/accuracy of the rank),
    so a hot group costs no more memory than a small one.
    """
    text = F.trim(F.replace(F.col(measure), F.lit(","), F.lit(".")))
    value = F.when(is_decimal_text(F.col(measure)), text.cast("double"))
    vals = raw.select(F.col(group), value.alias("_v")).where(F.col(group).isNotNull() & F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.5, 0.9], accuracy)
    return (
        vals.groupBy(group)
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
        .select(group, "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def duplicate_rows(raw: DataFrame, table: str, most_slots: int = 1 << 31) -> DataFrame:
    """Distinct raw rows occurring two or more times, NULL equal to NULL, with their count.

    Only hashes of all rows are shuffled. Those that repeat set bits in a bitmap, which every
    task gets; rows whose bit is set are then compared whole. There is one bit per row, up to
    ``most_slots``, so rows that share a bit by chance are fewer than those that repeat.
    """
    cols = raw.columns
    # The hash passes over NULLs, so the places that hold them are part of its input.
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    hashed = computed_once(raw, _h=F.xxhash64(*cols, nulls))
    slot = F.pmod("_h", F.lit(max(1, min(raw.count(), most_slots))))
    part, bit = F.bitmap_bucket_number(slot).alias("_part"), F.bitmap_bit_position(slot).alias("_bit")
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # Each part of the bitmap is made in one place, so that no half-empty ones are shuffled.
    bitmap = repeated.select(part, bit).repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        hashed.select(*cols, part, bit)
        .join(F.broadcast(bitmap), "_part")
        .where(byte.bitwiseAND(F.expr("shiftleft(1, int(_bit % 8))")) != 0)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.lit(table).alias("raw_table"), F.array(*[F.col(c) for c in cols]).alias("row_values"), "n")
    )


def measure_parse_audit(raw: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
    """Per measure column: NULL, single-space, parseable and unparseable value counts."""
    aggs = []
    for c in columns:
        col = F.col(c)
        blank = col == F.lit(" ")
        parsed = ~blank & is_decimal_text(col)
        aggs += [
            F.count_if(col.isNull()).alias(f"{c}__n_null"),
            F.count_if(blank).alias(f"{c}__n_blank"),
            F.count_if(parsed).alias(f"{c}__n_parsed"),
            F.count_if(col.isNotNull() & ~blank & ~is_decimal_text(col)).alias(f"{c}__n_failed"),
        ]
    out = _unpivot(raw.agg(*aggs), "column_name", list(columns), ["n_null", "n_blank", "n_parsed", "n_failed"])
    return out.select(F.lit(table).alias("raw_table"), "*")


def code_status(code: Column, known: Column) -> Column:
    """'null', 'not_integer', 'unknown' or 'ok' for a municipality-code text."""
    return (
        F.when(code.isNull(), F.lit("null"))
        .when(~is_integer_text(code, 32), F.lit("not_integer"))
        .when(known.isNull(), F.lit("unknown"))
        .otherwise(F.lit("ok"))
    )


def municipality_code_check(raw: DataFrame, table: str, codes: DataFrame) -> DataFrame:
    """Row counts per state of ``cod_ibge``: missing, not an integer, unknown, or valid.

    ``codes`` is the distinct code list (one column ``cd_mun``), joined by a broadcast when
    small enough.
    """
    parsed = raw.select(F.col("cod_ibge"), integer_text("cod_ibge").cast("bigint").alias("_code"))
    joined = parsed.join(codes.select(F.col("cd_mun").alias("_known")), F.col("_code") == F.col("_known"), "left")
    return (
        joined.groupBy(code_status(F.col("cod_ibge"), F.col("_known")).alias("status"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("raw_table"), "status", "n_rows")
    )


def harvest_year_mismatch(raw: DataFrame, table: str) -> DataFrame:
    """Rows whose harvest year and unified harvest year both parse and differ."""
    s, u = integer_text("safra"), integer_text("safra_unificada")
    return (
        raw.select(s.alias("safra"), u.alias("safra_unificada"))
        .where(F.col("safra").isNotNull() & F.col("safra_unificada").isNotNull())
        .where(F.col("safra") != F.col("safra_unificada"))
        .groupBy("safra", "safra_unificada")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(table).alias("raw_table"), "safra", "safra_unificada", "n_rows")
    )
