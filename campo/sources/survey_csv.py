"""Survey CSV files landed as physical lines: decoding, parsing and the header check.

Input rows are ``(file_id, source, file_name, line_no, line)`` with ``line`` the raw
Latin-1 bytes of one physical line; line 0 is the header. Lines are decoded and split inside
the JVM (``;`` by default, ``"`` quoting with doubled quotes), whatever their number of fields.

A file passes when its header names equal its source's raw columns as a set (exact case,
any order). Values are mapped by header name, never by position.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.functions.text import missing_to_null, token_literals
from campo.session import BROADCAST_MAX_ROWS, computed_once
from campo.sources.text_files import split_line


@dataclass(frozen=True)
class SurveySource:
    """A survey upload source: its header columns, raw table and fact."""

    name: str
    raw_table: str
    fact: str
    columns: tuple[str, ...]

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return tuple(raw_column_name(c) for c in self.columns)


def raw_column_name(header: str) -> str:
    """Raw-table column of a header name: lower case with accents dropped ('REGIÃO' -> 'regiao')."""
    decomposed = unicodedata.normalize("NFKD", header)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


# Header columns of the three survey files, in file order (upper case with accents).
MARKET_COLUMNS = tuple(
    "CATEGORIA CULTURA SAFRA SAFRA_UNIFICADA COD_IBGE REGIÃO SEGMENTO_AGRUPADO_DISTRIBUIÇÃO "
    "SUBSEGMENTO_DISTRIBUIÇÃO SEGMENTO_BIOLÓGICOS TIPO_PRODUCAO CURVA_ABC GRUPO_QUÍMICO ALVO_GRUPO "
    "ALVO_PRINCIPAL ALVO_CIENTÍFICO LOCAL_COMPRA_GRUPO EPOCA_DECISÃO EPOCA_COMPRA FAIXA_IDADE "
    "TEMPO_EXPERIENCIA GENERO FAIXA_AREA_CULTURA FORMACAO FAIXA_AREA_GRUPO SEQUENCIA AREA VOLUME "
    "VALOR_DE_MERCADO_MI_RS VALOR_DE_MERCADO_MI_USD".split()
)
PURCHASE_PLACE_COLUMNS = tuple(
    "CATEGORIA CULTURA SAFRA SAFRA_UNIFICADA COD_IBGE SEGMENTO_AGRUPADO_DISTRIBUIÇÃO "
    "SUBSEGMENTO_DISTRIBUIÇÃO LOCAL_COMPRA_GRUPO LOCAL_COMPRA CURVA_ABC TIPO_PRODUCAO FAIXA_AREA_GRUPO "
    "AREA VALOR_DE_MERCADO_MI_RS IDLOCAL_COMPRA".split()
)
INDICATOR_COLUMNS = tuple(
    "CULTURA COD_IBGE REGIÃO SAFRA SAFRA_UNIFICADA CATEGORIA SEGMENTO_AGRUPADO_DISTRIBUIÇÃO "
    "SUBSEGMENTO_DISTRIBUIÇÃO CURVA_ABC TIPO_PRODUCAO LOCAL_COMPRA_GRUPO FAIXA_AREA_GRUPO ADOÇÃO_N "
    "ADOÇÃO APLICAÇÕES PRODUTOS_MISTURA CUSTO_RS ÁREA_CULTIVADA_1000_HA ÁREA_POTENCIAL_TRATADA_1000_HA "
    "VALOR_DE_MERCADO_MI_RS DOSE_HA".split()
)

# Upload catalog: source name -> raw table and fact.
SOURCES = {
    "base_mercado": SurveySource("base_mercado", "base_mercado_raw", "market", MARKET_COLUMNS),
    "base_local_compra": SurveySource("base_local_compra", "local_compra_raw", "purchase_place", PURCHASE_PLACE_COLUMNS),
    "base_indicadores_bip_reduzida": SurveySource(
        "base_indicadores_bip_reduzida", "indicadores_raw", "indicator", INDICATOR_COLUMNS
    ),
}

def decoded(line: Column | str = "line", encoding: str = "ISO-8859-1") -> Column:
    """Line bytes decoded as text (Latin-1 by default)."""
    return F.decode(F.col(line) if isinstance(line, str) else line, encoding)


def line_text(lines: DataFrame, encoding: str = "ISO-8859-1") -> Column:
    """The text of each line: the ``text`` column when present, else ``line`` bytes decoded."""
    return F.col("text") if "text" in lines.columns else decoded("line", encoding)


def expected_columns(source: Column) -> Column:
    """The header columns of the line's source as array<string> (NULL for unknown sources)."""
    expr = None
    for s in SOURCES.values():
        arr = F.array(*[F.lit(c) for c in s.columns])
        expr = F.when(source == F.lit(s.name), arr) if expr is None else expr.when(source == F.lit(s.name), arr)
    return expr


def header_gate(lines: DataFrame, encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """Per file: header names, missing and extra names against its source, pass flag and the
    number of non-empty data lines. One partial aggregation keyed by file."""
    text = line_text(lines, encoding)
    header = split_line(text, sep)
    is_header = F.col("line_no") == 0
    name = F.col("file_name") if "file_name" in lines.columns else F.lit(None).cast("string")
    agg = lines.groupBy("file_id").agg(
        F.first("source").alias("source"),
        F.first(name).alias("file_name"),
        F.first(F.when(is_header, header), ignorenulls=True).alias("header"),
        F.count_if((F.col("line_no") > 0) & (F.length(text) > 0)).alias("n_data_lines"),
    )
    expected = expected_columns(F.col("source"))
    header_col = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_except(expected, header_col))
    extra = F.array_sort(F.array_except(header_col, expected))
    # Per file, where each expected column sits in the header (first occurrence, 1-based),
    # so data lines map values by name with plain positional lookups.
    positions = F.transform(expected, lambda c: F.array_position(header_col, c).cast("int"))
    out = agg.select(
        "file_id",
        "source",
        "file_name",
        "header",
        missing.alias("missing"),
        extra.alias("extra"),
        "n_data_lines",
        expected.alias("columns"),
        positions.alias("positions"),
    )
    return out.withColumn(
        "passed",
        F.col("header").isNotNull()
        & expected.isNotNull()
        & (F.size("missing") == 0)
        & (F.size("extra") == 0),
    )


def data_rows(lines: DataFrame, gate: DataFrame, encoding: str = "ISO-8859-1", sep: str = ";") -> DataFrame:
    """Data lines of passing files as (source, file_id, line_no, fields map<name, text>).

    Empty lines are skipped; short lines leave trailing columns NULL; missing-value tokens
    become NULL. Values are mapped to names through the file's header positions (first
    occurrence of a repeated name wins), computed once per file in the gate, so each line
    needs only positional lookups. The per-file gate is broadcast when the number of files
    allows it.
    """
    passing = gate.where("passed").select("file_id", F.col("columns").alias("_keys"), F.col("positions").alias("_pos"))
    n_files = passing.limit(BROADCAST_MAX_ROWS + 1).count()
    if n_files <= BROADCAST_MAX_ROWS:
        passing = F.broadcast(passing)
    text = line_text(lines, encoding)
    body = lines.where((F.col("line_no") > 0)).withColumn("_text", text).where(F.length("_text") > 0)
    joined = computed_once(body.join(passing, "file_id", "inner"), _fields=split_line(F.col("_text"), sep))
    widest = max(len(src.columns) for src in SOURCES.values())
    tokens = token_literals()
    vals = [
        missing_to_null(F.try_element_at(F.col("_fields"), F.try_element_at(F.col("_pos"), F.lit(i + 1))), tokens)
        for i in range(widest)
    ]
    values = F.slice(F.array(*vals), 1, F.size("_keys"))
    return joined.select("source", "file_id", "line_no", F.map_from_arrays("_keys", values).alias("fields"))


def raw_table_rows(rows: DataFrame, source: SurveySource) -> DataFrame:
    """Loaded rows of one source as its all-text raw table (lower-case accent-free columns)."""
    return rows.where(F.col("source") == F.lit(source.name)).select(
        *[F.col("fields")[h].alias(r) for h, r in zip(source.columns, source.raw_columns)]
    )
