"""Livestock aggregates-API replies: validation, flattening and the three livestock tables.

A reply body is a nested JSON array of variables; each variable has ``resultados``, each
result a classification (``categoria``: code -> label) and series (``serie``: year ->
value). Which series and variable a survey reads is part of :data:`SURVEYS`.

Replies are validated whole with higher-order functions (``exists``/``transform``) on the
parsed arrays, so one reply is one row until the final ``posexplode``; failures become an
error class per reply instead of silently missing rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campo.functions.text import SYMBOLS, is_integer_text, json_array, symbols_to_zero
from campo.session import computed_once, is_key, looked_up, translate

BODY_SCHEMA = (
    "array<struct<id:string,variavel:string,unidade:string,resultados:array<struct<"
    "classificacoes:array<struct<id:string,nome:string,categoria:map<string,string>>>,"
    "series:array<struct<serie:map<string,string>>>>>>>"
)

MONEY_VARIABLE = "Valor produzido (Mil Reais)"
MONEY_UNIT = "Thousand Reais"


@dataclass(frozen=True)
class Survey:
    """How one livestock survey is requested and read."""

    name: str
    table_code: int
    variables: str
    localities: str  # '{code}' is replaced by the municipality code
    classification: str
    series_index: int  # which series of a result holds the municipal value
    label_column: str
    needs_unit: bool = False
    fixed_unit: str | None = None


# Request shapes of the aggregates API per survey (table, variables, localities,
# classification) and the series each reads; herd replies carry the national series first.
SURVEYS = {
    "herd": Survey("herd", 7101, "8121", "N1[all]|N6[{code}]", "703[all]", 1, "type_of_herd"),
    "product_quantity": Survey(
        "product_quantity",
        7102,
        "8131|8132",
        "N6[{code}]",
        "704[70401,70402,70403,70404,70405,70406]",
        0,
        "type_of_product",
        needs_unit=True,
    ),
    "product_value": Survey(
        "product_value", 7102, "8132", "N6[{code}]", "704[all]", 0, "type_of_product", fixed_unit=MONEY_UNIT
    ),
}

DEFAULT_BASE_URL = "https://stats.example.invalid/api/v3/agregados/"

ERRORS = ("no_reply", "http_error", "not_json", "empty", "missing_series", "bad_value", "unknown_product")


def unit_lookup(product_units: DataFrame) -> DataFrame:
    """Product -> unit from the unit sheet (columns seq, product, variable).

    The money variable is dropped (NULL variables stay), identical pairs collapse to their
    first row, and the pair appearing last wins: units A, B, A in sheet order give B.
    """
    kept = product_units.where(~F.col("variable").eqNullSafe(F.lit(MONEY_VARIABLE)))
    pairs = kept.groupBy("product", "variable").agg(F.min("seq").alias("_first"))
    return pairs.groupBy("product").agg(F.max_by("variable", "_first").alias("variable"))


def _value_ok(v: Column) -> Column:
    return v.isin(list(SYMBOLS)) | F.coalesce(is_integer_text(v, 64), F.lit(False))


def _by_survey(value) -> Column:
    """``value(survey)`` of each row's own survey."""
    return F.coalesce(*[F.when(F.col("survey") == s.name, F.lit(value(s))) for s in SURVEYS.values()])


def assess(replies: DataFrame, survey: Survey, units: Column | None = None) -> DataFrame:
    """Replies of ``survey`` with the parsed results of the first variable and an error class."""
    if survey.needs_unit and units is None:
        raise ValueError(f"survey {survey.name} needs the unit lookup")
    return assess_all(replies.where(F.col("survey") == F.lit(survey.name)), units)


def assess_all(replies: DataFrame, units: Column | None = None) -> DataFrame:
    """Replies with the parsed results of the first variable and an error class, each by the
    rules of its survey.

    Adds ``results`` (array of struct<label, value_text>) and ``error`` (NULL when the reply
    loads). ``units`` is the product -> unit lookup map; without it, no product is unknown.
    Replies of an unknown survey are left out.
    """
    r = replies.where(F.col("survey").isin(list(SURVEYS)))
    r = computed_once(r, _doc=F.when(json_array(F.col("body")), F.from_json("body", BODY_SCHEMA)))
    res = F.get(F.col("_doc"), 0)["resultados"]
    k = _by_survey(lambda s: s.series_index)
    results = F.transform(
        res,
        lambda x: F.struct(
            F.get(F.map_values(F.get(x["classificacoes"], 0)["categoria"]), 0).alias("label"),
            F.get(F.map_values(F.get(x["series"], k)["serie"]), 0).alias("value_text"),
            (F.coalesce(F.size(x["series"]), F.lit(-1)) > k).alias("has_series"),
        ),
    )
    r = computed_once(r, results=results)
    missing_series = F.exists("results", lambda x: ~x["has_series"])
    bad_value = F.exists("results", lambda x: ~F.coalesce(_value_ok(x["value_text"]), F.lit(False)))
    err = (
        F.when(F.col("status").isNull() | F.col("body").isNull(), F.lit("no_reply"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_doc").isNull(), F.lit("not_json"))
        .when(F.coalesce(F.size("_doc"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.coalesce(F.size(res), F.lit(0)) <= 0, F.lit("empty"))
        .when(missing_series, F.lit("missing_series"))
        .when(bad_value, F.lit("bad_value"))
    )
    if units is not None:
        unknown = F.exists("results", lambda x: ~is_key(units, x["label"]))
        err = err.when(_by_survey(lambda s: s.needs_unit) & unknown, F.lit("unknown_product"))
    return r.withColumn("error", err).drop("_doc")


def judged(replies: DataFrame, units: Column) -> DataFrame:
    """Replies with ``error``, NULL for one that loads, and the number of rows it holds."""
    n_rows = F.when(F.col("error").isNull(), F.size("results").cast("bigint"))
    return assess_all(replies, units).withColumn("n_rows", n_rows).drop("results")


def successful(assessed: DataFrame) -> DataFrame:
    return assessed.where(F.col("error").isNull())


def latest_per_cell(ok: DataFrame) -> DataFrame:
    """The successful reply with the latest fetch per (code, year); ties to greatest request_id.

    A ``max_by`` aggregation, so each task forwards only its best reply per cell.
    """
    order = F.struct("fetched_at", "request_id")
    winner = F.max_by(F.struct("request_id", "fetched_at", "results"), order)
    return ok.groupBy("code", "year").agg(winner.alias("_w")).select("code", "year", "_w.*")


def flatten(
    ok: DataFrame,
    survey: Survey,
    vocabulary: Column,
    units: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per result of loadable replies: code, year (request's, as text), translated
    label, unit where the survey has one, and the value with symbols as 0."""
    ex = ok.select(*keep, "code", "year", F.posexplode("results").alias("_pos", "_x"))
    label = F.col("_x.label")
    cols = [
        *keep,
        F.col("code").cast("string").alias("code"),
        F.col("year").cast("string").alias("year"),
        translate(label, vocabulary).alias(survey.label_column),
    ]
    if survey.needs_unit:
        cols.append(translate(looked_up(units, label), vocabulary).alias("unit"))
    elif survey.fixed_unit is not None:
        cols.append(F.lit(survey.fixed_unit).alias("unit"))
    cols.append(symbols_to_zero(F.col("_x.value_text")).alias("value"))
    if "_pos" in keep:
        raise ValueError("_pos is reserved")
    return ex.select(*cols, "_pos")


def load_rows(replies: DataFrame, survey: Survey, vocabulary: Column, units: Column | None = None) -> DataFrame:
    """The survey's table: rows of the latest successful reply per (code, year)."""
    ok = latest_per_cell(successful(assess(replies, survey, units)))
    return flatten(ok, survey, vocabulary, units).drop("_pos")


def merged_rows(replies: DataFrame, survey: Survey, vocabulary: Column, units: Column | None = None) -> DataFrame:
    """Upsert of every successful reply's rows by (code, year, label): later fetches win.

    Rows apply in order of fetch time, request_id, then result position; per key the last
    value and its request_id remain, so keys missing from a newer reply keep older values.
    """
    ok = successful(assess(replies, survey, units))
    rows = flatten(ok, survey, vocabulary, units, keep=("request_id", "fetched_at"))
    key = ["code", "year", survey.label_column]
    order = F.struct("fetched_at", "request_id", "_pos")
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct("value", "request_id"), order).alias("_w"))
        .select(*key, "_w.value", "_w.request_id")
    )


def grid(codes: DataFrame, surveys: list[str], years: list[int]) -> DataFrame:
    """Request grid (survey, year, code), generated per territory with ``explode``."""
    return codes.select(
        F.explode(F.array(*[F.lit(s) for s in surveys])).alias("survey"),
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"),
        F.col("cd_mun").cast("bigint").alias("code"),
    )


def cell_status(replies: DataFrame, units: Column) -> DataFrame:
    """Per (survey, year, code) with replies: whether any reply succeeded."""
    return assess_all(replies, units).groupBy("survey", F.col("year").cast("int").alias("year"), F.col("code").cast("bigint").alias("code")).agg(
        F.max(F.col("error").isNull()).alias("done")
    )


def pending(replies: DataFrame, codes: DataFrame, units: Column, years: list[int]) -> DataFrame:
    """Grid cells without a successful reply (exact (year, code) pairs per survey)."""
    done = cell_status(replies, units).where("done").select("survey", "year", "code")
    return grid(codes, list(SURVEYS), years).join(done, ["survey", "year", "code"], "left_anti")


def request_urls(cells: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Request address of each (survey, year, code) cell."""
    expr = None
    for s in SURVEYS.values():
        loc = F.replace(F.lit(s.localities), F.lit("{code}"), F.col("code").cast("string"))
        url = F.concat(
            F.lit(f"{base_url}{s.table_code}/periodos/"),
            F.col("year").cast("string"),
            F.lit(f"/variaveis/{s.variables}?localidades="),
            loc,
            F.lit(f"&classificacao={s.classification}"),
        )
        cond = F.col("survey") == F.lit(s.name)
        expr = F.when(cond, url) if expr is None else expr.when(cond, url)
    return cells.select("survey", "year", "code", expr.alias("url"))


def request_errors(replies: DataFrame, units: Column) -> DataFrame:
    """Every landed reply that cannot be loaded, with the first error class that applies."""
    return assess_all(replies, units).where(F.col("error").isNotNull()).select(
        "request_id", "survey", F.col("year").cast("int"), F.col("code").cast("bigint"), "attempt", "error"
    )


def coverage(replies: DataFrame, codes: DataFrame, units: Column, years: list[int]) -> DataFrame:
    """Progress per (survey, year): grid size, cells done, cells failed and percent done."""
    g = grid(codes, list(SURVEYS), years)
    status = cell_status(replies, units)
    joined = g.join(status, ["survey", "year", "code"], "left")
    agg = joined.groupBy("survey", "year").agg(
        F.count(F.lit(1)).alias("n_grid"),
        F.count_if(F.coalesce(F.col("done"), F.lit(False))).alias("n_done"),
        F.count_if(~F.coalesce(F.col("done"), F.lit(True))).alias("n_failed"),
    )
    # Exact decimal ratio (scale 15), then one half-away-from-zero rounding to 5 places.
    ratio = F.col("n_done").cast("decimal(20,0)") * 100 / F.col("n_grid").cast("decimal(20,0)")
    pct = F.round(ratio, 5).cast("double")
    return agg.select("survey", F.col("year").cast("int"), "n_grid", "n_done", "n_failed", pct.alias("pct_done"))


# Herd types that are subtotals of another type: (part, total).
SUBTOTAL_PAIRS = (
    ("Pigs (breeding sows)", "Pigs (total)"),
    ("Poultry (laying hens)", "Poultry (total)"),
)


def subtotal_violations(herd: DataFrame, pairs=SUBTOTAL_PAIRS) -> DataFrame:
    """(code, year) where a subtotal herd type exceeds its total, one row per pair.

    One conditional aggregation per (code, year) replaces a self-join of the herd table.
    """
    types = sorted({t for p in pairs for t in p})
    aggs = [F.max(F.when(F.col("type_of_herd") == F.lit(t), F.col("value"))).alias(f"_v{i}") for i, t in enumerate(types)]
    wide = herd.where(F.col("type_of_herd").isin(types)).groupBy("code", "year").agg(*aggs)
    idx = {t: i for i, t in enumerate(types)}
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(p).alias("part_type"),
                    F.lit(t).alias("total_type"),
                    F.col(f"_v{idx[p]}").alias("part_value"),
                    F.col(f"_v{idx[t]}").alias("total_value"),
                )
                for p, t in pairs
            ]
        )
    )
    out = wide.select("code", "year", rows.alias("r")).select("code", "year", "r.*")
    return out.where(F.col("part_value") > F.col("total_value"))


def year_over_year(herd: DataFrame) -> DataFrame:
    """Change of each (code, type) herd against the previous year with data."""
    h = herd.select("code", "type_of_herd", F.col("year").cast("int").alias("year"), "value")
    w = Window.partitionBy("code", "type_of_herd").orderBy("year")
    prev = F.lag(F.struct("year", "value")).over(w)
    return h.withColumn("_p", prev).select(
        "code",
        "type_of_herd",
        "year",
        "value",
        F.col("_p.year").alias("prev_year"),
        F.col("_p.value").alias("prev_value"),
        (F.col("value") - F.col("_p.value")).alias("change"),
    )


def top_municipalities(herd: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` municipalities with most heads per (type, year); ties by code text."""
    w = Window.partitionBy("type_of_herd", "year").orderBy(F.desc("value"), F.asc("code"))
    return (
        herd.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("type_of_herd", "year", F.col("rank").cast("int"), "code", "value")
    )


def by_state(herd: DataFrame, states: DataFrame) -> DataFrame:
    """Heads and municipalities per (uf, year, type); types are never added together."""
    h = herd.withColumn("_code", F.col("code").cast("bigint"))
    j = h.join(states, h["_code"] == states["cd_mun"], "inner")
    return j.groupBy("uf", "year", "type_of_herd").agg(
        F.sum("value").alias("heads"), F.count_distinct("code").alias("n_municipalities")
    )


def value_per_unit(quantity: DataFrame, value: DataFrame) -> DataFrame:
    """Reais per unit of each product: value (thousand reais) * 1000 / quantity."""
    q = quantity.select("code", "year", "type_of_product", "unit", F.col("value").alias("quantity"))
    v = value.select("code", "year", "type_of_product", F.col("value").alias("value_thousand_reais"))
    j = q.join(v, ["code", "year", "type_of_product"], "inner")
    per = F.when(F.col("quantity") != 0, F.col("value_thousand_reais").cast("double") * 1000 / F.col("quantity"))
    return j.select(
        "code", "year", "type_of_product", "unit", "quantity", "value_thousand_reais", per.alias("reais_per_unit")
    )
