"""Statistics-table API replies: from landed reply rows to long-format records.

A landed reply row carries the request keys (dataset, table_code, code, period), the HTTP
status, the raw body text, the attempt count and the fetch time. Bodies are parsed with
``from_json`` into an array of flat records, so no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campo.functions.text import integer_text, json_array, long_text, symbol_flag, symbols_to_zero
from campo.session import computed_once, translate

# Coded fields of a record and the names they get in the raw tables: territory level,
# unit, then the dimensions in reply order (territory, period, variable, classifications).
RENAMES = {
    "NC": "cd_nv_territory",
    "NN": "nv_territory",
    "MC": "cd_unit",
    "MN": "unit",
    "D1C": "cod_ibge",
    "D1N": "nm_ibge",
    "D2C": "cd_year",
    "D2N": "year",
    "D3C": "cd_variable",
    "D3N": "nm_variable",
    "D4C": "cd_category",
    "D4N": "nm_category",
    "D5C": "cd_landuse",
    "D5N": "nm_landuse",
    "D6C": "cd_activity",
    "D6N": "nm_activity",
    "D7C": "cd_gender",
    "D7N": "nm_gender",
    "V": "value",
}

RECORD_SCHEMA = "array<struct<" + ",".join(f"`{k}`:string" for k in RENAMES) + ">>"

RECORD_COLUMNS = ["dataset", "request_id"] + list(RENAMES.values())

MERGE_KEY = ["dataset", "cod_ibge", "cd_year", "cd_variable", "cd_category", "cd_landuse", "cd_activity", "cd_gender"]


def parsed_body(body: Column | str = "body") -> Column:
    """The body as an array of records, or NULL unless it is a JSON array of objects.

    The bracket test keeps a bare JSON object, or an array with text after it, from being read.
    """
    b = F.col(body) if isinstance(body, str) else body
    return F.when(json_array(b), F.from_json(b, RECORD_SCHEMA))


def with_records(replies: DataFrame) -> DataFrame:
    """Replies with ``records`` (parsed body) and ``usable`` (status 200 and a JSON array)."""
    return computed_once(replies, records=parsed_body("body")).withColumn(
        "usable", F.coalesce((F.col("status") == 200) & F.col("records").isNotNull(), F.lit(False))
    )


def usable(replies: DataFrame) -> DataFrame:
    """Usable replies only: status 200 and a body that parses as a JSON array (maybe empty)."""
    return with_records(replies).where("usable")


def judged(replies: DataFrame) -> DataFrame:
    """Replies with ``error``, NULL for a usable one, and the number of its records."""
    reason = (
        F.when(F.col("usable"), F.lit(None))
        .when(F.col("status").isNull() | F.col("body").isNull(), F.lit("no_reply"))
        .when(F.col("status") != 200, F.lit("http_error"))
        .otherwise(F.lit("not_json"))
    )
    n_records = F.when(F.col("usable"), F.size("records").cast("bigint"))
    return with_records(replies).withColumns({"error": reason, "n_records": n_records}).drop("records", "usable")


def records(replies: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of every usable reply, coded fields renamed; values stay text.

    Empty arrays give no rows; a request fetched twice contributes its records twice.
    ``carry`` names extra reply columns to keep (for ordering, e.g. ``fetched_at``).
    """
    # A body that is no JSON array parses to NULL, which explodes to nothing.
    answered = replies.where(F.col("status") == 200)
    exploded = answered.select("dataset", "request_id", *carry, F.posexplode(parsed_body()).alias("_pos", "_r"))
    return exploded.select(
        "dataset",
        "request_id",
        *carry,
        "_pos",
        *[F.col(f"_r.`{k}`").alias(v) for k, v in RENAMES.items()],
    )


def table_rows(replies: DataFrame) -> DataFrame:
    """Long-format raw rows of every usable reply, in the raw table's column order."""
    return records(replies).select(*RECORD_COLUMNS)


def latest_usable(replies: DataFrame) -> DataFrame:
    """The most recently fetched usable reply per (dataset, code, period): its id, fetch time
    and records.

    Ties on fetch time go to the greatest request_id. An aggregation with ``max_by`` rather
    than a window: each task keeps only its best reply per request before the shuffle, so a
    request fetched very many times cannot pile up in one task.
    """
    u = usable(replies)
    order = F.struct("fetched_at", "request_id")
    return (
        u.groupBy("dataset", "code", "period")
        .agg(F.max_by(F.struct("request_id", "fetched_at", "records"), order).alias("_w"))
        .select("dataset", "code", "period", "_w.*")
    )


def latest_summary(replies: DataFrame) -> DataFrame:
    """Per request key: the chosen reply's request_id and fetched_at, and the usable count.

    An aggregation with ``max_by`` (partial aggregation before the shuffle) instead of a
    window, since only the winner's keys are needed.
    """
    order = F.struct("fetched_at", "request_id")
    return (
        usable(replies)
        .groupBy("dataset", "code", "period")
        .agg(
            F.max_by(F.struct("request_id", "fetched_at"), order).alias("_w"),
            F.count(F.lit(1)).alias("n_usable"),
        )
        .select("dataset", "code", "period", "_w.request_id", "_w.fetched_at", "n_usable")
    )


def typed_observations(replies: DataFrame) -> DataFrame:
    """Records with a numeric value and a flag saying what a non-integer value meant."""
    r = records(replies)
    v = F.col("value")
    return r.select(
        "dataset",
        "request_id",
        "cod_ibge",
        integer_text("cd_year").alias("year_int"),
        "cd_variable",
        "cd_category",
        "value",
        F.when(v == F.lit("-"), F.lit(0).cast("bigint")).otherwise(long_text(v)).alias("value_num"),
        symbol_flag(v).alias("flag"),
    )


def translated_labels(replies: DataFrame, vocabulary: Column) -> DataFrame:
    """Records with unit, variable and category names translated as whole values."""
    r = records(replies)
    return r.select(
        "dataset",
        "request_id",
        "cod_ibge",
        "cd_year",
        "cd_variable",
        translate(F.col("nm_variable"), vocabulary).alias("nm_variable"),
        "cd_category",
        translate(F.col("nm_category"), vocabulary).alias("nm_category"),
        translate(F.col("unit"), vocabulary).alias("unit"),
        "value",
    )


def merged(replies: DataFrame) -> DataFrame:
    """Upsert of all usable replies' records by key, later fetches winning.

    Records apply in order of fetch time, request_id, then position in the reply; per key
    the last applied value and request_id remain. NULL key parts group together.
    """
    r = records(replies, carry=("fetched_at",))
    order = F.struct("fetched_at", "request_id", "_pos")
    return (
        r.groupBy(*MERGE_KEY)
        .agg(F.max_by(F.struct("value", "request_id"), order).alias("_w"))
        .select(*MERGE_KEY, "_w.value", "_w.request_id")
    )


def revisions(replies: DataFrame) -> DataFrame:
    """Figures that a later reply changed, one row per figure and reply that differs from the
    nearest earlier reply holding it.

    Replies follow each other by fetch time, then request_id; the last of a figure's values in
    one reply counts. ``change`` is set where both values are integers.
    """
    r = records(replies, carry=("fetched_at",))
    last = r.groupBy(*MERGE_KEY, "request_id", "fetched_at").agg(F.max_by(F.struct("value"), "_pos").alias("_v"))
    before = F.lag(F.struct("request_id", "_v.value")).over(Window.partitionBy(*MERGE_KEY).orderBy("fetched_at", "request_id"))
    both = last.select(*MERGE_KEY, "request_id", "_v.value", before.alias("_old"))
    change = long_text("value").cast("decimal(38,0)") - long_text("_old.value").cast("decimal(38,0)")
    return both.where(F.col("_old").isNotNull() & ~F.col("value").eqNullSafe(F.col("_old.value"))).select(
        *MERGE_KEY,
        "request_id",
        F.col("_old.request_id").alias("old_request_id"),
        F.col("_old.value").alias("old_value"),
        "value",
        change.cast("decimal(38,0)").alias("change"),
    )


def planted_area(replies: DataFrame, dataset: str, variable_name: str) -> DataFrame:
    """Planted area per municipality and requested year over all crops, from latest replies."""
    latest = latest_usable(replies.where(F.col("dataset") == F.lit(dataset)))
    rec = latest.select("code", integer_text("period").alias("year"), F.explode("records").alias("_r"))
    return rec.where(F.col("_r.D3N") == F.lit(variable_name)).groupBy("code", "year").agg(F.sum(long_text("_r.V")).alias("area_ha"))


def crop_production(replies: DataFrame, dataset: str, variable_name: str) -> DataFrame:
    """``code, year, crop, value`` of one variable from the latest replies; ``-`` counts as 0."""
    latest = latest_usable(replies.where(F.col("dataset") == F.lit(dataset)))
    rec = latest.select("code", integer_text("period").alias("year"), F.explode("records").alias("_r")).where(F.col("_r.D3N") == F.lit(variable_name))
    value = F.when(F.col("_r.V") == "-", F.lit(0).cast("bigint")).otherwise(long_text("_r.V"))
    return rec.select("code", "year", F.col("_r.D4N").alias("crop"), value.alias("value"))


def pending(replies: DataFrame, codes: DataFrame, datasets: list[str], years: list[int]) -> DataFrame:
    """Grid cells (dataset, code, period) without a usable reply.

    The grid is generated per territory with ``explode`` of the (small) dataset and year
    lists, so it grows linearly with the territory list; done cells are removed with an
    anti join.
    """
    grid = codes.select(
        F.explode(F.array(*[F.lit(d) for d in datasets])).alias("dataset"),
        F.col("cd_mun").cast("bigint").alias("code"),
        F.explode(F.array(*[F.lit(str(y)) for y in years])).alias("period"),
    )
    done = usable(replies).select("dataset", "code", "period")
    return grid.join(done, ["dataset", "code", "period"], "left_anti")


def available_years(replies: DataFrame) -> DataFrame:
    """(dataset, year) of replies with status 200 and a non-empty JSON array body."""
    u = usable(replies).where(F.size("records") > 0)
    return u.select("dataset", integer_text("period").alias("year")).where(F.col("year").isNotNull()).distinct()


def latest_periods(replies: DataFrame, n: int = 3, first: bool = False) -> DataFrame:
    """The ``n`` latest (or, with ``first``, earliest) available years of each dataset."""
    order = F.asc("year") if first else F.desc("year")
    w = Window.partitionBy("dataset").orderBy(order)
    return (
        available_years(replies)
        .withColumn("period_rank", F.row_number().over(w))
        .where(F.col("period_rank") <= n)
        .select("dataset", F.col("period_rank").cast("int"), F.col("year").cast("int"))
    )


def period_predicate(year: Column, expression: str) -> Column:
    """Whether ``year`` matches a period expression: 'all', or comma-separated years and
    inclusive 'a:b' ranges, e.g. '2006,2010:2012,2020'."""
    expression = expression.strip()
    if expression.lower() == "all":
        return F.lit(True)
    cond = F.lit(False)
    singles = []
    for item in (i.strip() for i in expression.split(",")):
        if not item:
            continue
        if ":" in item:
            a, b = (int(x) for x in item.split(":", 1))
            cond = cond | year.between(a, b)
        else:
            singles.append(int(item))
    if singles:
        cond = cond | year.isin(singles)
    return F.coalesce(cond, F.lit(False))


def select_periods(replies: DataFrame, expression: str) -> DataFrame:
    """Records whose year (D2C as an integer) matches the period expression."""
    r = records(replies).withColumn("year", integer_text("cd_year"))
    return r.where(period_predicate(F.col("year"), expression)).select(
        "dataset", "request_id", "cod_ibge", "year", "cd_variable", "cd_category", "value"
    )


def approx_codes(replies: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Approximate distinct municipalities and exact reply counts per (dataset, period)."""
    u = usable(replies).where(F.size("records") > 0)
    return u.groupBy("dataset", "period").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("code", log2_buckets)).alias("approx_codes"), F.count(F.lit(1)).alias("n_replies")
    )


def crop_area_by_state(replies: DataFrame, states: DataFrame, dataset: str, variable_name: str) -> DataFrame:
    """Planted area per (uf, year, crop) from the latest usable reply of each request.

    ``states`` maps ``cd_mun`` to ``uf``. Values that are not integers (symbols included)
    are counted as missing instead of summed.
    """
    latest = latest_usable(replies.where(F.col("dataset") == F.lit(dataset)))
    rec = latest.select("code", F.explode("records").alias("_r")).where(F.col("_r.D3N") == F.lit(variable_name))
    rec = rec.select(
        "code",
        integer_text("_r.D2C").alias("year"),
        F.col("_r.D4N").alias("crop"),
        long_text("_r.V").alias("_v"),
    )
    joined = rec.join(states, rec["code"] == states["cd_mun"], "inner")
    return joined.groupBy("uf", "year", "crop").agg(
        F.sum("_v").alias("area_ha"),
        F.count_if(F.col("_v").isNull()).alias("n_missing"),
        F.count_distinct("code").alias("n_municipalities"),
    )


def herd_counts(replies: DataFrame, dataset: str, vocabulary: Column) -> DataFrame:
    """Municipal head counts published as statistics records, keyed like the herd table."""
    latest = latest_usable(replies.where(F.col("dataset") == F.lit(dataset)))
    rec = latest.select(F.explode("records").alias("_r"))
    return rec.select(
        F.col("_r.D1C").alias("code"),
        F.col("_r.D2C").alias("year"),
        translate(F.col("_r.D4N"), vocabulary).alias("type_of_herd"),
        symbols_to_zero(F.col("_r.V")).alias("value"),
    )
