"""Dataset catalogs, territory lists and delimited files as DataFrames.

A catalog is a JSON object mapping a dataset name to its request parameters. It becomes a
manifest table (one row per dataset) that drives request grids: selecting datasets is a
filter, and every request is a row, so Spark spreads the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campo.functions.text import MISSING_TOKENS, missing_to_null, token_literals
from campo.session import bounded_broadcast, translate

# Parameters of one statistics-table dataset in a catalog file.
STAT_DATASET_SCHEMA = "struct<table_code:int,variable:string,classifications:map<string,string>>"

_INT_RE = r"^[+-]?[0-9]+$"
_FLOAT_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_catalog(spark: SparkSession, path: str, value_schema: str = STAT_DATASET_SCHEMA) -> DataFrame:
    """A JSON catalog file ``{name: {...}}`` as a manifest: one row per dataset, the
    parameters as columns."""
    text = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", f"map<string,{value_schema}>")
    return text.select(F.explode(parsed).alias("dataset", "params")).select("dataset", "params.*")


def select_datasets(manifest: DataFrame, names: list[str] | None) -> DataFrame:
    """The manifest rows of ``names`` (all rows when None). Unknown names raise."""
    if names is None:
        return manifest
    chosen = manifest.where(F.col("dataset").isin(list(names)))
    unknown = sorted(set(names) - {r[0] for r in chosen.select("dataset").distinct().collect()})
    if unknown:
        raise ValueError(f"unknown datasets: {unknown}")
    return chosen


def read_territories(spark: SparkSession, path: str) -> DataFrame:
    """Municipality codes (``id``) from a JSON array of territory objects."""
    return spark.read.schema("id bigint").option("multiLine", True).json(path).select("id").where(F.col("id").isNotNull())


def restrict_territories(territories: DataFrame, codes: list[int] | None, column: str = "id") -> DataFrame:
    """Only the listed codes, e.g. one municipality for a trial run (all when None)."""
    return territories if codes is None else territories.where(F.col(column).isin(list(codes)))


def classes_path(classifications: Column) -> Column:
    """``/c<id>/<categories>`` for each classification of a map, in id order."""
    entries = F.array_sort(F.map_entries(classifications))
    return F.coalesce(
        F.array_join(F.transform(entries, lambda e: F.concat(F.lit("/c"), e["key"], F.lit("/"), e["value"])), ""),
        F.lit(""),
    )


def stat_request_urls(requests: DataFrame, manifest: DataFrame, base_url: str) -> DataFrame:
    """Statistics-table address of each (dataset, code, period) request.

    The address is ``<base>/values/t/<table>/n6/<code>/p/<period>/v/<variables>``, then
    ``/c<id>/<categories>`` per classification and ``/h/n`` (no header record). The manifest
    (one row per dataset) is joined by a size-checked broadcast.
    """
    m = manifest.select(
        "dataset",
        F.col("table_code").cast("string").alias("_table"),
        F.col("variable").alias("_variables"),
        classes_path(F.col("classifications")).alias("_classes"),
    )
    j = requests.join(bounded_broadcast(m), "dataset", "inner")
    url = F.concat(
        F.lit(base_url.rstrip("/") + "/values/t/"),
        F.col("_table"),
        F.lit("/n6/"),
        F.col("code").cast("string"),
        F.lit("/p/"),
        F.col("period"),
        F.lit("/v/"),
        F.col("_variables"),
        F.col("_classes"),
        F.lit("/h/n"),
    )
    return j.select("dataset", "code", "period", url.alias("url"))


def catalog_from_urls(replies: DataFrame) -> DataFrame:
    """A statistics catalog recovered from landed request addresses, one row per dataset:
    table code, variables, classifications and the base address."""
    u = F.col("url")
    one = replies.groupBy("dataset").agg(F.max_by("url", "request_id").alias("url"))
    keys = F.regexp_extract_all(u, F.lit(r"/c([0-9]+)/"), 1)
    values = F.regexp_extract_all(u, F.lit(r"/c[0-9]+/([^/]+)"), 1)
    return one.select(
        "dataset",
        F.regexp_extract(u, r"/values/t/([0-9]+)/", 1).cast("int").alias("table_code"),
        F.regexp_extract(u, r"/v/([^/]+)", 1).alias("variable"),
        F.map_from_arrays(keys, values).alias("classifications"),
        F.regexp_extract(u, r"^(https?://[^/]+)", 1).alias("base_url"),
    )


def promote_header(df: DataFrame, seq: str = "seq") -> DataFrame:
    """Use the row with the lowest ``seq`` as column names and drop it (sheet exports whose
    first data row holds the real header)."""
    cols = [c for c in df.columns if c != seq]
    first = df.orderBy(seq).limit(1).collect()
    if not first:
        return df.drop(seq)
    names = [str(first[0][c]) for c in cols]
    rest = df.where(F.col(seq) != F.lit(first[0][seq]))
    return rest.select(*[F.col(c).alias(n) for c, n in zip(cols, names)], seq)


def translate_table(df: DataFrame, mapping: Column, name_pairs: list[tuple[str, str]] | None = None) -> DataFrame:
    """Whole-value translation of every string cell by ``mapping`` (a literal map), and
    ordered substring replacement in column names by ``name_pairs``."""
    out = []
    for field in df.schema.fields:
        col = F.col(f"`{field.name}`")
        value = translate(col, mapping) if field.dataType.simpleString() == "string" else col
        name = field.name
        for old, new in name_pairs or []:
            name = name.replace(old, new)
        out.append(value.alias(name))
    return df.select(*out)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """A delimited file with a header, every column as text, missing-value tokens as NULL.

    Decimal commas stay text. Columns keep leading zeros and spaces.
    """
    df = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    tokens = token_literals(MISSING_TOKENS)
    return df.select(*[missing_to_null(F.col(f"`{c}`"), tokens).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> dict[str, str]:
    """Type a typed reader would pick per text column: bigint, double or string (one pass)."""
    aggs = []
    for c in df.columns:
        t = F.trim(F.col(f"`{c}`"))
        aggs += [
            F.count_if(t.isNotNull() & ~(t.rlike(_INT_RE) & t.try_cast("bigint").isNotNull())).alias(f"{c}__not_int"),
            F.count_if(t.isNotNull() & ~t.rlike(_FLOAT_RE)).alias(f"{c}__not_float"),
            F.count_if(t.isNotNull()).alias(f"{c}__present"),
        ]
    row = df.agg(*aggs).collect()[0]
    types = {}
    for c in df.columns:
        if row[f"{c}__present"] == 0 or (row[f"{c}__not_int"] > 0 and row[f"{c}__not_float"] == 0):
            types[c] = "double"
        elif row[f"{c}__not_int"] == 0:
            types[c] = "bigint"
        else:
            types[c] = "string"
    return types


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Text columns cast to the inferred types."""
    return df.select(
        *[
            (F.trim(F.col(f"`{c}`")).try_cast(t) if t != "string" else F.col(f"`{c}`")).alias(c)
            for c, t in ((c, types.get(c, "string")) for c in df.columns)
        ]
    )
