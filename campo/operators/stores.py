"""Purchase places as a dimension: each store's name, and the company that it belongs to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campo.functions.text import integer_text, without_accents

LEGAL_FORMS = ("LTDA", "SA", "EIRELI", "ME")


def company_name(name: Column) -> Column:
    """A store name without case, accents, branch and legal form.

    What follows the first `` - `` or ``(`` names a branch. A step that would leave nothing is
    left out.
    """
    trimmed = lambda c: F.btrim(c, F.lit(" "))
    steps = (
        lambda c: without_accents(F.upper(c)),
        lambda c: F.translate(c, "./", ""),
        lambda c: trimmed(F.regexp_replace(c, r"(?U)\s+", " ")),
        lambda c: trimmed(F.regexp_replace(c, r"( - |\()[\s\S]*$", "")),
        lambda c: F.regexp_replace(c, f"( ({'|'.join(LEGAL_FORMS)}))+$", ""),
    )
    for step in steps:
        name = F.coalesce(F.nullif(step(name), F.lit("")), name)
    return name


def directory(rows: DataFrame, store_id: str = "idlocal_compra", text: str = "local_compra") -> DataFrame:
    """``store_id, name, company, company_id`` for every store of the purchase-place survey.

    The name is the most frequent text (of equally frequent ones the first in code-point order);
    blank texts do not count. Stores of one company share the smallest ``store_id`` among them.
    Texts are counted before stores are compared, so a store with very many rows stays small.
    """
    stores = rows.select(integer_text(store_id).alias("store_id"), F.when(F.col(text).rlike(r"(?U)\S"), F.col(text)).alias("name"))
    counts = stores.where("store_id is not null").groupBy("store_id", "name").agg(F.count("*").alias("n"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("order"), "name")))
    named = counts.groupBy("store_id").agg(best.alias("best")).select("store_id", "best.name")
    named = named.select("store_id", "name", company_name(F.col("name")).alias("company"))
    first = named.where("company is not null").groupBy("company").agg(F.min("store_id").alias("company_id"))
    return named.join(first, "company", "left").select("store_id", "name", "company", F.coalesce("company_id", "store_id").alias("company_id"))
