"""Dimensions made from survey texts: stores with their companies, and numbers of new labels."""

from __future__ import annotations

from pyspark.sql import functions as F
from campo.operators.stores import company_name, directory


def test_company_names_ignore_branch_and_legal_form(spark):
    # Made-up store names.
    names = {
        "Agro Café Ltda. - Filial 2": "AGRO CAFE",
        "  AGRO   CAFÉ S/A (Centro)": "AGRO CAFE",
        "Agro Cafe Eireli ME": "AGRO CAFE",
        "(centro)": "(CENTRO)",
        "SA": "SA",
        "./": "./",
        "Me - Loja": "ME",
        "Agro-Sul": "AGRO-SUL",
    }
    frame = spark.createDataFrame([(n,) for n in names], "name string")
    assert dict(frame.select("name", company_name(F.col("name"))).collect()) == names


def test_most_frequent_name_and_smallest_id(spark):
    rows = [("7", "B"), ("7", "A"), (" 07", "A "), ("7", "B"), ("7", None), ("5", " "), ("5", None), ("9", "b ltda"), ("x", "B"), (None, "B"), ("3", "Z"), ("3", "Y")]
    frame = spark.createDataFrame(rows, "idlocal_compra string, local_compra string")
    assert sorted(map(tuple, directory(frame).collect())) == [(3, "Y", "Y", 3), (5, None, None, 5), (7, "B", "B", 7), (9, "b ltda", "B", 7)]
