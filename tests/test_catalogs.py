"""Catalogs, territory lists, request addresses, header promotion and typed reading."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from campo.plans import stats
from campo.session import is_key, looked_up, lookup_map, translate, translated
from campo.sources import catalogs
from campo.sources.tables import read_table


def test_request_addresses_round_trip(spark, root):
    replies = read_table(spark, root, "stat_replies")
    manifest = catalogs.catalog_from_urls(replies)
    base = manifest.select("base_url").distinct().collect()[0][0]
    landed = replies.select("dataset", "code", "period", "url")
    rebuilt = catalogs.stat_request_urls(landed.select("dataset", "code", "period"), manifest, base)
    assert landed.exceptAll(rebuilt.select("dataset", "code", "period", "url")).count() == 0
    pending = stats.stats_request_urls(spark, root)
    assert pending.count() == stats.stats_pending_requests(spark, root).count()


def test_catalog_file_and_selection(spark, tmp_path):
    # Made-up catalog with two datasets.
    cat = {
        "crops": {"table_code": 11, "variable": "1,2", "classifications": {"81": "5,6"}},
        "herds": {"table_code": 12, "variable": "3", "classifications": {}},
    }
    path = tmp_path / "catalog.json"
    path.write_text(json.dumps(cat))
    manifest = catalogs.read_catalog(spark, str(path))
    assert sorted(r["dataset"] for r in manifest.collect()) == ["crops", "herds"]
    assert catalogs.select_datasets(manifest, ["crops"]).count() == 1
    with pytest.raises(ValueError):
        catalogs.select_datasets(manifest, ["crops", "nope"])
    terr = tmp_path / "mun.json"
    terr.write_text(json.dumps([{"id": 3538709, "nome": "A"}, {"id": 1100015, "nome": "B"}]))
    codes = catalogs.restrict_territories(catalogs.read_territories(spark, str(terr)), [3538709])
    urls = catalogs.stat_request_urls(
        codes.select(F.lit("crops").alias("dataset"), F.col("id").alias("code"), F.lit("2020").alias("period")),
        manifest,
        "https://x.invalid",
    ).collect()
    assert [r["url"] for r in urls] == ["https://x.invalid/values/t/11/n6/3538709/p/2020/v/1,2/c81/5,6/h/n"]


def test_promote_header_and_translate(spark):
    # Made-up sheet rows whose first row is the header.
    rows = [(0, "Ano", "Valor"), (1, "2021", "Bovino"), (2, "2022", "-")]
    df = spark.createDataFrame(rows, "seq int, a string, b string")
    promoted = catalogs.promote_header(df)
    assert promoted.columns == ["Ano", "Valor", "seq"]
    vocab = spark.createDataFrame([("Bovino", "Cattle"), ("-", "0"), ("Ano", "Year")], "term_pt string, term_en string")
    out = catalogs.translate_table(promoted.drop("seq"), lookup_map(vocab, "term_pt", "term_en"), [("Ano", "Year")])
    assert out.columns == ["Year", "Valor"]
    assert sorted(tuple(r) for r in out.collect()) == [("2021", "Cattle"), ("2022", "0")]


def test_delimited_typed_read(spark, tmp_path):
    # Made-up crop file: integers, dot decimals, decimal commas, a missing token and padding.
    path = tmp_path / "file.txt"
    path.write_text("ano;id;area;prod;uf\n2020/21;7;1.5;10,5; sp\n2021/22;NA;2;11;MT\n", encoding="utf-8")
    df = catalogs.read_delimited(spark, str(path))
    types = catalogs.infer_types(df)
    assert types == {"ano": "string", "id": "bigint", "area": "double", "prod": "string", "uf": "string"}
    rows = sorted(tuple(r) for r in catalogs.typed(df, types).collect())
    assert rows == [("2020/21", 7, 1.5, "10,5", " sp"), ("2021/22", None, 2.0, "11", "MT")]


def test_lookups_of_twenty_thousand_terms(spark):
    # Made-up terms; a NULL translation and an unknown term among them.
    terms = spark.range(20_000).select(F.concat(F.lit("termo "), "id").alias("pt"), F.when(F.col("id") > 0, F.concat(F.lit("term "), "id")).alias("en"))
    words = lookup_map(terms, "pt", "en")
    rows = spark.createDataFrame([("termo 19999",), ("termo 0",), ("termo",), (None,)], "pt string")
    found = rows.select(translate(F.col("pt"), words), looked_up(words, F.col("pt")), is_key(words, F.col("pt"))).collect()
    assert list(map(tuple, found)) == [("term 19999", "term 19999", True), (None, None, True), ("termo", None, False), (None, None, False)]
    joined = translated(rows, terms.where("en is not null"), "pt")
    assert {r[0] for r in joined.collect()} == {"term 19999", "termo 0", "termo", None}
