"""Download jobs against made-up services: retries, resuming, resets, errors and progress."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from campo.operators import livestock as lv
from campo.plans import downloads
from campo.session import lookup_map
from campo.sources.fetch import HttpTransport
from campo.sources.ledger import Ledger, http_service

ERROR_PAGE = "[<html>try later</html>]"  # made up, as are all replies below
RECORD = {"V": "7", "D1C": "10", "D2C": "2010", "D3N": "Área"}
CATALOG = [("herds", 1, "8,9", "79", "a,b"), ("crops", 2, "5", "81", "all")]


def service(spark, key, replies):
    """Answers the n-th try of a request with the n-th of its ``replies`` (status and body)."""
    rows = [(*k, n, *reply) for k, answers in replies.items() for n, reply in enumerate(answers, 1)]
    types = {"dataset": "string", "code": "long", "period": "string", "survey": "string", "year": "int"}
    answers = spark.createDataFrame(rows, ", ".join(f"{k} {types[k]}" for k in key) + ", attempt int, status int, body string")
    answers = answers.withColumn("fetched_at", F.lit("2024-01-01").cast("timestamp"))
    return lambda requests: requests.join(answers, [*key, "attempt"], "left")


class Stopped(Exception):
    pass


def stops_after(rounds, ask):
    """The same service, but for a process that ends after some rounds."""
    made = []

    def until(requests):
        if len(made) == rounds:
            raise Stopped
        made.append(1)
        return ask(requests)

    return until


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame(CATALOG, "dataset string, table_code int, variables string, classification string, categories string")


@pytest.fixture(scope="module")
def municipalities(spark):
    return spark.createDataFrame([(10,), (20,), (10,), (None,)], "cd_mun long")


def stats_service(spark):
    ok = (200, json.dumps([RECORD, RECORD]))
    return service(spark, ["dataset", "code", "period"], {
        ("herds", 10, "2010"): [(500, "[]"), (200, ERROR_PAGE), ok],
        ("herds", 20, "2010"): [(200, " []\n")],
        ("crops", 10, "2011"): [ok, ok],
        ("crops", 20, "2011"): [(None, None)] * 6 + [ok],
    })


def test_statistics_are_fetched_once_and_resumed(spark, catalog, municipalities, tmp_path):
    ask, table = stats_service(spark), lambda name: spark.read.parquet(f"{tmp_path}/rawdata/{name}")
    run = lambda s, **options: downloads.download_statistics(catalog, municipalities, s, str(tmp_path), period="2010:2011", delay_seconds=0, **options)
    with pytest.raises(Stopped):
        run(stops_after(2, ask))
    assert table("stat_requests").groupBy().max("attempt").first()[0] == 2
    rows = {(r.dataset, r.code, r.period): (r.tries, r.n_records, r.outcome) for r in run(ask).collect()}
    assert len(rows) == 8
    assert rows["herds", 10, "2010"] == (3, 2, "loaded")
    assert rows["herds", 20, "2010"] == (1, 0, "empty")
    assert rows["crops", 10, "2011"] == (1, 2, "loaded")
    assert rows["crops", 20, "2011"] == rows["herds", 10, "2011"] == (5, None, "failed")
    assert table("rawdata_herds").count() == table("rawdata_crops").count() == 2
    assert {c: v for c, v in table("rawdata_herds").first().asDict().items() if c in ("value", "cod_ibge", "cd_year")} == {"value": "7", "cod_ibge": "10", "cd_year": "2010"}
    assert table("stat_request_errors").count() == 5
    # A later run asks again for what failed, and for nothing else.
    again = {(r.dataset, r.code, r.period): (r.tries, r.outcome) for r in run(ask).collect()}
    assert again["crops", 20, "2011"] == (7, "loaded") and again["herds", 10, "2010"] == (3, "loaded")
    assert table("rawdata_crops").count() == 4 and table("rawdata_herds").count() == 2
    assert table("stat_request_errors").count() == 4


def test_statistics_options(spark, catalog, municipalities, tmp_path):
    ask = stats_service(spark)
    run = lambda **options: downloads.download_statistics(catalog, municipalities, ask, str(tmp_path), delay_seconds=0, **options)
    with pytest.raises(ValueError, match="unknown datasets"):
        run(datasets=["herds", "no such"])
    rows = run(datasets=["crops"], period="2011", trial_codes=[10]).collect()
    assert [(r.dataset, r.code, r.period) for r in rows] == [("crops", 10, "2011")]
    assert rows[0].url == "https://stats.example.invalid/values/t/2/n6/10/p/2011/v/5/c81/all/h/n"
    path = f"{tmp_path}/rawdata/rawdata_crops"
    assert spark.read.parquet(path).count() == 2
    run(datasets=["crops"], period="2011", trial_codes=[10], reset=True)
    assert spark.read.parquet(path).count() == 2


def herd_body(n):
    result = lambda i: {"classificacoes": [{"categoria": {"1": f"Kind {i}"}}], "series": [{"serie": {"2010": "9"}}, {"serie": {"2010": str(i)}}]}
    return json.dumps([{"id": "1", "resultados": [result(i) for i in range(n)]}])


def test_livestock_error_pages_are_tried_again(spark, municipalities, tmp_path):
    words = spark.createDataFrame([("Kind 0", "Sort 0")], "a string, b string")
    vocabulary = lookup_map(words, "a", "b")
    ask = service(spark, ["survey", "year", "code"], {
        ("herd", 2010, 10): [(200, ERROR_PAGE), (200, herd_body(3))],
        ("herd", 2010, 20): [(200, herd_body(0))] * 6,
        ("product_quantity", 2010, 10): [(200, herd_body(2))] * 6,
        ("product_value", 2010, 10): [(200, herd_body(2))],
    })
    run = lambda s: downloads.download_livestock(municipalities, s, str(tmp_path), vocabulary, vocabulary, years=[2010], budget=3)
    with pytest.raises(Stopped):
        run(stops_after(1, ask))
    for _ in range(2):
        rows = {(r.survey, r.code): (r.loaded, r.n_rows) for r in run(ask).collect()}
        assert rows == {(s, c): (False, 0) for s in lv.SURVEYS for c in (10, 20)} | {("herd", 10): (True, 3), ("product_value", 10): (True, 2)}
        herd = spark.read.parquet(f"{tmp_path}/rawdata/livestock_herd")
        assert sorted(map(tuple, herd.collect())) == [("10", "2010", "Kind 1", 1), ("10", "2010", "Kind 2", 2), ("10", "2010", "Sort 0", 0)]
        errors = spark.read.parquet(f"{tmp_path}/rawdata/livestock_request_errors")
        assert sorted((r.survey, r.code, r.error) for r in errors.collect()) == [
            ("herd", 20, "empty"),
            ("product_quantity", 10, "unknown_product"),
            ("product_quantity", 20, "no_reply"),
            ("product_value", 20, "no_reply"),
        ]
    share = {r.survey: r.pct_loaded for r in spark.read.parquet(f"{tmp_path}/rawdata/livestock_progress").collect()}
    assert share == {"herd": 50.0, "product_quantity": 0.0, "product_value": 50.0}


def test_calls_that_fail_leave_a_try_without_status(spark, tmp_path):
    requests = spark.createDataFrame([(1, "file:///no/such/page"), (2, "data:text/plain,[]")], "id long, url string")
    judge = lambda replies: replies.withColumn("error", F.when(F.col("body").isNull(), "no_reply"))
    ledger = Ledger(spark, str(tmp_path / "calls"), ["id"])
    ledger.fetch(requests, http_service(HttpTransport(timeout=1), partitions=2), judge, budget=2)
    assert {r.id: r.attempts for r in ledger.outcome(requests).collect()} == {1: 2, 2: 1}
    assert [(r.id, r.error) for r in ledger.failures().collect()] == [(1, "no_reply")]
