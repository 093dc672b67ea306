"""Table writes: a failed swap keeps the old rows, and other types are refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campo import sinks
from campo.functions.text import json_array
from campo.session import scratch_path
from campo.sources.survey_csv import header_gate


def test_replace_restores_the_table_when_the_swap_fails(spark, monkeypatch):
    path = scratch_path(spark, "sink")
    sinks.replace(spark.range(3), path)
    real = sinks.move
    monkeypatch.setattr(sinks, "move", lambda s, a, b: (_ for _ in ()).throw(OSError("made up")) if "-new-" in a else real(s, a, b))
    with pytest.raises(OSError):
        sinks.replace(spark.range(9), path)
    assert spark.read.parquet(path).count() == 3
    monkeypatch.undo()
    sinks.replace(spark.read.parquet(path).union(spark.range(1)), path)
    assert spark.read.parquet(path).count() == 4


def test_append_refuses_other_types(spark):
    path = scratch_path(spark, "sink")
    sinks.append(spark.range(3), path)
    with pytest.raises(ValueError, match="other types"):
        sinks.append(spark.range(3).select(F.col("id").cast("string").alias("id")), path)
    assert spark.read.parquet(path).count() == 3


def test_json_arrays_are_judged_whole(spark):
    bodies = ["\n\t[]", '[{"a": "]"}] \r\n', "[] <html>", '{"a": []}', "", '[{"a": 1}] x]', "[1][]", '[1], "b": [2]', "[1]], [[2]", "[1]} [2]"]
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(json_array(F.col("body"))).collect()
    assert [r[0] for r in rows] == [True, True] + [False] * 8


def test_wide_headers_are_reported_in_full(spark):
    names = [f"extra_{i}" for i in range(90)]  # made-up column names
    line = bytearray(";".join(names).encode())
    lines = spark.createDataFrame([(1, "base_mercado", "f.csv", 0, line)], "file_id long, source string, file_name string, line_no int, line binary")
    assert header_gate(lines).first().extra == sorted(names)


def test_partitioned_table_may_start_empty(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 2020), (2, 2021)], "a int, year int")
    sinks.append(rows.limit(0), path, "year")
    assert spark.read.parquet(path).count() == 0
    sinks.append(rows, path, "year")
    assert sorted((r["a"], r["year"]) for r in spark.read.parquet(path).collect()) == [(1, 2020), (2, 2021)]
