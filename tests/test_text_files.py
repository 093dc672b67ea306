"""Downloaded text files and sheets: fields by name, widening tables, translation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campo import sinks
from campo.operators.sheets import translate_sheets, translated_names
from campo.plans.sheets import export_sheets, load_livestock_sheets
from campo.sources.text_files import split_line

SCHEMA = "dataset string, file_id long, line_no int, line string"


def landed(spark, files):
    """Made-up files as landed lines; ``files`` maps (dataset, file_id) to a text."""
    rows = [(*key, n, line) for key, text in files.items() for n, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, SCHEMA)


def test_lines_are_split_at_separators_outside_quotes(spark):
    lines = ['a;"b;""c""";', "", ";", '"a', ' "x";y', '"";"a"b;c', "; ".join(["field"] * 300)]
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    found = [r[0] for r in frame.select(split_line(F.col("line"))).collect()]
    assert found == [["a", 'b;"c"', ""], [""], ["", ""], ['"a'], [' "x"', "y"], ["", '"a"b', "c"], ["field", *[" field"] * 299]]
    assert spark.range(1).select(split_line(F.lit("a|b.|c"), "|")).first()[0] == ["a", "b.", "c"]


FIRST = {("cane", 1): "uf;n;x\nSP;1;NA\n\n PB;2", ("grains", 2): "n;uf\n1.5;SP\n1;2;3"}


def test_append_refuses_unknown_columns(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.append(spark.range(2), path)
    with pytest.raises(ValueError, match="no columns"):
        sinks.append(spark.range(2).withColumn("new", F.lit(1)), path)


TERMS = [("Ano", "Year"), ("Ano-base", "Base Year"), ("Year", "wrong"), ("base", "wrong"), ("-", "0"), ("Boi", "Ox"), ("X", "0"), ("ab", "1"), ("bc", "2")]


@pytest.mark.parametrize("order", [1, -1])
def test_names_are_translated_longest_term_first(spark, order):
    vocabulary = spark.createDataFrame(TERMS[::order], "term_pt string, term_en string")
    names = ["Ano-base", "Ano - X", "Anos, Ano", "abc", "", "base"]
    found = translated_names(spark.createDataFrame([(n,) for n in names], "name string"), vocabulary)
    assert dict(found.collect()) == dict(zip(names, ["Base Year", "Year - X", "Years, Year", "1c", "", "wrong"], strict=True))


def test_sheets_are_filled_translated_and_written(spark, tmp_path):
    vocabulary = spark.createDataFrame(TERMS, "term_pt string, term_en string")
    sheets = {("herd", 1): 'A title\nTown;Ano;Boi\nA;2010;-\n;;Boi\n\n;2011;"a;b";extra\nB', ("herd", 2): "A title\nTown;Ano\n;Boi X", ("herd", 3): "Only a title"}
    want = {
        (1, 2): {"Town": "A", "Year": "2010", "Ox": "0"},
        (1, 3): {"Town": "A", "Year": "2010", "Ox": "Ox"},
        (1, 5): {"Town": "A", "Year": "2011", "Ox": "a;b"},
        (1, 6): {"Town": "B", "Year": "2011", "Ox": "a;b"},
        (2, 2): {"Town": None, "Year": "Boi X"},
    }
    lines = landed(spark, sheets)
    assert {(r.file_id, r.line_no): r.fields for r in translate_sheets(lines, vocabulary, chunk_lines=2).collect()} == want
    assert {(r.file_id, r.line_no): r.fields for r in export_sheets(lines, vocabulary, str(tmp_path)).collect()} == want
    texts = ["".join(p.read_text() for p in tmp_path.glob(f"*/file_id={n}/*.csv")) for n in (1, 2)]
    assert sorted(texts[0].splitlines())[-1] == "Town;Year;Ox" and 'A;2011;"a;b"' in texts[0]
    assert sorted(texts[1].splitlines()) == [";Boi X", "Town;Year"]


def test_livestock_sheets_are_loaded_by_code(spark, tmp_path):
    # Made-up municipalities: one name in two states, one held by two codes, one listed twice.
    towns = [(1, "Boa Luz", "MT"), (2, " BOA LUZ ", "BA"), (3, "Serra", "BA"), (4, "serra", "ba"), (5, "Vila (do Sul)", "RS"), (5, "Vila (do Sul)", "RS")]
    municipalities = spark.createDataFrame(towns, "cd_mun long, nm_mun string, uf string")
    vocabulary = spark.createDataFrame(TERMS, "term_pt string, term_en string")
    text = "Title\nWhere;When;What;Kind;Much;more\n boa luz (mt) ;2010 ;Boi;ab; 7\n;;;bc;..\nSerra (BA);2011;;;x\nVila (do Sul) ( RS );20x;;;-\nBóa Luz (MT)\nBoa Luz"
    lines = landed(spark, {("herd", 1): text})
    want = [
        (2, 1, 1, 2010, "Ox", "1", 7),
        (3, 1, 1, 2010, "Ox", "2", 0),
        (4, None, 2, 2011, "Ox", "2", None),
        (5, 5, 1, None, "Ox", "2", 0),
        (6, None, 0, None, "Ox", "2", 0),
        (7, None, 0, None, "Ox", "2", 0),
    ]
    for _ in range(2):  # the second run adds nothing
        rows = load_livestock_sheets(lines, vocabulary, municipalities, str(tmp_path)).drop("dataset", "file_id")
        assert sorted(map(tuple, rows.collect())) == want
        count = lambda name: spark.read.parquet(f"{tmp_path}/rawdata/{name}").count()
        assert (count("sheet_herd"), count("sheet_rejects")) == (3, 3)
