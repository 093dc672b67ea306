"""Survey CSV uploads checked against a brute-force parse with Python's csv module."""

from __future__ import annotations

import csv as pycsv
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from campo.functions.text import MISSING_TOKENS
from campo.operators import uploads as upload_ops
from campo.plans import uploads
from campo.sources import survey_csv
from campo.sources.tables import read_table
from tests.compare import assert_same_rows


def _files(root):
    rows = duckdb.connect().execute(
        f"SELECT file_id, source, line_no, line FROM read_parquet('{os.path.join(root, 'upload_lines.parquet')}')"
    ).fetchall()
    files = {}
    for file_id, source, line_no, line in rows:
        files.setdefault(file_id, {"source": source, "lines": {}})["lines"][line_no] = bytes(line).decode("latin-1")
    return files


def _split(text):
    return next(pycsv.reader(io.StringIO(text), delimiter=";", quotechar='"', doublequote=True))


def brute_force(root):
    """(gate rows, loaded rows) computed line by line in plain Python."""
    gate, loaded = [], []
    for file_id, f in _files(root).items():
        header = _split(f["lines"][0])
        expected = survey_csv.SOURCES[f["source"]].columns
        missing = sorted(set(expected) - set(header))
        extra = sorted(set(header) - set(expected))
        data = {n: t for n, t in f["lines"].items() if n > 0 and t != ""}
        passed = not missing and not extra
        gate.append((file_id, f["source"], passed, missing, extra, len(data)))
        if not passed:
            continue
        for n, text in data.items():
            vals = _split(text)
            fields = {}
            for i, name in enumerate(header):
                if name in fields:
                    continue
                v = vals[i] if i < len(vals) else None
                fields[name] = None if v is None or v in MISSING_TOKENS else v
            loaded.append((f["source"], file_id, n, fields))
    return gate, loaded


@pytest.fixture(scope="module")
def expected(root):
    return brute_force(root)


def test_gate_report(spark, root, expected):
    assert_same_rows(uploads.survey_schema_gate_report(spark, root).collect(), expected[0], "gate")


def test_csv_load(spark, root, expected):
    assert_same_rows(uploads.survey_csv_load(spark, root).collect(), expected[1], "load")


def test_replace_load_keeps_last_passing_file(spark, root, expected):
    last = {}
    for file_id, source, passed, *_ in expected[0]:
        if passed:
            last[source] = max(last.get(source, file_id), file_id)
    want = [r for r in expected[1] if last.get(r[0]) == r[1]]
    assert_same_rows(uploads.survey_replace_load(spark, root).collect(), want, "replace")


def test_forward_fill(spark, root, expected):
    by_file = {}
    for source, file_id, line_no, fields in expected[1]:
        by_file.setdefault(file_id, []).append((line_no, source, fields))
    want = []
    for file_id, rows in by_file.items():
        carry = {}
        for line_no, source, fields in sorted(rows, key=lambda r: r[0]):
            filled = {}
            for k, v in fields.items():
                if v is not None:
                    carry[k] = v
                filled[k] = carry.get(k)
            want.append((source, file_id, line_no, filled))
    assert_same_rows(uploads.upload_forward_fill(spark, root).collect(), want, "ffill")


def test_forward_fill_crosses_chunks(spark):
    # Made-up rows: one file with gaps spanning several small chunks.
    cols = survey_csv.SOURCES["base_local_compra"].columns
    rows = []
    for n in range(1, 12):
        fields = {c: None for c in cols}
        if n in (1, 7):
            fields["CULTURA"] = f"C{n}"
        rows.append(("base_local_compra", 5, n, fields))
    df = spark.createDataFrame(rows, "source string, file_id bigint, line_no int, fields map<string,string>")
    out = {r["line_no"]: r["fields"]["CULTURA"] for r in upload_ops.forward_fill(df, chunk_lines=3).collect()}
    assert out == {n: ("C1" if n < 7 else "C7") for n in range(1, 12)}


def test_quotes_and_tokens(spark):
    # Made-up lines: a quoted separator, doubled quotes, a missing token and a short line.
    header = ";".join(survey_csv.SOURCES["base_local_compra"].columns)
    lines = [header, 'A;"x;""y""";NA;  7 ;', "B", ""]
    data = [(1, "base_local_compra", "f.csv", i, t.encode("latin-1")) for i, t in enumerate(lines)]
    df = spark.createDataFrame(data, "file_id bigint, source string, file_name string, line_no int, line binary")
    got = {r["line_no"]: r["fields"] for r in survey_csv.data_rows(df, survey_csv.header_gate(df)).collect()}
    assert set(got) == {1, 2}
    assert got[1]["CATEGORIA"] == "A" and got[1]["CULTURA"] == 'x;"y"'
    assert got[1]["SAFRA"] is None and got[1]["SAFRA_UNIFICADA"] == "  7 "
    assert got[1]["COD_IBGE"] is None and got[2]["CULTURA"] is None


def test_upload_job_append_replace_and_failed_replace(spark, tmp_path):
    cols = survey_csv.SOURCES["base_local_compra"].columns
    good = [";".join(cols), ";".join(["v"] * len(cols))]
    bad = [";".join(cols[:-1]), ";".join(["w"] * (len(cols) - 1))]

    def frame(files):
        data = [
            (fid, "base_local_compra", f"{fid}.csv", i, t.encode("latin-1"))
            for fid, lines in files
            for i, t in enumerate(lines)
        ]
        return spark.createDataFrame(data, "file_id bigint, source string, file_name string, line_no int, line binary")

    wh = str(tmp_path / "wh")
    uploads.upload_survey_files(frame([(1, good), (2, good)]), wh, mode="append")
    path = f"{wh}/rawdata/local_compra_raw"
    assert spark.read.parquet(path).count() == 2
    report = uploads.upload_survey_files(frame([(3, bad)]), wh, mode="replace")
    assert [r["passed"] for r in report.collect()] == [False]
    assert spark.read.parquet(path).count() == 2
    uploads.upload_survey_files(frame([(4, good)]), wh, mode="replace")
    assert spark.read.parquet(path).where(F.col("categoria") == "v").count() == 1
    with pytest.raises(ValueError):
        uploads.upload_survey_files(frame([(5, good)]), wh, mode="upsert")


def test_second_upload_encodes_only_its_own_rows(spark, root, tmp_path):
    lines_df = uploads.lines(spark, root).where("file_id % 3 = 0")
    members = read_table(spark, root, "dimension_members")
    first = uploads.load_and_encode(lines_df, members, str(tmp_path)).orderBy("source").collect()
    again = uploads.load_and_encode(lines_df, members, str(tmp_path)).orderBy("source").collect()
    assert first == again and sum(r["fact_rows"] for r in first) > 0
    total = sum(spark.read.parquet(f"{tmp_path}/distribution/{f}").count() for f in ("market", "purchase_place", "indicator"))
    assert total == 2 * sum(r["fact_rows"] for r in first)


def test_other_separators_and_unknown_sources(spark, tmp_path):
    # Made-up upload: '|' between fields, a header that repeats a name far to the right.
    names = [*survey_csv.PURCHASE_PLACE_COLUMNS]
    wide = [names[0]] * 80 + names[1:]
    texts = [(1, "base_local_compra", 0, "|".join(wide)), (1, "base_local_compra", 1, "|".join(["a;b"] + ["x"] * 79 + ["last"] * 14)), (2, "other", 0, "A|B")]
    lines = spark.createDataFrame([(i, s, "f.csv", n, bytearray(t.encode("latin-1"))) for i, s, n, t in texts], "file_id long, source string, file_name string, line_no int, line binary")
    report = {r.file_id: r.passed for r in uploads.upload_survey_files(lines, str(tmp_path), sep="|").collect()}
    assert report == {1: True, 2: False}
    row = spark.read.parquet(f"{tmp_path}/rawdata/local_compra_raw").first()
    assert (row.categoria, row.idlocal_compra) == ("a;b", "last")
