"""Write jobs: modes, staged replaces, resumable loads, idempotent upserts, exports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campo import sinks
from campo.operators import livestock as lv
from campo.plans import jobs
from campo.plans import livestock as lv_plans
from campo.plans import stats as st_plans
from campo.sources.tables import read_table
from tests.compare import assert_same_rows


def test_fact_modes(spark, root, tmp_path):
    raw = read_table(spark, root, "local_compra_raw")
    members = read_table(spark, root, "dimension_members")
    wh = str(tmp_path)
    with pytest.raises(ValueError):
        jobs.encode_fact(raw, members, wh, "purchase_place", mode="merge")
    jobs.encode_fact(raw, members, wh, "purchase_place", "append")
    jobs.encode_fact(raw, members, wh, "purchase_place", "append")
    path = f"{wh}/distribution/purchase_place"
    once = lv_plans.read_table(spark, root, "local_compra_raw")  # same table, for the count below
    n = spark.read.parquet(path).count()
    jobs.encode_fact(raw, members, wh, "purchase_place", "replace")
    assert spark.read.parquet(path).count() * 2 == n
    assert once.count() > 0


def test_published_fact_is_switched_in_one_step(spark, root, tmp_path):
    raw, members = read_table(spark, root, "local_compra_raw").limit(200), read_table(spark, root, "dimension_members")
    publish = lambda rows: jobs.encode_fact(rows, members, str(tmp_path), "purchase_place", "replace", table="store_fact")
    with pytest.raises(ValueError, match="only a replaced fact"):
        jobs.encode_fact(raw, members, str(tmp_path), "purchase_place", table="store_fact")
    spark.sql("DROP TABLE IF EXISTS store_fact")
    publish(raw)
    reading = spark.table("store_fact")
    n = reading.count()
    publish(raw.limit(0))
    assert n > 0 and reading.count() == n  # a reader that had begun
    assert spark.table("store_fact").count() == 0
    with pytest.raises(ValueError, match="has columns"):
        sinks.publish(spark.range(3), "store_fact", str(tmp_path))
    assert spark.table("store_fact").count() == 0
    spark.sql("DROP TABLE store_fact")


def test_market_fact_partitioned_by_year(spark, root, tmp_path):
    raw = read_table(spark, root, "base_mercado_raw")
    members = read_table(spark, root, "dimension_members")
    jobs.encode_fact(raw, members, str(tmp_path), "market", "replace")
    assert any(p.name.startswith("safra=") for p in (tmp_path / "distribution" / "market").iterdir())


def test_dimension_refresh_rerun_adds_nothing(spark, root, tmp_path):
    raw = read_table(spark, root, "base_mercado_raw")
    members = read_table(spark, root, "dimension_members")
    path = str(tmp_path / "dims")
    first = jobs.refresh_dimensions(raw, members, path).collect()
    second = jobs.refresh_dimensions(raw, members, path)
    assert second.where("is_new").count() == 0
    assert_same_rows(
        [(r["dimension"], r["id"], r["label"]) for r in first],
        [(r["dimension"], r["id"], r["label"]) for r in spark.read.parquet(path).collect()],
    )


def test_herd_load_resumes_only_pending(spark, root, tmp_path):
    replies = read_table(spark, root, "livestock_replies")
    vocab = lv_plans.vocabulary_map(spark, root)
    wh = str(tmp_path)
    first = jobs.load_livestock(replies, wh, "herd", vocab, years=list(range(2005, 2015)))
    assert first.count() > 0
    jobs.load_livestock(replies, wh, "herd", vocab)
    table = spark.read.parquet(f"{wh}/rawdata/livestock_herd")
    assert_same_rows(table.collect(), lv_plans.herd_load(spark, root).collect(), "herd table")
    jobs.load_livestock(replies, wh, "herd", vocab)
    assert spark.read.parquet(f"{wh}/rawdata/livestock_herd").count() == table.count()
    errors = spark.read.parquet(f"{wh}/rawdata/livestock_herd_errors")
    assert errors.count() > 0


def test_stat_tables(spark, root, tmp_path):
    replies = read_table(spark, root, "stat_replies")
    wh = str(tmp_path)
    with pytest.raises(ValueError):
        jobs.load_stat_tables(replies, wh, datasets=["no_such_dataset"])
    written = jobs.load_stat_tables(replies, wh)
    total = sum(spark.read.parquet(f"{wh}/rawdata/{t}").count() for t in written)
    assert total == st_plans.stats_table_load(spark, root).count()
    jobs.load_stat_tables(replies, wh, reset=True)
    assert sum(spark.read.parquet(f"{wh}/rawdata/{t}").count() for t in written) == total
    assert spark.read.parquet(f"{wh}/rawdata/stat_reply_errors").count() > 0


def test_upserts_are_idempotent(spark, root, tmp_path):
    replies = read_table(spark, root, "stat_replies")
    path = str(tmp_path / "merged")
    first = jobs.merge_stat_records(replies, path).drop("fetched_at", "pos").collect()
    again = jobs.merge_stat_records(replies, path).drop("fetched_at", "pos").collect()
    assert_same_rows(first, again, "rerun")
    assert_same_rows(first, st_plans.stats_table_merge(spark, root).collect(), "merge")
    herd_path = str(tmp_path / "herd")
    vocab = lv_plans.vocabulary_map(spark, root)
    lv_replies = read_table(spark, root, "livestock_replies")
    jobs.merge_herd_rows(lv_replies.where(F.col("request_id") % 2 == 0), vocab, herd_path)
    merged = jobs.merge_herd_rows(lv_replies, vocab, herd_path).drop("fetched_at", "pos")
    assert_same_rows(merged.collect(), lv_plans.livestock_table_merge(spark, root).collect(), "herd merge")


def test_upsert_rewrites_only_parts_with_updates(spark, tmp_path):
    # Made-up rows: (key, key that may be NULL, time, value).
    frame = lambda rows: spark.createDataFrame(rows, "a int, b string, at int, value string")
    path = str(tmp_path / "merged")
    assert jobs.upsert(frame([]), path, ["a", "b"], ["at"]).collect() == [] and not (tmp_path / "merged").exists()
    jobs.upsert(frame([(i, None, 1, f"old {i}") for i in range(40)]), path, ["a", "b"], ["at"], parts=8)
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "merged").glob("*/*.parquet")}
    before = files()
    merged = jobs.upsert(frame([(3, None, 2, "new"), (4, None, 0, "late"), (3, "x", 1, "other")]), path, ["a", "b"], ["at"]).collect()
    want = {(i, None): f"old {i}" for i in range(40)} | {(3, None): "new", (3, "x"): "other"}
    assert {(r.a, r.b): r.value for r in merged} == want and len(merged) == 41
    kept = {p for p, t in before.items() if files().get(p) == t}
    assert 8 - 3 <= len({p.parent for p in kept}) < 8


def test_herd_export_round_trip(spark, root):
    out = lv_plans.herd_csv_export(spark, root)
    want = [(r["code"], r["year"], r["type_of_herd"], str(r["value"])) for r in lv_plans.herd_load(spark, root).collect()]
    assert_same_rows(out.collect(), want, "export")


def test_unit_lookup_last_distinct_pair(spark):
    # Made-up unit sheet rows: units A, B, A for one product, a money row and a NULL unit.
    rows = [(1, "P", "A"), (2, "P", "B"), (3, "P", "A"), (4, "Q", "Valor produzido (Mil Reais)"), (5, "Q", None)]
    df = spark.createDataFrame(rows, "seq int, product string, variable string")
    assert sorted(tuple(r) for r in lv.unit_lookup(df).collect()) == [("P", "B"), ("Q", None)]


def test_export_quotes_only_when_needed(spark, tmp_path):
    # Made-up values: separator, quotes, surrounding spaces and a plain value.
    rows = [("a;b", 'say "hi"', " padded ", "plain")]
    df = spark.createDataFrame(rows, "w string, x string, y string, z string")
    path = str(tmp_path / "out")
    jobs.export_csv(df, path)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "out").glob("part-*.csv")))
    lines = text.splitlines()
    assert set(lines) == {"w;x;y;z", '"a;b";"say ""hi"""; padded ;plain'}
    back = jobs.read_csv_export(spark, path).collect()
    assert [tuple(r) for r in back] == rows
