"""Approximate profiles checked against exact DuckDB counts and ranks."""

from __future__ import annotations

import math

import pytest

from campo.plans import profile, stats

TABLES = ("base_mercado_raw", "local_compra_raw", "indicadores_raw")


def test_column_profile_within_five_percent(spark, duck, root):
    got = {(r["raw_table"], r["column_name"]): r for r in profile.raw_column_profile(spark, root).collect()}
    for t in TABLES:
        cols = [d[0] for d in duck.execute(f"DESCRIBE {t}").fetchall()]
        n = duck.execute(f"SELECT count(*) FROM {t}").fetchall()[0][0]
        for c in cols:
            nulls, distinct = duck.execute(f"SELECT count(*) FILTER ({c} IS NULL), count(DISTINCT {c}) FROM {t}").fetchall()[0]
            r = got[(t, c)]
            assert r["n_rows"] == n and r["n_null"] == nulls
            assert abs(r["approx_distinct"] - distinct) <= round(0.05 * distinct), (t, c, r["approx_distinct"], distinct)


def test_measure_quantiles_by_rank(spark, duck, root):
    values = {}
    sql = """SELECT cultura, TRY_CAST(trim(replace(area, ',', '.')) AS DOUBLE) FROM base_mercado_raw
             WHERE cultura IS NOT NULL AND regexp_full_match(trim(replace(area, ',', '.')),
             '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"""
    for cultura, v in duck.execute(sql).fetchall():
        values.setdefault(cultura, []).append(v)
    got = profile.market_measure_quantiles(spark, root).collect()
    assert {r["cultura"] for r in got} == set(values)
    for r in got:
        vals = sorted(values[r["cultura"]])
        n = len(vals)
        assert r["n_values"] == n
        for q, field in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[field]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (r["cultura"], field)


def test_approx_codes_within_five_percent(spark, duck, root):
    exact = dict(
        ((d, p), (c, n))
        for d, p, c, n in duck.execute(
            """SELECT dataset, period, count(DISTINCT code), count(*) FROM stat_replies
               WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0
               GROUP BY ALL"""
        ).fetchall()
    )
    got = {(r["dataset"], r["period"]): (r["approx_codes"], r["n_replies"]) for r in stats.approx_codes_per_dataset(spark, root).collect()}
    assert set(got) == set(exact)
    for k, (c, n) in exact.items():
        assert got[k][1] == n and abs(got[k][0] - c) <= round(0.05 * c)


def test_profile_small_columns_are_exact(spark):
    # Made-up column with four values.
    from campo.operators.profile import column_profile

    df = spark.createDataFrame([(v,) for v in ["GENÉRICO", "ESPECIALIDADE", "BIOLÓGICO", "NÃO SE APLICA", None] * 50], "t string")
    row = column_profile(df, "x").collect()[0]
    assert (row["n_rows"], row["n_null"], row["approx_distinct"]) == (250, 50, 4)


def test_single_rows_are_not_shuffled_whole(spark):
    # Made-up rows: 0 to 99 three times, a null pair, and 1000 that occur once.
    from campo.operators.profile import duplicate_rows

    numbers = [*range(100)] * 3 + [*range(100, 1100)]
    df = spark.createDataFrame([(str(i), None) for i in numbers] + [(None, "7"), (None, "7"), ("7", "")], "a string, b string")
    expected = {(str(i), None): 3 for i in range(100)} | {(None, "7"): 2}
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        for most_slots in (1 << 31, 1):
            found = duplicate_rows(df, "t", most_slots)
            assert {tuple(r["row_values"]): r["n"] for r in found.collect()} == expected
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert duplicate_rows(df.limit(0), "t").count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
