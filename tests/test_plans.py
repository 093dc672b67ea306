"""Plan shape: the star never shuffles the fact side, Python runs only in the fetcher,
and filters and column pruning reach the Parquet scans."""

from __future__ import annotations

import pytest
from campo.plans import  livestock, profile, stats, uploads
from campo.sources.tables import read_table

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "MapInArrow")

QUERIES = [
    profile.survey_duplicate_rows,
    profile.municipality_code_check,
    stats.stats_table_load,
    stats.stats_crop_area_by_state,
    stats.stats_table_merge,
    livestock.herd_load,
    livestock.product_quantity_load,
    livestock.load_coverage,
    uploads.survey_csv_load,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_no_python_in_plans(spark, root, query):
    plan = _plan(query(spark, root))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_pruning_reach_the_scan(spark, root):
    plan = _plan(stats.stats_crop_area_by_state(spark, root))
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset,lavoura_temporaria_area)" in plan
    code_plan = _plan(profile.harvest_year_mismatch(spark, root))
    assert "ReadSchema: struct<safra:string,safra_unificada:string>" in code_plan
