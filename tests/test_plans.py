"""Physical plans: no Python in the hot path, no pair-producing joins, pushdown and top-k nodes."""

import contextlib
import io
import re

import pytest

from tidyframe.plans import analysis, audits, clean, dashboard
from tidyframe.sources.tables import read_reports

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsIn"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def nodes(plan: str, name: str) -> int:
    """How many operators called ``name`` the formatted plan lists."""
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.M))


@pytest.mark.parametrize(
    "job",
    [
        audits.number_candidate_duplicates,
        audits.cleaning_step_counts,
        audits.industry_fill_audit,
        audits.cleaning_impact_by_year,
        analysis.top_companies_per_year,
        analysis.running_total_by_company,
        dashboard.refresh_dashboard,
        dashboard.top_companies_per_industry,
    ],
    ids=lambda f: f.__name__,
)
def test_no_python_or_pair_joins(spark, small_folder, job):
    plan = plan_of(job(spark, small_folder))
    assert not [name for name in FORBIDDEN if name in plan]


def test_top_k_and_rank_limit_nodes(spark, small_folder):
    assert "TakeOrderedAndProject" in plan_of(analysis.top_companies(spark, small_folder))
    ranked = plan_of(analysis.top_companies_per_year(spark, small_folder))
    assert "WindowGroupLimit" in ranked and "Partial" in ranked


def test_dashboard_reads_extract_once_and_pushes_filters(spark, small_folder):
    plan = plan_of(dashboard.refresh_dashboard(spark, small_folder))
    assert nodes(plan, "Scan parquet") == 1
    assert nodes(plan, "Exchange") == 1
    panel = plan_of(dashboard.dash_selected_countries(spark, small_folder))
    assert "PushedFilters: [In(country" in panel
    drill = plan_of(dashboard.dash_country_drilldown(spark, small_folder))
    assert "EqualTo(country,Indonesia)" in drill


def test_projection_is_pruned(spark, small_folder):
    plan = plan_of(analysis.total_by_stage(spark, small_folder))
    assert "ReadSchema: struct<total_laid_off:int,stage:string>" in plan
