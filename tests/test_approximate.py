"""The approximate summaries meet their error bounds against exact brute-force answers."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidyframe.plans import approximate, clean
from tidyframe.sources.tables import read_reports


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.001"), os.path.join(base, "sf0.01")]
    for candidate in (os.path.join(base, "odd"), os.path.join(os.path.dirname(base.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            found.append(candidate)
            break
    return found


FOLDERS = pytest.mark.parametrize("folder", _folders(), ids=lambda f: os.path.basename(f))


def _within(estimate, exact, share):
    return abs(estimate - exact) <= share * exact


def _mostly_within(got: dict, want: dict, share=0.05, of=0.95):
    assert set(got) == set(want)
    close = sum(_within(got[k], want[k], share) for k in want)
    assert close >= math.ceil(of * len(want)) if want else close == 0


@FOLDERS
def test_distinct_companies_by_country(spark, folder):
    rows = clean.clean_reports(spark, folder).select("country", "company").collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r["country"]].add(r["company"])
    result = approximate.approx_distinct_companies_by_country(spark, folder)
    got = {r["country"]: r["companies"] for r in result.collect()}
    _mostly_within(got, {k: len(v) for k, v in exact.items()})


@FOLDERS
def test_distinct_locations_per_company(spark, folder):
    rows = read_reports(spark, folder).select("company", "location").collect()
    exact = defaultdict(set)
    for r in rows:
        if r["company"] is not None:
            locations = exact[r["company"]]
            if r["location"] is not None:
                locations.add(r["location"])
    result = approximate.approx_distinct_locations_per_company(spark, folder)
    got = {r["company"]: r["locations"] for r in result.collect()}
    _mostly_within(got, {k: len(v) for k, v in exact.items()})


def _rank_close(values, v, q):
    """True when ``v`` occurs in sorted ``values`` at a rank within 1% of the row count of rank q*n."""
    n = len(values)
    places = [i + 1 for i, x in enumerate(values) if x == v]
    if not places:
        return False
    target = q * n
    gap = max(0.0, places[0] - target, target - places[-1])
    return gap <= 0.01 * n + 1


@FOLDERS
def test_layoff_quantiles_by_industry(spark, folder):
    rows = clean.clean_reports(spark, folder).select("industry", "total_laid_off").collect()
    sizes = defaultdict(list)
    for r in rows:
        sizes[r["industry"]].append(r["total_laid_off"])
    got = approximate.approx_layoff_quantiles_by_industry(spark, folder).collect()
    assert {r["industry"] for r in got} == set(sizes)
    for r in got:
        values = sorted(sizes[r["industry"]])
        assert _rank_close(values, r["median_total"], 0.5)
        assert _rank_close(values, r["p90_total"], 0.9)


@FOLDERS
def test_top_companies(spark, folder):
    rows = clean.clean_reports(spark, folder).select("company", "total_laid_off").collect()
    exact = defaultdict(int)
    for r in rows:
        exact[r["company"]] += r["total_laid_off"]
    got = approximate.approx_top_companies(spark, folder).collect()
    assert len(got) == min(10, len(exact))
    totals = [r["total_laid_off"] for r in got]
    assert totals == sorted(totals, reverse=True)
    tenth = sorted(exact.values(), reverse=True)[: len(got)][-1] if got else 0
    for r in got:
        assert _within(r["total_laid_off"], exact[r["company"]], 0.01)
        assert exact[r["company"]] >= 0.99 * tenth


def test_sketches_merge_before_the_shuffle(spark, small_folder):
    df = approximate.approx_distinct_companies_by_country(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_approx_count_distinct" in plan
    df = approximate.approx_layoff_quantiles_by_industry(spark, small_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_percentile_approx" in plan
