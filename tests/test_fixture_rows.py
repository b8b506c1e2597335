"""Twenty hand-written reports with known answers for every stage of the job.

The rows are made up for the test; each one exercises a rule (see the last
field of each row).
"""

import datetime as dt

import pytest

from tidyframe.plans import analysis, audits, clean, dashboard, staging
from tidyframe.schemas import RAW_SCHEMA
from tidyframe.sources.extract import to_extract

ROWS = [
    ("Alder", "Jakarta", "Retail", 200, "0.3", "3/6/2022", "Series B", "Indonesia", 50),  # unpadded date
    ("Alder", "Jakarta", "Retail", 200, "0.3", "3/6/2022", "Series B", "Indonesia", 50),  # exact copy
    ("Alder", "Jakarta", "", 100, "0.1", "12/16/2022", "Series B", "Indonesia", 50),  # blank, filled
    ("Birch", "Austin", "Crypto Currency", 300, "1", "3/20/2022", "Seed", "United States.", 10),
    ("Birch", "Austin", "Crypto", 300, "1", "3/20/2022", "Seed", "United States", 10),
    ("Cedar", "Mumbai", None, 300, "1.0", "01/05/2022", "Post-IPO", "India", 900),  # donor dropped later
    ("Cedar", "Mumbai", "CryptoCurrency", None, None, "2/1/2022", "Post-IPO", "India", 900),
    ("Cedar", "Mumbai", "CryptoCurrency", None, None, "2/1/2022", "Post-IPO", "India", 900),
    ("Dune", "Jakarta", "Finance", 50, "0.05", "6/1/2022", "Unknown", "Indonesia", 5),
    ("Dune", "Singapore", "Finance", 50, "0.05", "6/1/2022", "Unknown", "Singapore", 5),
    ("Elm", "Oslo", "Food", 40, "0.2", "6/9/2022", "Series A", "Norway", 7),
    ("Elm", "Oslo", "Travel", 20, "0.1", "1/2/2023", "Series A", "Norway", 7),
    ("Elm", "Oslo", None, 10, "0.1", "2/2/2023", "Series A", "Norway..", 7),  # two donors
    ("Fir", "Austin", None, 900, "0.5", "1/9/2023", "Acquired", "United States", 80),  # no donor
    ("Fir", "Austin", None, 900, "0.5", "1/9/2023", "Acquired", "United States", 80),
    ("Gum", "Austin", "Media", 70, "0.2", None, "Seed", "United States", 3),
    ("Gum", "Austin", "Media", None, "0.2", "1/3/2023", "Seed", "United States", 3),
    ("Gum", "Austin", "Media", 60, "", "1/4/2023", "Seed", "United States", 3),
    ("Gum", "Austin", "Media", 30, "0.2", "1/5/2023", "Seed", "United States", None),
    ("Gum", "Austin", "Media", 25, "0.2", "1/6/2023", "", "United States", 3),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("fixture_rows"))
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    raw.write.parquet(f"{path}/layoff_reports.parquet")
    to_extract(clean.clean(raw)).write.parquet(f"{path}/layoff_extract.parquet")
    spark.createDataFrame([("Crypto Currency", "Crypto")], "alias string, canonical string").write.parquet(
        f"{path}/industry_aliases.parquet"
    )
    return path


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_keeps_the_expected_rows(spark, folder):
    got = sorted(_rows(clean.clean_layoffs(spark, folder)), key=lambda r: (r[0], r[5], r[1]))
    companies = [(r[0], r[1], r[2]) for r in got]
    assert companies == [
        ("Alder", "Jakarta", "Retail"),
        ("Alder", "Jakarta", "Retail"),
        ("Birch", "Austin", "Crypto"),
        ("Birch", "Austin", "Crypto"),
        ("Cedar", "Mumbai", "Crypto"),
        ("Dune", "Jakarta", "Finance"),
        ("Dune", "Singapore", "Finance"),
        ("Elm", "Oslo", "Food"),
        ("Elm", "Oslo", "Travel"),
        ("Elm", "Oslo", "Food"),
    ]
    assert sum(r[3] for r in got) == 1370
    assert {r[7] for r in got} == {"Indonesia", "United States", "India", "Singapore", "Norway"}
    assert all(isinstance(r[5], dt.date) for r in got)


def test_step_counts(spark, folder):
    got = {r["step"]: (r["rows"], r["null_industry"]) for r in audits.cleaning_step_counts(spark, folder).collect()}
    assert got == {0: (20, 4), 1: (17, 3), 2: (17, 4), 3: (17, 1), 4: (17, 1), 5: (17, 1), 6: (17, 1), 7: (10, 0)}


def test_duplicate_audits(spark, folder):
    assert audits.find_duplicates(spark, folder).count() == 3
    assert audits.deduplicate_reports(spark, folder).count() == 17
    assert staging.delete_surplus_copies(spark, folder).count() == 17
    assert audits.rows_missing_industry(spark, folder).count() == 4
    assert audits.rows_null_total(spark, folder).count() == 2
    assert audits.drop_unmeasured_rows(spark, folder).count() == 16


def test_extremes(spark, folder):
    assert _rows(analysis.max_single_layoff(spark, folder)) == [(300,)]
    assert _rows(analysis.percentage_range(spark, folder)) == [("1.0", "0.05")]


def test_totals(spark, folder):
    assert _rows(analysis.total_by_country(spark, folder)) == [
        ("United States", 600), ("Indonesia", 350), ("India", 300), ("Norway", 70), ("Singapore", 50)
    ]
    assert _rows(analysis.total_by_year(spark, folder)) == [(2022, 1340), (2023, 30)]
    assert _rows(analysis.total_by_industry(spark, folder)) == [
        ("Crypto", 900), ("Retail", 300), ("Finance", 100), ("Food", 50), ("Travel", 20)
    ]


def test_shutdowns_and_top_events(spark, folder):
    assert [(r[0], r[8]) for r in _rows(analysis.shutdowns_by_funding(spark, folder))] == [
        ("Cedar", 900), ("Birch", 10), ("Birch", 10)
    ]
    assert _rows(analysis.top_single_layoffs(spark, folder)) == [
        ("Fir", 900), ("Fir", 900), ("Birch", 300), ("Birch", 300), ("Cedar", 300)
    ]


def test_ranking_and_running_total(spark, folder):
    assert _rows(analysis.top_companies_per_year(spark, folder)) == [
        ("Birch", 2022, 600, 1), ("Alder", 2022, 300, 2), ("Cedar", 2022, 300, 2), ("Dune", 2022, 100, 3),
        ("Elm", 2023, 30, 1),
    ]
    assert _rows(analysis.running_monthly_total(spark, folder)) == [
        ("2022-01", 300), ("2022-03", 1100), ("2022-06", 1240), ("2022-12", 1340), ("2023-01", 1360),
        ("2023-02", 1370),
    ]


def test_dashboard_panels(spark, folder):
    assert _rows(dashboard.dash_country_drilldown(spark, folder)) == [("Finance", "Dune", 50), ("Retail", "Alder", 300)]
    assert sorted(_rows(dashboard.dash_selected_countries(spark, folder))) == [
        ("India", 300), ("Indonesia", 350), ("Singapore", 50)
    ]
    assert sorted(_rows(dashboard.dash_funds_by_stage(spark, folder))) == [
        ("Post-IPO", 900), ("Seed", 20), ("Series A", 21), ("Series B", 100)
    ]
    assert sorted(_rows(dashboard.dash_percentage_by_country(spark, folder))) == [
        ("India", 1.0), ("Indonesia", 0.45), ("Norway", 0.4), ("Singapore", 0.05), ("United States", 2.0)
    ]
    panels = {(r.panel, r.dim1, r.dim2): r.value for r in dashboard.refresh_dashboard(spark, folder).collect()}
    assert panels[("percentage_by_country", "Indonesia", None)] == 0.45
    assert panels[("yearly_trend", "2022-01-01", None)] == 1340.0
    assert panels[("country_drilldown", "Retail", "Alder")] == 300.0
    assert ("funds_by_stage", "Unknown", None) not in panels


def test_rejected_rows_reasons(spark, folder):
    reasons = sorted(r.reason for r in audits.rejected_rows(spark, folder).collect())
    assert reasons == ["missing_value"] * 6 + ["no_measures"]
    kept = clean.clean_layoffs(spark, folder).count()
    assert kept + len(reasons) == 17
