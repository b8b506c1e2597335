"""The feed pipeline across micro-batches, restarts, replays and late donors."""

import os
from collections import Counter

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.reference import as_bag
from tidyframe.operators import aggregates as agg
from tidyframe.plans import clean, dashboard
from tidyframe.schemas import FEED_SCHEMA, REPORT_COLUMNS
from tidyframe.sources.extract import to_extract
from tidyframe.streaming.feed import FeedCleaner, FeedIngest

SUMMARIES = [
    "country_totals",
    "company_totals",
    "industry_totals",
    "monthly_running_total",
    "top_companies_per_year",
    "dashboard",
]


def _write_chunks(source_file: str, target_dir: str, chunks: int, only=None):
    table = pq.read_table(source_file)
    ids = table.column("feed_id")
    os.makedirs(target_dir, exist_ok=True)
    for i in range(chunks):
        if only is not None and i not in only:
            continue
        mask = pc.equal(pc.bit_wise_and(ids, chunks - 1), i) if chunks & (chunks - 1) == 0 else None
        pq.write_table(table.filter(mask), os.path.join(target_dir, f"chunk-{i:03d}.parquet"))


def _batch_clean(spark, source_file):
    feed = spark.read.schema(FEED_SCHEMA).parquet(source_file).dropDuplicates(["feed_id"])
    return clean.clean(feed.select(*REPORT_COLUMNS))


@pytest.fixture(scope="module")
def feed_file(data_dir):
    return os.path.join(data_dir, "sf0.001", "report_feed.parquet")


def test_many_batches_equal_the_batch_job(spark, feed_file, tmp_path):
    source = str(tmp_path / "feed")
    _write_chunks(feed_file, source, 4)
    pipeline = FeedCleaner(spark, str(tmp_path / "work"), SUMMARIES, buckets=8)
    pipeline.run(source, max_files_per_trigger=1)
    want = _batch_clean(spark, feed_file)
    assert as_bag(pipeline.clean_table().collect()) == as_bag(want.collect())
    countries = agg.total_by(want, ["country"], "total_laid_off")
    assert as_bag(pipeline.table("country_totals").collect()) == as_bag(countries.collect())
    companies = agg.total_by(want, ["company"], "total_laid_off")
    assert as_bag(pipeline.table("company_totals").collect()) == as_bag(companies.collect())
    industries = agg.total_by(want, ["industry"], "total_laid_off")
    assert as_bag(pipeline.table("industry_totals").collect()) == as_bag(industries.collect())
    monthly = agg.total_by(want.withColumn("dates", F.date_format("date", "yyyy-MM")), ["dates"], "total_laid_off")
    running = agg.running_total(monthly, "dates", "total_laid_off", "rolling_total_layoffs")
    assert as_bag(pipeline.table("monthly_running_total").collect()) == as_bag(running.collect())
    panels = dashboard.dashboard(to_extract(want))
    assert as_bag(pipeline.table("dashboard").collect()) == as_bag(panels.collect())
    years = agg.total_by(want.withColumn("years", F.year("date")), ["company", "years"], "total_laid_off")
    ranked = agg.top_ranks(years, ["years"], "total_laid_off", 3).select("company", "years", "total_laid_off", "ranking")
    assert as_bag(pipeline.table("top_companies_per_year").collect()) == as_bag(ranked.collect())


def test_resume_after_stop_loses_and_repeats_nothing(spark, feed_file, tmp_path):
    source = str(tmp_path / "feed")
    work = str(tmp_path / "work")
    ingest_work = str(tmp_path / "ingest")
    _write_chunks(feed_file, source, 4, only={0, 1})
    FeedCleaner(spark, work, ["country_totals"], buckets=8).run(source)
    FeedIngest(spark, ingest_work).run(source)
    _write_chunks(feed_file, source, 4, only={2, 3})
    pipeline = FeedCleaner(spark, work, ["country_totals"], buckets=8)
    pipeline.run(source, max_files_per_trigger=1)
    ingest = FeedIngest(spark, ingest_work)
    ingest.run(source, max_files_per_trigger=1)
    staged = ingest.staged()
    distinct_ids = spark.read.parquet(feed_file).select("feed_id").distinct().count()
    assert staged.count() == distinct_ids
    assert staged.select("feed_id").distinct().count() == distinct_ids
    want = _batch_clean(spark, feed_file)
    assert as_bag(pipeline.clean_table().collect()) == as_bag(want.collect())
    countries = agg.total_by(want, ["country"], "total_laid_off")
    assert as_bag(pipeline.table("country_totals").collect()) == as_bag(countries.collect())


def test_replayed_batch_adds_nothing(spark, feed_file, tmp_path):
    pipeline = FeedCleaner(spark, str(tmp_path / "work"), ["industry_totals"], buckets=4)
    batch = spark.read.schema(FEED_SCHEMA).parquet(feed_file)
    pipeline.process_batch(batch, 0)
    first = Counter(tuple(r) for r in pipeline.clean_table().collect())
    totals = Counter(tuple(r) for r in pipeline.table("industry_totals").collect())
    pipeline.process_batch(batch, 0)
    assert Counter(tuple(r) for r in pipeline.clean_table().collect()) == first
    assert Counter(tuple(r) for r in pipeline.table("industry_totals").collect()) == totals
    ingest = FeedIngest(spark, str(tmp_path / "ingest"))
    ingest.process_batch(batch, 0)
    ingest.process_batch(batch, 0)
    assert ingest.staged().count() == batch.select("feed_id").distinct().count()


def test_late_donor_fills_rows_emitted_earlier(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up feed records: the donor of company Q arrives in a later batch.
    early = [(1, at, "f1", "Q", "Oslo", None, 10, "0.1", "1/2/2022", "Seed", "Norway", 5)]
    late = [(2, at, "f2", "Q", "Oslo", "Retail", 20, "0.2", "1/3/2022", "Seed", "Norway.", 5)]
    pipeline = FeedCleaner(spark, str(tmp_path / "work"), ["industry_totals"], buckets=4)
    pipeline.process_batch(spark.createDataFrame(early, FEED_SCHEMA), 0)
    assert pipeline.clean_table().count() == 0
    pipeline.process_batch(spark.createDataFrame(late, FEED_SCHEMA), 1)
    rows = sorted((r.industry, r.total_laid_off, r.country) for r in pipeline.clean_table().collect())
    assert rows == [("Retail", 10, "Norway"), ("Retail", 20, "Norway")]
    assert [tuple(r) for r in pipeline.table("industry_totals").collect()] == [("Retail", 30)]


def test_quarantine_diverts_invalid_records(spark, tmp_path):
    import datetime as dt

    at = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up feed records with a bad date, no measures, and one valid record.
    records = [
        (1, at, "f", "A", "L", "Retail", 10, "0.1", "2/30/2023", "Seed", "X", 5),
        (2, at, "f", "A", "L", "Retail", None, None, "1/2/2023", "Seed", "X", 5),
        (3, at, "f", "A", "L", "Retail", 10, "0.1", "1/2/2023", "Seed", "X", 5),
        (4, at, "f", "A", "L", "Retail", None, None, "", "Seed", "X", 5),
    ]
    pipeline = FeedIngest(spark, str(tmp_path / "work"), quarantine=True)
    pipeline.process_batch(spark.createDataFrame(records, FEED_SCHEMA), 0)
    pipeline.process_batch(spark.createDataFrame(records, FEED_SCHEMA), 0)
    got = sorted((r.feed_id, r.reason) for r in pipeline.table("quarantine").collect())
    assert got == [(1, "bad_date"), (2, "no_measures"), (4, "bad_date")]
    assert [r.feed_id for r in pipeline.staged().collect()] == [3]
