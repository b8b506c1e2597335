"""Versioned tables: readers during changes, stops half way, refreshes, and what is deleted when."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.reference import as_bag
from tidyframe.plans import clean, dashboard, staging
from tidyframe.schemas import FEED_SCHEMA, RAW_SCHEMA
from tidyframe.sources.store import TableStore
from tidyframe.streaming.feed import FeedCleaner, FeedIngest, FeedRejections
from tidyframe.workspace import shared_root


def _report(company, industry, total, date="3/6/2022", **other):
    row = {"location": "Austin", "percentage_laid_off": "0.5", "stage": "Seed", "country": "Norway", "funds_raised_millions": 7}
    row |= {"company": company, "industry": industry, "total_laid_off": total, "date": date, **other}
    return tuple(row[name] for name in RAW_SCHEMA.fieldNames())


def _write(spark, folder, reports, feed=()):
    at = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    spark.createDataFrame(reports, RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/layoff_reports.parquet")
    records = [(k, at, "f", *r) for k, r in enumerate(feed)]
    spark.createDataFrame(records, FEED_SCHEMA).write.mode("overwrite").parquet(f"{folder}/report_feed.parquet")


def test_a_version_is_seen_whole_and_stays_readable(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.latest().number == 0 and store.read("t", "n int").count() == 0
    first = store.commit(store.latest(), add={"t": [store.write(spark.range(3), "t")]}, facts={"who": "ä"})
    opened = store.read("t", "id long")
    unseen = store.write(spark.range(5), "t")
    assert store.read("t", "id long").count() == 3
    second = store.commit(first, replace={"t": [unseen]})
    assert (opened.count(), store.read("t", "id long").count(), store.latest().facts) == (3, 5, {"who": "ä"})
    with pytest.raises(RuntimeError):
        store.commit(first, replace={"t": []})
    assert store.latest() == second and store.sweep() == 1
    assert sorted(f for f in os.listdir(store.path) if f != "_versions") == [unseen]


def test_clean_results_survive_reruns_and_an_emptied_folder_gives_a_new_table(spark, scratch):
    _write(spark, scratch, [_report("Acme", "Retail", 10)])
    results = []
    for total in (10, 20, 30, 40):
        _write(spark, scratch, [_report("Acme", "Retail", total)])
        results.append(clean.clean_reports(spark, scratch))
    assert [r.total_laid_off for df in results for r in df.collect()] == [10, 20, 30, 40]
    store = clean.clean_tables(spark, scratch)
    moved = store.path + "-moved"
    os.rename(store.path.removeprefix("file:"), moved.removeprefix("file:"))
    assert [r.total_laid_off for r in clean.clean_reports(spark, scratch).collect()] == [40]


class _Stopped(Exception):
    pass


def test_a_batch_stopped_at_any_write_loses_nothing(spark, scratch, monkeypatch):
    feed = [_report("Q", None, 5), _report("Q", "Media", 6), _report("Z", "Retail", 7, "1/2/2020"), _report("Q", "Art", 8)]
    at = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    batches = [spark.createDataFrame([(k, at, "f", *r)], FEED_SCHEMA) for k, r in enumerate(feed)]
    pipeline = FeedCleaner(spark, f"{scratch}/work", ["industry_totals"], buckets=2)
    write = TableStore.write
    for number, batch in enumerate(batches):
        old = pipeline.store.latest()
        for allowed in range(20):
            left = [allowed]

            def stopping(self, *args, **options):
                if left[0] == 0:
                    raise _Stopped
                left[0] -= 1
                return write(self, *args, **options)

            monkeypatch.setattr(TableStore, "write", stopping)
            try:
                pipeline.process_batch(batch, number)
                break
            except _Stopped:
                assert pipeline.store.latest() == old
        assert allowed >= 4
        # Files of earlier batches are never touched.
        assert all(set(old.tables[t]) <= set(pipeline.store.latest().tables[t]) for t in old.tables)
    want = clean.clean(spark.createDataFrame(feed, RAW_SCHEMA))
    assert as_bag(pipeline.clean_table().collect()) == as_bag(want.collect())
    assert as_bag(pipeline.table("industry_totals").collect()) == Counter({("Art", 13 ): 1, ("Media", 6): 1, ("Retail", 7): 1})


def test_rejections_are_taken_back_when_an_industry_arrives(spark, scratch):
    at = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    feed = [_report("Q", None, 5), _report("Q", "", 5), _report("", None, 5), _report("Q", None, None), _report("Q", "Media", 6), _report("Q", None, 9)]
    feed += [_report("Z", "Art", None, percentage_laid_off=None), _report("Z", "Art", 1, "2/30/2022")]
    pipeline, seen = FeedRejections(spark, f"{scratch}/work"), []
    for number, report in enumerate(feed):
        pipeline.process_batch(spark.createDataFrame([(number, at, "f", *report)], FEED_SCHEMA), number)
        seen.append(sorted(tuple(r)[::2] for r in pipeline.counts().collect()))
    assert seen[:6] == [[("missing_value", n)] for n in (1, 2, 3, 4, 2, 2)]
    assert as_bag(pipeline.counts().collect()) == Counter(
        [("missing_value", "2022-03", 2), ("no_measures", "2022-03", 1), ("bad_date", None, 1)]
    )


def test_two_staging_tables_exist_however_often_they_are_built(spark, scratch):
    same = _report("Acme", "Retail", 10)
    _write(spark, scratch, [same, same], [same, _report("Q", None, 5)])
    other = TableStore(spark, f"{shared_root(spark)}/other-job")
    other.commit(other.latest(), add={"t": [other.write(spark.range(2), "t")]})
    for _ in range(3):
        found = staging.rebuild_staging_tables(spark, scratch).collect()
        assert [tuple(r) for r in found] == [("layoffs_staging", 4), ("layoffs_staging2", 2)]
    folders = os.listdir(staging.staging_tables(spark, scratch).path.removeprefix("file:"))
    assert len(folders) == 3 and other.read("t", "id long").count() == 2


def test_a_record_delivered_again_in_another_file_is_staged_once(spark, scratch):
    _write(spark, scratch, [_report("Acme", "Retail", 10)])
    at = dt.datetime(2023, 1, 5, tzinfo=dt.timezone.utc)
    records = [(1, at, name, *_report("Q", None, 5)) for name in ("first", "second")]
    spark.createDataFrame(records, FEED_SCHEMA).write.mode("overwrite").parquet(f"{scratch}/report_feed.parquet")
    found = staging.rebuild_staging_tables(spark, scratch).collect()
    assert [tuple(r) for r in found] == [("layoffs_staging", 2), ("layoffs_staging2", 2)]


def test_compaction_keeps_rows_and_open_readers(spark, scratch):
    ingest = FeedIngest(spark, f"{scratch}/work")
    for number in range(6):
        at = dt.datetime(2023, 1 + number // 2, 5, tzinfo=dt.timezone.utc)
        ingest.process_batch(spark.createDataFrame([(number, at, "f", *_report("Q", None, number or None))], FEED_SCHEMA), number)
    want = as_bag(ingest.staged().collect())
    opened = ingest.staged()
    ingest.store.compact("staging", opened.schema)
    assert as_bag(opened.collect()) == want == as_bag(ingest.staged().collect())
    again = FeedIngest(spark, f"{scratch}/again")
    for number, total in enumerate([None, 3, 4]):
        at = dt.datetime(2023, 1 + number // 2, 5, tzinfo=dt.timezone.utc)
        again.process_batch(spark.createDataFrame([(number, at, "f", *_report("Q", None, total))], FEED_SCHEMA), number)
    found = sorted(tuple(r) for r in again.compact().collect())
    assert found == [("2023-01", 2, 3, 2, 1), ("2023-02", 1, 4, 1, 1)]


def test_compaction_reads_each_new_file_in_a_task_of_its_own(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    folders = [store.write(spark.range(k, k + 1).coalesce(1), "t") for k in range(24)]
    base = store.commit(store.latest(), add={"t": folders})
    size = store.file_sizes("t", "id long", base).agg(F.max("bytes")).first()[0]
    after = store.compact("t", "id long", file_bytes=2 * size + 1)
    files = store.file_sizes("t", "id long", after).count()
    assert 8 <= files <= 12 and sorted(r.id for r in store.read("t", "id long").collect()) == list(range(24))


def test_large_fractions_are_summed_exactly(spark):
    values = [("a", 2e12), ("a", 0.5), ("b", 0.1), ("b", 0.2), ("c", 1e30), ("c", 1.0), ("d", -3e15), ("d", 3e15), ("d", 0.25), ("e", None)]
    rows = spark.createDataFrame(values, "k string, x double").groupBy("k").agg(dashboard.exact_fraction_sum("x").alias("s"))
    assert {r.k: r.s for r in rows.collect()} == {"a": 2000000000000.5, "b": 0.3, "c": 1e30, "d": 0.25, "e": None}
    assert rows.where(F.col("k") == "a").count() == 1
