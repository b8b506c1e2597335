"""Sinks rerun cleanly in one session; results do not depend on partitioning."""

import os

from pyspark.sql import functions as F

from tests.reference import as_bag
from tidyframe import workspace
from tidyframe.operators import cleaning
from tidyframe.plans import analysis, audits, clean, feed, staging
from tidyframe.sources.tables import read_feed, read_reports


def test_snapshot_twice_in_one_session(spark, small_folder):
    raw = as_bag(read_reports(spark, small_folder).collect())
    first = staging.stage_raw_snapshot(spark, small_folder)
    second = staging.stage_raw_snapshot(spark, small_folder)
    assert as_bag(first.collect()) == raw == as_bag(second.collect())


def test_clean_rerun_replaces_with_the_same_rows(spark, small_folder):
    first = as_bag(clean.clean_layoffs(spark, small_folder).collect())
    second = as_bag(clean.clean_layoffs(spark, small_folder).collect())
    assert first == second
    assert as_bag(clean.clean_reports(spark, small_folder).collect()) == first


def test_export_twice_uses_fresh_folders(spark, small_folder):
    a = staging.export_and_reload_extract(spark, small_folder)
    b = staging.export_and_reload_extract(spark, small_folder)
    assert a.inputFiles() and set(a.inputFiles()).isdisjoint(b.inputFiles())
    assert as_bag(a.collect()) == as_bag(b.collect())


def test_merge_is_idempotent(spark, small_folder):
    merged = feed.merge_feed_into_reports(spark, small_folder)
    count = merged.count()
    path = os.path.dirname(merged.inputFiles()[0])
    again = feed.merge_if_absent(path, read_feed(spark, small_folder))
    assert again.count() == count
    assert again.distinct().count() == count


def test_merging_creates_a_missing_table(spark, small_folder, scratch):
    reports = read_reports(spark, small_folder)
    merged = feed.merge_if_absent(f"{scratch}/merged", reports.unionByName(reports))
    assert as_bag(merged.collect()) == as_bag(reports.distinct().collect())


def test_clone_schema_describes_raw(spark, small_folder):
    rows = staging.clone_raw_schema(spark, small_folder).orderBy("position").collect()
    assert [(r.column_name, r.data_type, r.row_count) for r in rows][:4] == [
        ("company", "string", 0),
        ("location", "string", 0),
        ("industry", "string", 0),
        ("total_laid_off", "int", 0),
    ]


def test_clean_does_not_depend_on_partitioning(spark, small_folder):
    raw = read_reports(spark, small_folder)
    assert as_bag(clean.clean(raw).collect()) == as_bag(clean.clean(raw.repartition(7)).collect())
    assert as_bag(clean.clean(raw).collect()) == as_bag(clean.clean(raw.coalesce(1)).collect())


def test_counts_add_up(spark, small_folder):
    raw = read_reports(spark, small_folder)
    assert (
        audits.find_duplicates(spark, small_folder).count() + audits.deduplicate_reports(spark, small_folder).count()
        == raw.count()
    )
    nulled = clean.run_steps(raw, 2)
    filled = cleaning.fill_from_peers(nulled, "company", "industry")
    assert filled.count() == nulled.count()
    kept = filled.where(F.col("industry").isNotNull()).count()
    assert kept >= nulled.where(F.col("industry").isNotNull()).count()


def test_running_total_ends_at_grand_total(spark, small_folder):
    running = analysis.running_monthly_total(spark, small_folder).collect()
    grand = clean.clean_reports(spark, small_folder).agg(F.sum("total_laid_off")).first()[0]
    assert running[-1].rolling_total_layoffs == grand
    assert [r.dates for r in running] == sorted(r.dates for r in running)


def test_sorted_outputs(spark, small_folder):
    by_country = [r.total_laid_off for r in analysis.total_by_country(spark, small_folder).collect()]
    assert by_country == sorted(by_country, reverse=True)
    years = [r.years for r in analysis.total_by_year(spark, small_folder).collect()]
    assert years == sorted(years)
    ranked = [(r.years, -r.total_laid_off) for r in analysis.top_companies_per_year(spark, small_folder).collect()]
    assert ranked == sorted(ranked)
    missing = [r.industry for r in audits.rows_missing_industry(spark, small_folder).collect()]
    assert missing == sorted(missing, key=lambda v: (v is not None, v))


def test_shuffles_of_a_large_table_start_with_more_partitions(spark, small_folder, monkeypatch):
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    # No partition is small enough to be merged.
    merging = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    before = {name: spark.conf.get(name) for name in merging}
    monkeypatch.setattr(workspace, "_BYTES_PER_PARTITION", 1000)
    try:
        for name, value in merging.items():
            spark.conf.set(name, value)
        reports = clean.deduplicated_reports(spark, small_folder)
        wanted = int(spark.conf.get(setting))
        assert wanted > 8 and reports.rdd.getNumPartitions() == wanted
        monkeypatch.setattr(workspace, "_BYTES_PER_PARTITION", 1 << 40)
        read_reports(spark, small_folder)
        assert int(spark.conf.get(setting)) == wanted
    finally:
        spark.conf.unset(setting)
        for name, value in before.items():
            spark.conf.set(name, value)
