"""The clean table follows its input, and repeated runs leave earlier results readable."""

from pyspark.sql import functions as F

from tidyframe.plans import analysis, clean
from tidyframe.schemas import EXTRACT_SCHEMA, RAW_SCHEMA
from tidyframe.sources.extract import read_extract, write_extract


def _write(spark, folder, total):
    row = ("Acme", "Austin", "Retail", total, "0.5", "3/6/2022", "Seed", "Norway", 7)
    spark.createDataFrame([row], RAW_SCHEMA).write.mode("overwrite").parquet(f"{folder}/layoff_reports.parquet")


def test_totals_follow_replaced_reports(spark, scratch):
    _write(spark, scratch, 10)
    assert [tuple(r) for r in analysis.total_by_country(spark, scratch).collect()] == [("Norway", 10)]
    _write(spark, scratch, 100)
    assert [tuple(r) for r in analysis.total_by_country(spark, scratch).collect()] == [("Norway", 100)]


def test_a_rerun_leaves_the_first_result_readable(spark, scratch):
    _write(spark, scratch, 10)
    first = clean.clean_layoffs(spark, scratch)
    assert clean.clean_layoffs(spark, scratch).collect() == first.collect()


def test_text_that_looks_like_the_null_marker_survives(spark, scratch):
    texts = ["\\N", "\\\\N", "N", "", "a\\N"]
    rows = spark.createDataFrame([(t,) for t in texts], "company string")
    rows = rows.select(*(F.col("company") if f.name == "company" else F.lit(None).cast(f.dataType).alias(f.name) for f in EXTRACT_SCHEMA))
    write_extract(rows, f"{scratch}/extract")
    found = read_extract(spark, f"{scratch}/extract").collect()
    assert sorted(r.company for r in found) == sorted(texts) and all(r.location is None for r in found)
