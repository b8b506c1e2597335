"""Cleaning operators on small made-up rows, odd values included."""

from pyspark.sql import functions as F

from tidyframe.operators import cleaning
from tidyframe.plans import clean
from tidyframe.schemas import RAW_SCHEMA


def test_fill_keeps_rows_and_values(spark):
    rows = [("A", "x"), ("A", None), ("A", "w"), (None, None), (None, "z"), ("B", None), ("a", None)]
    df = spark.createDataFrame(rows * 2, "company string, industry string")
    filled = cleaning.fill_from_peers(df, "company", "industry").collect()
    assert len(filled) == len(rows) * 2
    got = sorted((r.company or "", r.industry or "") for r in filled)
    assert got == sorted(
        [("A", "x"), ("A", "w"), ("A", "w"), ("", ""), ("", "z"), ("B", ""), ("a", "")] * 2
    )


def test_fill_leaves_rows_with_a_value_where_they_are(spark):
    rows = [("A", "x" if k % 10 else None) for k in range(400)]
    df = spark.createDataFrame(rows, "company string, industry string").repartition(4)
    df = df.withColumn("place", F.spark_partition_id()).localCheckpoint()
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        filled = cleaning.fill_from_peers(df, "company", "industry").withColumn("now", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(filled) == 400 and {r.industry for r in filled} == {"x"}
    assert sum(r.place == r.now for r in filled) >= 360


def test_fill_on_empty_input(spark):
    df = spark.createDataFrame([], "company string, industry string")
    assert cleaning.fill_from_peers(df, "company", "industry").count() == 0


def test_canonicalize_is_exact(spark):
    df = spark.createDataFrame([("Crypto Currency",), ("crypto currency",), ("CryptoCurrency ",), (None,)], "i string")
    got = [r.i for r in cleaning.canonicalize(df, "i", clean.CRYPTO_SPELLINGS).collect()]
    assert got == ["Crypto", "crypto currency", "CryptoCurrency ", None]


def test_alias_table_mapping(spark):
    df = spark.createDataFrame([("Fintech",), ("Retail ",), ("",), (None,), ("Fintech",)], "industry string")
    aliases = spark.createDataFrame([("Fintech", "Fin-Tech"), ("Retail", "Retail")], "alias string, canonical string")
    got = sorted((r.industry is None, r.industry) for r in cleaning.canonicalize_by_table(df, "industry", aliases).collect())
    assert got == [(False, ""), (False, "Fin-Tech"), (False, "Fin-Tech"), (False, "Retail "), (True, None)]


def test_whitespace_and_blank_rules(spark):
    rows = [
        ("A", " ", "Retail", 1, "0.1", "1/1/2022", "Seed", "X", 1),  # a space is a value
        ("A", "", "Retail", 1, "0.1", "1/1/2022", "Seed", "X", 1),  # '' is missing
        ("A", "L", "Retail", 1, "0.1", "1/1/2022", "Seed", "...", 1),  # dots only become ''
        ("A", "L", "Retail", None, "", "1/1/2022", "Seed", "X", 1),  # '' percentage is a value
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    kept = clean.clean(raw).collect()
    assert [r.location for r in kept] == [" "]
    standardized = clean.standardize(raw)
    assert cleaning.drop_if_all_null(standardized, ["total_laid_off", "percentage_laid_off"]).count() == 4
    assert standardized.where(F.col("country") == "").count() == 1


def test_clean_is_not_idempotent_on_rows_that_become_equal(spark):
    rows = [
        ("A", "L", "Crypto Currency", 1, "0.1", "1/1/2022", "Seed", "X.", 1),
        ("A", "L", "Crypto", 1, "0.1", "1/1/2022", "Seed", "X", 1),
    ]
    assert clean.clean(spark.createDataFrame(rows, RAW_SCHEMA)).count() == 2


def test_collation_merges_case_and_accents_only_when_asked(spark):
    from tidyframe.operators import aggregates as agg

    df = spark.createDataFrame([("Café", 1), ("CAFE", 2), ("cafe", 3), ("Tea", 4)], "country string, total int")
    exact = agg.total_by(df, ["country"], "total").collect()
    assert len(exact) == 4
    folded = {r.total: r.country.lower() for r in agg.total_by(df, ["country"], "total", collation="UNICODE_CI_AI").collect()}
    assert set(folded) == {6, 4}
    assert folded[6] in {"café", "cafe"}
