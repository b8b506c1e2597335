"""The CSV extract keeps every text value through a write and a read."""

import datetime as dt

import pytest

from tidyframe.schemas import EXTRACT_SCHEMA
from tidyframe.sources import extract

TRICKY = [
    ("Comma, Inc", "New\nYork", 'Say "hi"', 10, 0.5, dt.date(2022, 3, 6), " Seed", "Türkiye ", 7),
    ("Côte d'Ivoire Co", "", "Retail", 1, 1.0, dt.date(2020, 1, 1), "Series A", "México", 0),
    ("Back\\slash", "a\\\"b", "x", 2, 0.05, dt.date(2024, 12, 31), "Seed", "\\N?", 1),
    ("Null fields", None, None, None, None, None, None, None, None),
]


def test_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(TRICKY, EXTRACT_SCHEMA)
    path = str(tmp_path / "extract")
    extract.write_extract(df.repartition(2), path)
    back = extract.read_extract(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(TRICKY, key=str)


def test_existing_folder_is_not_overwritten(spark, tmp_path):
    df = spark.createDataFrame(TRICKY[:1], EXTRACT_SCHEMA)
    path = str(tmp_path / "extract")
    extract.write_extract(df, path)
    with pytest.raises(Exception):
        extract.write_extract(df, path)


def test_malformed_file_stops_the_load(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    # A made-up broken export: a number column holds text.
    header = ",".join(EXTRACT_SCHEMA.fieldNames())
    (folder / "part.csv").write_text(header + "\nA,B,C,notanumber,0.5,2022-01-01,Seed,X,1\n", encoding="utf-8")
    with pytest.raises(Exception):
        extract.read_extract(spark, str(folder)).collect()


def test_typing_reads_percentages_permissively(spark):
    from tidyframe.schemas import CLEAN_SCHEMA

    day = dt.date(2022, 1, 1)
    rows = [("C", "L", "I", 1, pct, day, "Seed", "X", 2) for pct in ["1abc", "5e-2", ".75", "1.0"]]
    typed = extract.to_extract(spark.createDataFrame(rows, CLEAN_SCHEMA))
    assert typed.schema == EXTRACT_SCHEMA
    assert [r.percentage_laid_off for r in typed.collect()] == [1.0, 0.05, 0.75, 1.0]


def test_an_extract_file_holds_a_bounded_number_of_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(extract, "RECORDS_PER_FILE", 2)
    rows = spark.range(5).coalesce(1)
    extract.write_extract(rows, f"{scratch}/extract")
    found = extract.read_extract(spark, f"{scratch}/extract", rows.schema)
    assert len(found.inputFiles()) == 3 and sorted(r[0] for r in found.collect()) == list(range(5))


def test_a_compressed_extract_keeps_values(spark, scratch):
    rows = spark.createDataFrame(TRICKY, EXTRACT_SCHEMA)
    extract.write_extract(rows, f"{scratch}/extract", compression="gzip")
    found = extract.read_extract(spark, f"{scratch}/extract")
    assert all(name.endswith(".csv.gz") for name in found.inputFiles())
    assert sorted(map(tuple, found.collect()), key=str) == sorted(TRICKY, key=str)
