"""What the jobs over whole tables return, column by column, against plain Python and DuckDB."""

import hashlib
import re
import struct
import zlib

import duckdb
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tidyframe.llm import benchmark_repeats, jobs
from tidyframe.llm.tokens import vocabulary_path


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    rows = duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{folder}/documents.parquet' ORDER BY doc_id").fetchall()
    return dict(rows)


def _crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_token_files(spark, folder, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.TEXT_VOCABULARY))
    expected, start = [], 0
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), _crc(ids)))
        start += len(ids)
    found = jobs.binary_token_files(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == expected


def test_packed_sequences(spark, folder, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(jobs.PACKING_VOCABULARY))
    expected = []
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc, start // 2048, start, len(piece), _crc(piece)))
    found = jobs.packed_sequences(spark, folder).orderBy("sequence_id", "offset").collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == expected
    filled = {}
    for row in found:
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 2048
    assert len(filled) <= 1.02 * sum(filled.values()) / 2048 + 1


def _passes_luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_personal_data_spans(spark, folder, texts):
    def digits(text):
        return re.sub("[^0-9]", "", text)

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(part) <= 255 for part in t.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and _passes_luhn(digits(t))),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15),
    ]
    for row in jobs.personal_data_spans(spark, folder).collect():
        found = [
            [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[row.doc_id]) if valid(m.group())]
            for kind, pattern, valid in rules
        ]
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(spans) for spans in found]
        listed = sum(found, [])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))  # other mentions may follow


def test_repeated_passages(spark, folder, texts):
    words = {doc: re.findall(r"[^\x20\x09-\x0D]+", text) for doc, text in texts.items()}
    first = {}
    for doc, own in words.items():
        for at in range(len(own) - 12):
            first.setdefault(tuple(own[at : at + 13]), doc)
    expected = []
    for doc, own in words.items():
        lost = {k for at in range(len(own) - 12) if first[tuple(own[at : at + 13])] < doc for k in range(at, at + 13)}
        kept = " ".join(word for k, word in enumerate(own) if k not in lost)
        expected.append((doc, len(own), len(lost), hashlib.sha256(kept.encode()).hexdigest()))
    found = jobs.repeated_passages(spark, folder).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("job, label, passing", [("toxicity_scores", "toxic", 0.5), ("quality_scores", "quality", 0.3)])
def test_scores(spark, folder, texts, job, label, passing):
    found = {row.doc_id: row for row in getattr(jobs, job)(spark, folder).collect()}
    assert set(found) == set(texts)
    for doc, row in found.items():
        assert row.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= passing)
    labels = duckdb.sql(f"SELECT doc_id, {label} FROM '{folder}/labels.parquet' WHERE {label} IS NOT NULL").fetchall()
    judged = [found[doc].predicted == value for doc, value in labels if found[doc].held_out]
    assert sum(judged) >= 0.85 * len(judged)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
def test_repeated_benchmark_items(spark, data_dir, tables):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{tables}/{table}.parquet'")
    found = jobs.repeated_benchmark_items(spark, f"{data_dir}/{tables}").collect()
    assert found
    assert sorted(map(tuple, found)) == sorted(con.execute(benchmark_repeats.REPEATED_ITEMS_SQL).fetchall())


def test_pipeline(spark, folder, texts):
    """Every piece belongs to a whole document that no stage had a reason to drop."""
    pieces = corpus_pipeline.run(spark, folder).orderBy("doc_id", "piece").collect()
    ends = {}
    for row in pieces:
        assert row.start == ends.get(row.doc_id, 0)
        ends[row.doc_id] = row.start + row.length
    toxic = {r.doc_id for r in jobs.toxicity_scores(spark, folder).where("predicted = 1").collect()}
    leaking = {r.doc_id for r in jobs.benchmark_leak_report(spark, folder).collect()}
    assert not (toxic | leaking) & set(ends)
    copies = {r.doc_id for r in jobs.near_duplicate_documents(spark, folder).where("links > 0").collect()}
    assert set(texts) - toxic - leaking - copies <= set(ends) <= set(texts)
    assert len({texts[doc] for doc in ends if texts[doc]}) == sum(bool(texts[doc]) for doc in ends)
